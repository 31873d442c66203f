"""Quality rules: per-text measures and lines that many documents of one host share.

Lines are normalised (lower case, runs of white space as one space, trimmed) and hashed. A line is
shared if at least ``MIN_DOCUMENTS`` documents and ``MIN_PERCENT_OF_HOST`` % of the documents of its host carry it. What else these
documents say tells site furniture, which is removed, from the lines of a copied article: around furniture at least
``MIN_DOCUMENTS`` different texts remain when all shared lines are left out, and they make up at least ``MIN_OWN_PERCENT`` % of the
words. Copies of an article have nothing else, or only a few changed lines. A document is rejected
when furniture was most of it: when fewer than ``MIN_LEFT_PERCENT`` % of its words are left.

Everything runs in Spark's own functions. Per line only a hash and a word count leave the row, counts are combined
before they are shuffled, and a very frequent line only enlarges one side of a join that Spark can split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm.tables import read_text_table, saved

MIN_DOCUMENTS = 20
MIN_PERCENT_OF_HOST = 1
MIN_OWN_PERCENT = 15
MIN_LEFT_PERCENT = 30
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_BETWEEN_WORDS = "[ \\t-\\r]+"
_SYMBOLS = "[#*$%&|<>]"
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Low bits of a sorting key that hold a word's position; the bits above hold a part of its window's hash.
_POSITION_BITS = 30


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _BETWEEN_WORDS), "")


def _window_hash(words: Column, at: Column) -> Column:
    return F.xxhash64(F.get(words, at), F.get(words, at + 1), F.get(words, at + 2))


def _beside_an_equal(sorted_values: Column, equal: Callable[[Column, Column], Column]) -> Column:
    """The entries of a sorted array that equal a neighbour."""
    return F.filter(sorted_values, lambda x, i: equal(x, F.get(sorted_values, i + 1)) | equal(x, F.get(sorted_values, i - 1)))


def with_repeat_words(rows: DataFrame, words: str) -> DataFrame:
    """Add ``n_repeat_words``: words inside three-word windows that occur at least twice in the text.

    Windows are sorted as plain numbers made of a part of their hash and their position, so that repeats become
    neighbours. The few that look alike by this part are then sorted and compared by their full hash.
    """
    low = (1 << _POSITION_BITS) - 1
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    keys = F.transform(starts, lambda _, i: _window_hash(F.col(words), i).bitwiseAND(~low).bitwiseOR(i.cast("long")))
    alike = F.transform(
        _beside_an_equal(F.col("_keys"), lambda x, y: F.shiftrightunsigned(x.bitwiseXOR(y), _POSITION_BITS) == 0),
        lambda key: F.struct(_window_hash(F.col(words), key.bitwiseAND(low).cast("int")).alias("hash"), key.bitwiseAND(low).alias("at")),
    )
    covered = F.flatten(F.transform(_beside_an_equal(F.col("_alike"), lambda x, y: x["hash"] == y["hash"]), lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    return (
        rows.withColumn("_keys", F.sort_array(keys)).withColumn("_alike", F.sort_array(alike))
        .withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long")).drop("_keys", "_alike")
    )


def _line_hash(words: Column) -> Column:
    return F.xxhash64(F.lower(F.array_join(words, " ")))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of its whole texts and ``lines``, the hash and word count of every line with a word."""
    text = F.coalesce(F.col("text"), F.lit(""))
    with_words = (
        docs.withColumn("_lines", F.split(text, "\n"))
        .withColumn("_line_words", F.transform("_lines", _words))
        .withColumn("_words", F.flatten("_line_words"))
        .withColumn("_lines", F.filter("_lines", lambda line: line.rlike("[^ \\t-\\r]")))
    )
    return (
        with_repeat_words(with_words, "_words")
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.size(F.split(text, _SYMBOLS)) - 1).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "lines": F.transform(
                F.filter("_line_words", lambda words: F.size(words) > 0),
                lambda words: F.struct(_line_hash(words).alias("hash"), F.size(words).alias("words")),
            ),
        })
        .drop("_words", "_lines", "_line_words")
    )


def _words_without(hashes: str) -> Column:
    """Words of the lines whose hash is not in the column ``hashes``."""
    lines = F.filter("lines", lambda line: ~F.array_contains(hashes, line["hash"]))
    return F.aggregate(lines, F.lit(0), lambda total, line: total + line["words"]).cast("long")


def _furniture(rows: DataFrame) -> DataFrame:
    """The furniture lines of every document: ``row``, ``hash``."""
    by_hash = F.array_distinct(F.col("lines.hash"))
    occurrences = rows.select("row", "host", F.explode(by_hash).alias("hash"))
    hosts = rows.groupBy("host").agg(F.count("*").alias("n_host"))
    shared = (
        occurrences.groupBy("host", "hash").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_DOCUMENTS)
        .join(hosts, "host").where(100 * F.col("n") >= MIN_PERCENT_OF_HOST * F.col("n_host")).select("host", "hash")
    )
    carried = occurrences.join(saved(shared), ["host", "hash"]).groupBy("row").agg(F.collect_list("hash").alias("shared"))
    rest = F.xxhash64(F.sort_array(F.array_except(by_hash, "shared")))
    carriers = saved(
        rows.join(carried, "row").select("row", "host", "n_words", _words_without("shared").alias("own"), rest.alias("rest"), F.explode("shared").alias("hash"))
    )
    furniture = (
        carriers.groupBy("host", "hash", "rest").agg(F.sum("own").alias("own"), F.sum("n_words").alias("n_words"))
        .groupBy("host", "hash").agg(F.count("*").alias("rests"), F.sum("own").alias("own"), F.sum("n_words").alias("n_words"))
        .where((F.col("rests") >= MIN_DOCUMENTS) & (100 * F.col("own") >= MIN_OWN_PERCENT * F.col("n_words"))).select("host", "hash")
    )
    return carriers.select("row", "host", "hash").join(saved(furniture), ["host", "hash"]).select("row", "hash")


def judge_documents(docs: DataFrame, keep: list[str], host: str = "source") -> DataFrame:
    """Measures and verdict of every document, with the columns in ``keep``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than 50 words, or over half
    of them in repeated three-word windows), ``furniture`` (hashes of the removed lines), ``n_words_left`` and ``kept``. ``docs`` has
    ``text`` and the ``host`` column; rows without a host share one host. A null or empty text has no words and
    fails. Each row counts as a document of its own, so a repeated row gives the same verdict twice. An empty table
    gives an empty result.
    """
    rows = measured(docs.select(*dict.fromkeys([*keep, "text", host])))
    wanted = [F.col(c).alias(f"in_{c}") for c in keep]
    rows = saved(rows.select(
        F.monotonically_increasing_id().alias("row"), F.xxhash64(F.col(host)).alias("host"), "lines", *_MEASURES, *wanted
    ))
    removed = _furniture(rows).groupBy("row").agg(F.collect_list("hash").alias("furniture"))
    left = _words_without("furniture")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        rows.join(removed, "row", "left")
        .withColumn("furniture", F.coalesce("furniture", F.array().cast("array<bigint>")))
        .withColumn("n_words_left", F.when(F.size("furniture") == 0, F.col("n_words")).otherwise(left))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (100 * F.col("n_words_left") >= MIN_LEFT_PERCENT * F.col("n_words")))
        .select(*[F.col(f"in_{c}").alias(c) for c in keep], *_MEASURES, "base_failed", "kept", "furniture", "n_words_left")
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns, without their furniture lines; ``n_chars`` follows the new text."""
    columns = docs.columns
    judged = judge_documents(docs, columns).where("kept")
    own_lines = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("furniture", _line_hash(_words(line))))
    text = F.when(F.size("furniture") == 0, F.col("text")).otherwise(F.array_join(own_lines, "\n"))
    cleaned = judged.withColumn("text", text)
    if "n_chars" in columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*columns)


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document below ``base_dir``."""
    judged = judge_documents(read_text_table(spark, base_dir, "documents"), ["doc_id"])
    return judged.select("doc_id", *_MEASURES, "base_failed", "kept", F.size("furniture").cast("long").alias("n_furniture_lines"), "n_words_left")
