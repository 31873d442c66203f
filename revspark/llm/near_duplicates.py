"""Near-duplicate documents by MinHash with tensored banding.

Documents are linked when the sets of their five-word shingles have a Jaccard similarity of at least 75 %; groups are
the connected components of these links.

A table key normally needs its own min-hashes. Here each document has two small collections of ``HALVES`` half keys,
and every pair of a left and a right half forms one table key: 256 tables of six rows each from 96 min-hashes instead
of 1,536. Two documents at the similarity bound miss each other with a chance of ``2 * (1 - 0.75**3)**16``, about
3 in 10,000, and far less above it.

Documents with equal shingle sets are collapsed first, so only different texts are ever compared, and of tables that hold
the same texts the first stays. Each table then compares its texts with one leader. Texts of a table that are still in different
components after that are compared pair by pair, so every pair that shares a table is compared or already linked, and the
chance above holds for each pair.

Large groups of texts that are alike, but less than the bound, still meet there. Each text therefore carries a parity sketch: every
shingle flips one of ``PARITY_BITS`` bits. The bits in which two sketches differ are never more than the shingles that only
one of the texts has, so the join leaves out pairs that differ in too many bits and loses no link. Every link is confirmed on the
full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm.components import connected_components
from revspark.llm.shingles import mix, shingle_sets
from revspark.llm.tables import chunks, read_text_table, saved

#: Half keys in each of the two collections, and the min-hashes that make up one.
HALVES = 16
HALF_ROWS = 3
#: Links need 100 * shared shingles >= MIN_PERCENT * all shingles of the two documents.
MIN_PERCENT = 75
#: Bits of a parity sketch, held in 64-bit words.
PARITY_BITS = 512

_SKETCH = "doc_id long, n_shingles long, digest binary, left array<long>, right array<long>, parity array<long>"
_FACTORS = mix(np.arange(1, 2 * HALVES * HALF_ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _half_keys(values: np.ndarray) -> np.ndarray:
    """The left half keys, then the right ones, of one non-empty shingle set."""
    lows = np.array([(values * factor).min() for factor in _FACTORS], np.uint64)
    keys = np.arange(2 * HALVES, dtype=np.uint64)
    for row in range(HALF_ROWS):
        keys = mix(keys + lows[row::HALF_ROWS])
    return keys.view(np.int64)


def _parity(values: np.ndarray) -> np.ndarray:
    """The parity sketch of one shingle set."""
    flips = np.bincount((mix(values) % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        keys = [_half_keys(s) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array([None if k is None else k[:HALVES] for k in keys], pa.list_(pa.int64())),
                pa.array([None if k is None else k[HALVES:] for k in keys], pa.list_(pa.int64())),
                pa.array([_parity(s) for s in sets], pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "digest", "left", "right", "parity"],
        )


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components joined by pairs of texts whose full shingle sets are similar enough."""
    for batch in chunks(batches, "text_b"):
        leaders = batch.column("text_a").dictionary_encode()
        leader_sets = shingle_sets(leaders.dictionary)
        keep = []
        for code, other in zip(leaders.indices.to_pylist(), shingle_sets(batch.column("text_b"))):
            shared = len(np.intersect1d(leader_sets[code], other, assume_unique=True))
            keep.append(100 * shared >= MIN_PERCENT * (len(leader_sets[code]) + len(other) - shared))
        yield batch.select(["c_a", "c_b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between components: ``c_a`` and ``c_b`` of the confirmed pairs of texts."""
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    both = pairs.join(right, "b").join(left, "a").select("c_a", "c_b", "text_a", "text_b")
    return both.mapInArrow(_confirm, "c_a long, c_b long").distinct()


def _different_tables(keys: DataFrame) -> DataFrame:
    """The rows of tables with two or more texts; of tables that hold the same texts, the first by ``place``."""
    held = keys.groupBy("key").agg(
        F.first("place").alias("place"), F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.bit_xor(F.xxhash64("doc_id")).alias("all")
    ).where("n > 1")
    first = held.groupBy("n", "low", "high", "all").agg(F.min_by("key", "place").alias("key")).select("key")
    return keys.drop("place").join(first, "key")


def _leader_pairs(tables: DataFrame) -> DataFrame:
    """Each text with the first text of every table that it is in, where their sizes allow a link."""
    leaders = tables.groupBy("key").agg(F.min("doc_id").alias("a"), F.min_by("n_shingles", "doc_id").alias("n_a"))
    pairs = tables.join(leaders, "key").where(f"a != doc_id and 100 * least(n_a, n_shingles) >= {MIN_PERCENT} * greatest(n_a, n_shingles)")
    return pairs.selectExpr("a", "doc_id b", "a c_a", "doc_id c_b").distinct()


def _open_tables(labelled: DataFrame) -> DataFrame:
    """One row for each text that shares a table with another component: its ``tables``, each with the largest component in it as ``home``.

    A text is in many tables, but its sketch need only be fetched once."""
    met = (
        labelled.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
        .agg(F.max_by("component", "n").alias("home"), F.count("*").alias("components")).where("components > 1")
    )
    return labelled.join(met.select("key", "home"), "key").groupBy("doc_id", "n_shingles", "component").agg(
        F.collect_set(F.struct("key", "home")).alias("tables")
    )


def _close_pairs(labelled: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs of texts of different components that share a table and may be similar enough by size and parity sketch.

    The texts of a table's largest component are only compared with the others, never with each other.
    A pair comes from the first table that its texts share, which ``_different_tables`` always keeps.
    """
    rest = saved(_open_tables(labelled).join(sketches.select("doc_id", "left", "right", "parity"), "doc_id").select("*", F.inline("tables")).drop("tables"))
    others = rest.where("component != home").select("key", *[F.col(name).alias(f"{name}_a") for name in ("doc_id", "n_shingles", "component", "left", "right", "parity")])
    differing = sum(
        (F.bit_count(F.get("parity_a", F.lit(k)).bitwiseXOR(F.get("parity", F.lit(k)))) for k in range(PARITY_BITS // 64)), F.lit(0)
    )
    close = (100 - MIN_PERCENT) * (F.col("n_shingles_a") + F.col("n_shingles")) >= (100 + MIN_PERCENT) * differing
    first_table = F.xxhash64(F.get(F.array_intersect("left_a", "left"), F.lit(0)), F.get(F.array_intersect("right_a", "right"), F.lit(0)))
    pairs = (
        others.join(rest, "key").where("component_a != component and (component = home or doc_id_a < doc_id)")
        .where(f"100 * least(n_shingles_a, n_shingles) >= {MIN_PERCENT} * greatest(n_shingles_a, n_shingles)").where(close)
        .where(F.col("key") == first_table)
    )
    return pairs.selectExpr("doc_id_a a", "doc_id b", "component_a c_a", "component c_b")


def _components(texts: DataFrame, tables: DataFrame, sketches: DataFrame) -> DataFrame:
    """Components of the texts that share tables (``key``, ``doc_id``, ``n_shingles``): ``node``, ``component``."""
    labels = saved(connected_components(_links(_leader_pairs(tables), texts)))
    labelled = tables.join(labels, F.col("doc_id") == F.col("node"), "left").select(
        "key", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")
    )
    joined = saved(connected_components(_links(_close_pairs(labelled, sketches), texts)).toDF("old", "new"))
    nodes = labels.union(joined.select("old", "old")).distinct()
    return nodes.join(joined, F.col("component") == F.col("old"), "left").select("node", F.coalesce("new", "component").alias("component"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of every document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``docs`` has ``doc_id`` and ``text``; more columns are ignored. ``component_id`` is the smallest id in the group and
    ``kept`` marks the document that has it. A document without words or text is a group of its own. Every row gives
    one row, repeated rows included; a row without an id has no ``component_id`` and is kept. An empty table gives an
    empty result.
    """
    docs = docs.select("doc_id", "text")
    sketches = saved(docs.mapInArrow(_sketch, _SKETCH))
    texts_of = sketches.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("representative"), F.count("*").alias("copies")
    )
    different = (
        sketches.join(texts_of.select(F.col("digest"), F.col("representative").alias("doc_id")), ["digest", "doc_id"])
        .select("doc_id", "n_shingles", "left", "right", "parity")
    )
    halves = different.select("doc_id", "n_shingles", "right", F.posexplode("left").alias("row", "half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    keys = halves.join(shared, "half").select("doc_id", "n_shingles", "half", "row", F.posexplode("right").alias("column", "other"))
    keys = keys.select(F.xxhash64("half", "other").alias("key"), (F.col("row") * HALVES + F.col("column")).alias("place"), "doc_id", "n_shingles")
    tables = saved(_different_tables(keys))
    texts = saved(docs.join(tables.select("doc_id").distinct(), "doc_id"))
    labels = _components(texts, tables, different)
    grouped = texts_of.join(labels, F.col("representative") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "representative").alias("group_id")
    )
    component = F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("group_id", "doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "digest").join(grouped, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns; of repeated rows one stays. Rows without an id all stay."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document below ``base_dir``."""
    return near_duplicate_groups(read_text_table(spark, base_dir, "documents"))
