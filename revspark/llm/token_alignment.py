"""Alignment of two tokenizers on the same texts, and how often each pair of their tokens stands for the same text.

Each text is encoded by both tokenizers, and every token covers a range of the text's bytes. For the texts of a batch, an as-of merge keyed
by document finds the other side's token that covers each token's start. Merged in both directions this gives all overlaps.
Where a token starts together with the one that covers its start, all tokens before end together too: there the texts are cut
into *groups*. Tokens of the two sides are linked if they share a group.

The pairs of ids that are linked anywhere are counted over all documents. A batch looks up each of its different pairs only once, however
many of its documents hold it, so what is joined is a small part of all links. No count is gathered outside Spark.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revspark.llm.bpe import byte_letters
from revspark.llm.tables import chunks, read_text_table, stored

#: Runs of text between spaces that a worker remembers before it starts afresh.
REMEMBERED_RUNS = 500_000

#: A single space between other characters. No token of either side holds both the space and what stands before it.
_BORDER = re.compile(r"(?<=\S) (?=\S)")

#: Bytes of text that are aligned at once. A batch's pairs are looked up together.
BATCH_BYTES = 2 << 20


class TokenizerPair:
    """A byte-level BPE tokenizer (side a, given as JSON text) and a sentence-piece model (side b, given as bytes).

    Both write a space before the text, which side b adds by itself. Runs of text between single spaces are encoded once and remembered.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        # Spark already runs one task for every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        values = {letter: byte for byte, letter in enumerate(byte_letters())}
        names = {number: name for name, number in self.a.get_vocab(with_added_tokens=False).items()}
        self.a_bytes = pa.array([bytes(values[c] for c in names.get(k, "")) for k in range(max(names) + 1)], pa.large_binary())
        self.b_bytes = pa.array([self._piece_bytes(k) for k in range(self.b.get_piece_size())], pa.large_binary())
        if any(b" " in piece.lstrip(b" ") for piece in self.b_bytes.to_pylist()):
            raise ValueError("pieces that go on after a space are not supported")
        self.forget()

    def forget(self) -> None:
        """Start with no remembered runs."""
        self.runs: dict[str, int] = {}
        #: For each side the ids of all remembered runs in a row, and where those of each run start.
        self.known = [(array("i"), array("q", [0])) for _ in range(2)]

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.b.id_to_piece(number)
        if self.b.is_byte(number):
            return bytes([int(re.fullmatch("<0x(..)>", piece)[1], 16)])
        return piece.replace("▁", " ").encode()

    @cached_property
    def written(self) -> pa.Array:
        """Every id in decimal digits, followed by each of the marks that may come after it."""
        return pa.array([f"{k}{mark}" for k in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in (",", "|", ";", "")], pa.large_string())

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For both sides the ids of all texts in a row, and how many belong to each text."""
        found = [_BORDER.split(text) if text else [] for text in texts]
        if len(self.runs) > REMEMBERED_RUNS:
            self.forget()
        if new := list(set(chain.from_iterable(found)) - self.runs.keys()):
            self.runs.update(zip(new, range(len(self.runs), len(self.runs) + len(new))))
            encoded = [e.ids for e in self.a.encode_batch([" " + run for run in new], add_special_tokens=False)], self.b.encode(new, num_threads=1)
            for (flat, starts), lists in zip(self.known, encoded):
                for ids in lists:
                    flat.extend(ids)
                    starts.append(len(flat))
        codes = np.fromiter(map(self.runs.__getitem__, chain.from_iterable(found)), np.int64)
        ends = np.concatenate([[0], np.cumsum([len(runs) for runs in found], dtype=np.int64)])
        sides = []
        for flat, starts in self.known:
            first = np.array(starts)
            sizes = np.diff(first)[codes]
            before = np.concatenate([[0], np.cumsum(sizes)])
            at = np.repeat(first[:-1][codes] - before[:-1], sizes) + np.arange(before[-1])
            sides.append((np.array(flat, np.int64)[at], np.diff(before[ends])))
        return sides


class Side:
    """The tokens of one side for several texts in a row: ids, text numbers and first bytes, counted over all texts."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, token_bytes: pa.Array):
        self.ids, self.sizes = ids, sizes
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        self.joined = token_bytes.take(pa.array(self.ids))
        self.offsets = np.frombuffer(self.joined.buffers()[1], np.int64, len(self.ids) + 1) if len(self.ids) else np.zeros(1, np.int64)

    def stands_for(self, texts: list[bytes]) -> np.ndarray:
        """Whether the bytes of each text's tokens, joined, are the text."""
        data = memoryview(self.joined.buffers()[2] or b"")
        ends = self.offsets[np.concatenate([[0], np.cumsum(self.sizes)])]
        return np.array([bytes(data[start:end]) == text for start, end, text in zip(ends, ends[1:], texts)], bool)

    def frame(self) -> pd.DataFrame:
        return pd.DataFrame({"start": self.offsets[:-1], "text": self.text, "token": np.arange(len(self.ids))})


def token_groups(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """The number of each token's group, for both sides, counted over all texts."""
    left, right = a.frame(), b.frame()
    covering = pd.merge_asof(left, right.assign(other=right["start"]), on="start", by="text")
    group = np.cumsum(covering["start"].to_numpy() == covering["other"].to_numpy()) - 1
    return group, group[pd.merge_asof(right, left, on="start", by="text")["token_y"].to_numpy()]


def _merged(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with their numbers of occurrences or sums of weights."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    sums = np.diff(np.append(first, len(keys))) if weights is None else np.add.reduceat(weights[order], first) if len(keys) else weights
    return keys[first], sums


def linked_pairs(a: Side, b: Side, groups: tuple[np.ndarray, np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair (``a * width + b``) and number of links of all different linked pairs of each text.

    Ids that repeat within a group are merged before they are paired, so a long text in one group costs no more than its
    different ids.
    """
    if not len(groups[0]):
        return (np.zeros(0, np.int64),) * 3
    span = max(int(a.ids.max()), int(b.ids.max())) + 1
    (left, left_n), (right, right_n) = (_merged(group * span + side.ids) for side, group in zip((a, b), groups))
    in_group = np.bincount(right // span)
    repeats = in_group[left // span]
    firsts = np.concatenate([[0], np.cumsum(in_group)])[left // span]
    at = np.repeat(firsts - np.cumsum(repeats) + repeats, repeats) + np.arange(repeats.sum())
    text_of = a.text[np.concatenate([[True], groups[0][1:] != groups[0][:-1]])]
    pairs = np.repeat(left % span, repeats) * width + right[at] % span
    texts = np.repeat(text_of[left // span], repeats)
    most = int(pairs.max()) + 1
    keys, links = _merged(texts * most + pairs, np.repeat(left_n, repeats) * right_n[at])
    return keys // most, keys % most, links


def written_groups(a: Side, b: Side, groups: tuple[np.ndarray, np.ndarray], written: pa.Array) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``, with ids in decimal digits."""
    of_a, of_b = groups
    n = int(of_a[-1]) + 1 if len(of_a) else 0
    last = [np.concatenate([g[1:] != g[:-1], [True]]) if n else np.zeros(0, bool) for g in groups]
    text_ends = np.concatenate([b.text[1:] != b.text[:-1], [True]]) if n else np.zeros(0, bool)
    places = np.empty(len(a.ids) + len(b.ids), np.int64)
    places[np.arange(len(a.ids)) + np.searchsorted(of_b, of_a)] = a.ids * 4 + last[0]
    places[np.arange(len(b.ids)) + np.searchsorted(of_a, of_b, "right")] = b.ids * 4 + 2 * last[1] + text_ends
    joined = written.take(pa.array(places))
    ends = np.concatenate([[0], np.cumsum(a.sizes + b.sizes)])
    if len(places):
        ends = np.frombuffer(joined.buffers()[1], np.int64, len(places) + 1)[ends]
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), joined.buffers()[2] or pa.py_buffer(b"")).cast(pa.string())


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED = {
    "doc_id": "long", **dict.fromkeys(_COUNTS, "long"), "groups": "string", "batch": "long",
    "places": "array<int>", "links": "array<int>", "pairs": "array<long>", "holders": "array<int>",
}


def _lists(owner: np.ndarray, n: int, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One list per owner from values in order of their owners."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), pa.array(values, kind))


def align_texts(pair: TokenizerPair, texts: list[str]) -> dict[str, pa.Array]:
    """Counts, written groups and linked pairs of some texts; the pairs are places in the list of all pairs, held by the first text."""
    encoded = [" " + text if text else "" for text in texts]
    sides = [Side(*own, table) for own, table in zip(pair.encode(texts), (pair.a_bytes, pair.b_bytes))]
    right = np.logical_and(*(side.stands_for([text.encode() for text in encoded]) for side in sides))
    if not right.all():
        sides = [Side(side.ids[right[side.text]], side.sizes * right, table) for side, table in zip(sides, (pair.a_bytes, pair.b_bytes))]
    a, b = sides
    groups = token_groups(a, b)
    n, width = len(texts), len(pair.b_bytes)
    cut = a.text[np.concatenate([[True], groups[0][1:] != groups[0][:-1]])] if len(a.ids) else a.text
    owner, pairs, links = linked_pairs(a, b, groups, width)
    different, holders = _merged(pairs)
    totals = np.bincount(owner, links, n).astype(np.int64)
    first = np.zeros(len(different), np.int64)
    return {
        **{name: pa.array(values) for name, values in zip(_COUNTS, (a.sizes, b.sizes, np.bincount(cut, minlength=n), totals))},
        "groups": written_groups(a, b, groups, pair.written),
        "places": _lists(owner, n, np.searchsorted(different, pairs), pa.int32()),
        "links": _lists(owner, n, links, pa.int32()),
        "pairs": _lists(first, n, different, pa.int64()),
        "holders": _lists(first, n, holders, pa.int32()),
    }


def align_documents(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Tokens of every whole text on both sides, cut into groups: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and more.

    ``docs`` has ``doc_id`` and ``text``; more columns are ignored. ``groups`` has the form ``a1,a2|b1;a3|b2,b3``. A null or empty text, and one
    that the tokens of either side don't spell out, has no tokens. Every row gives one row, repeated rows and null ids
    included; an empty table gives an empty result. The further columns are for :func:`with_pair_counts`.
    """
    # A Python worker keeps a broadcast value between its tasks, and with it the loaded tokenizers and remembered runs.
    sent = docs.sparkSession.sparkContext.broadcast({"files": (byte_level, pieces)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sent.value
        if "pair" not in held:
            held["pair"] = TokenizerPair(*held["files"])
        number = TaskContext.get().partitionId() << 33
        for batch in chunks(batches, "text", BATCH_BYTES):
            columns = align_texts(held["pair"], [text or "" for text in batch.column("text").to_pylist()])
            columns |= {"doc_id": batch.column("doc_id").cast(pa.int64()), "batch": pa.array(np.full(batch.num_rows, number))}
            yield pa.RecordBatch.from_arrays([columns[name] for name in _ALIGNED], names=list(_ALIGNED))
            number += 1

    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in _ALIGNED.items()))


def _sum_up(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Add to the documents of one batch the sums over their links, from the counts of the batch's pairs."""
    place = counts.column("place").to_numpy()
    found = np.zeros((2, len(place)), np.int64)
    found[0, place], found[1, place] = counts.column("n").to_numpy(), counts.column("best").to_numpy()
    places, links = (docs.column(name).combine_chunks() for name in ("places", "links"))
    ends = np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy())])
    sums = [np.concatenate([[0], np.cumsum(f[places.flatten().to_numpy()] * links.flatten().to_numpy())])[ends] for f in found]
    docs = docs.drop_columns(["batch", "places", "links"])
    return docs.append_column("n_best", pa.array(np.diff(sums[1]))).append_column("count_sum", pa.array(np.diff(sums[0])))


def with_pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """Add to aligned documents ``count_sum`` and ``n_best``.

    A pair's count is the number of documents in which it is linked. ``count_sum`` adds up the counts of all links of a document, and
    ``n_best`` is the number of links whose count is the highest of all pairs with the same id on side a, ties included. ``width`` is the
    number of ids on side b. All other columns of ``aligned`` are kept.
    """
    aligned = stored(aligned)
    held = aligned.where(F.size("pairs") > 0).select("batch", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "held"))
    held = held.select("batch", "place", F.col("held.pairs").alias("pair"), F.col("held.holders").alias("holders"))
    counts = stored(held.groupBy("pair").agg(F.sum("holders").alias("n")).withColumn("a", F.floor(F.col("pair") / width)))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).cast("int").alias("best"))
    found = held.join(counts, "pair").select(F.col("batch").alias("of"), "place", "n", "best")
    docs = aligned.drop("pairs", "holders")
    kept = [field for field in docs.schema.fields if field.name not in ("batch", "places", "links")]
    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return docs.groupBy("batch").cogroup(found.groupBy("of")).applyInArrow(_sum_up, schema)


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in a folder; by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def alignment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Align both tokenizers on every document below ``base_dir``; the groups are given as a digest."""
    byte_level, pieces = read_tokenizers()
    aligned = align_documents(read_text_table(spark, base_dir, "documents"), byte_level, pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups")
    width = SentencePieceProcessor(model_proto=pieces).get_piece_size()
    return with_pair_counts(aligned, width).select("doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256")
