"""Benchmark decontamination: find test items inside documents by size-partitioned MinHash containment search.

An item is found in a document that holds at least 75 % of the item's distinct five-word shingles. The Jaccard similarity of
a short item and a long document is close to nothing, so items are partitioned by size, and each document is searched
in overlapping windows that fit the size class: a window is twice as long as the longest item of its class and starts
every half window, so an item's passage always lies in one of them. There the similarity is at least 0.18 and one of the
64 min-hashes agrees in all but about 3 of a million cases. The minima of longer windows come from those of shorter ones,
so a document is hashed once for all classes. Items of up to eight shingles are looked up shingle by shingle, which is
what windows of one shingle amount to. Every candidate is confirmed by counting the item's shingles in the document.

The items are the stated query set. They are deduplicated and sent to the tasks in blocks of at most ``ITEMS_PER_BLOCK``, so
what is broadcast has a fixed bound; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm.shingles import SHINGLE_WORDS, mix, shingle_sets, shingles, text_bytes, words
from revspark.llm.tables import chunks, read_text_table

MIN_PERCENT = 75
ITEMS_PER_BLOCK = 20_000
HASHES = 64
#: Shingles in the smallest window step, and the largest item that is looked up shingle by shingle.
STEP = 16
TINY = 8

_FACTORS = mix(np.arange(1001, 1001 + HASHES, dtype=np.uint64)) | np.uint64(1)
MATCHES = "doc_id long, item_id long, n_shared long, n_item_shingles long, containment double"


class Lookup:
    """Finds which of many values occur in a table of (value, item) entries; one item may have several values."""

    def __init__(self, values: np.ndarray, items: np.ndarray):
        order = np.argsort(values, kind="stable")
        self.values, self.items = values[order], items[order]
        self.known = np.zeros(1 << 16, bool)
        self.known[self.values >> np.uint64(48)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``values`` and the items they meet."""
        at = np.flatnonzero(self.known[values >> np.uint64(48)])
        low = np.searchsorted(self.values, values[at], "left")
        count = np.searchsorted(self.values, values[at], "right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(at, count), self.items[np.repeat(low, count) + within]


class ItemBlock:
    """Lookup tables of one block of items."""

    def __init__(self, ids: list[int | None], texts: pa.Array):
        self.ids = ids
        self.sets = shingle_sets(texts)
        sizes = np.array([len(s) for s in self.sets])
        #: Words in each item's shingles: items of fewer than five words are one run of that many words.
        self.run = np.minimum(np.diff(words(*text_bytes(texts))[2]), SHINGLE_WORDS)
        tiny: dict[int, list[int]] = {}
        classes: dict[int, list[int]] = {}
        for item in np.flatnonzero(sizes):
            if sizes[item] <= TINY:
                tiny.setdefault(int(self.run[item]), []).append(item)
            else:
                level = max(0, int(np.ceil(np.log2(sizes[item] / STEP))))
                classes.setdefault(level, []).append(item)
        self.tiny = {
            size: Lookup(np.concatenate([self.sets[i] for i in own]), np.repeat(own, sizes[own])) for size, own in tiny.items()
        }
        self.classes = {
            level: [Lookup(np.array([(self.sets[i] * factor).min() for i in own]), np.array(own)) for factor in _FACTORS]
            for level, own in classes.items()
        }


def _halved(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring blocks of each text: the two blocks of each pair, and each text's first block afterwards."""
    counts = np.diff(first)
    pairs = (counts + 1) // 2
    after = np.concatenate([[0], np.cumsum(pairs)])
    left = np.repeat(first[:-1], pairs) + 2 * (np.arange(after[-1]) - np.repeat(after[:-1], pairs))
    return left, np.minimum(left + 1, np.repeat(first[1:], pairs) - 1), after


def _candidates(values: np.ndarray, offsets: np.ndarray, classes: dict[int, list[Lookup]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and items that agree on a min-hash in some window."""
    counts = np.diff(offsets)
    blocks = -(-counts // STEP)
    first = np.concatenate([[0], np.cumsum(blocks)])
    if not first[-1] or not classes:
        return
    # the last block of a text is filled up with its last shingle, which leaves its minimum as it is
    at = np.repeat(offsets[:-1], blocks) + STEP * (np.arange(first[-1]) - np.repeat(first[:-1], blocks))
    last = np.repeat(offsets[1:] - 1, blocks)
    columns = np.stack([values[np.minimum(at + k, last)] for k in range(STEP)])
    levels = [(None, None, first)]
    for _ in range(max(classes)):
        levels.append(_halved(levels[-1][2]))
    rows = [np.repeat(np.arange(len(f) - 1), np.diff(f)) for _, _, f in levels]
    ends = [np.repeat(f[1:] - 1, np.diff(f)) for _, _, f in levels]
    scratch = np.empty_like(columns)
    for k, factor in enumerate(_FACTORS):
        lows = np.multiply(columns, factor, out=scratch).min(axis=0)
        for level, (left, right, _) in enumerate(levels):
            if level:
                lows = np.minimum(lows[left], lows[right])
            if level in classes:
                windows = np.minimum(lows, lows[np.minimum(np.arange(len(lows)) + 1, ends[level])])
                at, items = classes[level][k].find(windows)
                yield rows[level][at], items


def _search(block: ItemBlock, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        texts = batch.column("text")
        values, offsets = shingles(texts)
        found = list(_candidates(values, offsets, block.classes))
        runs = {SHINGLE_WORDS: (values, offsets)} | {size: shingles(texts, size) for size in block.tiny if size != SHINGLE_WORDS}
        for size, lookup in block.tiny.items():
            at, items = lookup.find(runs[size][0])
            found.append((np.searchsorted(runs[size][1], at, "right") - 1, items))
        pairs = np.unique(np.concatenate([r * len(block.ids) + i for r, i in found] or [np.empty(0, np.int64)]))
        out, row_of, sets = [], None, {}
        for row, item in zip(*(x.tolist() for x in np.divmod(pairs, len(block.ids)))):
            if row != row_of:
                row_of, sets = row, {}
            own = block.sets[item]
            size = int(block.run[item])
            if size not in sets:
                part = runs[size]
                sets[size] = np.unique(part[0][part[1][row] : part[1][row + 1]])
            at = np.minimum(np.searchsorted(sets[size], own), len(sets[size]) - 1)
            shared = int((sets[size][at] == own).sum())
            if 100 * shared >= MIN_PERCENT * len(own):
                out.append((row, block.ids[item], shared, len(own), shared / len(own)))
        rows, *columns = zip(*out) if out else [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()).take(pa.array(rows, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
            names=["doc_id", "item_id", "n_shared", "n_item_shingles", "containment"],
        )


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every pair of a document and a test item that it contains, with the share of the item's shingles found.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; more columns are ignored. Null or wordless texts
    and items contain nothing and are found nowhere; an item of fewer than five words is found as that run of words.
    Items with equal text and id count once, repeated documents each give their own rows, and a null id stays null.
    An empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    blocks = -(-items.count() // ITEMS_PER_BLOCK)
    found = spark.createDataFrame([], MATCHES)
    for number in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toArrow()
        if not own.num_rows:
            continue
        block = spark.sparkContext.broadcast(ItemBlock(own.column("item_id").to_pylist(), own.column("text").combine_chunks()))
        found = found.union(docs.mapInArrow(lambda batches, block=block: _search(block.value, batches), MATCHES))
    return found


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no test item, with all their columns. Rows without an id are kept."""
    found = find_benchmark_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def contamination_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All test items found in the documents below ``base_dir``."""
    return find_benchmark_items(read_text_table(spark, base_dir, "documents"), read_text_table(spark, base_dir, "benchmark"))
