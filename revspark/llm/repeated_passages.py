"""Removal of passages that an earlier document already has, byte by byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document with a smaller id.

Sorting every position of a large corpus at once would take one pass per symbol of the longest document. The collection is
therefore cut into short segments that can be sorted apart. Among the 20-byte strings inside each 50-byte window, the one with the
smallest hash is the window's anchor; equal windows have equal anchors at the same place. A segment is a run of windows with
one anchor, so only segments around equal anchors need comparing, and only if the anchor occurs in several documents.

The segments around equal anchors are then ordered column by column: each round inserts one more symbol of every segment and
refines the order and the classes of equal strings found so far, first to the right of the anchor, then to its left. The
number of rounds is bounded by the window, whatever the length of a document. A window is repeated if a smaller id occurs
in its class.

Before segments are sent out, equal ones of a batch are combined: only the smallest id can be the first, all others are
removed on the spot. A passage that a third of all documents share thus leaves a batch once. Its anchors leave a batch twice, with
the smallest and the largest id: these two show all other batches that the anchor is shared.

The texts are shuffled once by id. Both steps that need them, cutting the segments and taking out what is repeated, read that one exchange.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revspark.llm.shingles import mix, text_bytes
from revspark.llm.tables import chunks, read_text_table, saved

LENGTH = 50
ANCHOR = 20
PLACES = LENGTH - ANCHOR + 1
#: Segments ordered at a time inside a task; those around one anchor stay together.
RUN_SEGMENTS = 200_000

_BASE = 0x9E3779B97F4A7C15
_SEGMENT = "anchor long, doc_id long, version int, start int, before int, segment binary, end int"


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 20-byte string at each place."""
    n = max(len(data) - ANCHOR + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(0, ANCHOR, 4):  # four bytes at a time as one number
        word = sum(data[k + j : k + j + n].astype(np.uint64) << np.uint64(8 * j) for j in range(4))
        out = (out ^ word) * np.uint64(_BASE)
        out ^= out >> np.uint64(32)
    return mix(out)


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The segments of all texts: text number, first window, last window, place of the anchor, hash of the anchor."""
    hashes = _anchor_hashes(data)
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 4 + (np.empty(0, np.uint64),)
    # the leftmost smallest hash among 1, 2, 4, ... places, joined to the full number of places at the end
    low, place, reach = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while reach < PLACES:
        shift = min(reach, PLACES - reach)
        later = low[shift:] < low[:-shift]
        low, place = np.where(later, low[shift:], low[:-shift]), np.where(later, place[shift:], place[:-shift])
        reach += shift
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    whole = text[:n] == text[LENGTH - 1 :]
    fresh = np.ones(n, bool)
    fresh[1:] = (place[1:n] != place[: n - 1]) | ~whole[:-1]
    starts = np.flatnonzero(fresh & whole)
    closing = np.ones(n, bool)
    closing[:-1] = fresh[1:] | ~whole[1:]
    at = place[starts].astype(np.int64)
    return text[starts].astype(np.int64), starts, np.flatnonzero(closing & whole), at, hashes[at]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor of a chunk with the ids of its documents. ``between`` is the id again where the chunk has both a smaller and a larger one."""
    for batch in chunks(batches, "text"):
        text, _, _, _, hashes = segments(*text_bytes(batch.column("text")))
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[text]
        order = np.lexsort((ids, hashes))
        hashes, ids = hashes[order], ids[order]
        once = np.ones(len(ids), bool)
        once[1:] = (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])
        hashes, ids = hashes[once], ids[once]
        same = hashes[1:] == hashes[:-1]
        between = np.append(False, same)[: len(ids)] & np.append(same, False)[: len(ids)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), pa.array(ids, pa.int64()), pa.array(ids, pa.int64(), mask=~between)],
            names=["anchor", "doc_id", "between"],
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments around shared anchors. Of equal segments in a chunk only those of the smallest id are compared further; the others are
    repeated, and what they cover comes as joined stretches without an anchor."""
    for batch in chunks((b.filter(pc.is_valid(b.column("anchors"))) for b in batches), "text"):
        data, offsets = text_bytes(batch.column("text"))
        text, starts, lasts, at, hashes = segments(data, offsets)
        shared = batch.column("anchors")
        owners = np.repeat(np.arange(len(batch)), np.diff(shared.offsets.to_numpy()))
        known = mix(shared.flatten().to_numpy(zero_copy_only=False).view(np.uint64)) + owners.astype(np.uint64)
        keep = np.flatnonzero(np.isin(mix(hashes) + text.astype(np.uint64), known))
        ids, versions = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("version").to_numpy(zero_copy_only=False)
        keep = keep[np.argsort(ids[text[keep]], kind="stable")]
        first: dict[bytes, int] = {}
        raw = data.tobytes()
        pieces: list[bytes | None] = []
        for k in keep.tolist():
            piece = raw[starts[k] : lasts[k] + LENGTH]
            doc = int(ids[text[k]])
            pieces.append(piece if first.setdefault(piece, doc) == doc else None)
        own, begin, end = text[keep], starts[keep], lasts[keep] + LENGTH
        again = np.array([piece is None for piece in pieces], bool)
        parted = ~(again[:-1] & again[1:] & (own[:-1] == own[1:]) & (begin[1:] <= end[:-1]))
        opens, closes = np.append(True, parted)[: len(keep)], np.append(parted, True)[: len(keep)]
        rows, own, again = keep[opens], own[opens], again[opens]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(hashes[rows].view(np.int64), mask=again), pa.array(ids[own], pa.int64()), pa.array(versions[own], pa.int32()),
                pa.array(starts[rows] - offsets[own], pa.int32()), pa.array(at[rows] - starts[rows], pa.int32()),
                pa.array(pieces, pa.binary()).filter(pa.array(opens)), pa.array(end[closes] - offsets[own], pa.int32(), mask=~again),
            ],
            names=["anchor", "doc_id", "version", "start", "before", "segment", "end"],
        )


def _refined(classes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Insert one more symbol of every segment: the order of the strings grown by it, equal ones with equal numbers."""
    return np.unique(classes * 257 + symbols, return_inverse=True)[1]


def repeated_windows(anchors: np.ndarray, ids: np.ndarray, before: np.ndarray, pieces: pa.Array) -> np.ndarray:
    """For each segment and each distance of a window's start to its anchor, whether an earlier document has the window."""
    data, offsets = text_bytes(pieces)
    at, sizes = offsets[:-1] + before, np.diff(offsets)
    reach = PLACES - 1
    order = np.unique(anchors, return_inverse=True)[1]

    def column(distance: int) -> np.ndarray:
        place = before + distance
        inside = (place >= 0) & (place < sizes)
        return np.where(inside, data[np.where(inside, at + distance, 0)].astype(np.int64), 256)

    right = [order]
    for k in range(reach):
        right.append(_refined(right[-1], column(ANCHOR + k)))
    found = np.zeros((len(ids), PLACES), bool)
    left = order
    for distance in range(PLACES):
        if distance:
            left = _refined(left, column(-distance))
        own = np.flatnonzero((before >= distance) & (before - distance + LENGTH <= sizes))
        if len(own):
            classes = left[own] * len(ids) + right[reach - distance][own]
            ranked = np.lexsort((ids[own], classes))
            opens = np.ones(len(own), bool)
            opens[1:] = classes[ranked][1:] != classes[ranked][:-1]
            lowest = ids[own][ranked][np.maximum.accumulate(np.where(opens, np.arange(len(own)), 0))]
            found[own[ranked], distance] = lowest < ids[own][ranked]
    return found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed stretches of the segments of a partition, which arrive ordered by anchor; those known before come first and stay as they are."""

    def flush(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, version, start, before = (table.column(c).to_numpy() for c in ("doc_id", "version", "start", "before"))
        found = repeated_windows(table.column("anchor").to_numpy(), ids, before, table.column("segment").combine_chunks())
        row, distance = np.nonzero(found[:, ::-1])
        window = start[row] + before[row] - (PLACES - 1 - distance)
        opens = np.ones(len(row), bool)
        opens[1:] = (row[1:] != row[:-1]) | (window[1:] != window[:-1] + 1)
        closes = np.append(opens[1:], True)[: len(row)]
        own = row[opens]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[own]), pa.array(version[own]), pa.array(window[opens], pa.int32()), pa.array(window[closes] + LENGTH, pa.int32())],
            names=["doc_id", "version", "start", "end"],
        )

    held: list[pa.RecordBatch] = []
    for batch in batches:
        known = pc.is_null(batch.column("anchor"))
        yield batch.filter(known).select(["doc_id", "version", "start", "end"])
        batch = batch.filter(pc.invert(known))
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) >= RUN_SEGMENTS:
            # the last anchor may go on in the next batch
            anchors = held[-1].column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut:
                rest = held[-1].slice(cut)
                held[-1] = held[-1].slice(0, cut)
                yield from flush(held)
                held = [rest]
    if held:
        yield from flush(held)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Stretches of the texts that an earlier document has: ``doc_id``, ``version`` (a hash of the text), ``start``, ``end`` in bytes.

    Stretches of one document may overlap. ``docs`` has ``doc_id``, ``text`` and ``version``. A row without an id or text, or
    with fewer than 50 bytes, neither has repeats nor is a source of them. Rows with one id never remove each other.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    anchors = texts.mapInArrow(_anchors, "anchor long, doc_id long, between long")
    # An id between two others is known to share its anchor and need not meet the rest, so a common anchor does not pile up in one task.
    others = Window.partitionBy("anchor", "between")
    shared = F.col("between").isNotNull() | (F.min("doc_id").over(others) < F.max("doc_id").over(others))
    found = anchors.select("anchor", "doc_id", shared.alias("shared")).where("shared")
    by_doc = saved(found.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")))
    # A left join, as for taking out the repeats: the texts then come from the same exchange.
    cut = docs.join(by_doc, "doc_id", "left").select("doc_id", "text", "version", "anchors").mapInArrow(_cut, _SEGMENT)
    return cut.repartition(F.coalesce("anchor", "doc_id")).sortWithinPartitions("anchor").mapInArrow(
        _compare, "doc_id long, version int, start int, end int"
    )


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's stretches and cut them out."""
    for batch in chunks(batches, "text"):
        rows = []
        columns = batch.column("text").cast(pa.binary()), batch.column("version"), batch.column("spans")
        for text, version, spans in zip(*(c.to_pylist() for c in columns)):
            text, merged = text or b"", []
            for span in sorted((s["start"], s["end"]) for s in spans or () if s["version"] == version):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            edges = [0, *(edge for span in merged for edge in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(text), len(text) - len(kept), [{"start": a, "end": b} for a, b in merged], hashlib.sha256(kept).hexdigest()))
        n_bytes, removed, spans, digests = zip(*rows) if rows else ((),) * 4
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(digests, pa.string())],
            names=["doc_id", "n_bytes", "n_removed", "removed", "kept_sha256"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """What is removed from every document: ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (stretches), ``kept_sha256``.

    The digest is that of the remaining bytes in a row. Every row gives one row, repeated rows and null ids included; a null
    text counts as empty. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text", F.hash("text").alias("version"))
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("version", "start", "end")).alias("spans"))
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "version", "spans").mapInArrow(
        _kept, "doc_id long, n_bytes long, n_removed long, removed array<struct<start:int,end:int>>, kept_sha256 string"
    )


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated passages of every document below ``base_dir``."""
    found = remove_repeated_passages(read_text_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256")
