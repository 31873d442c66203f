"""Merkle manifest of a document table: digests that prove what a data set held, and a short witness for every row.

Every row is a leaf. The leaves of one source, in order of ``doc_id``, form a tree in which each run of three nodes becomes their
digest; the roots of all sources, in order of the source, form one more tree with the manifest's root on top. A row's
*witness* is the list of digests beside its path, from which anybody who holds the row can compute the root again.

Witnesses grow while leaves are appended. A task reads an aligned block of leaves in order and keeps the open subtrees; when a run
is complete, the witnesses of all leaves below it are extended by the siblings. The roots of the blocks are then
appended in the same way as the leaves of the next tree, and the next, until one node remains. A block holds at most 3^7 leaves,
so neither a task nor a join key ever meets all rows of a large source, and texts never leave the task that reads them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revspark.llm.tables import saved

#: Nodes that become one node of the next level.
RUN = 3
#: Levels that one block of leaves is raised at once, and the leaves in a block.
LEVELS = 7
BLOCK = RUN**LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 over the fields, each as its length in bytes, a colon and its value, or ``-`` where it is null."""
    texts = [field.cast("string") for field in fields]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def node_digest(children: list[bytes]) -> bytes:
    """A node's digest: SHA-256 over the digests of its children, written in hexadecimal digits."""
    return sha256(b"".join(children).hex().encode()).digest()


class OpenTree:
    """Nodes appended one after another, with a partial witness for each.

    A witness has, level by level, the number of siblings before and after the node (one byte each) and their digests.
    """

    def __init__(self):
        self.witnesses: list[bytearray] = []
        #: By level, the nodes that wait for siblings, each with the place of its first leaf.
        self.waiting: list[list[tuple[bytes, int]]] = [[]]

    def append(self, digest: bytes) -> None:
        self.waiting[0].append((digest, len(self.witnesses)))
        self.witnesses.append(bytearray())
        level = 0
        while len(self.waiting[level]) == RUN:
            self._join(level)
            level += 1

    def _join(self, level: int) -> None:
        """Make the waiting nodes of a level one node of the next, and extend the witnesses below them."""
        nodes = self.waiting[level]
        digests, starts = [n[0] for n in nodes], [n[1] for n in nodes]
        for k, (start, end) in enumerate(zip(starts, [*starts[1:], len(self.witnesses)])):
            siblings = bytes((k, len(nodes) - 1 - k)) + b"".join(digests[:k] + digests[k + 1 :])
            for leaf in range(start, end):
                self.witnesses[leaf] += siblings
        if level + 1 == len(self.waiting):
            self.waiting.append([])
        self.waiting[level] = []
        self.waiting[level + 1].append((node_digest(digests), starts[0]))

    def close(self, levels: int | None) -> bytes:
        """Join what still waits and return the root: after exactly so many levels or, without a number, where one node is left."""
        level = 0
        while level != levels if levels else len(self.waiting[level]) != 1 or any(self.waiting[level + 1 :]):
            if self.waiting[level]:
                self._join(level)
            level += 1
        return self.waiting[level][0][0]


def _witness_blocks(batch: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
    """Add to whole blocks of nodes their witnesses inside the block, and to each block's first node the block's root."""
    digests, sizes = batch.column("digest").to_pylist(), batch.column("size").to_numpy()
    witnesses: list[bytes] = []
    tops: list[bytes | None] = [None] * len(digests)
    for start, end in zip(starts, [*starts[1:], len(digests)]):
        tree = OpenTree()
        for digest in digests[start:end]:
            tree.append(digest)
        tops[start] = tree.close(None if sizes[start] <= BLOCK else LEVELS)
        witnesses += map(bytes, tree.witnesses)
    columns = [*batch.columns, pa.array(witnesses, pa.binary()), pa.array(tops, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "witness", "top"])


def _append_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        starts = np.flatnonzero(batch.column("place").to_numpy() % BLOCK == 0)
        if len(starts) > 1:
            yield _witness_blocks(batch.slice(0, starts[-1]), starts[:-1])
            batch = batch.slice(starts[-1])
        held = batch if batch.num_rows else None
    if held is not None:
        yield _witness_blocks(held, np.array([0]))


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's ``place`` in its ``tree`` and the tree's ``size``.

    The nodes are sorted over all tasks and written, so that a place is the node's row in its partition plus the rows of the
    same tree in earlier partitions.
    """
    keys = [F.col(name).asc_nulls_first() for name in ("tree", *order)]
    rows = saved(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys))
    rows = rows.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    parts = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    runs = runs.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(parts).alias("size"))
    return rows.join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _witnessed(nodes: DataFrame, of_sources: bool = False) -> DataFrame:
    """Add to nodes (``tree``, ``place``, ``size``, ``digest``) their ``subroot``, the manifest's ``root`` and the ``witness`` up to it."""
    schema = T.StructType([*nodes.schema.fields, T.StructField("witness", T.BinaryType()), T.StructField("top", T.BinaryType())])
    nodes = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).repartition("tree", "block").drop("block")
    rows = saved(nodes.sortWithinPartitions("tree", "place").mapInArrow(_append_nodes, schema))
    largest = rows.agg(F.max("size")).first()[0] or 0
    tops = rows.where("top is not null")
    rows = rows.drop("top").withColumn("block", F.floor(F.col("place") / BLOCK))
    if largest > BLOCK:
        size = F.ceil(F.col("size") / BLOCK)
        above = tops.select("tree", F.floor(F.col("place") / BLOCK).alias("place"), size.alias("size"), F.col("top").alias("digest"))
        above = _witnessed(above, of_sources).withColumnRenamed("place", "block")
    elif of_sources:
        top = tops.first()
        return rows.drop("block").withColumns({"subroot": F.col("digest"), "root": F.lit(top and top["top"]).cast("binary")})
    else:
        sources = _placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), F.col("top").alias("digest")), "source_tree")
        above = _witnessed(sources, True).select(F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("block"), "witness", "subroot", "root")
    above = above.select("tree", "block", F.col("witness").alias("above"), "subroot", "root")
    rows = rows.join(above, ["tree", "block"]).withColumn("witness", F.concat("witness", "above")).drop("block", "above")
    return rows.withColumn("subroot", F.col("digest")) if of_sources else rows


def manifest(docs: DataFrame, received: str = "text") -> DataFrame:
    """The manifest of ``docs``: ``doc_id``, ``leaf``, ``received_leaf``, ``witness``, ``subroot``, ``root``, digests as bytes.

    ``docs`` has the columns of documents; more columns are ignored. ``received`` names a column with each text as it arrived
    somewhere else; ``received_leaf`` is the leaf that this text gives. Every row is a leaf, repeated rows and rows with nulls
    in any column included; rows with equal ids are ordered by their digests. An empty table gives an empty manifest.
    """
    fields = [F.col(name) for name in FIELDS]
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
        F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest(fields).alias("digest"),
        leaf_digest([*fields[:-1], F.col(received)]).alias("received_leaf"),
    )
    return _witnessed(_placed(saved(leaves), "doc_id", "digest")).select(
        "doc_id", F.col("digest").alias("leaf"), "received_leaf", "witness", "subroot", "root"
    )


def fold(leaf: bytes, witness: bytes) -> tuple[str, str]:
    """The root that a leaf and its witness lead to, and the digest of all siblings in the witness, both in hexadecimal digits."""
    node, siblings, digits, at = leaf.hex(), [], witness.hex(), 0
    while at < len(digits):
        before, after = witness[at // 2], witness[at // 2 + 1]
        middle = at + 4 + 64 * before
        end = middle + 64 * after
        siblings.append(digits[at + 4 : end])
        node = sha256((digits[at + 4 : middle] + node + digits[middle:end]).encode()).hexdigest()
        at = end
    return node, sha256("".join(siblings).encode()).hexdigest()


def _fold_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folded = [fold(*pair) for pair in zip(batch.column("received_leaf").to_pylist(), batch.column("witness").to_pylist())]
        columns = [*batch.select(["doc_id", "leaf", "subroot", "root"]).columns, *(pa.array([f[k] for f in folded], pa.string()) for k in (1, 0))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def verified(entries: DataFrame) -> DataFrame:
    """Check every received row of a manifest against its root.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of the witness's siblings), ``folded_root`` (the root that the
    received row leads to) and ``verified``.
    """
    folded = entries.mapInArrow(_fold_rows, "doc_id long, leaf binary, subroot binary, root binary, proof_sha256 string, folded_root string")
    digests = [F.lower(F.hex(name)).alias(name) for name in ("leaf", "subroot", "root")]
    return folded.select("doc_id", *digests, "proof_sha256", "folded_root").withColumn("verified", F.expr("folded_root = root"))
