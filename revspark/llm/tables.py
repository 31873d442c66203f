"""Readers of the text tables and small helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.session import ensure_checkpoint_dir

#: Bytes of text that one vectorised step inside a task works on; bounds the memory of a task.
CHUNK_BYTES = 4 << 20


def read_text_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the text tables (documents, pages, benchmark, labels) below ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a lost executor loses nothing.

    Nothing reads the shuffle files of the computation again, so Spark is told to remove them when it ends.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(_CLEAN_UP, before)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a compressed table in the shared checkpoint folder; for lists of numbers, which ``saved`` keeps as they are."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of whole rows whose ``column`` holds about ``limit`` bytes of text.

    A single longer text is never cut: it becomes a chunk of its own.
    """
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for row, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += int(size)
        if start < batch.num_rows:
            yield batch.slice(start)


def hex_digest(column: str) -> F.Column:
    return F.sha2(F.col(column), 256)
