"""Writers: materialised models, CSV exports and append-only history tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from revspark.session import ensure_checkpoint_dir


def output_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's outputs.

    ``revspark.output.dir`` wins when set; otherwise the folder lies under the cluster's shared checkpoint
    folder, never on a machine-local path.
    """
    base = spark.conf.get("revspark.output.dir", None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, table: str, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` as Parquet at ``path`` (replacing what was there), expose it as table ``table`` and
    return the re-read frame with its row count, counted while writing."""
    spark = df.sparkSession
    obs = Observation(f"rows_{table}")
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
    n = int(obs.get["n"])
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet")
    return spark.read.parquet(path), n


def write_csv_and_parquet(df: DataFrame, path: str) -> None:
    """Dual export of a table: CSV with header for spreadsheets, Parquet for engines."""
    df.write.mode("overwrite").option("header", True).csv(f"{path}/csv")
    df.write.mode("overwrite").parquet(f"{path}/parquet")


def append_rows(df: DataFrame, path: str) -> None:
    """Append to a history table; earlier rows are never rewritten."""
    df.write.mode("append").parquet(path)


def shared_path(spark: SparkSession, name: str) -> str:
    """A stable folder for tables that outlive one run (histories, fitted models).

    ``revspark.output.dir`` wins when set; otherwise the cluster's shared ``spark.checkpoint.dir``.
    """
    base = spark.conf.get("revspark.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/revspark/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def load_mart(spark: SparkSession, name: str, warehouse_dir: str | None = None, layer: str = "mart") -> DataFrame:
    """A built model by name: the catalog table when registered, else its Parquet folder under
    ``warehouse_dir/<layer>/<name>``; raises when neither exists."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    if warehouse_dir:
        path = f"{warehouse_dir.rstrip('/')}/{layer}/{name}"
        if path_exists(spark, path):
            return spark.read.parquet(path)
    raise FileNotFoundError(f"model {name} is neither a table nor under {warehouse_dir}")


def adhoc_sql(spark: SparkSession, sql: str) -> DataFrame:
    """Run SQL over the registered models and raw views (see ``register_raw_tables``)."""
    return spark.sql(sql)


def stable_sample(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Up to n rows chosen by a seeded hash of ``key``: the same rows on every run and partitioning
    (a bounded top-n, planned as a per-partition limit plus one small merge)."""
    return df.orderBy(F.xxhash64(F.col(key), F.lit(seed)), F.col(key)).limit(n)
