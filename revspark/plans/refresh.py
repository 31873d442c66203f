"""Incremental builds of the revenue warehouse: only models whose data changed are built again.

A raw table's digest covers its rows with their repeats, in any order and any file layout. A model's digest follows from those of its
inputs, so a changed table reaches exactly the models that read it, directly or through others. Each model's digest is written after the
model; a build that was cut off is made up for by the next refresh.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.plans.warehouse import MODEL_INPUTS, MODEL_LAYERS, model_builders
from revspark.sources.sinks import materialize, path_exists

RAW_TABLES = ["accounts", "subscriptions", "billing_txns", "product_events"]


def rows_digest(table: DataFrame) -> str:
    """Digest of a table's rows: their number and two sums of row hashes, which no change of order or layout alters."""
    columns = [F.col(c) for c in table.columns]
    # Hashes skip nulls, so which columns are null is hashed too.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in table.columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return hashlib.sha256("|".join(map(str, [*table.dtypes, *table.agg(F.count(F.lit(1)), *sums).first()])).encode()).hexdigest()


def refresh_models(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Bring the models below ``out_dir`` up to date with the ``raw`` tables: (model, layer, rebuilt, row_count) for every model.

    A model is rebuilt if it doesn't exist or if the rows of a raw table below it have changed; the files of all others stay as they are.
    """
    out_dir = out_dir.rstrip("/")
    digests = {name: rows_digest(raw[name]) for name in RAW_TABLES}
    built: dict[str, DataFrame] = {}
    builders = model_builders(raw, built)
    report = []
    for layer, models in MODEL_LAYERS:
        for model in models:
            path, state = f"{out_dir}/{layer}/{model}", f"{out_dir}/digests/{model}"
            digests[model] = hashlib.sha256("|".join([model, *(digests[name] for name in MODEL_INPUTS[model])]).encode()).hexdigest()
            known = all(path_exists(spark, f"{folder}/_SUCCESS") for folder in (path, state))
            kept = spark.read.json(state).first() if known else None
            rebuilt = kept is None or kept["digest"] != digests[model]
            if rebuilt:
                built[model], rows = materialize(builders[model](), model, path)
                spark.createDataFrame([(digests[model], rows)], "digest string, rows bigint").coalesce(1).write.mode("overwrite").json(state)
            else:
                built[model], rows = spark.read.parquet(path), kept["rows"]
            report.append((model, layer, rebuilt, rows))
    return spark.createDataFrame(report, "model string, layer string, rebuilt boolean, row_count bigint")
