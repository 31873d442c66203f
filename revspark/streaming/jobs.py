"""Structured Streaming jobs over the live request and score streams.

Every job reads its table folder as a file stream (new Parquet files are new data), keeps its progress in a
checkpoint folder, and writes through an exactly-once sink:

* append-only results go to a Parquet file sink (its commit log makes replays harmless);
* aggregates run in update mode and each micro-batch's updated rows are written to ``batch_id=<id>`` with
  overwrite, so a replayed batch rewrites the same folder; readers take the latest row per key.

Repeats can come at any time, so their keys are remembered for good. All state is kept in RocksDB on the executors' disks, with its
changes in the checkpoint folder, and never has to fit in memory. The registered jobs have one output and one checkpoint folder for each
input folder: called again, they read only files that are new.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from revspark.functions.columns import FRAUD_THRESHOLD, risk_level
from revspark.operators.rolling import VELOCITY_NAMES, WINDOWS, arrival_values
from revspark.sources.sinks import shared_path
from revspark.sources.tables import SCHEMAS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, base_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``table`` from folder ``base_dir``: files, or folders of files, named ``<table>*.parquet``."""
    r = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(f"{base_dir.rstrip('/')}/{table}*.parquet")


def run_until_caught_up(writer) -> None:
    """Start a query that processes everything available, then stops (restartable from its checkpoint)."""
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        q = writer.trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, before)
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise err


def upsert_batches(keys: list[str], sink: str):
    """foreachBatch writer for update-mode aggregates: one idempotent folder per micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def latest_rows(spark: SparkSession, sink: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current result of an upsert sink: per key the row of the latest micro-batch."""
    df = spark.read.parquet(sink)
    return df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v")).select(
        *keys, *[F.col(f"v.{v}").alias(v) for v in values]
    )


def distinct_scores(stream: DataFrame) -> DataFrame:
    """Each scored row once, however late it or its repeat arrives: backfills score months-old rows again."""
    return stream.where(F.col("fraud_score").isNotNull()).dropDuplicates(["model_version", "transaction_id"])


def score_bucket(score: F.Column) -> F.Column:
    """Upper bound le = 0.1·ceil(10·score) of a score with six decimals (0 goes to 0.1), computed in decimal
    so 0.3 lands in the 0.3 bucket."""
    tenths = F.ceil(score.cast("decimal(12,6)") * 10)
    return (F.greatest(tenths, F.lit(1)) / 10.0).cast("double")


# -------------------------------------------------------------------------------- score monitoring


def risk_rates(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Per tumbling minute of scored_at, model version and risk level: scored-row counts."""
    agg = distinct_scores(source).groupBy(
        F.window("scored_at", "1 minute").alias("w"), "model_version", risk_level("fraud_score").alias("risk_level")
    ).agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "model_version", "risk_level", "count"
    )
    keys = ["window_start", "model_version", "risk_level"]
    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(upsert_batches(keys, sink))
                        .option("checkpointLocation", checkpoint))
    return latest_rows(spark, sink, keys, ["window_end", "count"]).select(
        "window_start", "window_end", "model_version", "risk_level", "count"
    )


def score_hist(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Five-minute windows sliding by one minute, per model version and score bucket."""
    agg = distinct_scores(source).groupBy(
        F.window("scored_at", "5 minutes", "1 minute").alias("w"), "model_version", score_bucket(F.col("fraud_score")).alias("le")
    ).agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "model_version", "le", "count"
    )
    keys = ["window_start", "model_version", "le"]
    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(upsert_batches(keys, sink))
                        .option("checkpointLocation", checkpoint))
    return latest_rows(spark, sink, keys, ["window_end", "count"]).select(
        "window_start", "window_end", "model_version", "le", "count"
    )


def running_kpis(spark: SparkSession, source: DataFrame, sink: str, log_dir: str, checkpoint: str) -> DataFrame:
    """Running totals per model version; every distinct scored row is also appended once to a log table."""
    rows = distinct_scores(source)
    run_until_caught_up(rows.writeStream.format("parquet").option("path", log_dir)
                        .option("checkpointLocation", f"{checkpoint}/log"))
    flagged = F.col("fraud_score") >= FRAUD_THRESHOLD
    agg = rows.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count(F.when(flagged, 1)).alias("flagged"),
        F.avg("fraud_score").alias("mean_score"),
        F.max("scored_at").alias("last_scored_at"),
    )
    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(upsert_batches(["model_version"], sink))
                        .option("checkpointLocation", f"{checkpoint}/kpis"))
    cur = latest_rows(spark, sink, ["model_version"], ["processed", "flagged", "mean_score", "last_scored_at"])
    return cur.select(
        "model_version", F.col("processed").cast("bigint"), F.col("flagged").cast("bigint"), "mean_score",
        (F.col("flagged") / F.greatest(F.col("processed"), F.lit(1))).alias("fraud_rate"), "last_scored_at",
    )


QUANTILES = [0.5, 0.95, 0.99]


def score_quantiles(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per model version from a mergeable quantile summary kept in state
    (rank error about 1/accuracy)."""
    agg = distinct_scores(source).groupBy("model_version").agg(
        F.percentile_approx("fraud_score", QUANTILES, accuracy).alias("values")
    )
    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(upsert_batches(["model_version"], sink))
                        .option("checkpointLocation", checkpoint))
    cur = latest_rows(spark, sink, ["model_version"], ["values"])
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("quantile"), F.col("values").alias("value"))
    return cur.select("model_version", F.explode(pairs).alias("p")).select(
        "model_version", F.col("p.quantile").alias("quantile"), F.col("p.value").alias("value")
    )


# ------------------------------------------------------------------------------ request replays

DEDUP_COLUMNS = ["transaction_id", "user_id", "merchant_id", "amount", "timestamp", "received_at"]
DEDUP_SCHEMA = "transaction_id string, user_id string, merchant_id string, amount double, timestamp string, received_at timestamp"


def write_first_deliveries(
    requests: DataFrame, key: str, sink: str, checkpoint: str, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> None:
    """Append to ``sink``, after ``transform``, the earliest delivery of each ``key`` in the first micro-batch that has it.

    State holds for every key its first delivery with the times of the first and the latest micro-batch that had the key. Where both are the present
    one, the key is new. A repeated micro-batch rewrites its own folder.
    """
    now = F.current_timestamp()
    seen = requests.select(F.col(key).alias("_key"), F.struct("*").alias("_row"), now.alias("_batch")).groupBy("_key").agg(
        F.min_by("_row", "_row.received_at").alias("row"), F.min("_batch").alias("first"), F.max("_batch").alias("latest")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first") == F.col("latest")).select("row.*")
        transform(new).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    run_until_caught_up(seen.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint))


def dedup_requests(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Keep the earliest delivery of every transaction id (rows without an id all pass)."""
    keyed = source.select(*DEDUP_COLUMNS, F.coalesce("transaction_id", F.concat(F.lit("gen-"), F.uuid())).alias("key"))
    write_first_deliveries(keyed, "key", sink, checkpoint, lambda rows: rows.select(*DEDUP_COLUMNS))
    return spark.read.schema(DEDUP_SCHEMA).parquet(sink).select(*DEDUP_COLUMNS)


# ------------------------------------------------------------------------------- card velocity

VELOCITY_SCHEMA = (
    "transaction_id string, user_id string, timestamp timestamp, "
    + ", ".join(f"{n} double" for n in VELOCITY_NAMES)
)
STATE_SCHEMA = "secs array<bigint>, amounts array<double>, online array<boolean>, merchants array<string>"
HISTORY_SECONDS = max(WINDOWS.values())


def _velocity_state(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Values of a card's new rows from all rows stored before them; a late row takes nothing away from the others.

    Only what is kept for the next micro-batch is cut to the longest window.
    """
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["src_file", "src_pos"], kind="stable")
    history = state.get if state.exists else ([], [], [], [])
    new = (rows["event_sec"], rows["amount"].astype(float), rows["is_online"].astype(bool), rows["merchant_id"])
    kinds = (np.int64, np.float64, bool, object)
    columns = [np.concatenate([np.array(old, kind), part.to_numpy(kind)]) for old, part, kind in zip(history, new, kinds)]
    second, amount, online, merchant = columns
    values = arrival_values(
        second, np.rint(np.nan_to_num(amount) * 1e6).astype(np.int64), online.astype(np.int64), pd.factorize(merchant, use_na_sentinel=False)[0],
        len(history[0]),
    )
    kept = columns[0] >= columns[0].max() - HISTORY_SECONDS
    state.update(tuple(column[kept].tolist() for column in columns))
    yield rows[["transaction_id", "user_id", "timestamp"]].assign(**values)


def stream_velocity(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Per-card rolling features over rows that arrived earlier (stored order), keeping seven days of history
    per card in state."""
    src = source.select(
        "transaction_id", "user_id", "timestamp", "amount", "is_online", "merchant_id",
        F.floor(F.unix_micros("timestamp") / 1_000_000).cast("long").alias("event_sec"),
        F.col("_metadata.file_path").alias("src_file"), F.col("_metadata.row_index").alias("src_pos"),
    )
    out = src.groupBy("user_id").applyInPandasWithState(
        _velocity_state, VELOCITY_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    run_until_caught_up(out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint))
    return spark.read.parquet(sink)


# ------------------------------------------------------------------------------------------- jobs


def _dirs(spark: SparkSession, name: str, base_dir: str) -> tuple[str, str]:
    """Output and checkpoint folder of a job over one input folder, the same in every run."""
    root = shared_path(spark, f"streams/{name}-{hashlib.sha1(base_dir.rstrip('/').encode()).hexdigest()[:16]}")
    return f"{root}/out", f"{root}/checkpoint"


def stream_risk_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, ck = _dirs(spark, "risk-rates", base_dir)
    return risk_rates(spark, read_stream(spark, base_dir, "score_log"), sink, ck)


def stream_score_hist_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, ck = _dirs(spark, "score-hist", base_dir)
    return score_hist(spark, read_stream(spark, base_dir, "score_log"), sink, ck)


def stream_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, ck = _dirs(spark, "kpis", base_dir)
    return running_kpis(spark, read_stream(spark, base_dir, "score_log"), sink, sink + "-log", ck)


def stream_score_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, ck = _dirs(spark, "score-quantiles", base_dir)
    return score_quantiles(spark, read_stream(spark, base_dir, "score_log"), sink, ck)


def stream_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, ck = _dirs(spark, "dedup", base_dir)
    return dedup_requests(spark, read_stream(spark, base_dir, "score_requests"), sink, ck)


def stream_velocity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, ck = _dirs(spark, "velocity", base_dir)
    return stream_velocity(spark, read_stream(spark, base_dir, "card_txns"), sink, ck)


# ------------------------------------------------------------------------------------ live scoring


def stream_scoring(spark: SparkSession, source: DataFrame, model, sink: str, quarantine: str, checkpoint: str) -> DataFrame:
    """Validate each arriving request, quarantine rejects with their reason, score accepted ones with the
    saved ensemble and append them to the scored-transactions log (the same transforms as batch scoring)."""
    from revspark.plans import fraud_features, fraud_model

    validated = fraud_features.validate_requests(source)
    _quarantine(validated, quarantine, f"{checkpoint}/quarantine")
    scored = fraud_model.score_requests(model, validated)
    run_until_caught_up(scored.writeStream.format("parquet").option("path", sink)
                        .option("checkpointLocation", f"{checkpoint}/scored"))
    return spark.read.parquet(sink)


def _quarantine(validated: DataFrame, sink: str, checkpoint: str) -> None:
    rejects = validated.where(~F.col("accepted")).drop("velocity")
    run_until_caught_up(rejects.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint))


def stream_scoring_replays(spark: SparkSession, source: DataFrame, model, sink: str, quarantine: str, checkpoint: str) -> DataFrame:
    """As :func:`stream_scoring`, but each transaction id is scored once: its accepted request that arrived first.

    Replays add nothing, however late they come and across restarts. A rejected delivery doesn't count as the first.
    """
    from revspark.plans import fraud_features, fraud_model

    validated = fraud_features.validate_requests(source)
    _quarantine(validated, quarantine, f"{checkpoint}/quarantine")
    accepted = validated.where(F.col("accepted"))
    write_first_deliveries(accepted, "transaction_id", sink, f"{checkpoint}/scored", lambda rows: fraud_model.score_requests(model, rows))
    return spark.read.parquet(sink).drop("batch_id")


def stream_scoring_replays_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from revspark.plans import fraud_model

    model = fraud_model.load_or_train(spark, base_dir)
    sink, ck = _dirs(spark, "scoring-replays", base_dir)
    return stream_scoring_replays(spark, read_stream(spark, base_dir, "score_requests"), model, sink, sink + "-quarantine", ck)


def stream_scoring_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from revspark.plans import fraud_model

    model = fraud_model.load_or_train(spark, base_dir)
    sink, ck = _dirs(spark, "scoring", base_dir)
    return stream_scoring(spark, read_stream(spark, base_dir, "score_requests"), model, sink, sink + "-quarantine", ck)
