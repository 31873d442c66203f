"""A drift check works out its feature table once."""

import datetime as dt

from pyspark.sql import functions as F

from revspark.plans import drift, fraud_features, score_monitoring
from revspark.sources.tables import SCHEMAS, read_table


def feature_rows(spark):
    return spark.range(40).select(
        (F.lit(dt.datetime(2024, 1, 1)) + F.make_dt_interval(F.col("id").cast("int"))).alias("timestamp"),
        *[F.when(F.col("id") > 0, F.col("id") % 7).cast("double").alias(c) for c in drift.NUMERIC],
        *[(F.when(F.col("id") > 0, F.col("id") % 2 == 0)).alias(c) for c in drift.CATEGORICAL],
    )


def test_feature_table_is_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = feature_rows(spark)
    found = drift.dataset_drift(rows.mapInArrow(count, rows.schema), dt.datetime(2024, 1, 31)).collect()
    assert [(r["n_reference"], r["n_current"], r["columns_checked"]) for r in found] == [(30, 10, 12)]
    assert seen.value == 40


def test_velocity_is_worked_out_once_from_the_columns_that_are_read(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["card_txns"]).write.parquet(f"{tmp_path}/card_txns.parquet")
    table = fraud_features.fraud_feature_table(read_table(spark, str(tmp_path), "card_txns"))
    plan = table.select("timestamp", *drift.NUMERIC, *drift.CATEGORICAL)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow") == 1
    assert "transaction_id" not in plan and "fraud_type" not in plan


def test_only_scores_of_the_checked_model_are_compared(spark, tmp_path, monkeypatch):
    compared, seen = score_monitoring.score_ks, []

    def recorded(scored):
        seen.extend(r[0] for r in scored.select("model_version").distinct().collect())
        return compared(scored)

    monkeypatch.setattr(score_monitoring, "score_ks", recorded)
    scored = spark.range(400).select(
        F.when(F.col("id") % 4 < 2, "live").when(F.col("id") % 4 == 2, "old").alias("model_version"), (F.col("id") % 37 / 37).alias("fraud_score"),
        F.when(F.col("id") % 3 > 0, F.lit(dt.datetime(2024, 12, 1))).otherwise(F.lit(dt.datetime(2024, 12, 20))).alias("txn_ts"),
    )
    expected = compared(scored).where("model_version = 'live'").first()
    found = drift.drift_check_run(spark, feature_rows(spark), scored, str(tmp_path), "live", dt.datetime(2024, 1, 31)).first()
    assert seen == ["live"]
    assert (found.score_ks_statistic, found.score_p_value) == (expected.ks_statistic, expected.p_value)
