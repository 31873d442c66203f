"""Refreshes of the warehouse: what is rebuilt, what stays, and that the result equals a full build."""

import pytest
from pyspark.sql import functions as F

from revspark.plans.refresh import RAW_TABLES, refresh_models, rows_digest
from revspark.plans.warehouse import MODEL_LAYERS, build_models
from revspark.sources.tables import read_table


def files(folder):
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("*.parquet") if p.is_file()}


def test_only_models_below_a_changed_table_are_rebuilt(spark, odd, tmp_path):
    raw = {name: read_table(spark, odd, name) for name in RAW_TABLES}
    early = raw | {"product_events": raw["product_events"].where("event_date < timestamp'2024-06-01'")}
    assert all(r["rebuilt"] for r in refresh_models(spark, early, str(tmp_path)).collect())
    before = files(tmp_path)
    second = {r["model"]: r for r in refresh_models(spark, raw, str(tmp_path)).collect()}
    assert {m for m, r in second.items() if r["rebuilt"]} == {"stg_product_events", "int_customer_metrics", "mart_customer_360"}
    after = files(tmp_path)
    kept = [path for path in before if any(f"/{m}/" in path for m, r in second.items() if not r["rebuilt"])]
    assert kept and all(after[path] == before[path] for path in kept)
    moved = {name: table.orderBy(F.rand(3)).repartition(3) for name, table in raw.items()}
    assert not any(r["rebuilt"] for r in refresh_models(spark, moved, str(tmp_path)).collect())
    full = tmp_path / "full"
    counts = {r["model"]: r["row_count"] for r in build_models(spark, odd, str(full)).collect()}
    assert counts == {m: r["row_count"] for m, r in second.items()}
    for layer, models in MODEL_LAYERS:
        for model in models:
            mine, whole = (spark.read.parquet(f"{folder}/{layer}/{model}") for folder in (tmp_path, full))
            assert mine.exceptAll(whole).count() == whole.exceptAll(mine).count() == 0


@pytest.mark.parametrize("rows, same", [
    ([(2, None), (1, "a"), (1, "a")], True), ([(1, "a"), (2, None)], False), ([(1, "a"), (1, "a"), (2, "a")], False), ([(1, "a"), (1, "a"), (None, "2")], False),
])
def test_digest_of_rows(spark, rows, same):
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    assert (rows_digest(spark.createDataFrame(rows, "k int, v string")) == rows_digest(first)) == same
