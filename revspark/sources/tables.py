"""Declared schemas of the raw input tables and the readers that apply them.

Every job reads its inputs through :func:`read_table`, so types are fixed here and nowhere else; the
Parquet scan then prunes to the columns a job actually selects and receives its pushed-down filters.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, TS, B, DT = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampType(),
    T.BooleanType(),
    T.DateType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


VELOCITY_FIELDS = [
    "txn_count_1h", "txn_count_6h", "txn_count_24h", "txn_count_7d",
    "amt_sum_1h", "amt_sum_6h", "amt_sum_24h", "amt_sum_7d",
    "amt_mean_1h", "amt_mean_24h", "amt_mean_7d",
    "amt_max_24h", "amt_max_7d", "amt_std_7d",
    "online_count_1h", "online_count_24h",
    "unique_merchants_24h", "unique_merchants_7d",
]

SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        ("customer_id", S), ("company_name", S), ("industry", S), ("country", S), ("plan", S),
        ("billing_cycle", S), ("seats", I), ("employee_count", I), ("signup_date", DT), ("churned_at", DT),
        ("csm", S), ("acquisition_channel", S), ("health_score", D), ("nps_score", I), ("is_churned", I),
    ),
    "subscriptions": _schema(
        ("subscription_id", S), ("customer_id", S), ("plan", S), ("billing_cycle", S), ("mrr", D),
        ("start_date", DT), ("end_date", DT), ("status", S),
    ),
    "billing_txns": _schema(
        ("transaction_id", S), ("customer_id", S), ("subscription_id", S), ("transaction_date", TS),
        ("amount", D), ("currency", S), ("transaction_type", S), ("status", S),
    ),
    "product_events": _schema(("event_id", L), ("customer_id", S), ("event_type", S), ("event_date", TS)),
    "card_txns": _schema(
        ("transaction_id", S), ("user_id", S), ("merchant_id", S), ("merchant_category", S),
        ("merchant_country", S), ("amount", D), ("timestamp", TS), ("is_online", B),
        ("device_fingerprint", S), ("user_home_country", S), ("credit_limit", D), ("account_age_days", I),
        ("is_fraud", I), ("fraud_type", S),
    ),
    "score_log": _schema(
        ("transaction_id", S), ("model_version", S), ("scored_at", TS), ("fraud_score", D), ("latency_ms", D),
    ),
    "drift_checks": _schema(
        ("check_id", S), ("checked_at", TS), ("n_reference", L), ("n_current", L),
        ("results", T.ArrayType(_schema(("column", S), ("method", S), ("score", D)))),
    ),
    "score_requests": _schema(
        ("transaction_id", S), ("user_id", S), ("merchant_id", S), ("merchant_category", S),
        ("merchant_country", S), ("amount", D), ("timestamp", S), ("is_online", B),
        ("device_fingerprint", S), ("user_home_country", S), ("credit_limit", D), ("account_age_days", I),
        ("velocity", _schema(*[(f, D) for f in VELOCITY_FIELDS])), ("received_at", TS),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def table_state(spark: SparkSession, base_dir: str, names: list[str]) -> str:
    """Digest of the tables' files (names, sizes, times of change): equal as long as the tables are unchanged."""
    digest = hashlib.sha1()
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        files = []
        while found.hasNext():
            file = found.next()
            files.append(f"{file.getPath()}|{file.getLen()}|{file.getModificationTime()}")
        digest.update("\n".join(sorted(files)).encode())
    return digest.hexdigest()


def register_raw_tables(spark: SparkSession, base_dir: str, prefix: str = "raw_") -> list[str]:
    """Register every raw table as a temporary view ``<prefix><name>`` for ad-hoc SQL."""
    names = []
    for name in SCHEMAS:
        read_table(spark, base_dir, name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
