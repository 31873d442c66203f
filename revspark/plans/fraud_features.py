"""Card-fraud feature engineering: derived flags, rolling velocity, behaviour, merchant/device network
signals, leakage-safe fitted tables, category codes, request validation and the model input vector.

Every feature is a native expression, a window, or a group aggregate joined back on its group key, so all
rows of ``card_txns`` (repeats included) keep their own feature values and nothing is keyed by
transaction_id (repeated rows would otherwise multiply).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revspark.operators.rolling import VELOCITY_NAMES, add_velocity
from revspark.sources.sinks import output_root
from revspark.sources.tables import VELOCITY_FIELDS, read_table

# Start of the held-out period: rows before it are the training (fit) period.
TRAIN_END = dt.datetime(2024, 12, 1)
# Merchant countries treated as high risk, and merchant categories treated as high risk.
HIGH_RISK_COUNTRIES = ["NG", "RU", "OTHER"]
HIGH_RISK_CATEGORIES = ["jewelry", "electronics", "atm", "transfer"]
# Request defaults applied when a field is not given.
DEFAULT_HOME_COUNTRY = "US"
DEFAULT_CREDIT_LIMIT = 10000.0
DEFAULT_ACCOUNT_AGE_DAYS = 365
MAX_AMOUNT = 1_000_000.0

DERIVED = ["hour_of_day", "day_of_week", "is_weekend", "is_night", "is_cross_border", "is_high_risk_country"]
BEHAVIOURAL = ["amt_zscore_7d", "amt_ratio_24h", "burst_ratio_1h", "credit_utilization_24h", "is_new_device",
               "time_pressure_flag"]
NETWORK = ["merchant_fraud_rate", "merchant_txn_count", "device_user_count", "device_is_shared",
           "is_high_risk_category"]
# Order of the 40 values of the model input vector.
VECTOR_FEATURES = (
    ["amount", "hour_of_day", "day_of_week", "is_weekend", "is_night", "is_online", "is_cross_border",
     "is_high_risk_country", "account_age_days"]
    + VELOCITY_NAMES
    + BEHAVIOURAL
    + NETWORK
    + ["merchant_category_enc", "merchant_country_enc"]
)


def _flag(cond) -> F.Column:
    return F.when(cond, 1).otherwise(0)


def derived_columns(ts: str = "timestamp") -> list[F.Column]:
    t = F.col(ts)
    dow = F.weekday(t)
    hour = F.hour(t)
    return [
        hour.alias("hour_of_day"),
        dow.alias("day_of_week"),
        _flag(dow >= 5).alias("is_weekend"),
        _flag((hour >= 22) | (hour <= 5)).alias("is_night"),
        F.when(F.col("merchant_country") == F.col("user_home_country"), 0).otherwise(1).alias("is_cross_border"),
        _flag(F.col("merchant_country").isin(HIGH_RISK_COUNTRIES)).alias("is_high_risk_country"),
    ]


def txn_derived(card: DataFrame) -> DataFrame:
    return card.select("transaction_id", "timestamp", *derived_columns())


def velocity_features(card: DataFrame, hot_rows: int = 10_000) -> DataFrame:
    v = add_velocity(card, hot_rows=hot_rows)
    return v.select("transaction_id", "user_id", "timestamp", *VELOCITY_NAMES)


def behavioural_columns() -> list[F.Column]:
    c = F.col
    return [
        F.when(c("amt_std_7d") > 0, (c("amount") - c("amt_mean_7d")) / c("amt_std_7d")).otherwise(0.0).alias("amt_zscore_7d"),
        F.when(c("amt_mean_24h") > 0, c("amount") / c("amt_mean_24h")).otherwise(c("amount")).alias("amt_ratio_24h"),
        F.when(c("txn_count_24h") > 0, c("txn_count_1h") / (c("txn_count_24h") / 24 + 0.000001))
        .otherwise(c("txn_count_1h")).alias("burst_ratio_1h"),
        F.when(c("credit_limit") > 0, c("amt_sum_24h") / c("credit_limit")).otherwise(0.0).alias("credit_utilization_24h"),
        _flag(c("txn_count_7d") == 0).alias("is_new_device"),
        _flag(c("txn_count_1h") >= 5).alias("time_pressure_flag"),
    ]


def behavioral_features(card: DataFrame, hot_rows: int = 10_000) -> DataFrame:
    return add_velocity(card, hot_rows=hot_rows).select("transaction_id", *behavioural_columns())


def merchant_stats(card: DataFrame) -> DataFrame:
    return card.groupBy("merchant_id").agg(
        F.avg("is_fraud").alias("merchant_fraud_rate"), F.count(F.lit(1)).alias("merchant_txn_count")
    )


def device_stats(card: DataFrame) -> DataFrame:
    return (
        card.where(F.col("device_fingerprint").isNotNull())
        .groupBy("device_fingerprint")
        .agg(F.countDistinct("user_id").alias("device_user_count"))
    )


def add_network(card: DataFrame, merchant_rates: DataFrame | None = None, history: DataFrame | None = None) -> DataFrame:
    """Append the five network columns. Merchant and device tables are group aggregates joined back on their
    key (AQE broadcasts them when their measured size is small). With ``merchant_rates`` the fraud rate comes
    from that fitted table (0 for merchants it lacks) instead of in-sample. ``history`` has the transactions that merchants
    and devices are counted in: the raw ones, where ``card`` has columns that are costly to work out again."""
    history = card if history is None else history
    ms = merchant_stats(history)
    if merchant_rates is not None:
        ms = ms.drop("merchant_fraud_rate").join(merchant_rates, "merchant_id", "left")
    out = card.join(ms, "merchant_id", "left").join(device_stats(history), "device_fingerprint", "left")
    return out.select(
        *card.columns,
        F.coalesce(F.col("merchant_fraud_rate"), F.lit(0.0)).alias("merchant_fraud_rate"),
        F.col("merchant_txn_count").cast("bigint").alias("merchant_txn_count"),
        F.col("device_user_count").cast("bigint").alias("device_user_count"),
        _flag(F.col("device_user_count") > 1).alias("device_is_shared"),
        _flag(F.col("merchant_category").isin(HIGH_RISK_CATEGORIES)).alias("is_high_risk_category"),
    )


def network_features(card: DataFrame) -> DataFrame:
    return add_network(card).select("transaction_id", *NETWORK)


def fit_rows(card: DataFrame, train_end: dt.datetime = TRAIN_END) -> DataFrame:
    return card.where(F.col("timestamp") < F.lit(train_end))


def fit_merchant_rates(fit: DataFrame) -> DataFrame:
    """Merchant fraud rate learned on the fit rows only."""
    return fit.groupBy("merchant_id").agg(F.avg("is_fraud").alias("merchant_fraud_rate"))


def apply_merchant_rates(card: DataFrame, rates: DataFrame) -> DataFrame:
    return card.join(rates, "merchant_id", "left").select(
        "transaction_id", "merchant_id", F.coalesce(F.col("merchant_fraud_rate"), F.lit(0.0)).alias("merchant_fraud_rate")
    )


ENCODED = {"merchant_category": "merchant_category_enc", "merchant_country": "merchant_country_enc"}


def fit_category_codes(fit: DataFrame) -> DataFrame:
    """Class lists of the encoded columns: (column, value, code), values as text with null written 'None',
    codes = 0-based position in code-point order. One row per distinct value."""
    parts = []
    for col in ENCODED:
        vals = fit.select(F.lit(col).alias("column"), F.coalesce(F.col(col).cast("string"), F.lit("None")).alias("value")).distinct()
        parts.append(vals)
    classes = parts[0]
    for p in parts[1:]:
        classes = classes.unionByName(p)
    # Distinct category values per column: a small set.
    w = Window.partitionBy("column").orderBy("value")
    return classes.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def apply_category_codes(card: DataFrame, codes: DataFrame) -> DataFrame:
    """Append ``<col>_enc`` codes; unseen values get 0."""
    out = card
    for col, enc in ENCODED.items():
        c = codes.where(F.col("column") == col).select(F.col("value").alias(f"_v_{col}"), F.col("code").alias(enc))
        out = out.withColumn(f"_v_{col}", F.coalesce(F.col(col).cast("string"), F.lit("None"))).join(
            c, f"_v_{col}", "left"
        ).withColumn(enc, F.coalesce(F.col(enc), F.lit(0))).drop(f"_v_{col}")
    return out


def encode_txn_categories(card: DataFrame) -> DataFrame:
    codes = fit_category_codes(fit_rows(card))
    return apply_category_codes(card, codes).select("transaction_id", *ENCODED.values())


def fraud_feature_table(card: DataFrame, hot_rows: int = 10_000) -> DataFrame:
    """All card columns plus derived, velocity, behavioural and network features; the merchant rate is the
    leakage-safe fitted one."""
    rates = fit_merchant_rates(fit_rows(card))
    v = add_velocity(card, hot_rows=hot_rows)
    v = v.select("*", *derived_columns(), *behavioural_columns())
    full = add_network(v, merchant_rates=rates, history=card)
    return full.select(*card.columns, *DERIVED, *VELOCITY_NAMES, *BEHAVIOURAL, *NETWORK)


def feature_vector(table: DataFrame, codes: DataFrame, keep: tuple[str, ...] = ("transaction_id", "is_fraud")) -> DataFrame:
    """The columns in ``keep`` and the 40-float model input (booleans 1/0, nulls 0, no rescaling)."""
    enc = apply_category_codes(table, codes)
    vals = []
    for f in VECTOR_FEATURES:
        c = F.col(f)
        if f == "is_online":
            c = c.cast("int")
        vals.append(F.coalesce(c.cast("float"), F.lit(0.0).cast("float")))
    return enc.select(*keep, F.array(*vals).alias("features"))


# ---------------------------------------------------------------------------- scoring requests


def _parse_ts(text: F.Column) -> F.Column:
    fmts = ["yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss.SSSSSS", "yyyy-MM-dd HH:mm:ss"]
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in fmts]).cast("timestamp")


def validate_requests(req: DataFrame) -> DataFrame:
    """Apply request defaults and attach the first failing rule as ``reject_reason`` (null when valid).

    A missing transaction id is replaced by a new one, so that equal requests without an id stay apart. Spark derives
    it from a seed in the plan and the row's place: a task that runs again gives the same ids.
    """
    c = F.col
    credit = F.coalesce(c("credit_limit"), F.lit(DEFAULT_CREDIT_LIMIT))
    age = F.coalesce(c("account_age_days"), F.lit(DEFAULT_ACCOUNT_AGE_DAYS))
    amount = c("amount")
    reason = (
        F.when(c("user_id").isNull(), "missing_user_id")
        .when(c("merchant_id").isNull(), "missing_merchant_id")
        .when(c("merchant_category").isNull(), "missing_merchant_category")
        .when(c("merchant_country").isNull(), "missing_merchant_country")
        .when(amount.isNull() | (amount <= 0) | (amount > MAX_AMOUNT), "bad_amount")
        .when(credit <= 0, "bad_credit_limit")
        .when(age < 0, "bad_account_age")
    )
    return req.select(
        F.coalesce(c("transaction_id"), F.concat(F.lit("gen-"), F.uuid())).alias("transaction_id"),
        "user_id", "merchant_id", "merchant_category", "merchant_country", "amount",
        F.coalesce(_parse_ts(c("timestamp")), c("received_at")).alias("txn_ts"),
        F.coalesce(c("is_online"), F.lit(False)).alias("is_online"),
        "device_fingerprint",
        F.coalesce(c("user_home_country"), F.lit(DEFAULT_HOME_COUNTRY)).alias("user_home_country"),
        credit.alias("credit_limit"),
        age.cast("int").alias("account_age_days"),
        "received_at",
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"),
        *([c("velocity")] if "velocity" in req.columns else []),
    )


def split_requests(validated: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write accepted requests and quarantine rejected ones with their reason."""
    validated.where(F.col("accepted")).drop("reject_reason").write.mode("append").parquet(accepted_path)
    validated.where(~F.col("accepted")).write.mode("append").parquet(quarantine_path)


def request_velocity(validated: DataFrame, card: DataFrame, hot_rows: int = 10_000) -> DataFrame:
    """Velocity values of every accepted request, replays included, from what its card had paid before.

    A card's payments are its past transactions and its accepted requests. Each transaction id counts once: as the past transaction if there
    is one, else as the request that arrived first; a replay never counts the payment that it repeats.
    """
    columns = ["transaction_id", "user_id", "merchant_id", "amount", "is_online"]
    past = card.select(*columns, F.col("timestamp").alias("txn_ts"), F.lit(None).cast("timestamp").alias("received_at"))
    asked = validated.where(F.col("accepted")).select(*columns, "txn_ts", "received_at", F.lit(True).alias("asked"))
    payments = past.withColumn("asked", F.lit(False)).unionByName(asked)
    first = F.row_number().over(Window.partitionBy("transaction_id").orderBy("asked", "received_at")) == 1
    payments = payments.withColumn("counts", first)
    values = add_velocity(
        payments, ts="txn_ts", hot_rows=hot_rows, event=F.col("counts"), asked=F.col("asked"), own_id="transaction_id"
    )
    return values.select("transaction_id", "user_id", "txn_ts", "received_at", *VELOCITY_NAMES)


ONLINE_COLUMNS = ["transaction_id", "device_fingerprint", *DERIVED, *VELOCITY_NAMES, *BEHAVIOURAL, *NETWORK]


def online_features(validated: DataFrame) -> DataFrame:
    """Scoring features of accepted requests from the request alone: supplied velocity values (missing → 0),
    derived flags, behaviour from those values, and neutral network values."""
    acc = validated.where(F.col("accepted"))
    vel = [F.coalesce(F.col("velocity").getField(f), F.lit(0.0)).alias(f) for f in VELOCITY_FIELDS]
    base = acc.select("*", *vel)
    out = base.select(
        "*", *derived_columns("txn_ts"), *behavioural_columns(),
        F.lit(0.0).alias("merchant_fraud_rate"),
        F.lit(1).cast("bigint").alias("merchant_txn_count"),
        F.lit(1).cast("bigint").alias("device_user_count"),
        F.lit(0).alias("device_is_shared"),
        _flag(F.col("merchant_category").isin(HIGH_RISK_CATEGORIES)).alias("is_high_risk_category"),
    ).withColumn("device_fingerprint", F.coalesce(F.col("device_fingerprint"), F.lit("unknown")))
    return out


# ------------------------------------------------------------------------------------------- jobs


def _card(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "card_txns")


def txn_derived_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return txn_derived(_card(spark, base_dir))


def velocity_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return velocity_features(_card(spark, base_dir))


def behavioral_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return behavioral_features(_card(spark, base_dir))


def network_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return network_features(_card(spark, base_dir))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def merchant_rate_fitted_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit merchant rates on the training period, store the table, apply it to every transaction."""
    card = _card(spark, base_dir)
    rates = _stored(fit_merchant_rates(fit_rows(card)), output_root(spark, "merchant-rates"))
    return apply_merchant_rates(card, rates)


def encode_txn_categories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and store the class lists on the training period, then encode every transaction."""
    card = _card(spark, base_dir)
    codes = _stored(fit_category_codes(fit_rows(card)), output_root(spark, "category-codes"))
    return apply_category_codes(card, codes).select("transaction_id", *ENCODED.values())


def validate_txns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate every request, write accepted ones and quarantine rejected ones with their reason."""
    root = output_root(spark, "requests")
    validated = _stored(validate_requests(read_table(spark, base_dir, "score_requests")).drop("velocity"), f"{root}/validated")
    split_requests(validated, f"{root}/accepted", f"{root}/quarantine")
    return validated


def request_velocity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Velocity values of all accepted requests below ``base_dir``."""
    validated = validate_requests(read_table(spark, base_dir, "score_requests"))
    return request_velocity(validated, read_table(spark, base_dir, "card_txns"))


def online_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return online_features(validate_requests(read_table(spark, base_dir, "score_requests"))).select(*ONLINE_COLUMNS)


def fraud_feature_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compute and write the training feature table; the written table is returned."""
    return _stored(fraud_feature_table(_card(spark, base_dir)), output_root(spark, "fraud-feature-table"))


def fraud_feature_vector_job(spark: SparkSession, base_dir: str) -> DataFrame:
    card = _card(spark, base_dir)
    return feature_vector(fraud_feature_table(card), fit_category_codes(fit_rows(card)))


def label_balance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _card(spark, base_dir).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_fraud") == 1, 1)).cast("bigint").alias("positives"),
    ).select("rows", "positives", (F.col("positives") / F.col("rows")).alias("fraud_rate"))
