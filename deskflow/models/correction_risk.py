"""Predict which bookings are likely to be amended or cancelled, so they can be reviewed first."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    log10,
)

from deskflow.functions.calendar import utc_day, weekdays_between
from deskflow.functions.text import holds
from deskflow.functions.trades import is_usable, notional
from deskflow.operators.skew import lookup_join
from deskflow.runtime import checkpoint_dataframe
from deskflow.schema import ASSET_CLASSES, STATUSES

# Smoothing prior: each trader starts with this many bookings at the firm-wide correction rate.
_PRIOR_BOOKINGS = 30
# Total ridge (L2) penalty across all rows; it keeps the coefficients of rare features near zero.
_RIDGE_PENALTY = 2.0


def _feature_columns() -> list[Column]:
    """Return the features available at booking time, as non-null numeric columns."""
    flags = [
        *(col("status") == status for status in STATUSES),
        *(col("asset_class") == asset_class for asset_class in ASSET_CLASSES),
        col("broker") != "",
        utc_day("booked_at") > col("trade_date"),
        weekdays_between("trade_date", "settlement_date").between(0, 3),
        is_usable("symbol", "currency", "counterparty"),
    ]
    log_notional = log10(greatest(notional().cast("double"), lit(1.0)))
    return [log_notional, *(holds(flag).cast("double") for flag in flags)]


def _with_trader_log_odds(features_df: DataFrame, base_rate: float) -> DataFrame:
    """Append the trader's leave-one-out historical correction rate to ``traits``, as log odds."""
    trader_stats = (
        features_df.filter("is_past")
        .groupBy("trader")
        .agg(count("*").alias("booked"), count_if("was_corrected").alias("slips"))
    )
    # Exclude each training row from its trader's counts to avoid target leakage.
    booking_count = expr("coalesce(booked, 0) - int(is_past)")
    corrected_count = expr("coalesce(slips, 0) - int(is_past AND was_corrected)")
    rate = (corrected_count + _PRIOR_BOOKINGS * base_rate) / (
        booking_count + _PRIOR_BOOKINGS
    )
    joined = lookup_join(
        features_df, trader_stats, ["trader"], spread_by=["booking_id"], how="left"
    )
    return joined.withColumn("traits", array_append("traits", log(rate / (1 - rate))))


def _fit_risk_model(train_df: DataFrame, row_count: int) -> Column:
    """Fit a logistic regression, and return it as an expression over ``traits``."""
    examples = train_df.select(
        array_to_vector(col("traits")).alias("features"),
        col("was_corrected").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_RIDGE_PENALTY / row_count, tol=1e-4).fit(
        examples
    )
    terms = (col("traits")[i] * float(w) for i, w in enumerate(model.coefficients))
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def correction_risk(
    bookings: DataFrame, corrections: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on the bookings before ``cutoff``, and predict ``risk`` for those at or after it.

    Traders are target-encoded, so the model size does not depend on the number of traders, and a
    new trader gets the firm-wide rate. Later bookings are excluded from training; their true label
    is returned only for evaluation.
    """
    corrected = corrections.select(
        "booking_id", lit(True).alias("was_corrected")
    ).distinct()
    features_df = checkpoint_dataframe(
        bookings.join(corrected, "booking_id", "left").select(
            "booking_id",
            "trader",
            array(*_feature_columns()).alias("traits"),
            (col("booked_at") < cutoff).alias("is_past"),
            isnotnull("was_corrected").alias("was_corrected"),
        )
    )
    train_count, corrected_count = (
        features_df.filter("is_past").agg(count("*"), count_if("was_corrected")).first()
    )
    base_rate = (corrected_count + 1) / (train_count + 2)
    # Fall back to the base rate unless the training data contains both classes.
    risk = lit(base_rate)
    if 0 < corrected_count < train_count:
        features_df = checkpoint_dataframe(
            _with_trader_log_odds(features_df, base_rate)
        )
        risk = _fit_risk_model(features_df.filter("is_past"), train_count)
    return features_df.filter("NOT is_past").select(
        "booking_id", risk.alias("risk"), "was_corrected"
    )
