"""Apply the booking database's change data capture (CDC) feed and build version history.

The feed is delivered at least once and out of order. A booking's versions are its original row,
then its corrections ordered by ``changed_at`` and ``correction_id``, regardless of arrival order.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from deskflow.operators.ordering import OrderedGroups
from deskflow.operators.skew import Crowds, first_per_key
from deskflow.schema import TRADE_FIELDS

# Both columns are null for the original version, and nulls sort first.
VERSION_ORDER = ("changed_at", "correction_id")


def is_cancel() -> Column:
    """Return whether a correction deletes its booking. All other change kinds are upserts."""
    return col("change_kind") == "cancel"


def original_versions(bookings: DataFrame) -> DataFrame:
    """Project bookings onto the version schema as initial versions."""
    return bookings.select(
        "booking_id",
        *TRADE_FIELDS,
        lit(None).cast("bigint").alias("correction_id"),
        lit(None).cast("timestamp").alias("changed_at"),
        lit(False).alias("is_cancelled"),
        "booked_at",
    )


def corrected_versions(corrections: DataFrame) -> DataFrame:
    """Project corrections onto the version schema."""
    return corrections.select(
        "booking_id",
        *TRADE_FIELDS,
        "correction_id",
        "changed_at",
        is_cancel().alias("is_cancelled"),
        lit(None).cast("timestamp").alias("booked_at"),
    )


def live_trades(latest_versions: DataFrame) -> DataFrame:
    """Return non-cancelled bookings with the id of the applied correction, if any."""
    active_versions = latest_versions.filter("NOT is_cancelled")
    return active_versions.select("booking_id", *TRADE_FIELDS, "correction_id")


def corrected_book(bookings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest correction for each booking and return the live trades."""
    newest_first = [desc(name) for name in VERSION_ORDER]
    latest_corrections = first_per_key(
        corrected_versions(corrections), ["booking_id"], newest_first
    )
    uncorrected = bookings.join(
        corrections.select("booking_id").distinct(), "booking_id", "anti"
    )
    return live_trades(original_versions(uncorrected).unionByName(latest_corrections))


def book_as_of(
    bookings: DataFrame, corrections: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a point-in-time snapshot with each booking in the version valid at ``as_of``."""
    future_booking_ids = bookings.filter(col("booked_at") > as_of).select("booking_id")
    effective_corrections = corrections.filter(col("changed_at") <= as_of)
    snapshot = corrected_book(
        bookings.filter(col("booked_at") <= as_of), effective_corrections
    )
    return snapshot.join(future_booking_ids, "booking_id", "anti")


def _group_versions(
    bookings: DataFrame, corrections: DataFrame, *columns: str
) -> OrderedGroups:
    """Group deduplicated versions by booking, in version order."""
    selected_columns = ["booking_id", *VERSION_ORDER, *columns]
    changes = corrected_versions(corrections).select(*selected_columns).distinct()
    versions = original_versions(bookings).select(*selected_columns).union(changes)
    # Each booking has one original row, so only corrections can cause key skew.
    hot_keys = Crowds.among(corrections, ["booking_id"])
    return OrderedGroups.of(versions, ["booking_id"], VERSION_ORDER, hot_keys)


def amended_fields(bookings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Count the corrections that changed each trade field and the distinct bookings affected.

    A correction is compared with the latest earlier version that was not a cancellation.
    """
    trade_values = when(~col("is_cancelled"), struct(*TRADE_FIELDS))
    with_previous = _group_versions(
        bookings, corrections, "is_cancelled", *TRADE_FIELDS
    ).last_before(old=trade_values)
    changed_fields = (
        when(~col(name).eqNullSafe(col("old")[name]), name) for name in TRADE_FIELDS
    )
    return (
        with_previous.rows.filter(isnotnull("old") & ~col("is_cancelled"))
        .select(
            "booking_id",
            explode(array_compact(array(*changed_fields))).alias("field_name"),
        )
        .groupBy("field_name")
        .agg(
            count("*").alias("change_count"),
            count_distinct("booking_id").alias("booking_count"),
        )
    )


def version_history(bookings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each booking, with version numbers and validity intervals.

    A correction dated before its booking's ``booked_at`` takes effect at ``booked_at``.
    """
    output_columns = ("is_cancelled", "quantity", "price", "status")
    versions = (
        _group_versions(bookings, corrections, "booked_at", *output_columns)
        .numbered("version_no")
        .last_before(keyed_in=col("booked_at"))
        .first_after(next_change=col("changed_at"))
        .rows.withColumn("valid_from", greatest("booked_at", "keyed_in", "changed_at"))
    )
    valid_to = when(isnotnull("next_change"), greatest("valid_from", "next_change"))
    return versions.select(
        "booking_id",
        col("version_no").cast("int"),
        "correction_id",
        "valid_from",
        valid_to.alias("valid_to"),
        *output_columns,
    )
