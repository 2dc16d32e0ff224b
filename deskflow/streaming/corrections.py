"""Streaming jobs for the correction feed, which delivers duplicate and out-of-order rows.

Duplicates and join matches can arrive arbitrarily late, so none of these jobs uses a watermark.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, pmod, sequence, unix_seconds

from deskflow.functions.calendar import SECONDS_PER_HOUR, seconds_between
from deskflow.operators.corrections import corrected_versions
from deskflow.streaming.jobs import StreamJob, append_exactly_once, upsert_latest


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(
            batch["correction_id"].to_numpy(), return_index=True
        )
        yield batch.take(first_indices)


def _deduplicate_corrections(corrections_df: DataFrame) -> DataFrame:
    """Deduplicate a stream of corrections by ``correction_id``.

    Streaming deduplication has no map-side step, so a burst of duplicates of one row would all be
    shuffled to a single task. Deduplicating each Arrow batch before the shuffle reduces that skew.
    """
    batch_deduped_df = corrections_df.mapInArrow(
        _deduplicate_within_batches, corrections_df.schema
    )
    return batch_deduped_df.dropDuplicates(["correction_id"])


def duplicate_filter(
    corrections_df: DataFrame, job_dir: str, late_after_seconds: int = SECONDS_PER_HOUR
) -> StreamJob:
    """Build a job that appends deduplicated corrections and flags late arrivals."""
    is_late = seconds_between("changed_at", "received_at") > late_after_seconds
    changes_df = corrections_df.select(
        "correction_id",
        "booking_id",
        "change_kind",
        "changed_at",
        is_late.alias("is_late"),
    )
    return append_exactly_once(_deduplicate_corrections(changes_df), job_dir)


def current_trades(corrections_df: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that upserts the latest correction per booking, retaining cancelled bookings."""
    value_columns = ["is_cancelled", "symbol", "side", "quantity", "price", "status"]
    changes_df = corrected_versions(corrections_df)
    changes_df = changes_df.select(
        "booking_id", "correction_id", "changed_at", *value_columns
    )
    return upsert_latest(
        changes_df, ["booking_id"], ["changed_at", "correction_id"], job_dir
    )


def quick_corrections(
    bookings_df: DataFrame,
    corrections_df: DataFrame,
    job_dir: str,
    within_seconds: int = SECONDS_PER_HOUR,
    slot_seconds: int = 8 * SECONDS_PER_HOUR,
    num_salts: int = 4,
) -> StreamJob:
    """Build a job that appends corrections made within ``within_seconds`` after their booking.

    In addition to the booking ID, the join key includes a time slot and a salt to reduce skew. The
    slot spreads a frequently corrected booking across state partitions, and the salt spreads a burst
    within one slot across ``num_salts`` of them. Each booking is replicated for every salt and every
    slot its time window overlaps, so more salts and shorter slots trade larger state for less skew.
    """
    booked_seconds = unix_seconds("booked_at")
    overlapping_slots = sequence(
        floor(booked_seconds / slot_seconds),
        floor((booked_seconds + within_seconds) / slot_seconds),
    )
    replicated_bookings_df = bookings_df.select(
        "booking_id",
        explode(overlapping_slots).alias("slot"),
        "booked_at",
        "trader",
        col("quantity").alias("booked_quantity"),
    ).withColumn("lane", explode(sequence(lit(0), lit(num_salts - 1))))
    slot = floor(unix_seconds("changed_at") / slot_seconds)
    salt = pmod(F.hash("correction_id"), lit(num_salts))
    changes_df = _deduplicate_corrections(
        corrections_df.select(
            "correction_id", "booking_id", "change_kind", "changed_at", "quantity"
        )
    ).withColumns({"slot": slot, "lane": salt})
    joined_df = changes_df.join(
        replicated_bookings_df, ["booking_id", "slot", "lane"]
    ).select(
        "correction_id",
        "booking_id",
        "change_kind",
        "trader",
        seconds_between("booked_at", "changed_at").alias("delay_seconds"),
        (col("quantity") - col("booked_quantity")).alias("quantity_change"),
    )
    return append_exactly_once(
        joined_df.filter(col("delay_seconds").between(0, within_seconds)), job_dir
    )
