"""Detect duplicate trade ids, resent files and double bookings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    isnull,
    lit,
    min_by,
    struct,
    xxhash64,
)

from deskflow.functions.calendar import seconds_between
from deskflow.functions.text import holds
from deskflow.functions.trades import all_not_null
from deskflow.operators.ordering import OrderedGroups
from deskflow.operators.repeats import flag_duplicates
from deskflow.operators.skew import lookup_join
from deskflow.runtime import checkpoint_dataframe
from deskflow.schema import LINE_KEY, TEXT_FIELDS, TRADE_FIELDS

# Business key: two bookings that match on all of these columns describe the same trade.
ECONOMIC_TERMS = (
    "trade_date",
    "trader",
    "counterparty",
    "symbol",
    "side",
    "quantity",
    "price",
    "currency",
)


def duplicate_trade_ids(lines: DataFrame) -> DataFrame:
    """Link each duplicate trade id to its first occurrence; flag exact duplicates and conflicts."""
    first_version = struct(*(f"first_{name}" for name in TRADE_FIELDS))
    duplicates = flag_duplicates(lines, recall=[*LINE_KEY, *TRADE_FIELDS]).filter(
        "is_repeat"
    )
    return duplicates.select(
        *LINE_KEY,
        "trade_id",
        col("first_source_file").alias("first_file"),
        "first_line_no",
        col("is_copy").alias("is_exact_duplicate"),
        (struct(*TRADE_FIELDS) != first_version).alias("differs_from_first"),
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """Find files that are line-for-line duplicates of a previously received file.

    A file's fingerprint is three 64-bit hashes of each numbered line, each XORed across the file.
    This supports partial aggregation, so a file's lines are never shuffled to a single task.
    """
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    hash_inputs = ["line_no", *TEXT_FIELDS, *map(isnull, TEXT_FIELDS)]
    hashes = (bit_xor(xxhash64(lit(seed), *hash_inputs)) for seed in range(3))
    files = checkpoint_dataframe(
        lines.groupBy("source_file").agg(
            array(*hashes).alias("fingerprint"),
            count("*").alias("line_count"),
            F.min("received_at").alias("received_at"),
        )
    )
    earliest_file = min_by("source_file", struct("received_at", "source_file"))
    originals = files.groupBy("fingerprint").agg(earliest_file.alias("original_file"))
    return (
        lookup_join(files, originals, ["fingerprint"], spread_by=["source_file"])
        .filter(col("source_file") != col("original_file"))
        .select("source_file", "original_file", "line_count")
    )


def suspected_double_bookings(
    bookings: DataFrame, within_seconds: int = 600
) -> DataFrame:
    """Find bookings entered shortly after another with the same economic terms, regardless of id.

    Each booking is compared only with the previous match, so a burst of duplicates yields
    consecutive pairs rather than all pairs.
    """
    complete_bookings = bookings.filter(all_not_null(*ECONOMIC_TERMS))
    match_groups = OrderedGroups.of(
        complete_bookings, ECONOMIC_TERMS, ["booked_at", "booking_id"]
    )
    return (
        match_groups.last_before(twin=struct("booking_id", "booked_at", "trade_id"))
        .rows.select(
            "booking_id",
            col("twin.booking_id").alias("twin_booking_id"),
            seconds_between("twin.booked_at", "booked_at").alias("gap_seconds"),
            holds(col("trade_id") == col("twin.trade_id")).alias("same_trade_id"),
        )
        .filter(col("gap_seconds") <= within_seconds)
    )
