"""Persistent trade book and net positions, updated incrementally as corrections arrive."""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deskflow.functions.trades import is_usable, total
from deskflow.operators.corrections import (
    VERSION_ORDER,
    corrected_versions,
    live_trades,
    original_versions,
)
from deskflow.operators.measures import with_measures, net_position
from deskflow.runtime import checkpoint_dataframe, create_empty_dataframe
from deskflow.schema import BOOKED_TRADES, INSTRUMENT
from deskflow.sinks.batch_tables import BatchTable, KeyedTable

OPENING = "opening"
_MEASURE_COLUMNS = ("buy_qty", "sell_qty", "trade_count", "booking_count")


class TradeBook:
    """The latest version of every booking.

    A cancelled booking is retained as a tombstone, so that a late-arriving older change cannot
    restore it.
    """

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 20):
        schema = original_versions(create_empty_dataframe(spark, BOOKED_TRADES)).schema
        self.table = KeyedTable(
            spark, path, schema, ["booking_id"], VERSION_ORDER, compact_after
        )

    def open(self, bookings_df: DataFrame) -> None:
        """Initialize the book with the uncorrected bookings; a no-op if already initialized."""
        self.table.replace(original_versions(bookings_df), OPENING)

    def apply(self, corrections_df: DataFrame, label: str) -> None:
        """Merge one batch of corrections. Duplicate and stale corrections have no effect."""
        if not self.table.holds(OPENING):
            raise RuntimeError("open the book before applying corrections to it")
        self.table.merge(corrected_versions(corrections_df), label)

    def trades(self) -> DataFrame:
        """Return the active bookings, each with the ID of the correction applied to it."""
        return live_trades(self.table.read())

    def transition(self, label: str) -> tuple[DataFrame, DataFrame]:
        """Return the before and after versions of the bookings affected by one batch."""
        changes_df = self.table.read_batch(label)
        if label == OPENING:
            return changes_df.limit(0), changes_df
        prior_df = checkpoint_dataframe(self.table.earlier_versions(label))
        return self.table.latest(prior_df), self.table.latest(
            prior_df.unionByName(changes_df)
        )


class PositionLedger:
    """Firm-wide net positions, maintained incrementally from ``TradeBook`` deltas."""

    def __init__(self, spark: SparkSession, path: str):
        key_fields = [f"{name} string" for name in INSTRUMENT]
        measure_fields = [f"{name} bigint" for name in _MEASURE_COLUMNS]
        self.table = BatchTable(spark, path, ", ".join(key_fields + measure_fields))

    def catch_up(self, book: TradeBook) -> None:
        """Apply the unprocessed batches of ``book`` in order.

        Each batch is committed under the book's label, so it applies exactly once across restarts.
        """
        labels_desc = book.table.change_labels()
        pending_labels = list(
            takewhile(lambda label: not self.table.holds(label), labels_desc)
        )
        for label in [OPENING, *reversed(pending_labels)]:
            if not self.table.holds(label):
                self._apply(*book.transition(label), label)

    def positions(self) -> DataFrame:
        """Return the position of each instrument with at least one active booking."""
        measures = ("buy_qty", "sell_qty", net_position(), "trade_count")
        return self.table.read().select(*INSTRUMENT, *measures)

    def _apply(self, before_df: DataFrame, after_df: DataFrame, label: str) -> None:
        def compute_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
            df = with_measures(
                live_trades(versions_df).filter(is_usable(*INSTRUMENT, "trader"))
            )
            return df.select(
                *INSTRUMENT, *(col(name) * sign for name in _MEASURE_COLUMNS)
            )

        updated_df = (
            self.table.read()
            .union(compute_deltas(before_df, -1))
            .union(compute_deltas(after_df, 1))
            .groupBy(*INSTRUMENT)
            .agg(*(total(name).alias(name) for name in _MEASURE_COLUMNS))
        )
        self.table.replace(updated_df.filter(col("booking_count") > 0), label)
