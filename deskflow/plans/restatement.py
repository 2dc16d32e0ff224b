"""Daily P&L partitioned by trade date and restated only for dates affected by corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from deskflow.functions.trades import is_usable, all_not_null
from deskflow.operators.corrections import corrected_book
from deskflow.operators.measures import with_measures, money_column
from deskflow.operators.pnl import DAILY_PNL_KEY, daily_pnl
from deskflow.runtime import checkpoint_dataframe

_DAILY_PNL_SCHEMA = (
    "asset_class string, currency string, booking_count bigint, net_pnl decimal(38,6), "
    "trade_date date"
)


def _compute_daily_pnl(bookings_df: DataFrame) -> DataFrame:
    return daily_pnl(with_measures(bookings_df.filter(is_usable())))


def affected_dates(bookings_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Return the distinct trade dates across all versions of the corrected bookings."""
    affected_df = bookings_df.join(
        corrections_df.select("booking_id").distinct(), "booking_id", "semi"
    )
    dates_df = affected_df.select("trade_date").union(
        corrections_df.select("trade_date")
    )
    return dates_df.filter(all_not_null("trade_date")).distinct()


class DailyPnl:
    """Booking counts and net P&L per asset class and currency, partitioned by trade date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def build(self, bookings_df: DataFrame) -> None:
        """Compute daily P&L and overwrite the whole table."""
        self._write(_compute_daily_pnl(bookings_df), "static")

    def read(self) -> DataFrame:
        """Read the groups that have at least one booking."""
        pnl_df = self.spark.read.schema(_DAILY_PNL_SCHEMA).parquet(self.path)
        return pnl_df.filter("booking_count > 0").select(
            *DAILY_PNL_KEY, "booking_count", "net_pnl"
        )

    def restate(self, bookings_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
        """Recompute the affected dates from the corrected book and return the groups that changed.

        A group with no remaining bookings is written as a row of zeros. Dynamic overwrite only
        replaces partitions present in the output, so these rows are needed to clear an empty date.
        """
        # Safe to broadcast: at most 366 distinct dates per year, regardless of book size.
        dates_df = broadcast(
            checkpoint_dataframe(affected_dates(bookings_df, corrections_df))
        )
        old_df = self.read().join(dates_df, "trade_date", "semi")
        new_df = _compute_daily_pnl(
            corrected_book(bookings_df, corrections_df).join(
                dates_df, "trade_date", "semi"
            )
        )
        comparison_df = checkpoint_dataframe(
            old_df.toDF(*DAILY_PNL_KEY, "old_count", "old_net_pnl")
            .join(
                new_df.toDF(*DAILY_PNL_KEY, "new_count", "new_net_pnl"),
                list(DAILY_PNL_KEY),
                "full",
            )
            .fillna(0)
        )
        restated_df = comparison_df.selectExpr(
            *DAILY_PNL_KEY, "new_count AS booking_count", "new_net_pnl AS net_pnl"
        )
        self._write(restated_df, "dynamic")
        return comparison_df.filter(
            "old_count <> new_count OR old_net_pnl <> new_net_pnl"
        ).select(
            *DAILY_PNL_KEY,
            "old_count",
            "new_count",
            money_column("old_net_pnl"),
            money_column("new_net_pnl")
        )

    def _write(self, pnl_df: DataFrame, overwrite_mode: str) -> None:
        num_partitions = self.spark.sparkContext.defaultParallelism
        writer = pnl_df.repartition(num_partitions, "trade_date").write.partitionBy(
            "trade_date"
        )
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.path, mode="overwrite"
        )
