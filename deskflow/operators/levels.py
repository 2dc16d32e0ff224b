"""Effective-dated values, such as balances and rates, that apply until the next change."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    date_sub,
    explode,
    isnull,
    lead,
    trunc,
)

from deskflow.runtime import checkpoint_dataframe


def running_balances(
    changes: DataFrame, keys: Sequence[str], amount_columns: Sequence[str]
) -> DataFrame:
    """Compute the cumulative sum of changes per key, up to and including each ``since`` date.

    Changes are aggregated per day first, so each window partition has at most one row per date.
    """
    running_window = Window.partitionBy(*keys).orderBy("since")
    daily_totals = changes.groupBy(*keys, "since").agg(
        *(F.sum(name).alias(name) for name in amount_columns)
    )
    return daily_totals.withColumns(
        {name: F.sum(name).over(running_window) for name in amount_columns}
    )


def _month(date_column: str) -> Column:
    return trunc(date_column, "month")


def forward_fill(df: DataFrame, keys: Sequence[str], dates: DataFrame) -> DataFrame:
    """Forward-fill each row to every ``as_of_date`` from its ``since`` until the key's next row.

    This range join runs as an equi-join on the months present in ``dates``, so an outlier date
    centuries away adds only one month. The distinct dates are broadcast: there are at most
    366 per year, regardless of data volume.
    """
    calendar = (
        dates.select("as_of_date").distinct().withColumn("_month", _month("as_of_date"))
    )
    calendar = checkpoint_dataframe(calendar)
    months = calendar.agg(collect_set("_month")).scalar()
    next_change = lead("since").over(Window.partitionBy(*keys).orderBy("since"))

    def is_in_range(value: Column, start_column: str, end_column: str) -> Column:
        return (value >= col(start_column)) & (
            isnull(end_column) | (value <= col(end_column))
        )

    months_in_range = F.filter(
        "_months", lambda month: is_in_range(month, "_first_month", "_last_month")
    )
    return (
        df.withColumn("_until", date_sub(next_change, 1))
        .withColumns(
            {
                "_months": months,
                "_first_month": _month("since"),
                "_last_month": _month("_until"),
            }
        )
        .withColumn("_month", explode(months_in_range))
        .join(broadcast(calendar), "_month")
        .filter(is_in_range(col("as_of_date"), "since", "_until"))
        .select(*df.drop("since").columns, "as_of_date")
    )
