"""Running totals, lag/lead, ranks and medians over groups that may be too large for one task.

A window function sends a whole group to one task, which works for all but hot keys. Their rows
are range-partitioned into roughly equal sizes. Windows run within a partition, and a small table
carries each group's state from one partition to the next. It has one row per hot key and one per
partition boundary, so at most two per shuffle partition, and is safe to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    product,
    spark_partition_id,
    struct,
    when,
)

from deskflow.operators.skew import Crowds, lookup_join
from deskflow.runtime import checkpoint_dataframe

_PARTITION_ID = "_slice"
_GLOBAL_GROUP = "_one_group"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)

_Aggregate = Callable[[Column], Column]


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # Spark resamples the range boundaries on every evaluation, so checkpoint to keep them stable.
    return checkpoint_dataframe(
        df.repartitionByRange(*order_by).withColumn(_PARTITION_ID, spark_partition_id())
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted by ``order``, which must be unique per group.

    Each method adds columns computed from the original input columns; ``rows`` returns
    the result.
    """

    keys: Sequence[str]
    order: Sequence[str]
    result: DataFrame
    crowded: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot_keys: Crowds | None = None,
    ) -> "OrderedGroups":
        """Group ``df`` by ``keys``, detecting ``hot_keys`` if they are not provided."""
        if hot_keys is None:
            hot_keys = Crowds.among(df, keys)
        unpartitioned = df.withColumn(_PARTITION_ID, lit(0))
        if not hot_keys:
            return cls(keys, order_by, unpartitioned)
        skewed_rows = _range_partition(hot_keys.members(df), [*keys, *order_by])
        return cls(
            keys,
            order_by,
            hot_keys.others(unpartitioned).unionByName(skewed_rows),
            skewed_rows,
        )

    @classmethod
    def as_one(cls, df: DataFrame, order_by: Sequence[str]) -> "OrderedGroups":
        """Treat all rows of ``df`` as a single group."""
        partitioned = _range_partition(df.withColumn(_GLOBAL_GROUP, lit(0)), order_by)
        return cls([_GLOBAL_GROUP], order_by, partitioned, partitioned)

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.result.drop(_PARTITION_ID, _GLOBAL_GROUP)

    def sum_before(self, **amounts: Column) -> "OrderedGroups":
        """Add each amount's sum over the group's preceding rows, or 0 if there are none."""
        return self._scan(amounts, asc, F.sum, F.sum, _null_safe_sum)

    def sum_after(self, **amounts: Column) -> "OrderedGroups":
        """Add each amount's sum over the group's following rows, or 0 if there are none."""
        return self._scan(amounts, desc, F.sum, F.sum, _null_safe_sum)

    def numbered(self, name: str) -> "OrderedGroups":
        """Add a 1-based row number within each group."""
        with_counts = self.sum_before(**{name: lit(1)})
        return replace(
            with_counts, result=with_counts.result.withColumn(name, col(name) + 1)
        )

    def last_before(self, **values: Column) -> "OrderedGroups":
        """Add each expression's last non-null value from the group's preceding rows."""
        return self._nearest(values, asc, max_by)

    def first_after(self, **values: Column) -> "OrderedGroups":
        """Add each expression's first non-null value from the group's following rows."""
        return self._nearest(values, desc, min_by)

    def fold(
        self, name: str, keep: Column, add: Column, **amounts: Column
    ) -> DataFrame:
        """Return one row per group with the final value of ``x = keep * x + add`` from ``x = 0``.

        Steps of this linear recurrence compose into a step of the same form, so they are reduced
        within each partition and then across each group's partitions. ``amounts`` are also summed.
        """

        def compose_steps(
            steps: DataFrame, keys: Sequence[str], order_by: Sequence[str]
        ) -> DataFrame:
            following_window = (
                Window.partitionBy(*keys)
                .orderBy(*map(desc, order_by))
                .rowsBetween(*_PRECEDING_ROWS)
            )
            weight = coalesce(product("_keep").over(following_window), lit(1.0))
            weighted = steps.withColumn(name, col(name) * weight)
            sums = [F.sum(column).alias(column) for column in (name, *amounts)]
            return weighted.groupBy(*keys).agg(product("_keep").alias("_keep"), *sums)

        steps = self.result.withColumns({"_keep": keep, name: add, **amounts})
        steps = compose_steps(steps, [*self.keys, _PARTITION_ID], self.order)
        if self.crowded is not None:
            steps = compose_steps(steps, self.keys, [_PARTITION_ID])
        return steps.drop("_keep", _PARTITION_ID, _GLOBAL_GROUP)

    def _nearest(
        self,
        values: Mapping[str, Column],
        direction: Callable[[str], Column],
        select_by: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        def get_boundary_value(value: Column) -> Column:
            return select_by(value, when(value.isNotNull(), struct(*self.order)))

        last_non_null = partial(last, ignorenulls=True)
        return self._scan(
            values, direction, last_non_null, get_boundary_value, coalesce
        )

    def _scan(
        self,
        values: Mapping[str, Column],
        direction: Callable[[str], Column],
        running_agg: _Aggregate,
        partition_agg: _Aggregate,
        combine: Callable[..., Column],
    ) -> "OrderedGroups":
        """Add ``running_agg`` of each value over the preceding rows when sorted by ``direction``.

        ``partition_agg`` aggregates a group's rows in one range partition, and ``combine`` merges
        the running aggregate in the row's own partition with that of the preceding partitions.
        """
        partition_keys = [*self.keys, _PARTITION_ID]
        local_window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*map(direction, self.order))
            .rowsBetween(*_PRECEDING_ROWS)
        )
        local_aggs = {
            name: running_agg(value).over(local_window)
            for name, value in values.items()
        }
        if self.crowded is None:
            new_columns = {name: combine(local_aggs[name]) for name in values}
            return replace(self, result=self.result.withColumns(new_columns))

        carry_window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(_PARTITION_ID))
            .rowsBetween(*_PRECEDING_ROWS)
        )
        carry_columns = {name: f"_carried_{name}" for name in values}
        carry_state = (
            self.crowded.groupBy(*partition_keys)
            .agg(
                *(
                    partition_agg(value).alias(carry_columns[name])
                    for name, value in values.items()
                )
            )
            .withColumns(
                {
                    name: running_agg(col(name)).over(carry_window)
                    for name in carry_columns.values()
                }
            )
        )
        new_columns = {
            name: combine(local_aggs[name], col(carry_columns[name])) for name in values
        }
        result = self.result.join(
            broadcast(carry_state), partition_keys, "left"
        ).withColumns(new_columns)
        return replace(self, result=result.drop(*carry_columns.values()))


def _null_safe_sum(*totals: Column) -> Column:
    return sum(coalesce(total, lit(0)) for total in totals)


def with_rank(
    df: DataFrame, name: str, score: Column, unique_key: Sequence[str]
) -> DataFrame:
    """Add a global SQL-style ``RANK`` by ascending ``score``; ``unique_key`` identifies each row."""
    scored = df.withColumn("_score", score)
    score_counts = OrderedGroups.as_one(scored.groupBy("_score").count(), ["_score"])
    cumulative_counts = score_counts.sum_before(ahead=col("count")).rows
    ranks = cumulative_counts.select("_score", (col("ahead") + 1).alias(name))
    return lookup_join(scored, ranks, ["_score"], spread_by=unique_key).drop("_score")


def exact_medians(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute the exact ``median`` and ``value_count`` of the non-null values per key.

    Avoids Spark's built-in median, which holds a group's distinct values in one task's memory.
    """
    non_null_rows = df.filter(isnotnull(value_column))
    value_counts = non_null_rows.groupBy(*keys, value_column).count()
    cumulative_counts = (
        OrderedGroups.of(
            value_counts, keys, [value_column], Crowds.among(non_null_rows, keys)
        )
        .sum_before(below=col("count"))
        .sum_after(above=col("count"))
        .rows
    )
    middle_values = cumulative_counts.filter(
        F.abs(col("below") - col("above")) <= col("count")
    )
    return middle_values.groupBy(*keys).agg(
        ((F.min(value_column) + F.max(value_column)) / 2).alias("median"),
        F.max(col("below") + col("count") + col("above")).alias("value_count"),
    )
