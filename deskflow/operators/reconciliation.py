"""Reconciliation checks for row counts between layers and trades between systems."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from deskflow.functions.formats import percent, with_commas
from deskflow.functions.text import holds, strip
from deskflow.functions.trades import total
from deskflow.operators.skew import first_per_key
from deskflow.schema import LINE_KEY, RUN_TABLES

# Message templates for reconciliation results in run reports.
PASS_MESSAGE = (
    "PASS — all %s bronze rows accounted for (%s valid / %s rejected, %s%% valid rate)."
)
FAIL_MESSAGE = "FAIL — %s bronze rows but only %s silver rows (%s unaccounted)."

COMPARED_FIELDS = ("trade_date", "symbol", "side", "quantity", "price", "currency")
# Half a unit in the last decimal place stored by the booking database.
PRICE_TOLERANCE = Decimal("0.0000005")


def summarise_tables(
    tables: Mapping[str, DataFrame], label_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row of ``aggregates`` per table, with the table name in ``label_col``."""
    summaries = (
        table.agg(lit(name).alias(label_col), *aggregates)
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, summaries)


def table_checks(
    tables: Mapping[str, DataFrame], allow_empty: Sequence[str] = ()
) -> DataFrame:
    """Count rows per table; the overall ``passed`` flag is true if no table outside ``allow_empty`` is empty."""
    counts = summarise_tables(tables, "table_name", count("*").alias("row_count"))
    checks = counts.withColumn("is_empty", col("row_count") == 0)
    passes_check = ~col("is_empty") | col("table_name").isin(list(allow_empty))
    return checks.agg(
        collect_list(struct(*checks.columns)).alias("one_per_table"),
        bool_and(passes_check).alias("passed"),
    ).select(inline("one_per_table"), "passed")


def empty_tables(table_counts: Column) -> Column:
    """Return the names of a run's tables with a recorded row count of zero."""
    return array_compact(
        array(*(when(table_counts[name] == 0, name) for name in RUN_TABLES))
    )


def reconcile(
    bronze_count: Column, valid_count: Column, rejected_count: Column
) -> list[Column]:
    """Build the columns that check the bronze count equals the valid plus rejected counts."""
    silver_count = valid_count + rejected_count
    unaccounted = bronze_count - silver_count
    pass_args = [
        *map(with_commas, (bronze_count, valid_count, rejected_count)),
        percent(valid_count, bronze_count),
    ]
    fail_args = map(with_commas, (bronze_count, silver_count, unaccounted))
    message = when(unaccounted == 0, format_string(PASS_MESSAGE, *pass_args))
    return [
        silver_count.alias("silver_total"),
        unaccounted.alias("unaccounted"),
        (unaccounted == 0).alias("passed"),
        message.otherwise(format_string(FAIL_MESSAGE, *fail_args)).alias("message"),
    ]


def reconcile_counts(table_counts: Column) -> list[Column]:
    """Apply ``reconcile`` to a run's recorded table counts, treating missing counts as 0."""
    layers = ("bronze_trades", "silver_valid", "silver_rejected")
    return reconcile(*(coalesce(table_counts[name], lit(0)) for name in layers))


def layer_reconciliation(
    bronze_df: DataFrame, valid_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Count the three tables independently and reconcile the counts in a single row."""
    layers = {
        "bronze_count": bronze_df,
        "valid_count": valid_df,
        "rejected_count": rejected_df,
    }
    counts = summarise_tables(layers, "layer", count("*").alias("row_count"))
    pivoted_counts = counts.groupBy().pivot("layer", list(layers)).sum("row_count")
    return pivoted_counts.select(*layers, *reconcile(*map(col, layers)))


def gold_control_totals(
    valid_count: Column, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Report how many valid trades each gold dataset leaves uncounted due to a null key or id."""
    totals = summarise_tables(
        datasets, "dataset", total("trade_count").alias("trade_count")
    )
    return totals.withColumn("valid_count", valid_count).selectExpr(
        "dataset",
        "valid_count",
        "trade_count",
        "valid_count - trade_count AS uncounted",
    )


def files_to_book_reconciliation(trades: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return the breaks between cleaned file trades and the booking database, one row per trade id.

    Each side is first deduplicated to its latest row per id, so the join is one-to-one.
    """
    has_id = col("trade_id") != ""
    trade_terms = struct(*COMPARED_FIELDS)
    latest_trades = first_per_key(
        trades.filter(has_id), ["trade_id"], [*map(desc, LINE_KEY)]
    )
    stripped_bookings = bookings.withColumns(
        {name: strip(name) for name in ("trade_id", "symbol", "side", "currency")}
    )
    latest_bookings = first_per_key(
        stripped_bookings.filter(has_id), ["trade_id"], [desc("booking_id")]
    )
    joined_df = latest_trades.select("trade_id", trade_terms.alias("filed")).join(
        latest_bookings.select("trade_id", "booking_id", trade_terms.alias("booked")),
        "trade_id",
        "full",
    )

    def field_matches(field: str) -> Column:
        file_value = col("filed")[field]
        book_value = col("booked")[field]
        if field != "price":
            return file_value.eqNullSafe(book_value)
        price_diff = F.abs(file_value.try_cast("decimal(37,18)") - book_value)
        return holds(price_diff <= lit(PRICE_TOLERANCE)) | (
            file_value.isNull() & book_value.isNull()
        )

    in_both_sources = isnotnull("filed") & isnotnull("booked")
    differing_fields = [
        when(in_both_sources & ~field_matches(field), field)
        for field in COMPARED_FIELDS
    ]
    break_kind = (
        when(isnull("booked"), "files_only")
        .when(isnull("filed"), "book_only")
        .when(coalesce(*differing_fields).isNotNull(), "differs")
    )
    return joined_df.select(
        "trade_id",
        break_kind.alias("break_kind"),
        "booking_id",
        array_compact(array(*differing_fields)).alias("differing_fields"),
    ).filter(isnotnull("break_kind"))
