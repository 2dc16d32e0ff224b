"""Parse and clean raw bronze records into typed silver trades."""

from datetime import datetime, timezone
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from deskflow.functions.text import (
    strip,
    strip_values,
    title_case,
    to_date,
    to_number,
    to_whole,
)
from deskflow.functions.trades import notional
from deskflow.schema import LINE_KEY, SIDES

_TYPED_FIELDS = ("trade_date", "settlement_date", "quantity", "price")
PARSED_COLUMNS = (*(f"_{field}" for field in _TYPED_FIELDS), "_side", "_units")


def parse(lines: DataFrame) -> DataFrame:
    """Add ``PARSED_COLUMNS``, so that validation rules and cleaning use the same parsed values.

    ``_quantity`` is null unless the quantity is an integer; ``_units`` also allows fractions.
    """
    parsed_cols = {
        "_trade_date": to_date("trade_date"),
        "_settlement_date": to_date("settlement_date"),
        "_quantity": to_whole("quantity"),
        "_price": to_number("price"),
        "_side": strip("side"),
    }
    units = coalesce(col("_quantity").cast("double"), to_number("quantity"))
    return lines.withColumns(parsed_cols).withColumn("_units", units)


@cache
def _title_case_side() -> Column:
    side = col("_side")
    return when(side.isin(*SIDES), side).otherwise(title_case(side))


def clean(lines: DataFrame, **raw_exprs: Column) -> DataFrame:
    """Trim all strings, including extra columns, cast numbers and dates, and add ``notional``.

    Unparseable values become null; no line is dropped or fails the job. The columns in
    ``raw_exprs`` are also added, evaluated on the parsed lines before cleaning.
    """
    trim_by_type = {"string": strip, "map<string,string>": strip_values}
    text_cols = [(name, dtype) for name, dtype in lines.dtypes if dtype in trim_by_type]
    cleaned_cols = {
        name: trim_by_type[dtype](name)
        for name, dtype in text_cols
        if name not in LINE_KEY
    }
    cleaned_cols |= {field: col(f"_{field}") for field in _TYPED_FIELDS}
    cleaned_cols["side"] = _title_case_side()
    typed_df = parse(lines).withColumns(cleaned_cols | raw_exprs).drop(*PARSED_COLUMNS)
    return typed_df.withColumn("notional", notional())


def stamp_ingest_time(trades: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add ``ingested_at`` as an ISO-8601 UTC string, constant across the batch and task retries."""
    ingested_at = (now or datetime.now(timezone.utc)).astimezone(timezone.utc)
    return trades.withColumn(
        "ingested_at", lit(ingested_at.isoformat(timespec="microseconds"))
    )
