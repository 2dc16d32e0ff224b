"""Number formatting for reports and messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_number,
    lit,
    try_divide,
)


def with_commas(number: Column | str, decimals: int = 0) -> Column:
    """Format a number like ``-1,234.50``, rounding half away from zero, with no negative zero."""
    return format_number(F.round(number, decimals), decimals)


def percent(part: Column, total: Column) -> Column:
    """Format ``part / total`` as a percentage with one decimal (half-even); 0.0 if undefined."""
    rate = coalesce(try_divide(part, total) * 100, lit(0.0))
    return call_function("format_number", rate, lit("0.0"))
