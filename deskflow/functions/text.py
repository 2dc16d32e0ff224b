"""Parsing and normalization of trade fields: whitespace, numbers, dates and title case.

Spark's built-in ``trim`` and casts differ slightly from these rules: ``trim`` leaves tabs and
non-breaking spaces, and casts accept ``5d``, ``nan`` or ``2026-03`` as valid. These expressions
never fail on malformed input, with or without ANSI mode.

They run on every field of every line, so each tries a fast path on the raw value and only trims and
fully parses unusual ones. They are built as SQL strings, which reach the JVM in a single call, and
are memoized because streams and batch loops request the same expressions repeatedly.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    initcap,
    lit,
    regexp_extract_all,
    transform,
)

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL = r"^[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_SHORT_DECIMAL = r"^[0-9]{1,18}+\.?+[0-9]{0,18}+\z"
_SHORT_WHOLE = r"^[0-9]{1,18}+\z"
_INFINITY = r"^[+-]?(?i:inf|infinity)\z"
_DATE = r"^(?!0000)[0-9]{4}-[0-9]{1,2}+-[0-9]{1,2}+(?: 00:00:00)?+\z"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def quoted(column: str) -> str:
    """Backtick-quote a column name so that it is safe in SQL, even with dots or spaces."""
    return "`" + column.replace("`", "``") + "`"


def _trim_sql(expr: str) -> str:
    return f"btrim({expr}, '{WHITE_SPACE}')"


def _with_stripped_sql(expr: str, body: str) -> str:
    """Build SQL that evaluates ``body`` with ``bare`` bound to the trimmed value of ``expr``.

    The lambda also excludes the operator from whole-stage code generation. Fused into one method,
    a line's rules would exceed the JVM's JIT compilation size limit and run interpreted.
    """
    return f"transform(array({_trim_sql(expr)}), bare -> {body})[0]"


def _starts_with_visible_ascii(expr: str) -> str:
    return f"({expr} >= '!' AND {expr} < '~')"


def _parse_number_sql(expr: str) -> str:
    slow_path = f"""CASE
        WHEN bare RLIKE r'{_DECIMAL}' AND abs(try_cast(bare AS DOUBLE)) < double('inf')
            OR bare RLIKE r'{_INFINITY}' THEN try_cast(bare AS DOUBLE)
    END"""
    is_simple = f"{expr} RLIKE r'{_SHORT_DECIMAL}'"
    return f"if({is_simple}, try_cast({expr} AS DOUBLE), {_with_stripped_sql(expr, slow_path)})"


@cache
def strip(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    expr = quoted(column)
    last_byte = f"string(substring(binary({expr}), -1))"
    is_trimmed = f"{_starts_with_visible_ascii(expr)} AND {_starts_with_visible_ascii(last_byte)}"
    return F.expr(f"if({is_trimmed}, {expr}, {_trim_sql(expr)})")


def strip_values(column: str) -> Column:
    """Trim every string value in a map column."""
    return F.expr(
        f"transform_values({quoted(column)}, (name, text) -> {_trim_sql('text')})"
    )


@cache
def is_blank(column: str) -> Column:
    """Return whether the string is empty after trimming. Null counts as missing, not blank."""
    expr = quoted(column)
    return F.expr(
        f"NOT ({_starts_with_visible_ascii(expr)} <=> true) AND {_trim_sql(expr)} <=> ''"
    )


@cache
def to_number(column: str) -> Column:
    """Parse ASCII decimal notation or infinity as a double, returning null if invalid."""
    return F.expr(_parse_number_sql(quoted(column)))


@cache
def to_whole(column: str) -> Column:
    """Parse a string as a bigint, returning null if it is invalid, fractional or out of range.

    The digits are checked directly, because casting to double could round away a long fraction.
    """
    expr = quoted(column)
    digits = "replace(regexp_extract(bare, r'^[+-]?[0.]*([0-9.]*)'), '.')"
    exponent = "coalesce(regexp_substr(bare, r'(?<=[eE]).+'), '0')"
    scale = "length(regexp_extract(bare, r'[.]([0-9]*)'))"
    width = f"try_cast({exponent} AS DOUBLE) + length({digits}) - {scale}"
    slow_path = f"""CASE
        WHEN NOT bare RLIKE r'{_DECIMAL}' THEN NULL
        WHEN {digits} = '' THEN 0
        WHEN {width} >= length(trim(TRAILING '0' FROM {digits})) AND {width} <= 19
            THEN try_cast(rpad({digits}, int({width}), '0') AS BIGINT) * if(bare LIKE '-%', -1, 1)
    END"""
    is_simple = f"{expr} RLIKE r'{_SHORT_WHOLE}'"
    return F.expr(
        f"if({is_simple}, try_cast({expr} AS BIGINT), {_with_stripped_sql(expr, slow_path)})"
    )


@cache
def to_date(column: str) -> Column:
    """Parse a year-month-day string with an optional midnight time as a date; null if invalid."""

    def parse_sql(expr: str, fallback: str) -> str:
        return f"if({expr} RLIKE r'{_DATE}', try_cast({expr} AS DATE), {fallback})"

    return F.expr(
        parse_sql(
            quoted(column),
            _with_stripped_sql(quoted(column), parse_sql("bare", "NULL")),
        )
    )


def title_case(text: Column) -> Column:
    """Capitalize each run of cased letters; ``initcap`` alone only splits words on spaces."""
    runs = regexp_extract_all(text, lit(f"[{_CASED}]++|[^{_CASED}]++"), 0)
    return array_join(transform(runs, initcap), "")


def holds(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false, so that it can be negated safely."""
    return coalesce(condition, lit(False))
