"""Row-level validation rules, defined as named column conditions.

Hard rules also use the columns added by ``cleaning.parse``. Every condition evaluates to true or
false, never null. To define a new rule, add an entry here.
"""

from collections.abc import Collection, Iterable, Mapping
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, when

from deskflow.functions.text import holds, is_blank, strip
from deskflow.schema import ASSET_CLASSES, REQUIRED_FIELDS, SIDES

REASON_PREFIX = "REJECT:"
REASON_SEPARATOR = "|"


def hard_rules(possibly_missing_cols: Collection[str] = ()) -> dict[str, Column]:
    """Return the rejection conditions, keyed by tag, in the order that reasons are reported.

    A null is not blank, so it passes as a trader but fails the side and numeric checks. For fields
    in ``possibly_missing_cols``, a null means the source lacked the column, and the line is
    rejected for that reason instead.
    """
    rules = {}
    for field in REQUIRED_FIELDS:
        if field in possibly_missing_cols:
            rules[f"missing_column_{field}"] = isnull(field)
        rules[f"missing_{field}"] = is_blank(field)

    def is_populated(field: str) -> Column:
        not_blank = ~is_blank(field)
        return (
            not_blank & isnotnull(field)
            if field in possibly_missing_cols
            else not_blank
        )

    units = col("_units")
    return rules | {
        "invalid_side": ~holds(col("_side").isin(*SIDES)) & is_populated("side"),
        "non_numeric_quantity": units.isNull() & is_populated("quantity"),
        "non_numeric_price": isnull("_price") & is_populated("price"),
        "non_positive_quantity": holds(units <= 0),
        "settlement_before_trade_date": holds(
            col("_settlement_date") < col("_trade_date")
        ),
        "non_integral_quantity": holds(units > 0) & isnull("_quantity"),
    }


def soft_rules() -> dict[str, Column]:
    """Return the warning conditions for valid lines, keyed by tag."""
    is_known_asset_class = holds(strip("asset_class").isin(*ASSET_CLASSES))
    return {
        "missing_broker": is_blank("broker"),
        "missing_settlement_date": is_blank("settlement_date"),
        "unknown_asset_class": ~is_known_asset_class & ~is_blank("asset_class"),
    }


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with a logical OR."""
    return reduce(or_, conditions)


@cache
def is_faulty() -> Column:
    """Check whether the line violates a hard rule. Duplicate checks are not included."""
    return any_of(hard_rules().values())


@cache
def is_doubtful() -> Column:
    """Check whether the line violates a soft rule."""
    return any_of(soft_rules().values())


def reason(tag: str) -> str:
    """Format a tag as it appears in ``validation_issues``."""
    return REASON_SEPARATOR + REASON_PREFIX + tag


def format_reasons(rules: Mapping[str, Column]) -> Column:
    """Concatenate the reasons for all violated ``rules``; the string is empty if there are none."""
    return concat_ws(
        "", *(when(is_violated, reason(tag)) for tag, is_violated in rules.items())
    )
