"""Column expressions for typed trades.

They preserve the type of ``price``: double for cleaned file lines, exact decimal for bookings.
"""

from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, nullif, when

from deskflow.schema import SIDES

_MILLIONTH = Decimal("0.000001")


def notional() -> Column:
    """Return the notional value: quantity times price."""
    return col("quantity") * col("price")


def amount_for_side(side: str, amount: Column) -> Column:
    """Return ``amount`` for trades whose side exactly matches ``side``, otherwise null."""
    return when(col("side") == side, amount)


def signed_amount(amount: Column) -> Column:
    """Return ``amount`` for a Buy, ``-amount`` for a Sell and null for any other side."""
    return amount_for_side("Buy", amount).when(col("side") == "Sell", -amount)


def total(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def all_not_null(*columns: str) -> Column:
    """Return whether all ``columns`` are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns), lit(True))


def is_usable(*required: str) -> Column:
    """Return whether a trade affects a position: a priced Buy or Sell with positive quantity."""
    return (
        col("side").isin(*SIDES)
        & (col("quantity") > 0)
        & all_not_null("price", *required)
    )


def is_cancelled() -> Column:
    """Return whether a trade's status is Cancelled; false for a null status."""
    return col("status").eqNullSafe("Cancelled")


def has_volume(*required: str) -> Column:
    """Return whether a trade counts as market volume: positive quantity and price, on any side."""
    return (col("quantity") > 0) & (col("price") > 0) & all_not_null(*required)


def truncated_price(amount: Column, quantity: Column) -> Column:
    """Return decimal ``amount`` per unit, truncated to six decimal places; null for zero quantity.

    Decimal division rounds its last digit, so rounding again for display can wrongly round up a
    value just below the midpoint. A truncated quotient rounds the same way as the exact one.
    """
    divisor = nullif(quantity, lit(0))
    integer_part = call_function("div", amount, divisor)
    millionths = call_function("div", (amount % divisor) * 1_000_000, divisor)
    return integer_part + millionths * lit(_MILLIONTH)
