"""DuckDB SQL fragments shared by the SQL versions of the queries."""

from collections.abc import Iterable

from deskflow.schema import REQUIRED_FIELDS, TEXT_FIELDS, TRADE_FIELDS

FIELDS = ", ".join(TRADE_FIELDS)
INSTRUMENT = "symbol, asset_class, currency"
# Cast to a wider decimal first, because a product of 18-digit decimals would overflow.
NOTIONAL = "quantity * price::DECIMAL(38, 6)"
SIGN = "CASE side WHEN 'Buy' THEN 1 WHEN 'Sell' THEN -1 END"


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]"
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def is_blank(expr: str) -> str:
    """Return a predicate matching non-null strings that are empty after trimming."""
    return f"coalesce({strip(expr)} = '', false)"


def number(expr: str) -> str:
    """Return SQL that parses a string as a double, yielding null if it is invalid."""
    value = f"try_cast({strip(expr)} AS DOUBLE)"
    return rf"""CASE
        WHEN regexp_full_match({strip(expr)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite({value}) THEN {value}
        WHEN regexp_full_match({strip(expr)}, '(?i)[+-]?inf(inity)?') THEN {value} END"""


def to_exact_bigint(expr: str) -> str:
    """Return SQL that casts a double to a bigint, yielding null if the cast is not exact."""
    return f"CASE WHEN {expr} = floor({expr}) THEN try_cast({expr} AS BIGINT) END"


def day(expr: str) -> str:
    """Return SQL that parses a string as a date, yielding null if it is invalid."""
    return f"""CASE
        WHEN regexp_full_match({strip(expr)}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}( 00:00:00)?')
            AND {strip(expr)} NOT LIKE '0000%' THEN try_cast({strip(expr)} AS DATE) END"""


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the seconds elapsed between two timestamps."""
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def weekdays_between(start: str, end: str) -> str:
    """Return SQL that counts the weekdays in ``(start, end]`` by enumerating the dates."""
    days = f"generate_series({start} + 1, {end}, INTERVAL 1 DAY)"
    return f"len([d FOR d IN {days} IF isodow(d) <= 5])::INTEGER"


def all_not_null(columns: str) -> str:
    """Return a predicate requiring all of the comma-separated columns to be non-null."""
    return " AND ".join(f"{name.strip()} IS NOT NULL" for name in columns.split(","))


def is_usable_booking(columns: str) -> str:
    """Return a predicate for buys and sells with quantity > 0 and non-null price and columns."""
    return f"side IN ('Buy', 'Sell') AND quantity > 0 AND {all_not_null(f'price, {columns}')}"


def side_total(side: str, amount: str, sql_type: str) -> str:
    """Return SQL that sums ``amount`` for one trade side, defaulting to 0."""
    return f"coalesce(sum({amount}) FILTER (side = '{side}'), 0)::{sql_type}"


def stripped(fields: Iterable[str]) -> str:
    """Return a select list that trims whitespace from each field."""
    return ", ".join(f"{strip(field)} AS {field}" for field in fields)


POSITION = f"""{side_total("Buy", "quantity", "BIGINT")} AS buy_qty,
    {side_total("Sell", "quantity", "BIGINT")} AS sell_qty,
    buy_qty - sell_qty AS net_position"""
AVERAGE_PRICES = """
    sum(quantity * price::DOUBLE) FILTER (side = 'Buy') / buy_qty AS avg_buy_price,
    sum(quantity * price::DOUBLE) FILTER (side = 'Sell') / sell_qty AS avg_sell_price"""


def _concat_reasons(conditions: dict[str, str]) -> str:
    cases = (
        f"CASE WHEN {expr} THEN '|REJECT:{reason}' END"
        for reason, expr in conditions.items()
    )
    return f"concat({', '.join(cases)})"


def build_validation_ctes(
    source_table: str = "raw_trades", repeat_key: str = "trade_id"
) -> str:
    """Build the CTEs ``judged`` (all lines with validation flags) and ``valid`` (typed trades)."""
    field_rules = {f"missing_{field}": is_blank(field) for field in REQUIRED_FIELDS} | {
        "invalid_side": f"coalesce({strip('side')} NOT IN ('Buy', 'Sell', ''), true)",
        "non_numeric_quantity": f"units IS NULL AND NOT {is_blank('quantity')}",
        "non_numeric_price": f"unit_price IS NULL AND NOT {is_blank('price')}",
        "non_positive_quantity": "units <= 0",
        "settlement_before_trade_date": "settles < traded",
        "non_integral_quantity": f"units > 0 AND {to_exact_bigint('units')} IS NULL",
    }
    duplicate_rules = {
        "exact_duplicate": "copy_no > 1",
        "duplicate_trade_id": "use_no > 1",
    }
    typed_exprs = {
        "trade_date": "traded",
        "settlement_date": "settles",
        "price": "unit_price",
    }
    typed_exprs["quantity"] = to_exact_bigint("units")
    cleaned = ", ".join(
        f"{typed_exprs.get(name, strip(name))} AS {name}" for name in TEXT_FIELDS
    )
    return f"""
    parsed AS (
        SELECT *, {number("quantity")} AS units, {number("price")} AS unit_price,
            {day("trade_date")} AS traded, {day("settlement_date")} AS settles,
            row_number() OVER (PARTITION BY source_file, {FIELDS}, notes ORDER BY line_no)
                AS copy_no,
            row_number() OVER (PARTITION BY {repeat_key} ORDER BY source_file, line_no) AS use_no
        FROM {source_table}),
    judged AS (
        SELECT *, {_concat_reasons(field_rules)} AS faults,
            {_concat_reasons(duplicate_rules)} || faults AS validation_issues,
            validation_issues = '' AS is_valid,
            is_valid AND ({is_blank("broker")} OR {is_blank("settlement_date")} OR coalesce(
                {strip("asset_class")} NOT IN ('Equity', 'FX', 'Fixed Income'), true))
                AS has_warning
        FROM parsed),
    valid AS (
        SELECT source_file, line_no, received_at, {cleaned}, units * unit_price AS notional
        FROM judged WHERE is_valid)"""


VALIDATION_CTES = build_validation_ctes()

CORRECTED_BOOK_CTES = f"""
    last_change AS (
        SELECT * FROM trade_corrections QUALIFY row_number() OVER (
            PARTITION BY booking_id ORDER BY changed_at DESC, correction_id DESC) = 1),
    corrected AS (
        SELECT booking_id, {FIELDS}, NULL::BIGINT AS correction_id
        FROM booked_trades ANTI JOIN last_change USING (booking_id)
        UNION ALL
        SELECT booking_id, {FIELDS}, correction_id
        FROM last_change WHERE change_kind <> 'cancel')"""

# Gold dataset -> (columns that must be non-null for a trade to be included, grouping key).
GOLD_KEYS = {
    "pnl_by_symbol": (INSTRUMENT, INSTRUMENT),
    "pnl_by_trader": ("trader", "trader"),
    "pnl_summary": ("asset_class, currency", "asset_class, currency"),
    "net_positions": (f"{INSTRUMENT}, trader", INSTRUMENT),
    "position_snapshot": (f"{INSTRUMENT}, trader", INSTRUMENT),
}


def gold_dataset_counts(trades_table: str) -> str:
    """Return SQL for the ``row_count`` and total ``trade_count`` of each gold dataset."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS dataset, count(DISTINCT ({key})) AS row_count,
            count(trade_id) AS trade_count FROM {trades_table} WHERE {all_not_null(required)}"""
        for name, (required, key) in GOLD_KEYS.items()
    )


RECONCILIATION_COLUMNS = """
    valid_count + rejected_count AS silver_total,
    bronze_count - silver_total AS unaccounted,
    unaccounted = 0 AS passed,
    CASE WHEN passed THEN format(
        'PASS — all {:,} bronze rows accounted for ({:,} valid / {:,} rejected, '
        || '{:.1f}% valid rate).', bronze_count, valid_count, rejected_count,
        if(bronze_count = 0, 0, valid_count / bronze_count * 100))
    ELSE format('FAIL — {:,} bronze rows but only {:,} silver rows ({:,} unaccounted).',
        bronze_count, silver_total, unaccounted) END AS message"""
