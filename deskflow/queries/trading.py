"""P&L, position and price history queries over the booking database."""

from pyspark.sql import DataFrame, SparkSession

from deskflow.functions.trades import is_usable
from deskflow.operators import cost_basis, fx, pnl, positions, prices, risk
from deskflow.operators.measures import with_measures
from deskflow.queries import sql_terms as sql
from deskflow.sources.tables import read_bookings


def _measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_measures(read_bookings(spark, data_dir).filter(is_usable()))


def trade_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each booking's notional and signed gross P&L."""
    pnl_df = pnl.with_trade_pnl(read_bookings(spark, data_dir))
    return pnl_df.select("booking_id", "trade_id", "side", "notional", "gross_pnl")


TRADE_PNL_SQL = f"""
SELECT booking_id, trade_id, side, ({sql.NOTIONAL})::DOUBLE AS notional,
    {sql.SIGN} * notional AS gross_pnl
FROM booked_trades"""


def daily_trader_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative P&L per trader and currency."""
    return pnl.daily_trader_pnl(_measures(spark, data_dir))


DAILY_TRADER_PNL_SQL = f"""
SELECT trader, currency, trade_date, sum({sql.NOTIONAL})::DOUBLE AS total_notional,
    sum({sql.SIGN} * {sql.NOTIONAL})::DOUBLE AS net_pnl,
    sum(net_pnl) OVER (PARTITION BY trader, currency ORDER BY trade_date) AS running_net_pnl,
    count(*) AS booking_count
FROM booked_trades WHERE {sql.is_usable_booking("trader, currency, trade_date")}
GROUP BY trader, currency, trade_date"""


def pnl_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate P&L per trader, with subtotals per asset class and per currency."""
    return pnl.pnl_rollup(_measures(spark, data_dir))


PNL_ROLLUP_SQL = f"""
SELECT CASE WHEN trader IS NOT NULL THEN 'trader' WHEN asset_class IS NOT NULL THEN 'asset_class'
    ELSE 'currency' END AS detail, currency, asset_class, trader,
    sum({sql.NOTIONAL})::DOUBLE AS total_notional,
    sum({sql.SIGN} * {sql.NOTIONAL})::DOUBLE AS net_pnl,
    count(*) AS booking_count, count(DISTINCT symbol) AS symbol_count
FROM booked_trades WHERE {sql.is_usable_booking("currency, asset_class, trader")}
GROUP BY currency, ROLLUP (asset_class, trader)"""


def marked_position_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trader's cash P&L plus open positions marked at the firm's last traded price."""
    return pnl.marked_position_pnl(_measures(spark, data_dir))


MARKED_POSITION_PNL_SQL = f"""
SELECT trader, symbol, currency, sum({sql.SIGN} * quantity)::BIGINT AS net_position,
    -sum({sql.SIGN} * {sql.NOTIONAL})::DOUBLE AS net_cash, mark::DOUBLE AS mark_price,
    net_position * mark_price AS market_value,
    sum({sql.SIGN} * quantity * (mark::DECIMAL(38, 6) - price))::DOUBLE AS total_pnl
FROM (
    SELECT *, first_value(price) OVER (PARTITION BY symbol, currency
        ORDER BY trade_date DESC, booked_at DESC, booking_id DESC) AS mark
    FROM booked_trades WHERE {sql.is_usable_booking("trader, symbol, currency, trade_date")})
GROUP BY trader, symbol, currency, mark"""


def fifo_realised_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised P&L per closing trade using FIFO lot matching."""
    return cost_basis.fifo_realised_pnl(read_bookings(spark, data_dir))


FIFO_REALISED_PNL_SQL = f"""
WITH lots AS (
    SELECT *, (trade_date, booked_at, booking_id) AS turn, sum(quantity) OVER (
        PARTITION BY trader, symbol, currency, side ORDER BY trade_date, booked_at, booking_id
    ) AS upto
    FROM booked_trades WHERE {sql.is_usable_booking("trader, symbol, currency, trade_date")}),
matches AS (
    SELECT if(b.turn > s.turn, b.booking_id, s.booking_id) AS closer,
        s.price::DECIMAL(38, 6) - b.price AS gain,
        (least(b.upto, s.upto) - greatest(b.upto - b.quantity, s.upto - s.quantity))::BIGINT
            AS units
    FROM lots b JOIN lots s USING (trader, symbol, currency)
    WHERE b.side = 'Buy' AND s.side = 'Sell')
SELECT closer AS booking_id, sum(units)::BIGINT AS closed_qty, count(*) AS lot_count,
    sum(units * gain)::DOUBLE AS realised_pnl
FROM matches WHERE units > 0 GROUP BY closer"""


def average_cost_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's final moving average cost and its realised P&L."""
    return cost_basis.average_cost_pnl(read_bookings(spark, data_dir))


def usd_pnl_by_trader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute USD P&L per trader, using as-of daily rates from the firm's own FX trades."""
    return fx.usd_pnl_by_trader(read_bookings(spark, data_dir))


USD_PNL_BY_TRADER_SQL = f"""
WITH used AS (
    SELECT *, quantity * price::DOUBLE AS amount FROM booked_trades
    WHERE {sql.is_usable_booking("currency, trade_date")} AND price > 0),
rates AS (
    SELECT code, trade_date, sum(if(symbol = code || 'USD', amount, quantity))
        / sum(if(symbol = code || 'USD', quantity, amount)) AS daily_rate
    FROM used JOIN (SELECT DISTINCT currency AS code FROM used)
        ON symbol IN (code || 'USD', 'USD' || code)
    WHERE asset_class = 'FX' GROUP BY code, trade_date),
converted AS (
    SELECT used.*, if(currency = 'USD', 1, daily_rate) AS rate
    FROM used ASOF LEFT JOIN rates ON currency = code AND used.trade_date >= rates.trade_date)
SELECT trader, coalesce(sum(amount * rate), 0) AS total_notional_usd,
    coalesce(sum({sql.SIGN} * amount * rate), 0) AS net_pnl_usd,
    count(rate) AS converted_count, count(*) - count(rate) AS unconverted_count
FROM converted WHERE trader IS NOT NULL GROUP BY trader"""


def usd_rates_via_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the daily USD rate per currency, using cross rates where needed."""
    return fx.usd_rates_via_crosses(read_bookings(spark, data_dir))


def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cash inflows and outflows per currency, including both legs of each FX trade."""
    return fx.currency_exposure(read_bookings(spark, data_dir))


CURRENCY_EXPOSURE_SQL = f"""
WITH used AS (
    SELECT * FROM booked_trades
    WHERE {sql.is_usable_booking("currency")} AND status IS DISTINCT FROM 'Cancelled'),
legs AS (
    SELECT currency, -{sql.SIGN} * {sql.NOTIONAL} AS amount FROM used
    UNION ALL
    SELECT symbol[:3], {sql.SIGN} * quantity FROM used
    WHERE asset_class = 'FX' AND symbol SIMILAR TO '[A-Z]{{6}}' AND symbol[:3] <> symbol[4:])
SELECT currency, sum(greatest(amount, 0))::DOUBLE AS received,
    sum(greatest(-amount, 0))::DOUBLE AS paid, sum(amount)::DOUBLE AS net_amount,
    count(*) AS leg_count
FROM legs GROUP BY currency"""


def daily_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's daily firm-wide opening and closing positions."""
    return positions.daily_position_history(_measures(spark, data_dir))


DAILY_POSITION_HISTORY_SQL = f"""
SELECT {sql.INSTRUMENT}, trade_date,
    (sum(net_position) OVER so_far - net_position)::BIGINT AS opening_position, buy_qty, sell_qty,
    (sum(net_position) OVER so_far)::BIGINT AS closing_position
FROM (
    SELECT {sql.INSTRUMENT}, trade_date, {sql.POSITION} FROM booked_trades
    WHERE {sql.is_usable_booking(sql.INSTRUMENT)} AND trade_date IS NOT NULL
    GROUP BY {sql.INSTRUMENT}, trade_date)
WINDOW so_far AS (PARTITION BY {sql.INSTRUMENT} ORDER BY trade_date)"""


def month_end_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time positions at each month end, as known now and as booked at the time."""
    return positions.month_end_positions(_measures(spark, data_dir))


MONTH_END_POSITIONS_SQL = f"""
WITH used AS (SELECT * FROM booked_trades WHERE {sql.is_usable_booking(sql.INSTRUMENT)})
SELECT as_of_date, {sql.INSTRUMENT}, sum({sql.SIGN} * quantity)::BIGINT AS net_position,
    sum(if({sql.utc_day("booked_at")} <= as_of_date, {sql.SIGN} * quantity, 0))::BIGINT
        AS known_position
FROM used JOIN (SELECT DISTINCT last_day(trade_date) AS as_of_date FROM used)
    ON trade_date <= as_of_date
GROUP BY ALL"""


def top_positions_per_trader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three open positions per trader and currency, with their share of the book."""
    return positions.top_positions_per_trader(_measures(spark, data_dir))


TOP_POSITIONS_PER_TRADER_SQL = f"""
SELECT trader, currency,
    row_number() OVER (book ORDER BY abs(net_position) DESC, symbol)::INTEGER AS position,
    symbol, net_position, abs(net_position) / sum(abs(net_position)) OVER book AS unit_share
FROM (
    SELECT trader, currency, symbol, {sql.POSITION} FROM booked_trades
    WHERE {sql.is_usable_booking("trader, currency, symbol")} GROUP BY trader, currency, symbol)
WHERE net_position <> 0
WINDOW book AS (PARTITION BY trader, currency) QUALIFY position <= 3"""


def daily_symbol_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily OHLC bars and volume-weighted average prices from the firm's own trades."""
    return prices.daily_symbol_prices(read_bookings(spark, data_dir))


DAILY_SYMBOL_PRICES_SQL = f"""
SELECT symbol, currency, trade_date,
    first(price ORDER BY booked_at, booking_id)::DOUBLE AS open_price,
    max(price)::DOUBLE AS high_price, min(price)::DOUBLE AS low_price,
    last(price ORDER BY booked_at, booking_id)::DOUBLE AS close_price,
    sum(quantity)::BIGINT AS volume, sum({sql.NOTIONAL})::DOUBLE / volume AS average_price,
    lag(close_price) OVER (PARTITION BY symbol, currency ORDER BY trade_date) AS previous_close
FROM booked_trades
WHERE quantity > 0 AND price > 0 AND {sql.all_not_null("symbol, currency, trade_date")}
GROUP BY symbol, currency, trade_date"""


def trader_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-day 95% historical VaR of open positions per trader and currency."""
    return risk.value_at_risk(read_bookings(spark, data_dir))


TRADER_VALUE_AT_RISK_SQL = f"""
WITH used AS (
    FROM booked_trades WHERE {sql.is_usable_booking("trader, symbol, currency, trade_date")} AND price > 0),
prices AS (
    SELECT symbol, currency, trade_date, median(price::DOUBLE) AS daily,
        daily / lag(daily) OVER by_day - 1 AS change,
        last(daily) OVER (by_day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS last_price
    FROM used GROUP BY symbol, currency, trade_date
    WINDOW by_day AS (PARTITION BY symbol, currency ORDER BY trade_date)),
scenarios AS (
    SELECT DISTINCT trade_date FROM used WHERE trade_date > (SELECT min(trade_date) FROM used)),
held AS (
    SELECT trader, symbol, currency, sum({sql.SIGN} * quantity) * any_value(last_price) AS worth
    FROM used JOIN prices USING (symbol, currency, trade_date)
    GROUP BY trader, symbol, currency HAVING worth <> 0),
losses AS (
    SELECT trader, currency, -sum(worth * coalesce(change, 0)) AS loss
    FROM (FROM held, scenarios) LEFT JOIN prices USING (symbol, currency, trade_date)
    GROUP BY trader, currency, trade_date
    QUALIFY row_number() OVER (PARTITION BY trader, currency ORDER BY loss DESC)
        <= ceil((SELECT count(*) FROM scenarios) / 20))
SELECT trader, currency, gross_value, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM (SELECT trader, currency, sum(abs(worth)) AS gross_value FROM held GROUP BY trader, currency)
    LEFT JOIN losses USING (trader, currency)
GROUP BY trader, currency, gross_value"""
