"""P&L, position and reconciliation queries over the archived raw trades."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, least

from deskflow.operators import gold, names, pnl, positions, reconciliation
from deskflow.operators.measures import with_measures
from deskflow.operators.validation import valid_trades
from deskflow.plans.batch import run_gold, run_silver
from deskflow.plans.config import BronzeConfig, GoldConfig, RunConfig, SilverConfig
from deskflow.plans.layers import rebuild_tables
from deskflow.plans.withdrawal import withdraw_files
from deskflow.queries import sql_terms as sql
from deskflow.runtime import new_scratch_path
from deskflow.schema import REQUIRED_FIELDS
from deskflow.sinks.datasets import CatalogSchema, ParquetFolder
from deskflow.sources.tables import read_bookings, read_lines, read_lines_to_parse


def _read_valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_trades(read_lines_to_parse(spark, data_dir))


def _compute_position_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.gold_totals(_read_valid_trades(spark, data_dir), outputs=["positions"])


def pnl_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buy, sell and net notional per instrument; net is Sell minus Buy."""
    return pnl.pnl_by_symbol(with_measures(_read_valid_trades(spark, data_dir)))


PNL_BY_SYMBOL_SQL = f"""
WITH {sql.VALIDATION_CTES}
SELECT {sql.INSTRUMENT},
    {sql.side_total("Buy", "notional", "DOUBLE")} AS buy_notional,
    {sql.side_total("Sell", "notional", "DOUBLE")} AS sell_notional,
    buy_notional + sell_notional AS total_notional, sell_notional - buy_notional AS net_pnl,
    count(trade_id) AS trade_count
FROM valid WHERE {sql.all_not_null(sql.INSTRUMENT)} GROUP BY {sql.INSTRUMENT}"""


def _gross_pnl_sql(group_keys: str) -> str:
    return f"""
WITH {sql.VALIDATION_CTES}
SELECT {group_keys}, sum(notional) AS total_notional, sum({sql.SIGN} * notional) AS net_pnl,
    count(trade_id) AS trade_count
FROM valid WHERE {sql.all_not_null(group_keys)} GROUP BY {group_keys}"""


def pnl_by_trader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and net notional per trader; net is Buy minus Sell."""
    return pnl.pnl_by_trader(with_measures(_read_valid_trades(spark, data_dir)))


PNL_BY_TRADER_SQL = _gross_pnl_sql("trader")


def pnl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and net notional per asset class and currency; net is Buy minus Sell."""
    return pnl.pnl_summary(with_measures(_read_valid_trades(spark, data_dir)))


PNL_SUMMARY_SQL = _gross_pnl_sql("asset_class, currency")


def top_pnl_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five instruments with the largest absolute net P&L."""
    return pnl.top_pnl_symbols(with_measures(_read_valid_trades(spark, data_dir)))


TOP_PNL_SYMBOLS_SQL = f"""
SELECT row_number() OVER (ORDER BY -abs(net_pnl), {sql.INSTRUMENT})::INTEGER AS position,
    {sql.INSTRUMENT}, net_pnl, trade_count
FROM ({PNL_BY_SYMBOL_SQL}) QUALIFY position <= 5"""


def positions_by_trader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trader's position per instrument, with quantity-weighted average prices."""
    return positions.positions_by_trader(
        with_measures(_read_valid_trades(spark, data_dir))
    )


POSITIONS_BY_TRADER_SQL = f"""
WITH {sql.VALIDATION_CTES}
SELECT {sql.INSTRUMENT}, trader, {sql.POSITION}, {sql.AVERAGE_PRICES},
    count(trade_id) AS trade_count
FROM valid WHERE {sql.all_not_null(sql.INSTRUMENT)} AND trader IS NOT NULL
GROUP BY {sql.INSTRUMENT}, trader"""


def position_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return firm-wide net positions, with the latest trade date as the as-of date."""
    return positions.position_snapshot(_compute_position_totals(spark, data_dir))


POSITION_SNAPSHOT_SQL = f"""
WITH {sql.VALIDATION_CTES}
SELECT {sql.INSTRUMENT}, {sql.POSITION}, count(trade_id) AS trade_count,
    (SELECT max(trade_date) FROM valid) AS as_of_date
FROM valid WHERE {sql.all_not_null(sql.INSTRUMENT)} AND trader IS NOT NULL GROUP BY {sql.INSTRUMENT}"""


def net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return firm-wide net positions per instrument."""
    return positions.net_positions(with_measures(_read_valid_trades(spark, data_dir)))


NET_POSITIONS_SQL = f"SELECT * EXCLUDE as_of_date FROM ({POSITION_SNAPSHOT_SQL})"


def positions_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full position snapshot, ranked by absolute net position."""
    return positions.positions_ranked(_compute_position_totals(spark, data_dir))


POSITIONS_RANKED_SQL = f"""
SELECT {sql.INSTRUMENT}, net_position, as_of_date,
    rank() OVER (ORDER BY abs(net_position) DESC) AS size_rank
FROM ({POSITION_SNAPSHOT_SQL})"""


def counterparty_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traded notional per counterparty and currency, combining name variants."""
    groups_df = names.counterparty_name_groups(read_lines(spark, data_dir))
    return names.counterparty_turnover(
        with_measures(_read_valid_trades(spark, data_dir)), groups_df
    )


def gold_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid trades that each gold dataset includes and silently excludes."""
    totals_df = gold.gold_totals(_read_valid_trades(spark, data_dir))
    return reconciliation.gold_control_totals(
        gold.total_trade_count(totals_df), gold.gold_datasets(totals_df)
    )


GOLD_CONTROL_TOTALS_SQL = f"""
WITH {sql.VALIDATION_CTES}
SELECT dataset, valid_count, trade_count, valid_count - trade_count AS uncounted
FROM (SELECT *, (SELECT count(*) FROM valid) AS valid_count FROM ({sql.gold_dataset_counts("valid")}))"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze and silver, then reconcile their row counts to verify that no rows were lost."""
    output_dir = new_scratch_path(spark, "layers")
    bronze_df = (
        ParquetFolder(output_dir)
        .write("bronze_trades", read_lines(spark, data_dir))
        .rows
    )
    silver = run_silver(
        bronze_df, SilverConfig(output_dir, fail_on_validation_error=False)
    ).datasets
    return reconciliation.layer_reconciliation(
        bronze_df, silver["valid_trades"].rows, silver["rejected_trades"].rows
    )


LAYER_RECONCILIATION_SQL = f"""
WITH {sql.VALIDATION_CTES}
SELECT *, {sql.RECONCILIATION_COLUMNS} FROM (
    SELECT count(*) AS bronze_count, count(*) FILTER (is_valid) AS valid_count,
        count(*) FILTER (NOT is_valid) AS rejected_count
    FROM judged)"""


def catalog_tables_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine catalog tables in a new schema, then check that none is empty."""
    schema = CatalogSchema(
        f"trading_{uuid.uuid4().hex}", new_scratch_path(spark, "catalog")
    )
    return rebuild_tables(read_lines(spark, data_dir), schema)


CATALOG_TABLES_RUN_SQL = f"""
WITH {sql.VALIDATION_CTES},
counts AS (
    SELECT 'bronze_trades' AS table_name, count(*) AS row_count FROM judged
    UNION ALL SELECT 'silver_valid', count(*) FROM valid
    UNION ALL SELECT 'silver_rejected', count(*) FROM judged WHERE NOT is_valid
    UNION ALL SELECT 'silver_warnings', count(*) FROM judged WHERE has_warning
    UNION ALL SELECT 'gold_' || dataset, row_count FROM ({sql.gold_dataset_counts("valid")}))
SELECT *, row_count = 0 AS is_empty, min(row_count) OVER () > 0 AS passed FROM counts"""


def withdraw_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all layers, roll back files missing a required column, and return the changes."""
    output_dir = new_scratch_path(spark, "layers")
    config = RunConfig(
        bronze=BronzeConfig(f"{output_dir}/bronze"),
        silver=SilverConfig(f"{output_dir}/silver", fail_on_validation_error=False),
        gold=GoldConfig(f"{output_dir}/gold", report_format=None),
    )
    raw_df = read_lines(spark, data_dir)
    bronze_df = (
        ParquetFolder(config.bronze.output_path).write("bronze_trades", raw_df).rows
    )
    run_gold(
        run_silver(bronze_df, config.silver).datasets["valid_trades"].rows, config.gold
    )
    min_non_null_count = least(*map(count, REQUIRED_FIELDS)).alias("least")
    file_counts_df = bronze_df.groupBy("source_file").agg(min_non_null_count)
    return withdraw_files(spark, config, file_counts_df.filter("least = 0"))


WITHDRAW_LOADED_FILES_SQL = f"""
WITH remaining AS (
    SELECT * FROM raw_trades WHERE source_file IN (
        SELECT source_file FROM raw_trades GROUP BY source_file
        HAVING least({", ".join(f"count({field})" for field in REQUIRED_FIELDS)}) > 0)),
earlier AS (WITH {sql.VALIDATION_CTES} SELECT source_file, line_no, trade_id, is_valid FROM judged),
later AS (WITH {sql.build_validation_ctes("remaining")} SELECT source_file, line_no, is_valid FROM judged)
SELECT source_file, line_no, trade_id, if(earlier.is_valid, 'valid', 'rejected') AS old_state,
    CASE later.is_valid WHEN true THEN 'valid' WHEN false THEN 'rejected' ELSE 'withdrawn' END
        AS new_state
FROM earlier LEFT JOIN later USING (source_file, line_no) WHERE old_state <> new_state"""


def files_to_book_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciliation breaks between the files' valid trades and the booking database."""
    return reconciliation.files_to_book_reconciliation(
        _read_valid_trades(spark, data_dir), read_bookings(spark, data_dir)
    )


FILES_TO_BOOK_RECONCILIATION_SQL = f"""
WITH {sql.VALIDATION_CTES},
filed AS (
    SELECT DISTINCT ON (trade_id) * FROM valid WHERE trade_id <> ''
    ORDER BY source_file DESC, line_no DESC),
booked AS (
    SELECT DISTINCT ON (trade_id) * FROM (
        SELECT * REPLACE ({sql.stripped(["trade_id", "symbol", "side", "currency"])})
        FROM booked_trades)
    WHERE trade_id <> '' ORDER BY booking_id DESC),
pairs AS (
    SELECT trade_id, booking_id, line_no, [name FOR name IN [
        if(f.trade_date IS DISTINCT FROM b.trade_date, 'trade_date', NULL),
        if(f.symbol IS DISTINCT FROM b.symbol, 'symbol', NULL),
        if(f.side IS DISTINCT FROM b.side, 'side', NULL),
        if(f.quantity IS DISTINCT FROM b.quantity, 'quantity', NULL),
        if(abs(f.price - b.price::DOUBLE) <= 5.0001e-7, NULL, 'price'),
        if(f.currency IS DISTINCT FROM b.currency, 'currency', NULL)
    ] IF name IS NOT NULL AND line_no IS NOT NULL AND booking_id IS NOT NULL] AS differing_fields
    FROM filed f FULL JOIN booked b USING (trade_id))
SELECT trade_id, CASE WHEN booking_id IS NULL THEN 'files_only' WHEN line_no IS NULL
    THEN 'book_only' WHEN len(differing_fields) > 0 THEN 'differs' END AS break_kind,
    booking_id, differing_fields
FROM pairs WHERE break_kind IS NOT NULL"""
