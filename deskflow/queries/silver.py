"""Silver-layer queries: validation, cleaning and data quality reports for archived trade lines."""

from pyspark.sql import DataFrame, SparkSession

from deskflow.operators import duplicates, line_quality, names, validation
from deskflow.operators.batches import split_by_arrival
from deskflow.operators.cleaning import clean
from deskflow.plans.batch import run_silver
from deskflow.plans.config import SilverConfig
from deskflow.plans.replay import replay_rejected
from deskflow.plans.silver_store import SilverStore
from deskflow.queries import sql_terms as sql
from deskflow.runtime import new_scratch_path
from deskflow.schema import (
    ASSET_CLASSES,
    DATE_FIELDS,
    LINE_KEY,
    NUMBER_FIELDS,
    TRADE_FIELDS,
)
from deskflow.sinks.datasets import ParquetFolder
from deskflow.sources.tables import read_lines, read_lines_to_parse


def _lenient_silver_config(spark: SparkSession) -> SilverConfig:
    return SilverConfig(
        new_scratch_path(spark, "silver"), fail_on_validation_error=False
    )


def validate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reasons, validity flag and warning flag for each raw line."""
    flagged = validation.flag_lines(read_lines(spark, data_dir))
    return flagged.select(*LINE_KEY, *validation.VALIDATION_COLUMNS)


VALIDATE_TRADES_SQL = f"""
WITH {sql.VALIDATION_CTES}
SELECT source_file, line_no, validation_issues, is_valid, has_warning FROM judged"""


def silver_valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver stage and return the stored valid trades."""
    silver = run_silver(read_lines(spark, data_dir), _lenient_silver_config(spark))
    return silver.datasets["valid_trades"].rows.drop("received_at")


# Excludes ingested_at, which depends on when the job runs.
UNSTAMPED_VALID_TRADES_SQL = (
    f"WITH {sql.VALIDATION_CTES} SELECT * EXCLUDE received_at FROM valid"
)


def silver_rejected_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the raw lines that fail validation, with all their rejection reasons."""
    rejected = validation.rejected_lines(
        validation.flag_lines(read_lines(spark, data_dir))
    )
    dataset = ParquetFolder(new_scratch_path(spark, "silver")).write(
        "rejected_trades", rejected
    )
    return dataset.rows.drop("received_at")


SILVER_REJECTED_TRADES_SQL = f"""
WITH {sql.VALIDATION_CTES}
SELECT source_file, line_no, {sql.FIELDS}, notes, validation_issues
FROM judged WHERE NOT is_valid"""


def silver_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver stage and return the stored valid lines that have warnings."""
    silver = run_silver(read_lines(spark, data_dir), _lenient_silver_config(spark))
    return silver.datasets["warnings"].rows.drop("received_at", "notes")


SILVER_WARNINGS_SQL = f"""
WITH {sql.VALIDATION_CTES}
SELECT source_file, line_no, {sql.FIELDS}, validation_issues FROM judged WHERE has_warning"""


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by reason, as listed in the run's error report."""
    return validation.validation_summary(
        validation.flag_lines(read_lines(spark, data_dir))
    )


VALIDATION_SUMMARY_SQL = f"""
WITH {sql.VALIDATION_CTES},
counts AS (
    SELECT reason, count(*) AS line_count, reason || ': ' || line_count || ' row(s)' AS message
    FROM (SELECT unnest(string_split(validation_issues, '|')) AS reason FROM judged)
    WHERE reason <> '' GROUP BY reason)
SELECT *, row_number() OVER (ORDER BY message)::INTEGER AS position FROM counts"""


def warning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines by warning reason, which the warnings dataset does not record."""
    return validation.warning_summary(
        validation.flag_lines(read_lines(spark, data_dir))
    )


WARNING_SUMMARY_SQL = f"""
WITH {sql.VALIDATION_CTES}
SELECT reason, count(*) AS line_count, count(DISTINCT source_file) AS file_count FROM (
    SELECT source_file, unnest([
        if({sql.is_blank("broker")}, 'missing_broker', NULL),
        if({sql.is_blank("settlement_date")}, 'missing_settlement_date', NULL),
        if({sql.strip("asset_class")} IN {ASSET_CLASSES}, NULL, 'unknown_asset_class')]) AS reason
    FROM judged WHERE is_valid)
WHERE reason IS NOT NULL GROUP BY reason"""


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files resent under a different name and map each to its original."""
    return duplicates.resent_files(read_lines(spark, data_dir))


RESENT_FILES_SQL = f"""
SELECT source_file,
    first(source_file) OVER (PARTITION BY content ORDER BY arrival, source_file) AS original_file,
    len(content) AS line_count
FROM (
    SELECT source_file, min(received_at) AS arrival,
        list([line_no::VARCHAR, {sql.FIELDS}, notes] ORDER BY line_no) AS content
    FROM raw_trades GROUP BY source_file)
QUALIFY source_file <> original_file"""


def duplicate_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match duplicate trade IDs to their first occurrence, flagging exact copies and conflicts."""
    return duplicates.duplicate_trade_ids(read_lines(spark, data_dir))


DUPLICATE_TRADE_IDS_SQL = f"""
WITH {sql.VALIDATION_CTES}
SELECT line.source_file, line.line_no, line.trade_id,
    origin.source_file AS first_file, origin.line_no AS first_line_no,
    line.copy_no > 1 AS is_exact_duplicate,
    {" OR ".join(f"line.{name} IS DISTINCT FROM origin.{name}" for name in TRADE_FIELDS)}
        AS differs_from_first
FROM parsed line JOIN parsed origin ON line.trade_id IS NOT DISTINCT FROM origin.trade_id
WHERE line.use_no > 1 AND origin.use_no = 1"""


def clean_without_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every raw line on a best-effort basis so that invalid trades can be inspected."""
    cleaned = clean(read_lines_to_parse(spark, data_dir))
    return cleaned.select(
        *LINE_KEY,
        "trade_id",
        "symbol",
        "side",
        *NUMBER_FIELDS,
        *DATE_FIELDS,
        "notional",
    )


CLEAN_WITHOUT_VALIDATION_SQL = rf"""
WITH {sql.VALIDATION_CTES}
SELECT source_file, line_no, {sql.stripped(["trade_id", "symbol"])},
    array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(
        {sql.strip("side")}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|(?s:.)')], '') AS side,
    {sql.to_exact_bigint("units")} AS quantity, unit_price AS price, traded AS trade_date,
    settles AS settlement_date, {sql.to_exact_bigint("units")} * unit_price AS notional
FROM parsed"""


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, padded, unparseable and distinct values for each trade field."""
    return line_quality.field_quality_profile(read_lines_to_parse(spark, data_dir))


FIELD_QUALITY_PROFILE_SQL = f"""
WITH cells AS (
    SELECT field_name, cell, {sql.strip("cell")} AS bare
    FROM raw_trades UNPIVOT INCLUDE NULLS (cell FOR field_name IN ({sql.FIELDS})))
SELECT field_name,
    count(cells.field_name) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (bare = '') AS blank_count,
    count(*) FILTER (bare NOT IN ('', cell)) AS padded_count,
    CASE WHEN field_name IN {NUMBER_FIELDS}
        THEN count(*) FILTER (bare <> '' AND {sql.number("cell")} IS NULL)
    WHEN field_name IN {DATE_FIELDS}
        THEN count(*) FILTER (bare <> '' AND {sql.day("cell")} IS NULL) END AS unparsed_count,
    count(DISTINCT nullif(bare, '')) AS distinct_count,
    max(length(cell))::INTEGER AS max_length
FROM (SELECT unnest({list(TRADE_FIELDS)}) AS field_name) LEFT JOIN cells USING (field_name)
GROUP BY field_name"""


def file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, rejected, warning and previously seen lines per source file."""
    return line_quality.file_quality_scorecard(read_lines_to_parse(spark, data_dir))


FILE_QUALITY_SCORECARD_SQL = f"""
WITH {sql.VALIDATION_CTES}
SELECT source_file, count(*) AS line_count, count(*) FILTER (is_valid) AS valid_count,
    line_count - valid_count AS rejected_count, count(*) FILTER (has_warning) AS warning_count,
    count(*) FILTER (first_file < source_file) AS seen_before_count,
    valid_count / line_count AS valid_rate
FROM (SELECT *, min(source_file) OVER (PARTITION BY trade_id) AS first_file FROM judged)
GROUP BY source_file"""


def rejected_trade_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which invalid lines were later corrected and resent, and which are unresolved."""
    return line_quality.rejected_trade_follow_up(read_lines_to_parse(spark, data_dir))


REJECTED_TRADE_FOLLOW_UP_SQL = f"""
WITH {sql.VALIDATION_CTES},
named AS (SELECT source_file, line_no, faults, {sql.stripped(["trade_id"])} FROM judged)
SELECT bad.source_file, bad.line_no, bad.trade_id,
    good.source_file AS fixed_file, good.line_no AS fixed_line_no
FROM named bad LEFT JOIN named good ON bad.trade_id = good.trade_id AND good.faults = ''
    AND (good.source_file, good.line_no) > (bad.source_file, bad.line_no)
WHERE bad.faults <> '' AND bad.trade_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY bad.source_file, bad.line_no ORDER BY fixed_file, fixed_line_no) = 1"""


def late_reported_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trades whose file arrived two or more weekdays after the trade date."""
    trades = validation.valid_trades(read_lines_to_parse(spark, data_dir))
    return line_quality.late_reported_trades(trades)


LATE_REPORTED_TRADES_SQL = f"""
WITH {sql.VALIDATION_CTES}
SELECT source_file, line_no, trader, trade_date,
    {sql.weekdays_between("trade_date", sql.utc_day("received_at"))} AS weekdays_late,
    coalesce(settlement_date < {sql.utc_day("received_at")}, false) AS after_settlement
FROM valid WHERE weekdays_late >= 2"""


def counterparty_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each counterparty name variant to the most frequent spelling in its group."""
    return names.counterparty_name_groups(read_lines(spark, data_dir))


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files into the silver table in batches, upserting on trade ID."""
    store = SilverStore(spark, new_scratch_path(spark, "silver-store"))
    batches = split_by_arrival(read_lines(spark, data_dir), "source_file", count=3)
    for batch_index, batch_df in enumerate(batches):
        store.load(batch_df, f"load-{batch_index}")
    output_columns = ("symbol", "side", "status", "quantity", "price")
    return store.trades.read().select("trade_id", *LINE_KEY, *output_columns)


SILVER_UPSERT_SQL = f"""
WITH {sql.build_validation_ctes(repeat_key="source_file, trade_id")}
SELECT trade_id, source_file, line_no, symbol, side, status, quantity, price
FROM valid WHERE trade_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trade_id ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1"""


def replay_rejected_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver stage, then recover lines rejected only for the letter case of ``side``."""
    config = _lenient_silver_config(spark)
    run_silver(read_lines(spark, data_dir), config)
    recovered = replay_rejected(spark, config.output_path)
    return recovered.select(
        *LINE_KEY, "trade_id", "symbol", "side", *NUMBER_FIELDS, "notional"
    )


REPLAY_REJECTED_TRADES_SQL = f"""
WITH {sql.VALIDATION_CTES}
SELECT source_file, line_no, {sql.stripped(["trade_id", "symbol"])},
    if(side ILIKE '%buy%', 'Buy', 'Sell') AS side, {sql.to_exact_bigint("units")} AS quantity,
    unit_price AS price, units * unit_price AS notional
FROM judged
WHERE validation_issues = '|REJECT:invalid_side'
    AND lower({sql.strip("side")}) IN ('buy', 'sell')"""
