"""Checks and reports on the audit trail of earlier runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from deskflow.operators import run_history, run_summaries
from deskflow.plans.audit import AuditTrail
from deskflow.queries import sql_terms as sql
from deskflow.runtime import new_scratch_path
from deskflow.schema import RUN_TABLES
from deskflow.sources.tables import read_history

_RUN_RECORD_COLUMNS = (
    "source_file, triggered_at, completed_at, dry_run, run_id, status, error_text"
)


def history_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each recorded run's row counts for empty tables."""
    return run_history.history_quality_checks(read_history(spark, data_dir))


HISTORY_QUALITY_CHECKS_SQL = f"""
SELECT entry_id, list_count(counts)::INTEGER AS tables_counted,
    [name FOR name, place IN {list(RUN_TABLES)} IF counts[place] = 0] AS empty_tables,
    len(empty_tables) = 0 AS passed
FROM (
    SELECT entry_id, [{", ".join(f"table_counts.{name}" for name in RUN_TABLES)}] AS counts
    FROM run_history WHERE table_counts IS NOT NULL)"""


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and silver row counts for each recorded run, with a pass/fail message."""
    return run_history.history_reconciliation(read_history(spark, data_dir))


HISTORY_RECONCILIATION_SQL = f"""
SELECT entry_id, {sql.RECONCILIATION_COLUMNS} FROM (
    SELECT entry_id, coalesce(table_counts.bronze_trades, 0) AS bronze_count,
        coalesce(table_counts.silver_valid, 0) AS valid_count,
        coalesce(table_counts.silver_rejected, 0) AS rejected_count
    FROM run_history WHERE table_counts IS NOT NULL)"""


def file_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's attempt count, latest status and failures since its last success."""
    return run_history.file_run_status(read_history(spark, data_dir))


FILE_RUN_STATUS_SQL = """
SELECT source_file, count(*) AS attempts,
    last(status ORDER BY triggered_at, entry_id) AS last_status,
    max(triggered_at) AS last_triggered_at,
    min(triggered_at) FILTER (status = 'success') AS first_success_at,
    count(*) FILTER (status IN ('failed', 'error') AND NOT succeeds_later) AS open_failures
FROM (
    SELECT *, bool_or(status = 'success') OVER (
        PARTITION BY source_file ORDER BY triggered_at DESC, entry_id DESC) AS succeeds_later
    FROM run_history WHERE status <> 'dry_run')
GROUP BY source_file"""


def daily_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs, failures, durations and rejected rows per day."""
    return run_history.daily_run_health(read_history(spark, data_dir))


DAILY_RUN_HEALTH_SQL = f"""
SELECT {sql.utc_day("triggered_at")} AS run_date, count(*) AS run_count,
    count(DISTINCT source_file) AS file_count, count(*) FILTER (good) AS success_count,
    count(*) FILTER (status IN ('failed', 'error')) AS failure_count,
    median(duration) FILTER (good) AS median_seconds, max(duration) FILTER (good) AS max_seconds,
    coalesce(sum(table_counts.bronze_trades) FILTER (good), 0)::BIGINT AS bronze_rows,
    coalesce(sum(table_counts.silver_rejected) FILTER (good), 0)::BIGINT AS rejected_rows
FROM (
    SELECT *, status = 'success' AS good, {sql.seconds_between("triggered_at", "completed_at")} AS duration
    FROM run_history)
GROUP BY run_date"""


def eod_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short Markdown summary of each completed run, with recommended actions."""
    return run_summaries.eod_summaries(read_history(spark, data_dir))


def compact_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append four audit batches, compact twice, and return each record with its archive status."""
    history_df = read_history(spark, data_dir)
    trail = AuditTrail(spark, new_scratch_path(spark, "audit"))
    for batch in range(4):
        trail.append(
            history_df.filter(pmod(xxhash64("entry_id"), 4) == batch), f"batch-{batch}"
        )
        if batch % 2:
            trail.compact()
    live_df, archived_df = (
        records_df.selectExpr(
            "entry_id",
            f"{is_archived} AS is_archived",
            *_RUN_RECORD_COLUMNS.split(", "),
            "table_counts.bronze_trades AS bronze_count",
        )
        for records_df, is_archived in (
            (trail.live.read(), False),
            (trail.archived(), True),
        )
    )
    return live_df.union(archived_df)


COMPACT_AUDIT_TRAIL_SQL = f"""
SELECT entry_id, count(*) FILTER (status = 'success') OVER (
        PARTITION BY source_file ORDER BY triggered_at, entry_id
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) > 0 AS is_archived,
    {_RUN_RECORD_COLUMNS}, table_counts.bronze_trades AS bronze_count
FROM run_history"""
