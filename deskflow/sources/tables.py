"""Readers for the input tables, each a Parquet file or directory under a common data directory."""

from pyspark.sql import DataFrame, SparkSession

from deskflow import schema
from deskflow.runtime import spread

# Approximate micro-batch size in bytes when processing a backlog; each has at least one file.
BATCH_BYTES_SETTING = "spark.deskflow.stream.batchBytes"
_DEFAULT_BATCH_BYTES = 32 << 30

SCHEMAS = {
    "raw_trades": schema.RAW_TRADES,
    "booked_trades": schema.BOOKED_TRADES,
    "trade_corrections": schema.TRADE_CORRECTIONS,
    "run_history": schema.RUN_HISTORY,
    "csv_files": schema.CSV_FILES,
    "workbook_files": schema.WORKBOOK_FILES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files as a streaming DataFrame."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source accepts a directory or glob but not a single file; braces make it a glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the archived trade files."""
    return read_table(spark, data_dir, "raw_trades")


def read_lines_to_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines partitioned across all cores, for jobs that parse before any shuffle."""
    return spread(read_lines(spark, data_dir), "trade_id")


def read_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the booking database's typed trades, before corrections are applied."""
    return read_table(spark, data_dir, "booked_trades")


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the booking database's change feed."""
    return read_table(spark, data_dir, "trade_corrections")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the audit trail of previous runs."""
    return read_table(spark, data_dir, "run_history")
