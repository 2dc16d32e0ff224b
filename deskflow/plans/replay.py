"""Replay rows rejected only for the letter case of ``side`` into the valid trades."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from deskflow.functions.text import holds, strip
from deskflow.operators import rules
from deskflow.operators.cleaning import clean, stamp_ingest_time
from deskflow.operators.validation import ISSUES_COLUMN
from deskflow.runtime import checkpoint_dataframe, run_concurrently
from deskflow.schema import LINE_KEY
from deskflow.sinks.datasets import ParquetFolder


def is_recoverable() -> Column:
    """Return whether a rejected row would be valid with ``side`` case-normalized to Buy or Sell."""
    is_miscased = holds(strip("side").rlike(r"^(?i:buy|sell)\z"))
    return (col(ISSUES_COLUMN) == rules.reason("invalid_side")) & is_miscased


def _append_missing(df: DataFrame, path: str) -> None:
    """Append the rows of ``df`` whose keys are not already in the dataset at ``path``."""
    keys_df = df.select(*LINE_KEY)
    stored_keys_df = df.sparkSession.read.schema(keys_df.schema).parquet(path)
    # The stored dataset is large, so filter it to the few incoming keys before the anti join.
    matched_keys_df = stored_keys_df.join(keys_df, list(LINE_KEY), "semi")
    df.join(matched_keys_df, list(LINE_KEY), "anti").write.parquet(path, mode="append")


def replay_rejected(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Replay recoverable rows in a stored silver layer and return them as typed trades.

    Rows are appended idempotently to the valid trades before being removed from the rejected
    trades, so an interrupted replay loses no data and can be completed by rerunning it.
    """
    silver_folder = ParquetFolder(silver_dir)
    rejected_df = silver_folder.read(spark, "rejected_trades")
    recovered_df = checkpoint_dataframe(rejected_df.filter(is_recoverable()))
    trades_df = stamp_ingest_time(clean(recovered_df.drop(ISSUES_COLUMN)))
    if recovered_df.isEmpty():
        return trades_df
    warnings_df = recovered_df.filter(rules.is_doubtful()).withColumn(
        ISSUES_COLUMN, lit("")
    )
    run_concurrently(
        spark,
        {
            "valid": lambda: _append_missing(trades_df, f"{silver_dir}/valid_trades"),
            "warnings": lambda: _append_missing(warnings_df, f"{silver_dir}/warnings"),
        },
    )
    silver_folder.swap_in("rejected_trades", rejected_df.filter(~is_recoverable()))
    return trades_df
