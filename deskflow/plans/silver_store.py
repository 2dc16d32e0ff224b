"""An incrementally loaded silver table with one current row per trade."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from deskflow.operators import validation
from deskflow.operators.cleaning import clean
from deskflow.runtime import (
    checkpoint_dataframe,
    create_empty_dataframe,
    run_concurrently,
)
from deskflow.schema import LINE_KEY, RAW_TRADES
from deskflow.sinks.batch_tables import BatchTable, KeyedTable, filter_to_key_range


class SilverStore:
    """Current ``trades`` keyed by trimmed trade ID, and a ``quarantine`` table of rejected rows.

    A trade's current row is its latest valid row by arrival time, then file order. This ordering
    comes from the data, so the result is the same however files are batched, ordered or reloaded.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.trades = KeyedTable(
            spark,
            f"{base_dir}/trades",
            clean(create_empty_dataframe(spark, RAW_TRADES)).schema,
            keys=["trade_id"],
            version=["received_at", *LINE_KEY],
        )
        quarantine_schema = f"{RAW_TRADES}, {validation.ISSUES_COLUMN} string"
        self.quarantine = BatchTable(spark, f"{base_dir}/quarantine", quarantine_schema)

    def load(self, raw_df: DataFrame, label: str) -> None:
        """Validate each complete file separately, upsert valid rows and quarantine rejected rows.

        If interrupted, retry with the same ``label``: writes already committed are skipped.
        """
        flagged_df = checkpoint_dataframe(validation.flag_lines(raw_df, per_file=True))
        valid_df = validation.accepted_lines(flagged_df).filter(isnotnull("trade_id"))
        rejected_df = validation.rejected_lines(flagged_df)
        run_concurrently(
            self.spark,
            {
                "trades": lambda: self.trades.merge(valid_df, label),
                "quarantine": lambda: self._set_aside(rejected_df, label),
            },
        )

    def _set_aside(self, rejected_df: DataFrame, label: str) -> None:
        """Quarantine new rejected rows, sorted by source file and line to enable data skipping."""
        existing_df = filter_to_key_range(
            self.quarantine.read(), rejected_df, "source_file"
        )
        new_df = rejected_df.join(existing_df, list(LINE_KEY), "anti")
        self.quarantine.append(new_df.sortWithinPartitions(*LINE_KEY), label)
        if self.quarantine.change_count() >= self.trades.compact_after:
            self.quarantine.replace(
                self.quarantine.read().orderBy(*LINE_KEY), f"{label}-compacted"
            )
