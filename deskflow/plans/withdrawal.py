"""Roll back incorrectly loaded files from a stored batch, as if they had never been ingested.

The stored tables are scanned and rewritten, but pre-filtered before each join on trade ID or line
key. Shuffle size therefore scales with the withdrawn rows and their duplicates, not table size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deskflow.operators import validation
from deskflow.operators.sieve import Sieve
from deskflow.operators.skew import first_per_key, lookup_join
from deskflow.plans.batch import run_gold, silver_datasets
from deskflow.plans.config import RunConfig
from deskflow.runtime import (
    broadcast_if_small,
    checkpoint_dataframe,
    run_concurrently,
    union_by_name,
)
from deskflow.schema import LINE_KEY
from deskflow.sinks.datasets import ParquetFolder

_STATUS_BY_DATASET = {"valid_trades": "valid", "rejected_trades": "rejected"}


def _revalidate_first_occurrences(
    bronze_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Revalidate the first remaining row for each trade ID found in the withdrawn files.

    No other row's status can change: later occurrences are still duplicates, and an exact
    duplicate is in the same file as its original.
    """
    ids_df = checkpoint_dataframe(
        bronze_df.join(files_df, "source_file", "semi").select("trade_id").distinct()
    )
    remaining_df = bronze_df.join(files_df, "source_file", "anti")
    candidates_df = Sieve.of(ids_df, ["trade_id"]).candidates(remaining_df)
    matched_df = lookup_join(candidates_df, ids_df, ["trade_id"], spread_by=LINE_KEY)
    first_occurrences_df = checkpoint_dataframe(
        first_per_key(matched_df, ["trade_id"], LINE_KEY)
    )
    return checkpoint_dataframe(validation.flag_lines(first_occurrences_df))


def _status_changes(
    silver_dfs: dict[str, DataFrame],
    files_df: DataFrame,
    revalidated_df: DataFrame,
    prefilter: Sieve,
) -> DataFrame:
    def tag_status_change(df: DataFrame, old_state: str, new_state: str) -> DataFrame:
        state_columns = lit(old_state).alias("old_state"), lit(new_state).alias(
            "new_state"
        )
        return df.select(*LINE_KEY, *state_columns)

    rejected_df = prefilter.candidates(silver_dfs["rejected_trades"])
    newly_valid_df = rejected_df.join(
        revalidated_df.filter("is_valid"), list(LINE_KEY), "semi"
    )
    withdrawn_dfs = (
        tag_status_change(
            silver_dfs[name].join(files_df, "source_file", "semi"), state, "withdrawn"
        )
        for name, state in _STATUS_BY_DATASET.items()
    )
    return union_by_name(
        [*withdrawn_dfs, tag_status_change(newly_valid_df, "rejected", "valid")]
    )


def withdraw_files(
    spark: SparkSession, config: RunConfig, files: DataFrame | Sequence[str]
) -> DataFrame:
    """Remove ``files`` from bronze, silver and gold, and return the rows whose status changed.

    A row rejected only as a duplicate of a withdrawn trade ID becomes valid. Bronze is replaced
    last and all earlier steps are idempotent, so an interrupted withdrawal can be completed by
    rerunning it.
    """
    if not isinstance(files, DataFrame):
        files = spark.createDataFrame(zip(files), "source_file string")
    files = broadcast_if_small(
        checkpoint_dataframe(files.select("source_file").distinct())
    )
    bronze_folder = ParquetFolder(config.bronze.output_path)
    silver_folder = ParquetFolder(config.silver.output_path)
    bronze_df = bronze_folder.read(spark, "bronze_trades")
    revalidated_df = _revalidate_first_occurrences(bronze_df, files)
    prefilter = Sieve.of(revalidated_df, LINE_KEY)
    silver_updates = silver_datasets(revalidated_df)
    silver_dfs = {name: silver_folder.read(spark, name) for name in silver_updates}
    states_df = checkpoint_dataframe(
        _status_changes(silver_dfs, files, revalidated_df, prefilter)
    )
    raw_ids_df = Sieve.of(states_df, LINE_KEY).candidates(
        bronze_df.select(*LINE_KEY, "trade_id")
    )
    changes_df = checkpoint_dataframe(raw_ids_df.join(states_df, list(LINE_KEY)))

    def rewrite(name: str) -> DataFrame:
        retained_df = silver_dfs[name].join(files, "source_file", "anti")
        updates_df = silver_updates[name]
        candidates_df = prefilter.candidates(retained_df)
        if name == "valid_trades":
            # Preserve the ingest time of rows that were already valid.
            updates_df = updates_df.join(candidates_df, list(LINE_KEY), "anti")
        else:
            unchanged_df = candidates_df.join(revalidated_df, list(LINE_KEY), "anti")
            retained_df = unchanged_df.unionByName(prefilter.others(retained_df))
        return silver_folder.swap_in(name, retained_df.unionByName(updates_df))

    rewritten_dfs = run_concurrently(
        spark, {name: lambda name=name: rewrite(name) for name in silver_updates}
    )
    run_gold(rewritten_dfs["valid_trades"], config.gold)
    bronze_folder.swap_in("bronze_trades", bronze_df.join(files, "source_file", "anti"))
    return changes_df
