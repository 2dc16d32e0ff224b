"""Batch pipeline: load a source into bronze, validate it into silver, and aggregate it into gold.

``run`` executes all stages from one configuration; each stage can also be called independently.
A rerun overwrites the previous run's outputs.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, inline, isnull, lit, struct

from deskflow.operators import validation
from deskflow.operators.cleaning import stamp_ingest_time
from deskflow.operators.gold import gold_datasets, gold_totals
from deskflow.operators.headers import column_findings
from deskflow.plans.config import GoldConfig, IngestConfig, RunConfig, SilverConfig
from deskflow.runtime import run_concurrently, new_scratch_path
from deskflow.schema import TRADE_FIELDS
from deskflow.sinks.database import DatabaseSchema
from deskflow.sinks.datasets import CatalogSchema, ParquetFolder, Target, WriteResult
from deskflow.sinks.reports import write_daily_summary, write_report
from deskflow.sources.bronze import FileLoadResult
from deskflow.sources.database import load_query
from deskflow.sources.landing import is_single_file, list_files

log = logging.getLogger(__name__)


class ValidationFailed(Exception):
    """Validation failed before any output was written; ``totals`` holds row counts per reason."""

    def __init__(self, totals: Mapping[str, int]):
        super().__init__(
            "; ".join(f"{reason}: {count} row(s)" for reason, count in totals.items())
        )
        self.totals = dict(totals)


@dataclass(frozen=True)
class SilverResult:
    """Write results for the three silver datasets, and rejected row counts per reason."""

    datasets: dict[str, WriteResult]
    rejections: dict[str, int]


@dataclass(frozen=True)
class GoldResult:
    """Write results for the configured gold datasets, and their report directories."""

    datasets: dict[str, WriteResult]
    reports: dict[str, str]


@dataclass(frozen=True)
class RunResult:
    """Write results for all layers of a batch run."""

    bronze: dict[str, WriteResult]
    silver: SilverResult
    gold: GoldResult

    def summary(self) -> DataFrame:
        """Return the row count and location of bronze trades and each silver and gold dataset."""
        bronze_result = self.bronze["bronze_trades"]
        results = {
            "bronze": bronze_result,
            **self.silver.datasets,
            **self.gold.datasets,
        }
        row_structs = [
            struct(
                lit(name), lit(result.row_count).cast("bigint"), lit(result.location)
            )
            for name, result in results.items()
        ]
        summary_columns = inline(array(*row_structs)).alias(
            "dataset", "row_count", "location"
        )
        return bronze_result.rows.sparkSession.range(1).select(summary_columns)


def load_source(spark: SparkSession, config: IngestConfig) -> FileLoadResult:
    """Read the configured source.

    Raises an error if the directory is missing, no file matches, or a storage read fails.
    """
    if config.source_type == "database":
        query_args = config.query, config.key_column, config.source_name
        return load_query(spark, config.database, *query_args)
    files_df = list_files(spark, config.source_path, config.pattern)
    if files_df.isEmpty():
        raise FileNotFoundError(
            f"no file in {config.source_path} matches {config.pattern}"
        )
    result = config.reader.load(files_df)
    if result.read_error:
        raise OSError(result.read_error)
    if not is_single_file(spark, config.source_path):
        return result
    # No other file can supply a single file's missing columns, so drop them rather than keep nulls.
    file = result.files.first()
    if file.problem:
        raise ValueError(f"cannot read {config.source_path}: {file.problem}")
    return FileLoadResult(
        result.files, result.lines.drop(*set(TRADE_FIELDS).difference(file.header))
    )


def run_bronze(load_result: FileLoadResult, output_dir: str) -> dict[str, WriteResult]:
    """Write the raw rows, along with the loaded sources, unreadable files and column findings."""
    results = ParquetFolder(output_dir).write_all(
        {
            "bronze_trades": load_result.lines,
            "loaded_sources": load_result.files.filter(isnull("problem")).drop(
                "problem"
            ),
            "unreadable_files": load_result.unreadable,
            "column_findings": column_findings(load_result.files),
        }
    )
    for name in ("unreadable_files", "column_findings"):
        if results[name].row_count:
            log.warning(
                "%s: %d, see %s", name, results[name].row_count, results[name].location
            )
    return results


def silver_datasets(flagged_df: DataFrame) -> dict[str, DataFrame]:
    """Split flagged rows; each goes to exactly one of ``valid_trades`` and ``rejected_trades``."""
    return {
        "valid_trades": stamp_ingest_time(validation.accepted_lines(flagged_df)),
        "rejected_trades": validation.rejected_lines(flagged_df),
        "warnings": validation.warning_lines(flagged_df),
    }


def run_silver(raw_df: DataFrame, config: SilverConfig) -> SilverResult:
    """Validate ``raw_df`` once and write the three silver datasets, unless validation aborts.

    Rejections are counted during validation, so ``fail_on_validation_error`` needs no extra pass.
    Flagged rows are staged in shared storage as Parquet, which is much smaller than a checkpoint.
    """
    observation = Observation()
    flagged_df = validation.flag_lines(raw_df).observe(
        observation, *validation.reason_totals()
    )
    staging_folder = ParquetFolder(new_scratch_path(raw_df.sparkSession, "validation"))
    flagged_df = staging_folder.write("flagged_lines", flagged_df).rows
    rejections = {
        reason: count for reason, count in sorted(observation.get.items()) if count
    }
    if config.fail_on_validation_error and rejections:
        raise ValidationFailed(rejections)
    results = ParquetFolder(config.output_path).write_all(silver_datasets(flagged_df))
    for reason, count in rejections.items():
        log.warning("%s: %d row(s)", reason, count)
    return SilverResult(results, rejections)


def _gold_target(config: GoldConfig) -> Target:
    if config.target_type == "database":
        return DatabaseSchema(config.database, config.schema)
    if config.target_type == "catalog":
        return CatalogSchema(config.schema or "default")
    return ParquetFolder(config.output_path)


def run_gold(trades_df: DataFrame, config: GoldConfig) -> GoldResult:
    """Aggregate typed trades, then write the configured gold datasets and their reports."""
    datasets = gold_datasets(
        gold_totals(trades_df, outputs=config.outputs), config.outputs
    )
    results = _gold_target(config).write_all(datasets)
    if not (datasets and config.report_format):
        return GoldResult(results, {})
    if config.target_type != "database":
        datasets = {name: result.rows for name, result in results.items()}
    output_dir = config.output_path
    report_format = config.report_format
    report_tasks = {
        name: partial(write_report, df, output_dir, name, report_format)
        for name, df in datasets.items()
    }
    report_tasks["daily_summary"] = partial(
        write_daily_summary, datasets, output_dir, config.report_date, report_format
    )
    return GoldResult(results, run_concurrently(trades_df.sparkSession, report_tasks))


def run(spark: SparkSession, config: RunConfig = RunConfig()) -> RunResult:
    """Run the full batch pipeline. No output is written if ``ValidationFailed`` is raised."""
    load_result = load_source(spark, config.ingest)
    if config.silver.fail_on_validation_error:
        silver = run_silver(load_result.lines, config.silver)
        bronze = run_bronze(load_result, config.bronze.output_path)
    else:
        # Rejections cannot abort the run, so write bronze first and validate its columnar output.
        bronze = run_bronze(load_result, config.bronze.output_path)
        silver = run_silver(bronze["bronze_trades"].rows, config.silver)
    return RunResult(
        bronze, silver, run_gold(silver.datasets["valid_trades"].rows, config.gold)
    )
