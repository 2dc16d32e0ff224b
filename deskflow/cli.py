"""Turn trade files into validated trades, P&L and positions on Spark."""

import argparse
import logging
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.filesystem import absolute_path
from deskflow.operators.run_history import went_wrong
from deskflow.plans import batch
from deskflow.plans.config import RunConfig
from deskflow.plans.file_runs import FileRuns, run_report
from deskflow.plans.layers import check_tables, rebuild_tables
from deskflow.plans.replay import replay_rejected
from deskflow.plans.withdrawal import withdraw_files
from deskflow.queries import available_queries
from deskflow.runtime import build_session, union_by_name
from deskflow.sinks.datasets import CatalogSchema
from deskflow.sources.json_history import read_json_history
from deskflow.sources.landing import list_files
from deskflow.streaming.file_ingest import file_ingest

log = logging.getLogger(__name__)

# A command returns True on success; the result determines the exit status.
Command = Callable[[SparkSession, RunConfig, argparse.Namespace], bool]


def _show_result(result: DataFrame, args: argparse.Namespace) -> None:
    result.show(args.show, truncate=False)


def _run_batch(
    spark: SparkSession, config: RunConfig, args: argparse.Namespace
) -> bool:
    """Process the entire source as one batch: bronze, silver, gold and reports."""
    try:
        _show_result(batch.run(spark, config).summary(), args)
    except batch.ValidationFailed as exc:
        log.error("aborted by the validation gate, nothing was written: %s", exc)
        return False
    return True


def _rebuild_tables(
    spark: SparkSession, config: RunConfig, args: argparse.Namespace
) -> bool:
    """Rebuild the nine catalog tables, check them, and show the largest P&L and positions."""
    lines = batch.load_source(spark, config.ingest).lines
    _show_result(
        rebuild_tables(lines, CatalogSchema(args.schema, args.location, args.format)),
        args,
    )
    for name, metric in (
        ("pnl_by_symbol", "net_pnl"),
        ("position_snapshot", "net_position"),
    ):
        _show_result(
            spark.table(f"{args.schema}.gold_{name}").orderBy(F.abs(metric).desc()),
            args,
        )
    return True


def _check_tables(
    spark: SparkSession, config: RunConfig, args: argparse.Namespace
) -> bool:
    """Run read-only row count and reconciliation checks on the configured catalog tables."""
    _show_result(check_tables(spark, config.check), args)
    return True


def _withdraw(spark: SparkSession, config: RunConfig, args: argparse.Namespace) -> bool:
    """Roll back files from the bronze, silver and gold layers, and show the lines that changed."""
    _show_result(withdraw_files(spark, config, args.file), args)
    return True


def _process_files(
    spark: SparkSession, config: RunConfig, args: argparse.Namespace
) -> bool:
    """Process each new landing file independently and record its run in the audit trail."""
    runs = FileRuns(spark, config.operations.output_path, config.ingest.reader)
    files = _select_files(spark, config, args.file)
    if args.dry_run:
        _show_result(
            runs.dry_run(files).orderBy("already_processed", "source_file"), args
        )
        return True
    process_pending = runs.process_changed if args.changed else runs.process_new
    records = (runs.process if args.file else process_pending)(files, gate=args.gate)
    report = run_report(records).drop(
        "table_counts", "file_version", "reconciliation", "summary"
    )
    _show_result(report.orderBy("status", "source_file"), args)
    return records.filter(went_wrong()).isEmpty()


def _select_files(
    spark: SparkSession, config: RunConfig, paths: Sequence[str]
) -> DataFrame:
    """List files at ``paths`` (default: the landing directory) using their audit trail names."""
    landing = absolute_path(spark, config.ingest.source_path)
    aliases = {landing: config.operations.known_as or landing}
    if not paths:
        return list_files(
            spark, landing, config.operations.file_pattern, aliases[landing]
        )
    folders = {
        absolute_path(spark, path): posixpath.dirname(absolute_path(spark, path))
        for path in paths
    }
    return union_by_name(
        list_files(spark, path, known_as=aliases.get(folder, folder))
        for path, folder in folders.items()
    )


def _watch(spark: SparkSession, config: RunConfig, args: argparse.Namespace) -> bool:
    """Process landing files as a stream, keeping the P&L per instrument up to date."""
    operations = config.operations
    stream_dir = f"{operations.output_path}/stream"
    source = config.ingest
    ingest_args = operations.file_pattern, source.reader, operations.known_as
    job = file_ingest(spark, source.source_path, stream_dir, *ingest_args)
    job.run(args.every)
    _show_result(job.read(), args)
    return True


def _replay(spark: SparkSession, config: RunConfig, args: argparse.Namespace) -> bool:
    """Replay lines rejected only for the letter case of their side into the valid trades."""
    _show_result(replay_rejected(spark, config.silver.output_path), args)
    return True


def _import_history(
    spark: SparkSession, config: RunConfig, args: argparse.Namespace
) -> bool:
    """Import run history from JSON arrays into the audit trail. The import is idempotent."""
    audit_trail = FileRuns(spark, config.operations.output_path).audit
    audit_trail.import_records(read_json_history(spark, args.path))
    _show_result(audit_trail.read().groupBy("status").count(), args)
    return True


def _compact(spark: SparkSession, config: RunConfig, args: argparse.Namespace) -> bool:
    """Compact the audit trail now and archive records resolved by a successful run."""
    audit_trail = FileRuns(spark, config.operations.output_path).audit
    audit_trail.compact()
    _show_result(audit_trail.live.read().groupBy("status").count(), args)
    return True


def _query(spark: SparkSession, config: RunConfig, args: argparse.Namespace) -> bool:
    """Run a predefined query against a directory of stored tables."""
    result = available_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show_result(result, args)
    return True


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("deskflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument(
            "--config", default="deskflow.toml", help="a TOML, YAML or JSON file"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("run", _run_batch)

    tables = add_command("tables", _rebuild_tables)
    tables.add_argument("schema", help="the catalog schema that holds the tables")
    tables.add_argument(
        "--location", help="the folder for the tables, if not the warehouse"
    )
    tables.add_argument(
        "--format", default="parquet", help="the table format, such as delta"
    )

    files = add_command("files", _process_files)
    files.add_argument(
        "--gate", action="store_true", help="abort a file with any rejected line"
    )
    mode = files.add_mutually_exclusive_group()
    mode.add_argument(
        "--dry-run", action="store_true", help="only show what would be run"
    )
    mode.add_argument(
        "--changed", action="store_true", help="rerun files changed since their run"
    )
    mode.add_argument(
        "--file", nargs="+", default=[], help="run these, whatever their history"
    )

    watch = add_command("watch", _watch)
    watch.add_argument(
        "--every", help="an interval such as '1 minute'; else catch up and stop"
    )

    add_command("check", _check_tables)
    add_command("replay", _replay)
    add_command("withdraw", _withdraw).add_argument(
        "file", nargs="+", help="names as bronze has them"
    )
    add_command("compact-history", _compact)
    add_command("import-history", _import_history).add_argument(
        "path", help="a JSON file or folder"
    )

    query = add_command("query", _query)
    query_names = sorted(available_queries())
    query.add_argument("name", choices=query_names, metavar="name", help="%(choices)s")
    query.add_argument("data_dir", help="the folder that holds the input tables")
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("deskflow").setLevel(logging.INFO)
    config = RunConfig.from_file(args.config)
    spark = SparkSession.getActiveSession() or build_session()
    return 0 if args.command(spark, config, args) else 1
