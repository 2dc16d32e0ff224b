"""Ingest files with differing headers into a single bronze table of string fields.

The format readers split files into *segments* of parsed records. Most files are a single segment
and are exploded into rows without a shuffle; only the segments of large files are joined to their
file's header and validation result.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    first,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    size,
    transform,
    when,
)

from deskflow.runtime import (
    broadcast_if_small,
    checkpoint_dataframe,
    new_scratch_path,
    spread,
)
from deskflow.schema import READ_ERROR, TEXT_FIELDS
from deskflow.sources.csv_files import parse_large_files, parse_segments
from deskflow.sources.landing import is_archived, read_whole_files, restore_files
from deskflow.sources.workbooks import parse_workbooks

FILE_FORMATS = ("csv", "xlsx")
_BYTES_PER_TASK = 128 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 128 << 10


@dataclass(frozen=True)
class FileLoadResult:
    """The result of loading a set of files.

    ``files`` has one row per file: ``source_file``, ``file_format``, and either a ``problem`` or
    its ``header`` and ``line_count``. ``lines`` contains the data rows of the readable files. Empty
    fields are ``''``, columns missing from the header are null, and columns other than the trade
    fields and ``notes`` go into the ``extra_columns`` map. If any file hit a storage error,
    ``read_error`` reports one such file and the cause.
    """

    files: DataFrame
    lines: DataFrame
    read_error: str | None = None

    @property
    def unreadable(self) -> DataFrame:
        """The files that failed to load, with their ``problem``."""
        return unreadable_files(self.files)


@dataclass(frozen=True)
class FileReader:
    """Reads files listed by ``landing``, inferring the format from the extension by default.

    ``sheet`` selects a workbook sheet by name or by index in tab order. CSV files larger than
    ``segment_bytes`` are split across multiple tasks, and sheets are emitted in chunks of
    ``segment_rows``.
    """

    file_format: str | None = None
    sheet: str | int = 0
    segment_bytes: int = 4 << 20
    segment_rows: int = 30_000

    def __post_init__(self):
        if self.file_format not in (None, *FILE_FORMATS):
            raise ValueError(
                f"unsupported file format {self.file_format!r}; use {FILE_FORMATS}"
            )

    def inspect(self, files: DataFrame) -> DataFrame:
        """Return the same per-file metadata as ``load``, without retaining the data rows."""
        return _build_file_metadata(_build_segment_metadata(self._segments(files)))

    def load(self, files: DataFrame) -> FileLoadResult:
        """Read ``files`` eagerly and only once, so later changes to them do not affect the run."""
        segments = checkpoint_dataframe(self._segments(files))
        metadata = checkpoint_dataframe(_build_segment_metadata(segments))
        unsplit = segments.filter(col("is_whole") & _first_file_error().isNull())
        lines = _extract_data_rows(
            unsplit.withColumn("records_before", lit(0).cast("bigint"))
        )
        is_valid_split = ~col("is_whole") & isnull("problem")
        error = concat("source_file", lit(": "), _read_error())
        has_splits, read_error = metadata.agg(
            bool_or(is_valid_split), F.min(error)
        ).first()
        if has_splits:
            # Broadcast the segment metadata when it is small to avoid shuffling the records.
            splits = broadcast_if_small(metadata.filter(is_valid_split))
            records = segments.filter("NOT is_whole").select(
                "source_file", "segment", "records"
            )
            lines = lines.union(
                _extract_data_rows(records.join(splits, ["source_file", "segment"]))
            )
        return FileLoadResult(_build_file_metadata(metadata), lines, read_error)

    def _segments(self, files: DataFrame) -> DataFrame:
        is_workbook = col("source_file").rlike(r"(?i)\.xls[xm]\z")
        inferred_format = when(is_workbook, "xlsx").otherwise("csv")
        file_format = lit(self.file_format) if self.file_format else inferred_format
        segment_dfs = []
        if self.file_format != "xlsx":
            segment_dfs += self._csv_segments(files.filter(file_format == "csv"))
        if self.file_format != "csv":
            workbooks = files.filter(file_format == "xlsx")
            contents = _read_contents(workbooks, _estimate_workload(workbooks)[0])
            segment_dfs.append(parse_workbooks(contents, self.sheet, self.segment_rows))
        segments = reduce(DataFrame.unionByName, segment_dfs)
        return segments.withColumns(
            {"file_format": file_format, "header": get("records", 0)}
        )

    def _csv_segments(self, files: DataFrame) -> list[DataFrame]:
        num_partitions, max_size = _estimate_workload(files)
        is_large = col("size") > self.segment_bytes
        segment_dfs = [
            parse_segments(_read_contents(files.filter(~is_large), num_partitions))
        ]
        if max_size > self.segment_bytes:
            large = files.filter(is_large)
            if is_archived(large):
                # Parallel byte-range reads require a physical file.
                large = restore_files(
                    large, new_scratch_path(files.sparkSession, "large-files")
                )
            segment_dfs.append(
                parse_large_files(large, self.segment_bytes, num_partitions)
            )
        return segment_dfs


def _estimate_workload(files: DataFrame) -> tuple[int, int]:
    """Return the number of partitions needed to read ``files`` and the largest file size."""
    cost, max_size = files.agg(
        F.sum(col("size") + _OPEN_COST_BYTES), F.max("size")
    ).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, (cost or 0) // _BYTES_PER_TASK), max_size or 0


def _read_contents(files: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition and read listed files, or take archived content directly from its table."""
    if is_archived(files):
        return read_whole_files(spread(files, "source_file"))
    return read_whole_files(files.repartition(num_partitions, "source_file"))


def _read_error() -> Column:
    return when(col("problem").startswith(READ_ERROR), col("problem"))


def _first_file_error() -> Column:
    """Return a file's first error, based on its ``problem``, ``header`` and ``widest`` columns."""
    format_error = when(isnull("header"), "no_header").when(
        col("widest") > size("header"), "long_line"
    )
    return coalesce("problem", format_error)


def _build_segment_metadata(segments: DataFrame) -> DataFrame:
    """Return each segment's record offset and file-level metadata, without its records."""
    running_window = Window.partitionBy("source_file").orderBy("segment")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    errors = _read_error(), "problem"
    return (
        segments.withColumn("count", size("records"))
        .select(
            "source_file",
            "file_format",
            "segment",
            "is_whole",
            (row_number().over(running_window) == 1).alias("is_first"),
            (F.sum("count").over(running_window) - col("count")).alias(
                "records_before"
            ),
            (F.sum("count").over(file_window) - 1).alias("line_count"),
            first("header", ignorenulls=True).over(file_window).alias("header"),
            F.max("widest").over(file_window).alias("widest"),
            coalesce(*(F.min(error).over(file_window) for error in errors)).alias(
                "problem"
            ),
        )
        .withColumn("problem", _first_file_error())
    )


def _build_file_metadata(metadata: DataFrame) -> DataFrame:
    is_readable = isnull("problem")
    columns = (
        when(is_readable, col(name)).alias(name) for name in ("header", "line_count")
    )
    return metadata.filter("is_first").select(
        "source_file", "file_format", "problem", *columns
    )


def _extract_data_rows(segments: DataFrame) -> DataFrame:
    """Return one row per record after the header. For duplicate column names, use the first."""

    def header_index(name: Column) -> Column:
        return array_position("header", name).cast("int") - 1

    def field_sql(index: str) -> str:
        return f"if({index} < 0, NULL, coalesce(get(fields, {index}), ''))"

    known_names = lit(list(TEXT_FIELDS))
    extra_names = array_except("header", known_names)
    extra_values = f"transform(extra_places, place -> {field_sql('place')})"
    return (
        segments.withColumns(
            {
                "places": transform(known_names, header_index),
                "extra_names": extra_names,
                "extra_places": transform(extra_names, header_index),
            }
        )
        .select("*", posexplode("records").alias("index", "fields"))
        .selectExpr(
            "source_file",
            "records_before + index AS line_no",
            *(
                f"{field_sql(f'places[{i}]')} AS {name}"
                for i, name in enumerate(TEXT_FIELDS)
            ),
            f"map_from_arrays(extra_names, {extra_values}) AS extra_columns",
        )
        .filter(col("line_no") > 0)
    )


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return the inspected or loaded files that have a ``problem``."""
    return files.filter(isnotnull("problem")).select("source_file", "problem")
