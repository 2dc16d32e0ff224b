"""List and read trade files from a landing directory or an archive table as DataFrame rows.

Jobs select files by filtering and joining the listing, and only the selected files are opened.
Spark's file source cannot do that, and it also skips empty files and names that start with a dot
or an underscore, which a load has to account for.
"""

import itertools
import os
import time
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, lit, octet_length, replace, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from deskflow.filesystem import resolve_location, open_filesystem, whole_file
from deskflow.functions.paths import matches_glob, resolve_path
from deskflow.runtime import checkpoint_dataframe, spread
from deskflow.schema import INACCESSIBLE, READ_ERROR

# One or more case-sensitive glob patterns; a file name must match at least one.
Pattern = str | Sequence[str]

_LOOKAHEAD_BYTES = 1 << 16
_FILES_PER_PAGE = 10_000
_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "location": pa.string(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
# Delay in seconds before each attempt to read a file.
_READ_RETRY_DELAYS = (0, 0.01, 0.05)


def select_files(files: DataFrame, pattern: Pattern, known_as: str | None) -> DataFrame:
    """Filter to rows whose ``file_name`` matches ``pattern`` and add ``source_file``."""
    name = col("file_name")
    source_file = resolve_path(concat(lit(f"{known_as}/"), name)) if known_as else name
    patterns = [pattern] if isinstance(pattern, str) else pattern
    return files.where(matches_glob(name, *patterns)).withColumn(
        "source_file", source_file
    )


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    store, location = resolve_location(spark, path)
    return open_filesystem(store).get_file_info(location).is_file


def list_files(
    spark: SparkSession, path: str, pattern: Pattern = "*", known_as: str | None = None
) -> DataFrame:
    """List the files matching ``pattern`` in the directory ``path``, or the file at ``path``.

    ``source_file`` is the file name, or its path under ``known_as``: the directory's logical name
    in the audit trail, independent of its mount point. A missing ``path`` raises an error.

    A single task eagerly lists and filters the files in pages, checkpointing to shared storage.
    """
    store, location = resolve_location(spark, path)
    entry = open_filesystem(store).get_file_info(location)
    if entry.type == fs.FileType.NotFound:
        raise FileNotFoundError(f"no such file or folder: {path}")
    listing = spark.range(1, numPartitions=1).mapInArrow(
        lambda _: _iter_listing_batches(store, location),
        from_arrow_schema(_LISTING_SCHEMA),
    )
    files = listing.withColumn("store", lit(store))
    return checkpoint_dataframe(
        select_files(files, "*" if entry.is_file else pattern, known_as)
    )


def _iter_entries(filesystem: fs.FileSystem, location: str) -> Iterator[fs.FileInfo]:
    """Yield entries lazily for a local directory; Arrow lists other filesystems all at once."""
    if (entry := filesystem.get_file_info(location)).is_file:
        yield entry
    elif isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(location) as dir_entries:
            yield from (
                filesystem.get_file_info(dir_entry.path) for dir_entry in dir_entries
            )
    else:
        yield from filesystem.get_file_info(fs.FileSelector(location))


def _iter_listing_batches(store: str, location: str) -> Iterator[pa.RecordBatch]:
    files = (
        entry
        for entry in _iter_entries(open_filesystem(store), location)
        if entry.is_file
    )
    rows = ((file.base_name, file.path, file.size, file.mtime) for file in files)
    for page in itertools.batched(rows, _FILES_PER_PAGE):
        yield pa.record_batch(list(zip(*page)), _LISTING_SCHEMA)


def list_archived_files(
    archive: DataFrame, pattern: Pattern = "*", known_as: str | None = None
) -> DataFrame:
    """Like ``list_files``, for a table of ``file_name``, ``modified_at`` and ``content``."""
    size = octet_length("content").cast("bigint")
    files = archive.withColumns(
        {"content": col("content").cast("binary"), "size": size}
    )
    return select_files(files, pattern, known_as)


def is_archived(files: DataFrame) -> bool:
    """Return whether the rows contain inline file content rather than a storage location."""
    return "content" in files.columns


def restore_files(archive: DataFrame, output_dir: str) -> DataFrame:
    """Eagerly write archived files to a new ``output_dir`` and return their file listing."""
    store, location = resolve_location(archive.sparkSession, output_dir)
    open_filesystem(store).create_dir(location)
    # Escape slashes in archived file names to prevent path traversal.
    escaped_name = replace("file_name", lit("/"), lit("%2F"))
    files = spread(archive, "file_name").withColumns(
        {"store": lit(store), "location": concat(lit(f"{location}/"), escaped_name)}
    )
    return checkpoint_dataframe(
        files.mapInArrow(_write_file_batches, files.drop("content").schema)
    )


def _write_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        filesystem = open_filesystem(batch["store"][0].as_py())
        for location, content in zip(batch["location"], batch["content"]):
            with whole_file(filesystem, location.as_py()) as file:
                file.write(content.as_buffer())
        yield batch.drop_columns(["content"])


def _next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the offset of the first line start at or after ``offset``, or the end of the file."""
    position = offset - 1
    while 0 <= position < file.size() - 1:
        chunk = file.read_at(_LOOKAHEAD_BYTES, position)
        if b"\n" in chunk:
            return position + chunk.index(b"\n") + 1
        position += len(chunk)
    return min(position + 1, file.size())


def _read_range(
    filesystem: fs.FileSystem, split: dict
) -> tuple[int, bytes | None, str | None]:
    """Read a line-aligned byte range with retries, returning ``(start, content, failure)``."""
    for delay in _READ_RETRY_DELAYS:
        time.sleep(delay)
        try:
            with filesystem.open_input_file(split["location"]) as file:
                if file.size() != split["size"]:
                    raise OSError("the file has changed since it was listed")
                start, end = (
                    _next_line_start(file, split[bound]) for bound in ("start", "end")
                )
                return start, file.read_at(end - start, start), None
        except (FileNotFoundError, PermissionError):
            return split["start"], None, INACCESSIBLE
        except OSError as error:
            failure = f"{READ_ERROR}{error}"
    return split["start"], None, failure


def _read_range_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fs_cache = {
            store: open_filesystem(store)
            for store in batch["store"].unique().to_pylist()
        }
        for row_index, split in enumerate(batch.to_pylist()):
            start, content, failure = _read_range(fs_cache[split["store"]], split)
            yield (
                batch.slice(row_index, 1)
                .set_column(
                    batch.schema.get_field_index("start"), "start", pa.array([start])
                )
                .append_column("content", pa.array([content], pa.binary()))
                .append_column("failure", pa.array([failure], pa.string()))
            )


def read_ranges(ranges: DataFrame) -> DataFrame:
    """Add ``content`` with the lines of each listed file that begin between ``start`` and ``end``.

    ``start`` advances to the first such line. If a file is missing, inaccessible or still failing
    after retries, ``content`` is null and ``failure`` gives the reason. Other files are unaffected.
    """
    schema = (
        StructType(list(ranges.schema))
        .add("content", "binary")
        .add("failure", "string")
    )
    return ranges.mapInArrow(_read_range_batches, schema)


def read_whole_files(files: DataFrame) -> DataFrame:
    """Like ``read_ranges``, for whole files. Archived files already include their content."""
    ranges = files.withColumns({"start": lit(0).cast("bigint"), "end": col("size")})
    if is_archived(files):
        return ranges.withColumn("failure", when(isnull("content"), INACCESSIBLE))
    return read_ranges(ranges)
