"""Parquet tables with atomic, idempotent batch commits, for jobs that may be interrupted.

Each batch is written to its own directory and then committed with a single marker file. An
interrupted write leaves either the old or the new table, and an already committed label is skipped.
Files are never overwritten or deleted. Concurrent writers are not supported.

A full snapshot starts a new *generation*, which has its own directory of commit markers. Reads and
commits list only the latest generation, so their cost does not grow with the table's history.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from deskflow import filesystem
from deskflow.operators.skew import first_per_key
from deskflow.runtime import create_empty_dataframe

_FULL, _CHANGE = "full", "change"


class _Batch(NamedTuple):
    number: str
    kind: str
    label: str
    attempt: str

    @property
    def name(self) -> str:
        return ".".join(self)


class BatchTable:
    """A table that is appended to or replaced in batches. Columns missing from a batch are null."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark, self.path = spark, path
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.schema = parsed_schema.toNullable()
        self._known_generation = 0

    def holds(self, label: str) -> bool:
        """Return whether a batch with this label has ever been committed."""
        return bool(self._live(as_of=label))

    def commit_count(self) -> int:
        """Return the total number of committed batches."""
        return _next_batch_number(self._live())

    def change_count(self) -> int:
        """Return the number of batches appended since the last full snapshot."""
        return sum(batch.kind == _CHANGE for batch in self._live())

    def change_labels(self) -> Iterator[str]:
        """Yield the labels of all appended batches, newest first, listing generations lazily."""
        for generation in range(self._latest_generation(), -1, -1):
            batches = reversed(self._batches(generation))
            yield from (batch.label for batch in batches if batch.kind == _CHANGE)

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df``, unless a batch with this label is already committed."""
        self._commit(df, _CHANGE, label)

    def replace(self, df: DataFrame, label: str) -> None:
        """Replace the table with ``df``, unless a batch with this label is already committed."""
        self._commit(df, _FULL, label)

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the current table, or its state just after the batch labelled ``as_of``."""
        return self._scan(self._live(as_of))

    def read_batch(self, label: str) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._scan(self._live(label)[-1:])

    def rows_before(self, label: str) -> DataFrame:
        """Read all rows stored just before the batch with this label was appended."""
        return self._scan(self._live(label)[:-1])

    def obsolete_folders(self) -> list[str]:
        """List batch directories the current table does not use, for a retention job to expire."""
        active_names = {batch.name for batch in self._live()}
        names = filesystem.list_names(self.spark, f"{self.path}/batches")
        return [
            f"{self.path}/batches/{name}" for name in names if name not in active_names
        ]

    def _latest_generation(self) -> int:
        """Find the latest generation by exponential search from the last known one."""
        step = 1
        while step:
            if filesystem.exists(
                self.spark, self._markers(self._known_generation + step)
            ):
                self._known_generation, step = self._known_generation + step, 2 * step
            else:
                step //= 2
        return self._known_generation

    def _markers(self, generation: int | str) -> str:
        return f"{self.path}/commits/{generation}"

    def _batches(self, generation: int | str) -> list[_Batch]:
        markers = filesystem.list_names(self.spark, self._markers(generation))
        return [_Batch(*name.split(".")) for name in markers]

    def _current(self) -> tuple[int, list[_Batch]]:
        """Return the latest non-empty generation and its batches.

        An interrupted commit can leave the next generation's directory empty.
        """
        generation = self._latest_generation()
        if (batches := self._batches(generation)) or not generation:
            return generation, batches
        return generation - 1, self._batches(generation - 1)

    def _live(self, as_of: str | None = None) -> list[_Batch]:
        """Return the last snapshot, if any, and later changes; empty for an unknown label."""
        if as_of is None:
            return self._current()[1]
        for generation in filesystem.list_names(
            self.spark, f"{self.path}/labels/{as_of}"
        ):
            batches = self._batches(generation)
            if as_of in (labels := [batch.label for batch in batches]):
                return batches[: labels.index(as_of) + 1]
        return []

    def _scan(self, batches: Sequence[_Batch]) -> DataFrame:
        if not batches:
            return create_empty_dataframe(self.spark, self.schema)
        batch_paths = [f"{self.path}/batches/{batch.name}" for batch in batches]
        return self.spark.read.schema(self.schema).parquet(*batch_paths)

    def _commit(self, df: DataFrame, kind: str, label: str) -> None:
        if not re.fullmatch(r"[\w-]+", label, re.ASCII):
            raise ValueError(
                f"a batch label takes letters, digits, '_' and '-', not {label!r}"
            )
        if self.holds(label):
            return
        generation, batches = self._current()
        generation += kind == _FULL
        batch = _Batch(
            f"{_next_batch_number(batches):012d}", kind, label, uuid.uuid4().hex[:12]
        )
        df.to(self.schema).write.parquet(f"{self.path}/batches/{batch.name}")
        # This index entry only maps the label to its generation; it does not commit the batch.
        label_index_path = f"{self.path}/labels/{label}/{generation}"
        if not filesystem.exists(self.spark, label_index_path):
            filesystem.create_marker(self.spark, label_index_path)
        filesystem.create_marker(
            self.spark, f"{self._markers(generation)}/{batch.name}"
        )


def _next_batch_number(batches: Sequence[_Batch]) -> int:
    return int(batches[-1].number) + 1 if batches else 0


def filter_to_key_range(
    table_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter a table to the min/max range of ``key`` in ``batch_df`` to enable file skipping."""
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    return table_df.filter(col(key).between(lit(min_key), lit(max_key)))


class KeyedTable(BatchTable):
    """A merge-on-read table that keeps the row with the highest ``version`` per non-null key.

    A merge writes only the incoming rows, and reads deduplicate by key. After ``compact_after``
    merges the table is compacted into a new snapshot, which balances read and write costs.
    Snapshots are sorted by key, so a lookup reads only the files in its key range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: Sequence[str],
        compact_after: int = 20,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.version = version
        self.compact_after = compact_after

    def merge(self, df: DataFrame, label: str) -> None:
        """Upsert ``df``: insert new keys and update those for which it has a higher version."""
        self.append(self.latest(df), label)
        if self.change_count() >= self.compact_after:
            self.replace(self.read(), f"{label}-compacted")

    def replace(self, df: DataFrame, label: str) -> None:
        super().replace(df.orderBy(*self.keys), label)

    def latest(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df``, keeping the highest version of each key."""
        return first_per_key(df, self.keys, [desc(name) for name in self.version])

    def earlier_versions(self, label: str) -> DataFrame:
        """Return the rows stored before a merge for its keys, including superseded versions."""
        keys_df = self.read_batch(label).select(*self.keys)
        candidates_df = filter_to_key_range(
            self.rows_before(label), keys_df, self.keys[0]
        )
        return candidates_df.join(keys_df, self.keys, "semi")

    def read(self, as_of: str | None = None) -> DataFrame:
        batches = self._live(as_of)
        if not batches or batches[0].kind == _CHANGE:
            return self.latest(self._scan(batches))
        # Deduplicate only the changed keys; while they are few, unchanged rows are not shuffled.
        # Each key occurs at most once per merge, so these joins cannot be skewed.
        base_df = self._scan(batches[:1])
        changes_df = self._scan(batches[1:])
        keys_df = changes_df.select(*self.keys)
        versions_df = base_df.join(keys_df, self.keys, "semi").unionByName(changes_df)
        merged_df = base_df.join(keys_df, self.keys, "anti").unionByName(
            self.latest(versions_df)
        )
        return merged_df.select(*base_df.columns)
