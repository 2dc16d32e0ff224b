"""Sinks that overwrite named datasets in Parquet directories or catalog tables."""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count

from deskflow import filesystem
from deskflow.runtime import run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WriteResult:
    """The location and row count of a written dataset, and a DataFrame that reads it back."""

    location: str
    row_count: int
    rows: DataFrame


def _overwrite(
    df: DataFrame, location: str, save: Callable[[DataFrameWriter], None]
) -> int:
    """Overwrite a dataset using ``save`` and count its rows in the same pass."""
    observation = Observation()
    save(df.observe(observation, count("*").alias("rows")).write.mode("overwrite"))
    row_count = observation.get["rows"]
    log.info("wrote %d row(s) to %s", row_count, location)
    return row_count


class Target(ABC):
    """A sink for named datasets. Empty datasets are also written, preserving their schema."""

    @abstractmethod
    def write(self, name: str, df: DataFrame) -> WriteResult:
        """Write a single dataset."""

    def write_all(self, datasets: Mapping[str, DataFrame]) -> dict[str, WriteResult]:
        """Write multiple datasets concurrently."""
        if not datasets:
            return {}
        spark = next(iter(datasets.values())).sparkSession
        writes = {name: partial(self.write, name, df) for name, df in datasets.items()}
        return run_concurrently(spark, writes)


@dataclass(frozen=True)
class ParquetFolder(Target):
    """A directory with one Parquet dataset per name."""

    path: str

    def write(self, name: str, df: DataFrame) -> WriteResult:
        location = f"{self.path.rstrip('/')}/{name}"
        row_count = _overwrite(df, location, lambda writer: writer.parquet(location))
        written_df = df.sparkSession.read.schema(df.schema).parquet(location)
        return WriteResult(location, row_count, written_df)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a dataset, first completing any ``swap_in`` interrupted between its renames."""
        location = f"{self.path}/{name}"
        staging_path = f"{self.path}/_{name}_next"
        if not filesystem.exists(spark, location) and filesystem.exists(
            spark, staging_path
        ):
            filesystem.rename(spark, staging_path, location)
        return spark.read.parquet(location)

    def swap_in(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a dataset with ``df``, which may be derived from it, and read back the result.

        The previous version is kept in a sibling directory whose name Spark's readers ignore.
        """
        spark = df.sparkSession
        location = f"{self.path}/{name}"
        df.write.parquet(f"{self.path}/_{name}_next", mode="overwrite")
        filesystem.rename(spark, location, f"{self.path}/_{name}_{uuid.uuid4().hex}")
        return self.read(spark, name)


@dataclass(frozen=True)
class CatalogSchema(Target):
    """A schema in the session catalog. Writing a table overwrites both its data and its columns.

    The schema is created if missing. Tables are stored under ``location`` if it is set, otherwise
    in the warehouse directory.
    """

    name: str
    location: str | None = None
    table_format: str = "parquet"

    def write(self, name: str, df: DataFrame) -> WriteResult:
        spark = df.sparkSession
        table = f"{self.name}.{name}"
        ddl = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)"
        options = {"overwriteSchema": True}
        if self.location:
            ddl += " LOCATION :location"
            options["path"] = f"{self.location}/{name}"
        spark.sql(ddl, {"name": self.name, "location": self.location})
        row_count = _overwrite(
            df,
            table,
            lambda writer: writer.saveAsTable(table, self.table_format, **options),
        )
        return WriteResult(table, row_count, spark.table(table))
