"""Write streams to tables with exactly-once semantics.

Each job stores its checkpoint and output table in one directory. Recreating the job with the same
directory resumes it from the checkpoint.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from deskflow.runtime import default_settings
from deskflow.sinks.batch_tables import KeyedTable

# Late rows are always accepted, so state is never evicted and must be able to grow beyond the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With version 3, a join uses one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_BATCH_ID_COLUMN = "_batch_id"


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query with a ``read`` function for its output table.

    ``defaults`` are Spark settings applied while the job runs, unless already set on the session.
    ``upkeep`` is a maintenance callback run once per interval, even without input, and on completion.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    defaults: Mapping[str, str] = field(default_factory=STATE_DEFAULTS.copy)
    upkeep: Callable[[], None] = lambda: None

    def run(self, interval: str | None = None) -> None:
        """Trigger a micro-batch every ``interval`` until stopped; by default, process available data."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with default_settings(self.spark, self.defaults):
            writer = self.writer.trigger(**trigger)
            query = writer.start(checkpointLocation=f"{self.folder}/checkpoint")
            try:
                while not query.awaitTermination(self._seconds(interval)) and interval:
                    self.upkeep()
            finally:
                query.stop()
            self.upkeep()

    def _seconds(self, interval: str | None) -> int | None:
        statement = (
            "SELECT unix_seconds(timestamp_seconds(0) + CAST(:length AS INTERVAL))"
        )
        return interval and max(
            self.spark.sql(statement, {"length": interval}).first()[0], 1
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the output table."""
        self.run()
        return self.read()


def upsert_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], job_dir: str
) -> StreamJob:
    """Build a job that upserts the updated rows of a streaming aggregate into a table."""
    spark = aggregate_df.sparkSession
    schema = StructType(
        [*aggregate_df.schema, StructField(_BATCH_ID_COLUMN, LongType())]
    )
    table = KeyedTable(
        spark, f"{job_dir}/table", schema, keys, version=[_BATCH_ID_COLUMN]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if table.holds(label):
            # This batch is already committed, but Spark only saves state if the batch is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()
        table.merge(
            batch_df.withColumn(_BATCH_ID_COLUMN, lit(batch_id).cast("bigint")), label
        )

    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(
        spark, job_dir, writer, lambda: table.read().drop(_BATCH_ID_COLUMN)
    )


def upsert_latest(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str], job_dir: str
) -> StreamJob:
    """Build a stateless job that upserts a stream into a table, keeping the latest version per key."""
    table = KeyedTable(
        df.sparkSession, f"{job_dir}/table", df.schema, keys, version_columns
    )
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.merge(batch_df, f"batch-{batch_id}")
    )
    return StreamJob(df.sparkSession, job_dir, writer, table.read, defaults={})


def append_exactly_once(df: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that appends to a Parquet table; the sink's metadata log hides uncommitted batches."""
    spark, path = df.sparkSession, f"{job_dir}/table"
    writer = df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, job_dir, writer, lambda: spark.read.schema(df.schema).parquet(path)
    )
