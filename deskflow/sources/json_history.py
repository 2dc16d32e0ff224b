"""Read run history from JSON files, each containing an array of run records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from deskflow.filesystem import exists
from deskflow.runtime import create_empty_dataframe
from deskflow.schema import RUN_HISTORY, TABLE_COUNTS

# Legacy records nest their counts under "quality_report" and use "error" for "error_text".
_JSON_HISTORY_SCHEMA = (
    f"{RUN_HISTORY}, quality_report struct<table_counts: {TABLE_COUNTS}>, error string"
)


def read_json_history(spark: SparkSession, path: str) -> DataFrame:
    """Read run records from a file or directory; return an empty DataFrame if it is missing.

    Malformed JSON fails the read, since missing a successful run would reprocess its file.
    """
    if not exists(spark, path):
        return create_empty_dataframe(spark, RUN_HISTORY)
    raw_df = spark.read.json(
        path, schema=_JSON_HISTORY_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    return raw_df.withColumns(
        {
            "table_counts": coalesce("table_counts", "quality_report.table_counts"),
            "error_text": coalesce("error_text", "error"),
        }
    ).drop("quality_report", "error")
