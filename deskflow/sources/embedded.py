"""An embedded in-memory database for running the database jobs without a server."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from deskflow.sources.database import Database

DATABASE_URL_SETTING = "spark.deskflow.database.url"
_DATABASE_DROPPED_SQLSTATE = "08006"


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database at ``spark.deskflow.database.url``, or a temporary one dropped on exit.

    The temporary database uses the Derby bundled with Spark. It runs in the driver JVM and opens
    no port, so it only works in local mode. Set the URL when running on a cluster.
    """
    configured_url = spark.conf.get(DATABASE_URL_SETTING, None)
    if configured_url:
        yield Database(configured_url)
        return
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {DATABASE_URL_SETTING} to a database that executors can reach"
        )
    java = spark._jvm.java
    # Prevent Derby from writing a log file to the working directory.
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception.
            if error.java_exception.getSQLState() != _DATABASE_DROPPED_SQLSTATE:
                raise
