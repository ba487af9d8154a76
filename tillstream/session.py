"""Spark session helpers. All jobs also run in a caller-provided session, in any time zone."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    conf: Mapping[str, str] | None = None, log_level: str = "ERROR"
) -> SparkSession:
    """Start a session. Master and connector jars come from ``conf`` or from ``spark-submit``."""
    builder = SparkSession.builder.appName("tillstream").config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel(log_level)
    return spark


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily apply ``conf`` to the session, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def inherit_thread_context(spark: SparkSession, func: Callable) -> Callable:
    """Wrap ``func`` to inherit Spark's thread-local job group and active session.

    Without the job group, stopping a stream would not cancel the function's jobs. Without the
    active session, data sources registered in that session would not be found.
    """

    def wrapper(*args):
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return func(*args)

    return inheritable_thread_target(spark)(wrapper)
