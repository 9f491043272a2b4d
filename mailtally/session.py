"""Spark session configuration. The library itself works with any session, in any time zone."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import RLock

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs run the same plans many times, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONF_LOCK = RLock()


def session_builder(app_name: str = "mailtally") -> SparkSession.Builder:
    """Return a builder with the default job config. Master, memory and partitions are left to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=_SPARK_CONF)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str], override: bool = True
) -> Iterator[None]:
    """Temporarily apply session settings under a lock. Streaming queries keep the settings they started with.

    If ``override`` is false, settings already present in the session are left unchanged.
    """
    with _CONF_LOCK, ExitStack() as stack:
        for key, value in settings.items():
            previous_value = spark.conf.get(key, None)
            if previous_value is None:
                stack.callback(spark.conf.unset, key)
                spark.conf.set(key, value)
            elif override:
                stack.callback(spark.conf.set, key, previous_value)
                spark.conf.set(key, value)
        yield
