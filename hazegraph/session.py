"""Spark session setup and tuning. None of these settings affect query results."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The feed compresses more than 10x, so estimates based on file size are far too low. Only
    # broadcast a join side once AQE has measured its size at runtime.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # For the same reason, even a file of a few megabytes should be split across several tasks.
    "spark.sql.files.openCostInBytes": "512k",
}

# API response bodies are megabytes each, so the default 4,096 rows would overflow a columnar batch.
LARGE_ROW_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "32"}

# For streaming aggregations: keep state on disk instead of the heap, with changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "hazegraph",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Values from `settings` or spark-submit override the SQL defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def with_split_limit(spark: SparkSession, max_bytes: int) -> SparkSession:
    """Return a new session with the same settings and file splits capped at `max_bytes`.

    Splits are computed lazily when a plan runs, so a temporary config override would not work.
    """
    key = "spark.sql.files.maxPartitionBytes"
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    size, unit = re.match(r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    new_session.conf.set(
        key, min(max_bytes, int(size) * 1024 ** "bkmgtp".index(unit or "b"))
    )
    # Keep Spark's default ratio of open cost to split size, so small files still share a task.
    new_session.conf.set("spark.sql.files.openCostInBytes", max_bytes // 32)
    return new_session


@contextmanager
def forced_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override settings within a `with` block. Streams started in the block keep the overrides."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Like `forced_settings`, but apply only the settings not already set on the session."""
    missing = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return forced_settings(spark, missing)
