"""Spark session setup with defaults tuned for these jobs. The library also works with any other session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

# Streaming state holds every change id, which is too much to keep on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Applied only when not already set by the cluster or spark-submit.
DEFAULTS = {
    # Use a shuffled hash join when all partitions of a per-key table fit this limit, to avoid sorting wide documents.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    **ROCKSDB_STATE_SETTINGS,
}

# Maps each (session, config key) to its original value, followed by the active overrides in the order applied.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get the application's session, or create one with ``settings``."""
    # Capturing the Python call site of each column takes longer than planning a wide document.
    builder = SparkSession.builder.appName(app_name).config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in filter_unset_settings(spark, DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the settings that are not explicitly set in the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of a ``with`` block. Blocks in different threads may exit in any order."""
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override(spark, key, value))
        yield


@contextmanager
def _override(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _overrides_lock:
        values = _overrides.get((spark, key)) or {None: spark.conf.get(key, None)}
        spark.conf.set(key, value)
        _overrides[spark, key], values[token] = values, value
    try:
        yield
    finally:
        with _overrides_lock:
            del values[token]
            *earlier_values, latest_value = values.values()
            if not earlier_values:
                del _overrides[spark, key]
            if latest_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)
