"""Spark session configuration tuned for these jobs. The library also runs in any other session."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Configs that must be set before the session starts.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # A study runs a hundred or more distinct stages; the default cache size forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless the cluster or the caller overrides them.
PREFERRED_CONF = {
    # Rows with the same key compress well, so partition sizes understate the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # The streaming queries never expire keys, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Number of active preferring() contexts that rely on each (session, config key).
_preferred_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_preferred_conf_lock = Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the configs above; ``conf`` extends or overrides them."""
    builder = SparkSession.builder.appName("stakeline").config(
        map={**STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_conf = spark.sparkContext.getConf()
    for name, value in PREFERRED_CONF.items():
        if not existing_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def preferring(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config, unless the session already has its own value for it.

    Threads share the session, so the config is reference-counted and unset by the last to exit.
    """
    with _preferred_conf_lock:
        is_managed = (
            _preferred_conf_ref_counts[spark, name] > 0
            or spark.conf.get(name, None) is None
        )
        if is_managed:
            spark.conf.set(name, value)
            _preferred_conf_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        if is_managed:
            with _preferred_conf_lock:
                _preferred_conf_ref_counts[spark, name] -= 1
                if not _preferred_conf_ref_counts[spark, name]:
                    del _preferred_conf_ref_counts[spark, name]
                    spark.conf.unset(name)
