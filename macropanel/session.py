"""Build a Spark session with settings tuned for these jobs.

This is a convenience; every function in the library accepts any session.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
# An observation takes about 5 bytes in Parquet, but a scan task needs about 280 bytes of memory per
# monthly group. With Spark's default of 128 MB, a single task could use gigabytes.
SCAN_BYTES = 16 << 20

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    MAX_PARTITION_BYTES_SETTING: str(SCAN_BYTES),
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce small partitions in cached plans too, so a small report writes only a few files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Streaming queries keep state for every row they have seen, so store it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Most jobs share the panel's stages, whose generated code would be evicted from the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_settings(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return local-mode settings that use every core even for tables of a few megabytes."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; ``settings`` override the defaults in ``SETTINGS``."""
    merged = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("macropanel").config(map=merged).getOrCreate()


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Cap input partitions at ``SCAN_BYTES`` for jobs run in the block, unless the session's limit is lower.

    The original setting is restored on exit. A Parquet row group is never split.
    """
    original_value = spark.conf.get(MAX_PARTITION_BYTES_SETTING, None)
    spark.conf.set(
        MAX_PARTITION_BYTES_SETTING,
        min(SCAN_BYTES, _parse_byte_size(spark.conf.get(MAX_PARTITION_BYTES_SETTING))),
    )
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(MAX_PARTITION_BYTES_SETTING)
        else:
            spark.conf.set(MAX_PARTITION_BYTES_SETTING, original_value)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)
