"""Staging tables for corpus jobs, which survive executor loss and leave no shuffle files behind."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.scratch import materialize, materialize_measuring

BROADCAST_BYTES = 32 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each job's shuffle files when it ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` like ``store`` and also return the aggregate ``metrics``, computed in the same pass."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return materialize_measuring(df, label, **metrics)


def materialize_for_join(
    df: DataFrame, label: str, max_broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Materialize the small side of a join, adding a broadcast hint if it is at most ``max_broadcast_bytes``.

    A larger table uses a shuffle join, where Spark can split hot keys because this side is a plain scan.
    """
    row_bytes = F.octet_length(F.to_json(F.struct(*df.columns)))
    materialized, metrics = materialize_with_metrics(
        df, label, size=F.zeroifnull(F.sum(row_bytes))
    )
    return (
        F.broadcast(materialized)
        if metrics["size"] <= max_broadcast_bytes
        else materialized
    )
