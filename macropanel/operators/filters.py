"""Row filters that support predicate pushdown to the Parquet scan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.dates import date_parameter


def filter_series(observations: DataFrame, series_ids: Iterable[str]) -> DataFrame:
    """Keep the listed series. ID matching is case- and whitespace-sensitive."""
    return observations.filter(F.col("series_id").isin(list(series_ids)))


def filter_catalogued(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep observations whose series exists in ``catalog``."""
    return observations.join(catalog, "series_id", "left_semi")


def filter_since(observations: DataFrame, start_date: str | dt.date) -> DataFrame:
    """Validate ``start_date`` and keep rows dated on or after it."""
    return observations.filter(F.col("date") >= F.lit(date_parameter(start_date)))


def filter_valid(
    rows: DataFrame, not_null: Sequence[str] = (), positive: Sequence[str] = ()
) -> DataFrame:
    """Keep rows where all ``not_null`` columns are non-null and all ``positive`` columns exceed zero."""
    for name in not_null:
        rows = rows.filter(F.col(name).isNotNull())
    for name in positive:
        rows = rows.filter(F.col(name) > 0)
    return rows


def compute_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Spark inlines a regular column's expression into filters, once per reference. It cannot inline
    generator output, so wrapping the value in ``explode`` acts as an optimization barrier.
    """
    return rows.withColumn(name, F.explode(F.array(value)))
