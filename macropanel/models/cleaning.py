"""Model inputs that are robust to outliers and missing values, computed without look-ahead."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macropanel.functions.dates import month_index, months_apart
from macropanel.functions.rates import clip, median_of_sorted
from macropanel.operators.spine import history_window, cumulative_window
from macropanel.plans.report.panel import MONTHS_PER_YEAR
from macropanel.schemas import ENTITY
from macropanel.scratch import materialize_measuring
from macropanel.session import small_scans

# Far above any real hyperinflation; this only prevents the exponential from overflowing on invalid prices.
_MAX_LOG_GROWTH = 100
_MIN_SCALE = 0.25
MONTHS_PER_TASK = 200_000


def repartition_by_entity(months: DataFrame) -> DataFrame:
    """Materialize ``months`` and repartition by entity, targeting at most ``MONTHS_PER_TASK`` rows per partition.

    Cleaning widens the rows and sorts them up to ten times within one task. By default, Spark would size
    partitions from the narrow, compressed input and assign millions of rows to each. The same applies to
    the upstream tasks that build ``months`` from observations, so those read small input splits.
    """
    with small_scans(months.sparkSession):
        materialized, stats = materialize_measuring(
            months, "months", count=F.count(F.lit(1))
        )
    num_partitions = max(
        math.ceil(stats["count"] / MONTHS_PER_TASK),
        months.sparkSession.sparkContext.defaultParallelism,
    )
    return materialized.repartition(num_partitions, *ENTITY)


def trailing_months_window(count: int) -> WindowSpec:
    """Return a per-entity range window over the last ``count`` calendar months, including the current one."""
    return (
        Window.partitionBy(*ENTITY)
        .orderBy(month_index("date"))
        .rangeBetween(1 - count, 0)
    )


def despike(
    months: DataFrame, column: str, name: str, span: int, tolerance: float = 2.0
) -> DataFrame:
    """Copy ``column`` to ``name``, replacing nulls and outliers with the trailing ``span``-month median."""
    value = F.col(column)
    median = median_of_sorted(F.col("_recent"), F.size("_recent"))
    return (
        months.withColumn(
            "_recent",
            F.sort_array(F.collect_list(column).over(trailing_months_window(span))),
        )
        .withColumn(
            name, F.when(F.abs(value - median) <= tolerance, value).otherwise(median)
        )
        .drop("_recent")
    )


def with_price_date(observed: DataFrame) -> DataFrame:
    """Add ``priced_on`` to distinguish observed from forward-filled prices. Apply before filling the panel."""
    return observed.withColumn(
        "priced_on", F.when(F.col("cpiaucsl") > 0, F.col("date"))
    )


def annualized_price_growth(months: int) -> Column:
    """Return the annualized log growth, in percent, of prices observed in the last ``months``, or null if none."""
    window = trailing_months_window(months)
    growth = F.sum(F.expr("price_growth * growth_months")).over(window)
    elapsed = F.sum("growth_months").over(window)
    return MONTHS_PER_YEAR * growth / elapsed


def with_underlying_inflation(panel: DataFrame) -> DataFrame:
    """Add ``underlying_inflation`` from the trailing year of despiked price growth. Requires ``priced_on``.

    Growth is measured between consecutive observed prices and averaged over the elapsed months, so any
    reporting frequency is supported. Inflation is null, not zero, if no price has been observed for a year.
    """
    observation = F.when(
        F.col("priced_on") == F.col("date"), F.struct("date", "cpiaucsl")
    )
    previous = F.last(observation, ignorenulls=True).over(
        history_window(ENTITY).rowsBetween(Window.unboundedPreceding, -1)
    )
    log_growth = 100 * (F.log("cpiaucsl") - F.log("previous.cpiaucsl"))
    annual_growth = clip(
        annualized_price_growth(MONTHS_PER_YEAR) / 100,
        -_MAX_LOG_GROWTH,
        _MAX_LOG_GROWTH,
    )
    return (
        panel.withColumn("previous", previous)
        .withColumn("growth_months", months_apart(observation["date"], "previous.date"))
        .withColumn("price_growth", log_growth / F.col("growth_months"))
        .transform(despike, "price_growth", "price_growth", span=7)
        .withColumn("underlying_inflation", 100 * F.expm1(annual_growth))
        .drop("previous")
    )


def clip_to_entity_scale(value: Column, multiplier: float) -> Column:
    """Clip the magnitude of ``value`` to ``multiplier`` times the entity's running scale.

    The scale is a cumulative geometric mean, which is robust to a single outlier but adapts to a level shift.
    """
    limit = multiplier * F.exp(
        F.avg(F.log(F.abs(value) + _MIN_SCALE)).over(cumulative_window(ENTITY))
    )
    return F.signum(value) * F.least(F.abs(value), limit)
