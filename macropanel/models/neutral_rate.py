"""Estimate the neutral real rate: the equilibrium real rate net of business-cycle effects.

Uses a state-space model per entity, in the spirit of Laubach and Williams (2003). The neutral rate
follows a random walk. Three signals are each modelled as the neutral rate plus their own persistent
AR(1) gap and measurement noise: the monthly real policy rate, daily real market yields, and the real
growth of quarterly money series. A Kalman smoother combines the signals available in each month.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.rates import percent_change
from macropanel.models.cleaning import (
    with_price_date,
    repartition_by_entity,
    with_underlying_inflation,
)
from macropanel.models.histories import fit_per_entity
from macropanel.operators.filters import filter_catalogued
from macropanel.operators.resample import daily_points, month_end_values
from macropanel.operators.spine import fill_calendar, lag_months
from macropanel.plans.report.panel import MONTHS_PER_YEAR
from macropanel.schemas import ENTITY, ENTITY_SERIES, POLICY_RATE, PRICE_INDEX

SIGNALS = ("policy", "market", "growth")

_Z_SCORE_90 = 1.645
# Clip deviations to this multiple of the series' median absolute deviation to limit the effect of data-entry errors.
_MAX_DEVIATIONS, _LEAST_DEVIATION = 6.0, 0.25
_MIN_VARIANCE = 0.01
_DIFFUSE_PRIOR_VARIANCE = 25.0


def neutral_rate(
    observations: DataFrame,
    catalog: DataFrame,
    drift: float = 0.05,
    persistence: float = 0.95,
) -> DataFrame:
    """Estimate each entity's monthly ``neutral_rate`` with its standard error and a 90 percent interval.

    The signals determine how the rate changes; its level is anchored to the entity's median real policy
    rate, falling back to its typical real market yield. ``drift`` is the standard deviation of its monthly
    step and ``persistence`` is the monthly AR(1) coefficient of the gaps. Both are fixed, because they
    are not identifiable from histories this short. Every month from the first price to the last is estimated.
    """
    model = functools.partial(_kalman_smoother, drift=drift, persistence=persistence)
    input_cols = ["level", *SIGNALS]
    output_cols = ["neutral_rate", "standard_error"]
    rate = F.col("neutral_rate")
    margin = _Z_SCORE_90 * F.col("standard_error")
    return fit_per_entity(
        _monthly_signals(observations, catalog), model, input_cols, output_cols
    ).select(
        *ENTITY,
        "date",
        *output_cols,
        (rate - margin).alias("lower_90"),
        (rate + margin).alias("upper_90"),
        sum(F.col(name).isNotNull().cast("int") for name in SIGNALS).alias(
            "signal_count"
        ),
    )


def _nominal_readings(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the ``signal`` type and the median rate or year-over-year growth for each series and month."""
    unit, cadence = F.col("unit"), F.col("cadence")
    signal = (
        F.when(F.col("series_id") == POLICY_RATE, "policy")
        .when((unit == "percent") & (cadence == "daily"), "market")
        .when((unit == "currency") & (cadence == "quarterly"), "growth")
    )
    signal_series = catalog.select("series_id", signal.alias("signal")).dropna()
    monthly_df = (
        daily_points(filter_catalogued(observations, signal_series), ENTITY)
        .repartition(*ENTITY)
        .groupBy(*ENTITY_SERIES, F.trunc("date", "month").alias("month"))
        .agg(F.median("value").alias("value"))
    )
    growth = percent_change(F.col("value"), F.col("base"))
    return (
        lag_months(monthly_df, {"base": ("value", MONTHS_PER_YEAR)}, ENTITY_SERIES)
        .join(signal_series, "series_id")
        .withColumn(
            "nominal",
            F.when(F.col("signal") == "growth", growth).otherwise(F.col("value")),
        )
        .select(*ENTITY_SERIES, F.col("month").alias("date"), "signal", "nominal")
    )


def _monthly_signals(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a gap-free monthly panel of each signal's mean deviation from its series' median real value."""
    observed = repartition_by_entity(
        month_end_values(observations, {PRICE_INDEX: "cpiaucsl"}, ENTITY)
    )
    prices = fill_calendar(with_price_date(observed), ENTITY)
    # The first year has no 12-month lookback, so backfill it with the inflation measured over that year.
    entity_window = Window.partitionBy(*ENTITY)
    underlying = F.col("underlying_inflation")
    first_year_inflation = F.max_by(
        underlying, F.when(F.col("first_year"), F.col("date"))
    ).over(entity_window)
    inflation = (
        with_underlying_inflation(prices)
        .withColumn(
            "first_year",
            F.col("date")
            <= F.add_months(F.min("priced_on").over(entity_window), MONTHS_PER_YEAR),
        )
        .withColumn(
            "underlying_inflation",
            F.when(F.col("first_year"), first_year_inflation).otherwise(underlying),
        )
    )
    series_window = Window.partitionBy(*ENTITY_SERIES)
    deviation = F.col("real") - F.col("typical")
    clip_limit = _MAX_DEVIATIONS * F.greatest(
        F.median(F.abs(deviation)).over(series_window), F.lit(_LEAST_DEVIATION)
    )

    def signal_mean(signal: str, column: str) -> Column:
        return F.avg(F.when(F.col("signal") == signal, F.col(column)))

    levels = (
        signal_mean(signal, "typical").over(entity_window) for signal in SIGNALS[:2]
    )
    return (
        inflation.join(
            _nominal_readings(observations, catalog), [*ENTITY, "date"], "left"
        )
        .withColumn("real", F.col("nominal") - F.col("underlying_inflation"))
        .repartition(*ENTITY)
        .withColumn("typical", F.median("real").over(series_window))
        .withColumn(
            "deviation", F.signum(deviation) * F.least(F.abs(deviation), clip_limit)
        )
        .withColumn("level", F.coalesce(*levels))
        .filter(F.col("level").isNotNull())
        .groupBy(*ENTITY, "date", "level")
        .agg(*(signal_mean(signal, "deviation").alias(signal) for signal in SIGNALS))
    )


def _kalman_smoother(
    _lengths: np.ndarray,
    level: np.ndarray,
    *signals: np.ndarray,
    drift: float,
    persistence: float,
) -> list[np.ndarray]:
    """Return the smoothed neutral rate and its standard error.

    The state vector is the neutral rate's deviation from ``level``, followed by each signal's gap.
    """
    readings = np.ma.masked_invalid(np.stack(signals, axis=2))
    num_months, num_entities, num_signals = readings.shape
    gap_variance = readings.var(axis=0).filled(1) + _MIN_VARIANCE
    noise_variance = (
        np.ma.mean(
            np.ma.diff(readings, axis=0, prepend=readings[:1]) ** 2, axis=0
        ).filled(0)
        / 2
    )

    def build_diagonal_cov(neutral_var: float, gap_vars: np.ndarray) -> np.ndarray:
        return np.insert(gap_vars, 0, neutral_var, axis=1)[:, :, None] * np.eye(
            num_signals + 1
        )

    transition = np.array([1.0] + [persistence] * num_signals)
    process_cov = build_diagonal_cov(drift**2, gap_variance * (1 - persistence**2))
    mean = np.zeros((num_entities, num_signals + 1))
    cov = build_diagonal_cov(_DIFFUSE_PRIOR_VARIANCE, gap_variance)
    filtered = []
    for reading in readings.filled(np.nan):
        for gap_idx, value in enumerate(reading.T, start=1):
            cross_cov = cov[:, 0] + cov[:, gap_idx]
            innovation_var = (
                cross_cov[:, 0]
                + cross_cov[:, gap_idx]
                + noise_variance[:, gap_idx - 1]
                + _MIN_VARIANCE
            )
            gain = cross_cov * (~np.isnan(value) / innovation_var)[:, None]
            mean = (
                mean
                + gain * np.nan_to_num(value - mean[:, 0] - mean[:, gap_idx])[:, None]
            )
            cov = cov - gain[:, :, None] * cross_cov[:, None, :]
        predicted_cov = cov * np.outer(transition, transition) + process_cov
        filtered.append((mean, cov, predicted_cov))
        mean, cov = mean * transition, predicted_cov

    rate, variance = np.empty((2, num_months, num_entities))
    for t, (filtered_mean, filtered_cov, predicted_cov) in reversed(
        list(enumerate(filtered))
    ):
        smoother_gain = np.linalg.solve(
            predicted_cov, transition[:, None] * filtered_cov
        ).mT
        mean = filtered_mean + np.einsum(
            "eij,ej->ei", smoother_gain, mean - filtered_mean * transition
        )
        cov = filtered_cov + smoother_gain @ (cov - predicted_cov) @ smoother_gain.mT
        rate[t], variance[t] = mean[:, 0], cov[:, 0, 0]

    # Every signal is centred on ``level``, so the filter treats each as evidence for it although only one
    # measures it. Add back the variance that this understates.
    obs_counts = readings.count(axis=0)
    variance_of_mean = gap_variance / (
        1 + obs_counts * (1 - persistence) / (1 + persistence)
    )
    correction_factor = 1 - 1 / np.maximum((obs_counts > 0).sum(axis=1), 1)
    level_variance = (
        correction_factor
        * variance_of_mean[np.arange(num_entities), (obs_counts > 0).argmax(axis=1)]
    )
    return [level + rate, np.sqrt(variance + level_variance)]
