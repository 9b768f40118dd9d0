"""Trend estimation and change-point detection for each entity's real rate."""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.rates import rate_spread
from macropanel.models.histories import fit_per_entity
from macropanel.schemas import ENTITY


def smooth_trend(metrics: DataFrame, smoothness: float = 14_400.0) -> DataFrame:
    """Decompose the real rate into trend and cycle with the Hodrick-Prescott filter."""
    model = functools.partial(_hodrick_prescott, smoothness=smoothness)
    fitted = fit_per_entity(metrics, model, ["real_rate_10y"], ["trend_rate"])
    return fitted.withColumn("cycle_rate", rate_spread("real_rate_10y", "trend_rate"))


def _hodrick_prescott(
    lengths: np.ndarray, rates: np.ndarray, smoothness: float
) -> list[np.ndarray]:
    """Solve the filter's pentadiagonal normal equations by Gaussian elimination, in linear time."""
    num_months = len(rates)
    # Row t weights the second difference starting at month t; two padding rows keep the recursion in bounds.
    weight = smoothness * (np.arange(num_months + 2)[:, None] + 2 < lengths)
    weight_lag1 = np.roll(weight, 1, axis=0)
    weight_lag2 = np.roll(weight, 2, axis=0)
    diagonal = 1 + weight + 4 * weight_lag1 + weight_lag2
    off_diag1 = -2 * (weight + weight_lag1)
    off_diag2 = weight
    trend = np.pad(np.nan_to_num(rates), ((0, 2), (0, 0)))

    for t in range(num_months):
        multiplier1 = off_diag1[t] / diagonal[t]
        multiplier2 = off_diag2[t] / diagonal[t]
        diagonal[t + 1] -= multiplier1 * off_diag1[t]
        diagonal[t + 2] -= multiplier2 * off_diag2[t]
        off_diag1[t + 1] -= multiplier1 * off_diag2[t]
        trend[t + 1] -= multiplier1 * trend[t]
        trend[t + 2] -= multiplier2 * trend[t]
    for t in reversed(range(num_months)):
        trend[t] = (
            trend[t] - off_diag1[t] * trend[t + 1] - off_diag2[t] * trend[t + 2]
        ) / diagonal[t]
    return [trend[:num_months]]


def level_shifts(
    metrics: DataFrame, min_months: int = 12, penalty: float = 20.0
) -> DataFrame:
    """Segment the real rate by minimizing the total squared error plus ``penalty`` per segment.

    Solved exactly by optimal partitioning (Jackson et al., 2005); ties favour earlier change points.
    """
    model = functools.partial(
        _assign_segment_ids, min_months=min_months, penalty=penalty
    )
    return (
        fit_per_entity(metrics, model, ["real_rate_10y"], ["segment"])
        .groupBy(*ENTITY, F.col("segment").cast("int").alias("segment_no"))
        .agg(
            F.min("date").alias("first_month"),
            F.max("date").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.avg("real_rate_10y").alias("mean_real_rate"),
        )
    )


def _assign_segment_ids(
    lengths: np.ndarray, rates: np.ndarray, min_months: int, penalty: float
) -> list[np.ndarray]:
    num_months = len(rates)
    entity_idx = np.arange(len(lengths))
    centred = np.pad(np.nan_to_num(rates - np.nanmean(rates, axis=0)), ((1, 0), (0, 0)))
    cum_sums = np.cumsum(centred, axis=0)
    cum_squares = np.cumsum(centred**2, axis=0)

    # For each start month, track the minimum cost of the remaining series and the end of its first segment.
    suffix_cost = np.full(cum_sums.shape, np.inf)
    suffix_cost[lengths, entity_idx] = 0
    segment_end = np.tile(lengths, (num_months + 1, 1))
    for start in range(num_months - min_months, -1, -1):
        ends = np.arange(start + min_months, num_months + 1)
        segment_sums = cum_sums[ends] - cum_sums[start]
        costs = (
            cum_squares[ends]
            - cum_squares[start]
            - segment_sums**2 / (ends - start)[:, None]
            + suffix_cost[ends]
        )
        min_cost = costs.min(axis=0)
        is_feasible = start + min_months <= lengths
        suffix_cost[start, is_feasible] = min_cost[is_feasible] + penalty
        segment_end[start, is_feasible] = ends[
            np.argmax(costs <= min_cost + 1e-9, axis=0)
        ][is_feasible]

    start_flags = np.zeros(cum_sums.shape)
    start = np.zeros_like(lengths)
    while (start < lengths).any():
        start_flags[start, entity_idx] = 1
        start = segment_end[start, entity_idx]
    return [np.cumsum(start_flags[:num_months], axis=0)]
