"""Nowcast the deposit yield from the policy rate instead of forward-filling a stale value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.dates import date_parameter
from macropanel.models.cleaning import despike
from macropanel.models.evaluation import EvaluationResult, evaluate
from macropanel.operators.resample import month_end_values
from macropanel.schemas import DEPOSIT_YIELD, ENTITY, POLICY_RATE
from macropanel.scratch import materialize

DEFAULT_CUTOFF = dt.date(2019, 1, 1)

# Prior weight of the pooled slope, in units of an entity's sum of squared policy-rate deviations (sxx).
_POOLED_PRIOR_WEIGHT = 1.0


def deposit_yield_nowcast(
    observations: DataFrame,
    cutoff: str | dt.date = DEFAULT_CUTOFF,
    min_months: int = 24,
) -> EvaluationResult:
    """Estimate the deposit yield from ``cutoff`` onwards; the baseline is its last value before the cutoff.

    Fits a linear regression for each entity with at least ``min_months`` of both series before the cutoff.
    Each slope is shrunk towards the pooled slope, more strongly when the entity's policy rate varies little.
    """
    monthly_df = materialize(
        month_end_values(
            observations, {POLICY_RATE: "policy", DEPOSIT_YIELD: "deposit"}, ENTITY
        )
        .transform(despike, "policy", "x", span=3)
        .transform(despike, "deposit", "y", span=3, tolerance=1.0),
        "nowcast",
    )
    before_cutoff = F.col("date") < F.lit(date_parameter(cutoff).replace(day=1))
    moments = materialize(
        _compute_regression_moments(monthly_df.filter(before_cutoff), min_months),
        "nowcast",
    )

    pooled_slope = (
        moments.agg(F.percentile_approx(F.try_divide("sxy", "sxx"), 0.5)).first()[0]
        or 0.0
    )
    slope = (F.col("sxy") + _POOLED_PRIOR_WEIGHT * pooled_slope) / (
        F.col("sxx") + _POOLED_PRIOR_WEIGHT
    )
    predictions = (
        monthly_df.filter(~before_cutoff & F.col("policy").isNotNull())
        .join(moments, "entity_id")
        .select(
            *ENTITY,
            F.col("date").alias("month"),
            (F.col("mean_y") + slope * (F.col("x") - F.col("mean_x"))).alias(
                "estimated_yield"
            ),
            F.col("deposit").alias("actual_yield"),
            "stale_yield",
        )
    )
    return evaluate(predictions, "actual_yield", "estimated_yield", "stale_yield")


def _compute_regression_moments(monthly_df: DataFrame, min_months: int) -> DataFrame:
    """Compute each entity's regression moments over months with both series, and its latest deposit yield."""
    has_deposit = F.col("deposit").isNotNull()
    regression_cols = (
        F.when(has_deposit, F.col("y")),
        F.when(F.col("policy").isNotNull(), F.col("x")),
    )
    return (
        monthly_df.groupBy(*ENTITY)
        .agg(
            F.regr_count(*regression_cols).alias("month_count"),
            F.regr_avgx(*regression_cols).alias("mean_x"),
            F.regr_avgy(*regression_cols).alias("mean_y"),
            F.regr_sxx(*regression_cols).alias("sxx"),
            F.regr_sxy(*regression_cols).alias("sxy"),
            F.max_by("deposit", F.when(has_deposit, F.col("date"))).alias(
                "stale_yield"
            ),
        )
        .filter(F.col("month_count") >= min_months)
    )
