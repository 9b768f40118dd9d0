"""Simulate the real value of a deposit by bootstrapping each entity's historical annual returns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.spine import lag_periods
from macropanel.plans.report.panel import MONTHS_PER_YEAR
from macropanel.schemas import ENTITY

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def savings_outlook(
    balances: DataFrame,
    horizons: Sequence[int] = (3, 5, 10),
    deposit: float = 100.0,
    min_factors: int = 24,
    num_paths: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Estimate the loss probability and quantiles of a deposit's real value, per entity and horizon in years.

    ``balances`` is the output of the ``savings_real_value`` query. Each month whose current and year-earlier
    real balances are positive gives an annual growth factor. A path compounds factors sampled with replacement
    from the entity's full history. The standard error of a probability is at most ``0.5 / sqrt(num_paths)``.
    All entities use common random numbers, so results are reproducible and entities differ only by their histories.
    """
    output_cols = ["loss_probability", *QUANTILES]

    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name}: double' for name in output_cols)}>>"
    )
    def simulate(histories: pa.Array) -> pa.Array:
        strata = np.tile((np.arange(num_paths) + 0.5) / num_paths, (max(horizons), 1))
        draws = np.random.default_rng(seed).permuted(strata, axis=1)
        quantile_idx = [int(quantile * num_paths) for quantile in QUANTILES.values()]

        def simulate_entity(log_factors: np.ndarray) -> list[tuple[float, ...]]:
            annual_log_returns = np.sort(log_factors).take(
                (draws * len(log_factors)).astype(np.intp)
            )
            totals = (
                np.sort(annual_log_returns[:years].sum(axis=0)) for years in horizons
            )
            return [
                ((total < 0).mean(), *(deposit * np.exp(total[quantile_idx])))
                for total in totals
            ]

        result_type = pa.list_(pa.struct(dict.fromkeys(output_cols, pa.float64())))
        return pa.array(
            [simulate_entity(history.values.to_numpy()) for history in histories],
            result_type,
        )

    return (
        lag_periods(balances, "real_balance", MONTHS_PER_YEAR, "year_before", ENTITY)
        .filter("real_balance > 0 AND year_before > 0")
        .groupBy(*ENTITY)
        .agg(F.collect_list(F.log("real_balance") - F.log("year_before")).alias("logs"))
        .withColumn("factor_count", F.size("logs").cast("bigint"))
        .filter(F.col("factor_count") >= min_factors)
        .select(
            *ENTITY,
            "factor_count",
            F.posexplode(simulate("logs")).alias("position", "outlook"),
        )
        .select(
            *ENTITY,
            F.lit(list(horizons))[F.col("position")].alias("horizon_years"),
            "factor_count",
            "outlook.*",
        )
    )
