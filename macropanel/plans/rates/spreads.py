"""Monthly rate spreads, daily real rates and yield spreads to parent entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.rates import percent_change, rate_spread
from macropanel.operators.filters import filter_series, filter_valid
from macropanel.operators.lookups import asof_join, interval_join
from macropanel.operators.resample import daily_points, monthly_values
from macropanel.operators.spine import history_window, lag_months
from macropanel.plans.report.panel import MONTHS_PER_YEAR
from macropanel.schemas import ENTITY, PRICE_INDEX, YIELD_10Y


def rate_spreads(metrics: DataFrame) -> DataFrame:
    """Compute spreads, the real policy rate and the exact Fisher real rate for each valid month."""
    compounded_real_rate = percent_change(
        100 + F.col("dgs10"), 100 + F.col("inflation_yoy")
    )
    return metrics.select(
        *ENTITY,
        "date",
        rate_spread("dgs10", "fedfunds").alias("term_spread"),
        rate_spread("mortgage30us", "dgs10").alias("mortgage_spread"),
        rate_spread("mortgage30us", "mmnrnj").alias("deposit_loan_gap"),
        rate_spread("fedfunds", "inflation_yoy").alias("real_policy_rate"),
        compounded_real_rate.alias("compounded_real_rate"),
    )


def _get_daily_yields(observations: DataFrame) -> DataFrame:
    yields = daily_points(filter_series(observations, [YIELD_10Y]), ENTITY)
    return yields.select(*ENTITY, "date", F.col("value").alias("dgs10"))


def daily_real_rate(observations: DataFrame) -> DataFrame:
    """Compute each observed ten-year yield minus the latest inflation rate from an earlier month."""
    cpi = monthly_values(filter_series(observations, [PRICE_INDEX]), ENTITY)
    lagged = lag_months(cpi, {"base": ("value", MONTHS_PER_YEAR)}, ENTITY)
    inflation = filter_valid(lagged, positive=["base"]).select(
        *ENTITY,
        F.add_months("month", 1).alias("date"),
        F.col("month").alias("inflation_month"),
        percent_change(F.col("value"), F.col("base")).alias("inflation_yoy"),
    )
    joined = asof_join(_get_daily_yields(observations), inflation, ENTITY)
    return joined.withColumn("real_rate_10y", rate_spread("dgs10", "inflation_yoy"))


def compute_spread_to_parent(
    observations: DataFrame, entities: DataFrame, max_age_days: int = 31
) -> DataFrame:
    """Compute each entity's spread to its parent's latest ten-year yield, at most ``max_age_days`` old.

    The join key can be skewed because most entities may share one parent. An interval join
    distributes those rows across date bins, whereas a window per parent would put them in one partition.
    """
    yields = _get_daily_yields(observations)
    edges = filter_valid(entities, not_null=["parent_id"]).select(*ENTITY, "parent_id")
    parent_ids = edges.select(F.col("parent_id").alias("entity_id")).distinct()
    day_before_next_yield = F.date_sub(F.lead("date").over(history_window(ENTITY)), 1)
    parent_yields = yields.join(parent_ids, "entity_id", "left_semi").select(
        F.col("entity_id").alias("parent_id"),
        F.col("date").alias("valid_from"),
        F.least(day_before_next_yield, F.date_add("date", max_age_days)).alias(
            "valid_through"
        ),
        F.col("date").alias("parent_date"),
        F.col("dgs10").alias("parent_dgs10"),
    )
    child_yields = yields.join(edges, "entity_id").select(
        *ENTITY, "date", "parent_id", "dgs10"
    )
    joined = interval_join(
        child_yields, parent_yields, ["parent_id"], "date", bin_days=8
    )
    return joined.withColumn("spread", rate_spread("dgs10", "parent_dgs10"))
