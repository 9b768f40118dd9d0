"""Analyses of the impact of inflation on savings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.dates import month_index
from macropanel.functions.rates import percent_change
from macropanel.operators.spine import history_window, cumulative_window
from macropanel.plans.report.panel import compute_monthly_metrics
from macropanel.plans.report.summaries import deposit_vs_loan
from macropanel.plans.series.calendars import replace_with_spliced_series
from macropanel.schemas import DEPOSIT_YIELD, ENTITY


def negative_rate_episodes(metrics: DataFrame) -> DataFrame:
    """Find runs of consecutive months with a negative real rate, with their length, mean and minimum."""
    window = history_window(ENTITY)
    rate = F.col("real_rate_10y")
    trough = F.min(F.struct(rate, "date"))
    return (
        metrics.withColumn("is_latest", F.lead("date").over(window).isNull())
        .filter(rate < 0)
        # Gaps and islands: month index minus row number is constant across consecutive months.
        .withColumn("episode", month_index("date") - F.row_number().over(window))
        .groupBy(*ENTITY, "episode")
        .agg(
            F.min("date").alias("first_month"),
            F.max("date").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.avg(rate).alias("mean_real_rate"),
            trough["real_rate_10y"].alias("lowest_real_rate"),
            trough["date"].alias("lowest_month"),
            F.bool_or("is_latest").alias("ongoing"),
        )
        .drop("episode")
    )


def savings_real_value(panel: DataFrame, initial_deposit: float = 100.0) -> DataFrame:
    """Compute a deposit's monthly nominal balance, real balance and real drawdown.

    The deposit starts in the first month with a non-null deposit yield and a positive price index.
    """
    window = cumulative_window(ENTITY)
    cpi = F.when(F.col("cpiaucsl") > 0, F.col("cpiaucsl"))
    opening_cpi = F.first(
        F.when(F.col("mmnrnj").isNotNull(), cpi), ignorenulls=True
    ).over(window)
    growth_factor = (
        1 + F.zeroifnull(F.lag("mmnrnj").over(history_window(ENTITY))) / 1200
    )
    return (
        panel.withColumn("opening_price", opening_cpi)
        .filter(F.col("opening_price").isNotNull())
        .withColumn("growth", growth_factor)
        .withColumn(
            "nominal_balance", initial_deposit * F.product("growth").over(window)
        )
        .withColumn(
            "real_balance", F.col("nominal_balance") * F.col("opening_price") / cpi
        )
        .withColumn("peak", F.max("real_balance").over(window))
        .withColumn(
            "drawdown_pct", percent_change(F.col("real_balance"), F.col("peak"))
        )
        .select(*ENTITY, "date", "nominal_balance", "real_balance", "drawdown_pct")
    )


def compute_spliced_deposit_vs_loan(
    observations: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute product yields, splicing the deposit series with its successors instead of forward-filling."""
    return deposit_vs_loan(
        compute_monthly_metrics(
            replace_with_spliced_series(observations, catalog, DEPOSIT_YIELD)
        )
    )
