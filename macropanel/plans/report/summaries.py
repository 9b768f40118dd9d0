"""Report datasets, each derived from the output of ``real_rate_metrics`` without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.rates import direction_label, format_fixed, rate_spread
from macropanel.operators.recency import band_averages, latest_valid_row
from macropanel.plans.report.panel import REAL_RATES
from macropanel.schemas import ENTITY

TREND_MONTHS = 6

# Maps each compared product to its nominal yield column in the panel.
PRODUCTS = {"mortgage_30y": "mortgage30us", "deposit_savings": "mmnrnj"}


def fisher_gap(metrics: DataFrame, by: Sequence[str] = ENTITY) -> DataFrame:
    """Return the monthly ten-year yield, inflation and real rate, sorted by key and date within partitions."""
    monthly_rates = metrics.select(
        *by, "date", "dgs10", "inflation_yoy", "real_rate_10y"
    )
    return monthly_rates.sortWithinPartitions(*by, "date")


def deposit_vs_loan(metrics: DataFrame, by: Sequence[str] = ENTITY) -> DataFrame:
    """Return the latest nominal and real yield for each product with data.

    For a discontinued series, the real yield uses its last value and current inflation.
    """
    product_structs = [
        F.struct(
            F.lit(product).alias("product"),
            F.col(nominal_col).alias("nominal_yield"),
            F.col(REAL_RATES[nominal_col]).alias("real_yield"),
        )
        for product, nominal_col in PRODUCTS.items()
    ]
    yields = metrics.select(*by, "date", F.inline(F.array(*product_structs)))
    return latest_valid_row(
        yields, ["nominal_yield", "real_yield"], [*by, "product"]
    ).drop("date")


def rate_trend(metrics: DataFrame, by: Sequence[str] = ENTITY) -> DataFrame:
    """Compare the average real rate of the last six valid months with that of the prior six.

    If ``by`` is empty, the result always has one row, even when there are no valid months.
    """
    return band_averages(metrics, "real_rate_10y", TREND_MONTHS, by).select(
        *by,
        F.col("recent_avg").alias("recent_6m_avg"),
        F.col("prior_avg").alias("prior_6m_avg"),
        rate_spread("recent_avg", "prior_avg").alias("trend_delta"),
        direction_label(F.col("recent_avg"), F.col("prior_avg")).alias(
            "trend_direction"
        ),
    )


def kpis(metrics: DataFrame, by: Sequence[str] = ENTITY) -> DataFrame:
    """Return the headline metrics for the latest valid month.

    ``deposit_loan_gap_pct`` is the nominal mortgage rate minus the nominal deposit yield. Values are
    forward-filled, so that month also holds the latest yield of both products.
    """
    monthly_kpis = metrics.select(
        *by,
        F.col("real_rate_10y").alias("current_real_rate_10y"),
        F.col("inflation_yoy").alias("current_inflation_yoy"),
        F.col("dgs10").alias("current_dgs10"),
        rate_spread("mortgage30us", "mmnrnj").alias("deposit_loan_gap_pct"),
        "date",
    )
    latest = latest_valid_row(monthly_kpis, ["current_real_rate_10y"], by)
    return latest.withColumnRenamed("date", "last_observation_date")


def kpi_summary(latest_kpis: DataFrame, by: Sequence[str] = ENTITY) -> DataFrame:
    """Format the output of ``kpis`` for display."""
    return latest_kpis.select(
        *by,
        F.date_format("last_observation_date", "yyyy-MM-dd").alias("last_obs"),
        format_fixed(F.col("current_dgs10")).alias("nominal_10y"),
        format_fixed(F.col("current_inflation_yoy")).alias("inflation_yoy"),
        format_fixed(F.col("current_real_rate_10y")).alias("real_rate_10y"),
        format_fixed(F.col("deposit_loan_gap_pct")).alias("deposit_loan_gap"),
    )


DATASET_BUILDERS = {
    "fisher_gap": fisher_gap,
    "deposit_vs_loan": deposit_vs_loan,
    "trend": rate_trend,
    "kpis": kpis,
}


def build_report_tables(
    metrics: DataFrame, by: Sequence[str] = ENTITY
) -> dict[str, DataFrame]:
    """Build all four datasets, keyed by published name."""
    return {name: builder(metrics, by) for name, builder in DATASET_BUILDERS.items()}
