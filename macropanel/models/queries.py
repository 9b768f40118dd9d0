"""Entry points that run each model on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macropanel.models import (
    clusters,
    factors,
    mortgages,
    neighbours,
    neutral_rate,
    nowcast,
    outlook,
    savings,
    switching,
    trend,
)
from macropanel.plans.rates.queries import savings_real_value
from macropanel.plans.report.queries import monthly_panel, real_rate_metrics
from macropanel.sources.tables import read_table, read_tables


def real_rate_smooth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each entity's real rate into a long-run trend and a cycle."""
    return trend.smooth_trend(real_rate_metrics(spark, data_dir))


def real_rate_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each entity's real rate into constant-mean segments."""
    return trend.level_shifts(real_rate_metrics(spark, data_dir))


def mortgage_real_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the real annual cost of a thirty-year mortgage held for five years."""
    return mortgages.real_cost(monthly_panel(spark, data_dir))


def regime_switching_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each entity's monthly real rate as calm or turbulent, with transition probabilities."""
    return switching.regime_switching(real_rate_metrics(spark, data_dir))


def neutral_rate_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each entity's neutral real rate, with an uncertainty band."""
    return neutral_rate.neutral_rate(
        *read_tables(spark, data_dir, "observations", "series_catalog")
    )


def inflation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast inflation six months ahead, from 2021 onwards."""
    return outlook.inflation_forecast(read_table(spark, data_dir, "observations")).rows


def negative_rate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a negative real rate six months ahead, from 2021 onwards."""
    return outlook.negative_rate_odds(read_table(spark, data_dir, "observations")).rows


def deposit_yield_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deposit yield from the policy rate, from 2019 onwards."""
    return nowcast.deposit_yield_nowcast(
        read_table(spark, data_dir, "observations")
    ).rows


def rate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of yields, inflation, and policy, mortgage and deposit rates."""
    return factors.principal_components(real_rate_metrics(spark, data_dir))


def rate_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all entity-months into four regimes by inflation and yield."""
    return clusters.rate_regimes(real_rate_metrics(spark, data_dir))


def similar_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each entity's five nearest peers by real rate from 2021 to 2023."""
    return neighbours.similar_entities(real_rate_metrics(spark, data_dir))


def savings_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the real value of a deposit of 100 after three, five and ten years."""
    return savings.savings_outlook(savings_real_value(spark, data_dir))
