"""Rate analysis queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macropanel.plans.rates import peers, savers, signals, spreads
from macropanel.plans.report.queries import monthly_panel, real_rate_metrics
from macropanel.sources.tables import read_table, read_tables


def rate_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly term, mortgage and loan-deposit spreads, plus real policy and compounded real rates."""
    return spreads.rate_spreads(real_rate_metrics(spark, data_dir))


def daily_real_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the real rate for each ten-year yield observation."""
    return spreads.daily_real_rate(read_table(spark, data_dir, "observations"))


def spread_to_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten-year yield spread between each entity and its parent."""
    return spreads.compute_spread_to_parent(
        *read_tables(spark, data_dir, "observations", "entities")
    )


def negative_rate_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive months with a negative real rate."""
    return savers.negative_rate_episodes(real_rate_metrics(spark, data_dir))


def savings_real_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly nominal and real value of an initial deposit of 100."""
    return savers.savings_real_value(monthly_panel(spark, data_dir))


def spliced_deposit_vs_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest mortgage and deposit yields after splicing the discontinued deposit series."""
    return savers.compute_spliced_deposit_vs_loan(
        *read_tables(spark, data_dir, "observations", "series_catalog")
    )


def real_rate_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all entities by real rate within each month."""
    return peers.rank_real_rates(real_rate_metrics(spark, data_dir))


def zone_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted average monthly rates by zone and kind, with subtotals and a grand total."""
    entities = read_table(spark, data_dir, "entities")
    return peers.zone_rollup(real_rate_metrics(spark, data_dir), entities)


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current real rates through the entity hierarchy."""
    entities = read_table(spark, data_dir, "entities")
    return peers.roll_up_hierarchy(real_rate_metrics(spark, data_dir), entities)


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend signal against the following six months."""
    return signals.trend_backtest(real_rate_metrics(spark, data_dir))


def policy_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate monthly market rate changes with lagged policy rate changes."""
    return signals.policy_lead_lag(read_table(spark, data_dir, "observations"))


def fisher_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each entity's ten-year yield on inflation."""
    return signals.fisher_regression(real_rate_metrics(spark, data_dir))
