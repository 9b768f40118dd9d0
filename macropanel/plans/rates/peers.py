"""Cross-entity comparisons: rankings and weighted averages by zone and hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.filters import filter_valid
from macropanel.operators.hierarchy import roll_up
from macropanel.operators.ranking import rank_descending
from macropanel.operators.spine import lag_months
from macropanel.plans.report.summaries import kpis
from macropanel.schemas import ENTITY
from macropanel.scratch import materialize


def rank_real_rates(metrics: DataFrame) -> DataFrame:
    """Rank entities by real rate within each month and compute the month-over-month rank change."""
    rates = metrics.select(*ENTITY, "date", "real_rate_10y")
    ranked = rank_descending(rates, "real_rate_10y", ["date"])
    return lag_months(ranked, {"previous_rank": ("rank", 1)}, ENTITY, "date").select(
        *rates.columns,
        F.col("group_size").alias("peer_count"),
        F.col("rank").alias("rate_rank"),
        (F.col("previous_rank") - F.col("rank")).alias("places_gained"),
    )


def zone_rollup(metrics: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute weighted average monthly inflation and real rates by zone and kind, by zone, and overall."""
    weight = F.col("weight")
    group_cols = ["date", "zone_name", "kind"]
    weighted_sums = (
        metrics.join(filter_valid(entities, positive=["weight"]), "entity_id")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("entities"),
            F.count_if(F.col("real_rate_10y") < 0).alias("negatives"),
            F.sum(weight * F.col("inflation_yoy")).alias("inflation"),
            F.sum(weight * F.col("real_rate_10y")).alias("real_rate"),
            F.sum(weight).alias("weight"),
        )
    )
    group_level = (
        F.when(F.grouping("kind") == 0, "zone_kind")
        .when(F.grouping("zone_name") == 0, "zone")
        .otherwise("all")
    )
    agg_exprs = {
        "entity_count": F.sum("entities"),
        "negative_count": F.sum("negatives"),
        "inflation_yoy": F.sum("inflation") / F.sum(weight),
        "real_rate_10y": F.sum("real_rate") / F.sum(weight),
    }
    return (
        weighted_sums.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(
            group_level.alias("group_level"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .select("date", "group_level", "zone_name", "kind", *agg_exprs)
    )


def roll_up_hierarchy(metrics: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute the weighted average current real rate over each entity and its descendants."""
    rate = F.col("current_real_rate_10y")
    weight = F.when((F.col("weight") > 0) & rate.isNotNull(), F.col("weight"))
    measures = {
        "member_count": F.lit(1).cast("bigint"),
        "rated_count": weight.isNotNull().cast("bigint"),
        "rated_weight": F.zeroifnull(weight),
        "weighted_rate": F.zeroifnull(weight * rate),
    }
    nodes = entities.join(kpis(metrics), "entity_id", "left").select(
        F.col("entity_id").alias("node"),
        F.col("parent_id").alias("parent"),
        *(expr.alias(name) for name, expr in measures.items()),
    )
    return roll_up(materialize(nodes, "hierarchy"), list(measures)).select(
        F.col("node").alias("entity_id"),
        "member_count",
        F.col("height").cast("int").alias("levels_below"),
        "rated_count",
        F.try_divide("weighted_rate", "rated_weight").alias("group_real_rate"),
    )
