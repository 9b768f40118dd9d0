"""Profile each series by year across all entities using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from macropanel.operators.filters import filter_valid

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _group_by_series_and_year(observations: DataFrame) -> GroupedData:
    valid_observations = filter_valid(
        observations, not_null=["date", "series_id", "value"]
    )
    return valid_observations.groupBy(
        "series_id", F.year("date").alias("calendar_year")
    )


def estimate_value_quantiles(
    observations: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate quantiles per series and year, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = F.percentile_approx("value", list(QUANTILES.values()), accuracy)
    return _group_by_series_and_year(observations).agg(
        F.count("*").alias("value_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def estimate_coverage_counts(observations: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct entities and entity-days per series and year, plus overall totals with a null year.

    Uses HyperLogLog with ``2 ** precision`` registers; a precision of 14 gives a standard error of 0.8%.
    Overall totals are computed by merging the yearly sketches to avoid rescanning the observations.
    """
    yearly_sketches = _group_by_series_and_year(observations).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("entity_id", precision).alias("entities"),
        F.hll_sketch_agg(F.xxhash64("entity_id", "date"), precision).alias(
            "entity_days"
        ),
    )
    grouping_sets = [["series_id", "calendar_year"], ["series_id"]]
    return yearly_sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("rows").alias("row_count"),
        _estimate_distinct_count(F.hll_union_agg("entities")).alias("entity_count"),
        _estimate_distinct_count(F.hll_union_agg("entity_days")).alias(
            "entity_day_count"
        ),
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count after a self-union, since an unmerged sketch's estimate depends on row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
