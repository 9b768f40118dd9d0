"""A live table of the spread between each mortgage-rate release and the entity's latest ten-year yield.

A yield is a candidate if it was published in the week up to the mortgage release and its observation date
is no later. The as-of join picks the latest candidate by date, then publication time, then update ID.

Releases are bucketed into fixed weeks, and yields are also replicated into the following week. Each bucket
therefore contains all of its candidates, and a batch recomputes only the affected weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.dates import seconds_between, time_bucket
from macropanel.operators.blocked import max_before, with_running_aggregates
from macropanel.operators.filters import filter_series
from macropanel.operators.lookups import lookup
from macropanel.plans.revisions.history import (
    RELEASE_BLOCK_SECONDS,
    SECONDS_PER_DAY,
    valued_releases,
)
from macropanel.schemas import MORTGAGE_RATE, YIELD_10Y
from macropanel.sources.merged_table import MergeStrategy
from macropanel.streaming.live_table import DerivedTable, LiveTable

LOOK_BACK_SECONDS = 7 * SECONDS_PER_DAY
_ENTITY_WEEK_KEY = ("entity_id", "week")


def _publication_week() -> Column:
    return time_bucket(F.col("published_at"), LOOK_BACK_SECONDS)


def _is_yield() -> Column:
    return F.col("series_id") == YIELD_10Y


def _assign_week_buckets(updates: DataFrame) -> DataFrame:
    releases = filter_series(valued_releases(updates), [MORTGAGE_RATE, YIELD_10Y])
    weeks = F.sequence(
        _publication_week(), _publication_week() + _is_yield().cast("int")
    )
    return releases.withColumn("week", F.explode(weeks))


def _with_latest_candidate_date(mortgages: DataFrame, yields: DataFrame) -> DataFrame:
    """Add the latest candidate yield date to each mortgage release, avoiding a pairwise join of releases.

    The releases for one date within one week span less than the lookback window, so if that span
    overlaps the window, its first or last release must fall inside it.
    """
    spans = (
        yields.groupBy(*_ENTITY_WEEK_KEY, _publication_week(), "date")
        .agg(F.min("published_at").alias("first"), F.max("published_at").alias("last"))
        .groupBy(*_ENTITY_WEEK_KEY)
        .agg(F.collect_list(F.struct("date", "first", "last")).alias("spans"))
    )

    def has_candidate(span: Column) -> Column:
        return (
            (span["date"] <= F.col("date"))
            & (span["first"] <= F.col("published_at"))
            & (
                seconds_between(F.col("published_at"), span["last"])
                <= LOOK_BACK_SECONDS
            )
        )

    latest_date = F.array_max(F.filter("spans", has_candidate)["date"])
    return (
        lookup(mortgages, spans, _ENTITY_WEEK_KEY)
        .withColumn("best_date", latest_date)
        .drop("spans")
    )


def _compute_spreads(releases: DataFrame) -> DataFrame:
    yields = releases.filter(_is_yield())
    timeline = (
        _with_latest_candidate_date(releases.filter(~_is_yield()), yields)
        .unionByName(yields, allowMissingColumns=True)
        .withColumns(
            {"yield_date": F.coalesce("best_date", "date"), "is_mortgage": ~_is_yield()}
        )
    )
    matched_df = with_running_aggregates(
        timeline,
        by=[*_ENTITY_WEEK_KEY, "yield_date"],
        order=["published_at", "is_mortgage"],
        block=time_bucket(F.col("published_at"), RELEASE_BLOCK_SECONDS),
        latest=max_before(
            F.when(_is_yield(), F.struct("published_at", "update_id", "value"))
        ),
    )
    matched_yield = F.when(F.col("best_date").isNotNull(), F.col("latest"))
    return matched_df.filter("is_mortgage").select(
        "update_id",
        "entity_id",
        "date",
        F.col("value").alias("mortgage_rate"),
        matched_yield["update_id"].alias("yield_update_id"),
        (F.col("value") - matched_yield["value"]).alias("spread"),
        "week",
    )


MORTGAGE_SPREAD = LiveTable(
    source="observation_updates",
    prepare=_assign_week_buckets,
    folding=MergeStrategy(["update_id", "week"], lambda releases: releases.distinct()),
    partition="week div 4",
    derived=DerivedTable(_ENTITY_WEEK_KEY, _compute_spreads),
    view=lambda spreads: spreads.drop("week"),
)
