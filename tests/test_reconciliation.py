"""Test that reconciliation shuffles few stored rows and stays exact despite prefilter false positives."""

import functools

import pytest
from pyspark.sql import functions as F

from macropanel.operators import lookups
from macropanel.plans.intake import reconciliation
from macropanel.plans.intake.queries import reconcile_sources
from tests.helpers import assert_matches_sql, get_executed_plan, settings


def test_stored_rows_are_filtered_before_shuffle_when_tables_exceed_broadcast_threshold(
    spark, awkward_dir
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1b"}):
        plan = get_executed_plan(reconcile_sources(spark, awkward_dir))
    assert plan.count("LeftSemi") == 1
    assert (
        "BroadcastHashJoin" in plan.split("partial_max(value")[1].split("Exchange")[0]
    )


def test_saturated_filter_does_not_change_counts(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(
        reconciliation,
        "possible_matches",
        functools.partial(lookups.possible_matches, words=1),
    )
    assert assert_matches_sql(
        reconcile_sources(spark, awkward_dir), "reconcile_sources", awkward_dir
    )


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_possible_matches_has_no_false_negatives_and_few_false_positives(
    spark, key_type
):
    keys_df = spark.range(0, 100_000, 100).select(F.col("id").cast(key_type))
    candidates = {
        row.id
        for row in lookups.possible_matches(
            spark.range(100_000), keys_df, ["id"], words=512
        ).collect()
    }
    assert candidates >= set(range(0, 100_000, 100)) and len(candidates) < 1500
