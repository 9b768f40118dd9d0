"""Run registered queries on sample, edge-case and empty tables, comparing with reference SQL where available."""

import pytest

from macropanel.registry import QUERIES
from macropanel.sql_text import sql_files
from tests.helpers import assert_matches_sql, get_executed_plan, settings, written_plans

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_files()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in sql_files()]

# Disable broadcast joins to get the plans of a large cluster, and use a time zone far from UTC.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


def run_and_check_plans(spark, name, data_dir):
    """Run a query and check its intermediate write plans and result plan for disallowed operators."""
    with written_plans() as plans:
        result = QUERIES[name](spark, data_dir)
    for plan in (*plans, get_executed_plan(result)):
        for node in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BroadcastExchange",
            "BatchEvalPython",
        ):
            assert node not in plan
    return result


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_without_broadcasts(spark, awkward_dir, name):
    with settings(spark, CLUSTER_LIKE_CONF):
        result = run_and_check_plans(spark, name, awkward_dir)
        assert assert_matches_sql(result, name, awkward_dir) > 0


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_runs_on_edge_case_tables_without_broadcasts(spark, awkward_dir, name):
    with settings(spark, CLUSTER_LIKE_CONF):
        result = run_and_check_plans(spark, name, awkward_dir)
        assert all(
            value == value for row in result.collect() for value in row
        ), "NaN in the result"


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, empty_dir, name):
    always_one_row = name in (
        "count_rows",
        "publish_single_report",
        "refresh_single_report",
    )
    assert len(QUERIES[name](spark, empty_dir).collect()) == always_one_row


def test_sort_by_date_orders_by_entity_then_date(spark, data_root):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        keys = [
            (row.entity_id, row.date)
            for row in QUERIES["sort_by_date"](spark, data_root / "sf0.001").collect()
        ]
    assert keys == sorted(keys)
