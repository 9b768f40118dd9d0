"""Test the physical plan properties that the jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from macropanel.operators.hierarchy import roll_up
from macropanel.operators.resample import add_month_end_value
from macropanel.plans.intake.downloads import validate_urls
from macropanel.plans.rates.spreads import compute_spread_to_parent
from macropanel.plans.report.requests import process_report_requests
from macropanel.registry import QUERIES
from macropanel.schemas import ENTITY
from macropanel.scratch import materialize
from tests.helpers import (
    parse_date,
    make_df,
    get_executed_plan,
    settings,
    written_plans,
)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("monthly_panel", 2),
        ("real_rate_metrics", 2),
        ("kpi_summary", 2),
        ("trend_backtest", 2),
        ("real_rate_smooth_trend", 2),
        # Spark loses the output partitioning after a Python UDF, so the resulting segments need another shuffle.
        ("real_rate_breaks", 3),
    ],
)
def test_panel_queries_use_one_scan_few_shuffles_and_no_joins(
    spark, awkward_dir, name, shuffles
):
    plan = get_executed_plan(QUERIES[name](spark, awkward_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        shuffles,
        0,
    )
    assert "SinglePartition" not in plan
    scan_stage = plan.rsplit("Exchange", 1)[1]
    assert "partial_max" in scan_stage


def test_series_and_start_date_filters_are_pushed_down(spark, awkward_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = get_executed_plan(
            QUERIES["monthly_panel"](spark, awkward_dir)
        ).split("PushedFilters")[1]
    assert (
        "In(series_id" in pushed_filters
        and "GreaterThanOrEqual(date,2010-01-01)" in pushed_filters
    )


def test_keep_latest_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(QUERIES["keep_latest_in_period"](spark, awkward_dir))
    assert "WindowGroupLimit" in plan.rsplit("Exchange", 1)[1]


@pytest.mark.parametrize(
    "name",
    [
        "audit_json_responses",
        "infer_json_types",
        "unnest_json_rows",
        "run_outcomes",
        "load_timings",
    ],
)
def test_json_is_parsed_once(spark, awkward_dir, name):
    assert get_executed_plan(QUERIES[name](spark, awkward_dir)).count("parseJson") == 1


@pytest.mark.parametrize("name", ["read_json_records", "write_rows"])
def test_json_is_parsed_once_across_write_plans(spark, awkward_dir, name):
    with written_plans() as plans:
        QUERIES[name](spark, awkward_dir)
    assert "".join(plans).count("parseJson") == 1


def test_roll_up_filters_null_join_keys_and_skips_resolved_nodes(spark):
    chain = [(n, n - 1 if n else None, 1) for n in range(20)]
    leaves = [(n, 0, 1) for n in range(20, 1000)]
    nodes = materialize(
        make_df(spark, chain + leaves, "node long, parent long, n long"), "nodes"
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_plans() as plans:
        totals = roll_up(nodes, ["n"])
    assert totals.filter("node = 0").first() == (0, 1000, 19)
    filter_before_shuffle = (
        r"Exchange hashpartitioning\(jump.*\n(.*Project.*\n)?.*isnotnull\(jump"
    )
    assert all(re.search(filter_before_shuffle, plan) for plan in plans[1:])
    assert len(plans) > 4 and spark.read.parquet(*totals.inputFiles()).count() < 1100


@pytest.fixture(scope="module")
def hot_key_joins(spark):
    """Build skewed joins where a third of the rows on the large side share one join key."""

    def make_materialized_df(**columns):
        return materialize(
            spark.range(60_000, numPartitions=8).withColumns(columns), "skewed"
        )

    row_id = F.col("id")
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    quote = {
        "date": F.lit(parse_date("2020-01-15")),
        "series_id": F.lit("DGS10"),
        "value": row_id / 7,
    }
    history = make_materialized_df(
        entity_id=row_id % 101,
        date=F.add_months(quote["date"], (row_id % 29).cast("int")),
        series_id=F.when(row_id % 2 == 0, "DGS10").otherwise("CPIAUCSL"),
        value=quote["value"],
    )
    host = F.concat(F.lit("h"), skewed_key)
    return {
        "month of quotes": add_month_end_value(
            make_materialized_df(entity_id=skewed_key, **quote), ENTITY
        ),
        "parent": compute_spread_to_parent(
            make_materialized_df(entity_id=row_id, **quote),
            make_materialized_df(entity_id=row_id, parent_id=skewed_key),
        ),
        "host": validate_urls(
            make_materialized_df(url=F.concat(F.lit("http://"), host)),
            make_materialized_df(host=host, address=F.lit("100.64.0.1")),
        ),
        "request": process_report_requests(
            make_materialized_df(
                run_id=row_id, entity_id=skewed_key, start_date=F.lit("2020-01-01")
            ),
            history,
        ),
    }


@pytest.mark.parametrize("hot_key", ["month of quotes", "parent", "host", "request"])
def test_aqe_splits_skewed_join_partitions(spark, hot_key_joins, hot_key):
    scaled_down_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k",
    }
    with settings(spark, scaled_down_conf):
        assert hot_key_joins[hot_key].toArrow().num_rows == 60_000
    assert "Join(skew=true)" in get_executed_plan(hot_key_joins[hot_key])
