"""Compare the operators against brute-force Python reference implementations."""

import datetime as dt
import itertools
import math
import random
import statistics
import sys
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from macropanel.operators import (
    blocked,
    hierarchy,
    lookups,
    ranking,
    resample,
    reshape,
    spine,
)
from macropanel.plans.report.panel import monthly_panel, filter_report_input
from macropanel.schemas import DEFAULT_START, ENTITY, REPORT_SERIES
from tests.helpers import assert_rows_equal, make_df, month, get_executed_plan, table

hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
observation_rows = st.lists(
    st.tuples(
        st.integers(1, 2),
        st.none() | st.builds(month, st.integers(-1, 4), st.sampled_from([1, 2, 28])),
        st.sampled_from(["DGS10", "CPIAUCSL", "dgs10", None]),
        st.none() | st.floats(allow_nan=False, allow_infinity=False),
    ),
    min_size=20,
    max_size=120,
)


def date_from_epoch_day(epoch_day):
    return dt.date(1970, 1, 1) + dt.timedelta(days=epoch_day)


@hypothesis_settings
@given(rows=observation_rows)
def test_month_end_operators_match_sort_based_reference(spark, rows):
    valid_rows = [row for row in rows if row[1] and row[2]]
    valid_rows.sort(key=lambda row: (row[1], row[3] is not None, row[3] or 0))
    latest = {
        (entity, series, date.replace(day=1)): (date, value)
        for entity, date, series, value in valid_rows
    }

    observations = table(spark, "observations", rows).repartition(3)
    assert_rows_equal(
        resample.resample_last(observations, ENTITY),
        [key + latest[key] for key in latest],
        0,
    )
    expected = [
        (entity, date, series, value)
        for (entity, series, _), (date, value) in latest.items()
    ]
    assert_rows_equal(resample.keep_latest_in_period(observations, ENTITY), expected, 0)


@hypothesis_settings
@given(rows=observation_rows)
def test_monthly_panel_matches_composed_operators(spark, rows):
    observations = table(spark, "observations", rows)
    filtered = filter_report_input(observations)
    columns = list(REPORT_SERIES.values())
    aligned = spine.align_to_spine(
        spine.build_month_spine(filtered, DEFAULT_START, ENTITY),
        resample.resample_last(filtered, ENTITY),
        ENTITY,
    )
    pivoted = reshape.pivot_values(
        aligned, "series_id", "month_value", REPORT_SERIES, [*ENTITY, "month"]
    )
    expected = spine.forward_fill(pivoted, columns, ENTITY, "month").collect()

    panel = monthly_panel(observations.union(observations).repartition(5))
    assert_rows_equal(panel, expected, 0)
    assert_rows_equal(spine.forward_fill(panel, columns, ENTITY), expected, 0)


def test_lag_months_counts_months_not_rows(spark):
    months = make_df(
        spark, [(month(n), float(n)) for n in (0, 1, 3)], "month date, value double"
    )
    lagged = spine.lag_months(
        months, {"before": ("value", 1), "ahead": ("value", -2)}, ()
    )
    assert_rows_equal(
        lagged.drop("month"), [(0.0, None, None), (1.0, 0.0, 3.0), (3.0, None, None)]
    )


def test_asof_join_matches_latest_row_including_null_values(spark):
    df = make_df(
        spark,
        [(1, date_from_epoch_day(n)) for n in (0, 5, 6, 9)]
        + [(2, date_from_epoch_day(9))],
        "key int, date date",
    )
    history = make_df(
        spark,
        [(1, date_from_epoch_day(5), "a"), (1, date_from_epoch_day(8), None)],
        "key int, date date, note string",
    )
    matched = lookups.asof_join(df, history, ["key"]).orderBy("key", "date")
    assert [row.note for row in matched.collect()] == [None, "a", "a", None, None]


@pytest.mark.parametrize("bin_days", [1, 7, 1000])
def test_interval_join_is_independent_of_bin_size(spark, bin_days):
    spans = [(-20, -3), (-2, -2), (4, 30), (40, 39)]
    intervals = make_df(
        spark,
        [
            (1, date_from_epoch_day(start), date_from_epoch_day(end), start)
            for start, end in spans
        ],
        "key int, valid_from date, valid_through date, label int",
    )
    expected = [
        (
            key,
            date_from_epoch_day(n),
            next(
                (start for start, end in spans if key == 1 and start <= n <= end), None
            ),
        )
        for key in (1, 2)
        for n in range(-25, 45)
    ] + [(1, None, None)]
    df = make_df(spark, [row[:2] for row in expected], "key int, day date")
    assert_rows_equal(
        lookups.interval_join(df, intervals, ["key"], "day", bin_days), expected
    )


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_running_aggregates_are_independent_of_block_size(spark, block_size):
    rng = random.Random(block_size)
    times = rng.sample(range(200), 80)
    rows = [(rng.randint(1, 2), time, rng.choice([None, *range(30)])) for time in times]

    def get_values(key, time_filter):
        return [
            value
            for row_key, time, value in rows
            if row_key == key and time_filter(time) and value is not None
        ]

    expected = []
    for key, time, value in rows:
        earlier, later = get_values(key, time.__gt__), get_values(key, time.__lt__)
        high_count = sum(x > 9 for x in earlier)
        expected.append(
            (
                key,
                time,
                value,
                max(earlier, default=None),
                min(later, default=None),
                high_count,
            )
        )
    result = blocked.with_running_aggregates(
        make_df(spark, rows, "key int, time int, value int"),
        by=["key"],
        order=["time"],
        block=F.floor(F.col("time") / block_size),
        peak=blocked.max_before(F.col("value")),
        trough=blocked.min_after(F.col("value")),
        high=blocked.count_before(F.col("value") > 9),
    )
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("bands", [1, 4, 300])
def test_rank_descending_is_exact_with_many_ties(spark, bands):
    rng = random.Random(bands)
    values = (
        rng.choice([1.5, rng.choice([0.0, -0.0, 2.0]), rng.gauss(1, 1)])
        for _ in range(400)
    )
    rows = [(n, n % 2, value) for n, value in enumerate(values)]
    expected = [
        (*row, 1 + sum(other[1] == row[1] and other[2] > row[2] for other in rows), 200)
        for row in rows
    ]
    scores = make_df(spark, rows, "id int, team int, score double")
    assert_rows_equal(
        ranking.rank_descending(scores, "score", ["team"], bands), expected
    )


def test_median_from_value_counts(spark):
    groups = {
        "one": [3.0],
        "even": [1.0, 1.0, 2.0, 9.0],
        "tie": [1.0, 4.0, 4.0, 9.0],
        "odd": [1.0, 2.0, 2.0],
    }
    value_counts = [
        (name, *entry)
        for name, values in groups.items()
        for entry in Counter(values).items()
    ]
    result = ranking.with_median(
        make_df(spark, value_counts, "name string, x double, n int"), "x", "n", ["name"]
    )
    medians = [(name, statistics.median(values)) for name, values in groups.items()]
    assert_rows_equal(result.select("name", "median").distinct(), medians)


def test_repeat_rows_distributes_large_group_across_partitions(spark):
    counts = {"none": 0, "one": 1, "whole chunks": 20, "many": 1005}
    repeated = reshape.repeat_rows(
        make_df(spark, counts.items(), "name string, n bigint"), "n", chunk=10
    )
    assert Counter(row.name for row in repeated.collect()) == Counter(counts)
    assert repeated.select("name", F.spark_partition_id()).distinct().count() > len(
        counts
    )


def test_attach_summary_allows_empty_global_summary(spark):
    df = make_df(spark, [(1,), (2,)], "id int")
    for summary, total in (([(7,)], 7), ([], None)):
        result = reshape.attach_summary(df, make_df(spark, summary, "total int"), ())
        assert_rows_equal(result, [(1, total), (2, total)])


def make_random_parents(seed):
    rng = random.Random(seed)
    return {node: rng.choice([None, 999, *range(60)]) for node in range(60)}


HIERARCHIES = {
    "flat": {1: None, 2: 99},
    "long chain": {node: node + 1 for node in range(150)},
    "long loop": {node: (node + 7) % 45 for node in range(45)},
    "loop with tails": {1: 2, 2: 3, 3: 1, 4: 4, 5: 4, 9: 3}
    | {node: node - 1 for node in range(10, 30)},
    **{f"random {seed}": make_random_parents(seed) for seed in range(3)},
}


def get_ancestor_path(parents, node):
    """Return ``node`` followed by its distinct ancestors, nearest first."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_roll_up(spark, parents, monkeypatch):
    monkeypatch.setattr(hierarchy, "LOOP_STRETCH", 3)
    paths = {node: get_ancestor_path(parents, node) for node in parents}
    expected = []
    for ancestor in parents:
        depth_by_node = {
            node: path.index(ancestor)
            for node, path in paths.items()
            if ancestor in path
        }
        expected.append(
            (
                ancestor,
                len(depth_by_node),
                sum(depth_by_node),
                max(depth_by_node.values()),
            )
        )
    rows = [(node, parent, 1, node) for node, parent in parents.items()]
    nodes = make_df(spark, rows, "node long, parent long, n long, x long")
    assert_rows_equal(hierarchy.roll_up(nodes, ["n", "x"]), expected)


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_find_roots(spark, parents):
    paths = [get_ancestor_path(parents, node) for node in parents]
    expected = [
        (path[0], path[-1], len(path) - 1)
        for path in paths
        if parents[path[-1]] not in parents
    ]
    assert_rows_equal(
        hierarchy.find_roots(make_df(spark, parents.items(), "node long, parent long")),
        expected,
    )


def test_pivot_uses_hash_aggregate_without_sort(spark):
    plan = get_executed_plan(
        resample.month_end_values(
            table(spark, "observations", [(1, month(0), "A")]), {"A": "a"}, ENTITY
        )
    )
    assert "HashAggregate" in plan and "Sort" not in plan


def test_pivot_distinguishes_adjacent_floats_at_any_magnitude(spark):
    magnitudes = [
        *(2.0**power for power in range(-1074, 1024)),
        0.1,
        4.37,
        sys.float_info.max,
    ]
    neighbors = {
        value
        for x in magnitudes
        for value in (math.nextafter(x, 0), x, math.nextafter(x, math.inf))
    }
    sorted_values = [None, *sorted(neighbors | {-x for x in neighbors}), math.nan]
    rows, expected = [], []
    for n, (low, high) in enumerate(itertools.pairwise(sorted_values)):
        prev_date, date = month(-n, 1), month(-n, 2)
        rows += [(n, date, "A", value) for value in (low, high, low)] + [
            (n, date, "B", low),
            (n, prev_date, "B", math.nan),
        ]
        expected.append((n, date, repr(high), date, repr(low), None))
    series = {"A": "a", "B": "b", "C": "c"}
    period = F.trunc("date", "month")
    actual = resample.pivot_last(
        table(spark, "observations", rows), series, period, ENTITY
    ).collect()
    assert (
        sorted(
            (n, a.date, repr(a.value), b.date, repr(b.value), c)
            for n, _, a, b, c in actual
        )
        == expected
    )
