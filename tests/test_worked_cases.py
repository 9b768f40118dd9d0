"""One small, hand-computed edge case per query. The malformed JSON is synthetic test data."""

import datetime as dt
import json
import math

import pytest

from macropanel.registry import QUERIES
from tests.helpers import (
    assert_rows_equal,
    parse_date,
    parse_timestamp,
    month,
    write_tables,
)

CATALOG = [
    ("RATE", "A rate", "percent", "daily"),
    ("PAY", "Pay", "currency", "monthly"),
]
NOON = parse_timestamp("2024-06-01 12:00")


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_tables(tmp_path, series_catalog=CATALOG, **tables)
    )


def make_monthly_rows(series_id, values, entity=1, first=0):
    return [
        (entity, month(n), series_id, value) for n, value in enumerate(values, first)
    ]


def make_dated_rows(series_id, values_by_date):
    return [
        (1, parse_date(date), series_id, value)
        for date, value in values_by_date.items()
    ]


def after(days):
    return month(0) + dt.timedelta(days)


def make_real_rate_rows(rates, entity=1):
    """Build observations with constant CPI, so yields from January 2011 onward equal real rates."""
    return make_monthly_rows("CPIAUCSL", [100.0], entity) + make_monthly_rows(
        "DGS10", rates, entity, first=12
    )


def make_response_rows(*bodies):
    serialized_bodies = (
        body if isinstance(body, str | None) else json.dumps(body) for body in bodies
    )
    return [
        (response_id, 1, "t", NOON, text)
        for response_id, text in enumerate(serialized_bodies)
    ]


def make_log_rows(run_id, *events):
    return [
        (run_id, line_no, event if isinstance(event, str) else json.dumps(event))
        for line_no, event in enumerate(events, 1)
    ]


def update(update_id, date, series_id, value, published_at, withdrawn=False):
    return (
        update_id,
        1,
        date,
        series_id,
        value,
        withdrawn,
        parse_timestamp(published_at),
        parse_timestamp(published_at),
    )


def test_resample_quarterly(answer):
    rows = make_dated_rows(
        "RATE", {"2010-01-01": None, "2010-01-05": 2.0, "2010-02-01": 9.0}
    )
    rows += make_dated_rows("RATE", {"2010-03-31": 1.0, "2010-04-01": 7.0})
    assert_rows_equal(
        answer(
            "resample_quarterly",
            observations=rows + make_dated_rows("RATE", {"2010-01-05": 5.0}),
        ),
        [
            (1, "RATE", month(0), 5.0, 1.0, 1.0, 9.0, 5.0, 3),
            (1, "RATE", month(3), 7.0, 7.0, 7.0, 7.0, 7.0, 1),
        ],
    )


def test_percent_changes(answer):
    rows = (
        make_monthly_rows("PAY", [100.0, 0.0, 50.0, 75.0])
        + make_monthly_rows("PAY", [110.0], first=12)
        + make_monthly_rows("RATE", [1.0])
    )
    expected = [
        (100.0, None, None, None),
        (0.0, -100.0, None, None),
        (50.0, None, None, None),
    ]
    expected += [(75.0, 50.0, -25.0, None), (110.0, None, None, 10.0)]
    assert_rows_equal(
        answer("percent_changes", observations=rows).drop(
            "entity_id", "series_id", "month"
        ),
        expected,
    )


def test_deflate_series(answer):
    rows = make_monthly_rows("PAY", [10.0, 20.0, 30.0]) + make_monthly_rows(
        "CPIAUCSL", [None, 50.0, 0.0, 200.0, 0.0]
    )
    result_df = answer("deflate_series", observations=rows).select(
        "nominal_value", "price_then", "real_value"
    )
    assert_rows_equal(
        result_df, [(10.0, None, None), (20.0, 50.0, 80.0), (30.0, 50.0, 120.0)]
    )


def test_seasonal_adjustment(answer):
    monthly_values = [15.0, 5.0, *[10.0] * 10] * 2
    result_df = answer(
        "seasonal_adjustment",
        observations=make_monthly_rows("PAY", monthly_values)
        + make_monthly_rows("PAY", monthly_values[1:], entity=2),
    )
    assert_rows_equal(
        result_df,
        [
            (1, "PAY", month(n), value, value / 10, 10.0)
            for n, value in enumerate(monthly_values)
        ],
    )


def test_rolling_volatility(answer):
    rows = [
        (1, after(days), "RATE", value)
        for days, value in {0: 1.0, 89: 2.0, 90: 5.0}.items()
    ]
    result_df = answer("rolling_volatility", observations=rows).select(
        "point_count", "mean_value", "volatility"
    )
    assert_rows_equal(
        result_df, [(1, 1.0, None), (2, 1.5, None), (2, 3.5, math.sqrt(2))]
    )


def test_chart_points(answer):
    values_by_day = {
        0: 5.0,
        1: 9.0,
        2: 9.0,
        3: 1.0,
        4: 1.0,
        5: 4.0,
        9: 6.0,
        10: 2.0,
        239: 3.0,
    }
    result_df = answer(
        "chart_points",
        observations=[
            (1, after(days), "RATE", value) for days, value in values_by_day.items()
        ],
    )
    expected_buckets = {0: 0, 1: 0, 3: 0, 9: 0, 10: 1, 239: 23}
    assert_rows_equal(
        result_df,
        [
            (1, "RATE", after(days), values_by_day[days], bucket)
            for days, bucket in expected_buckets.items()
        ],
    )


def test_series_freshness(answer):
    rows = make_dated_rows(
        "RATE", {"2010-01-31": 2.0, "2010-02-10": None}
    ) + make_dated_rows("PAY", {"2010-03-01": None})
    assert_rows_equal(
        answer("series_freshness", observations=rows),
        [(1, "RATE", month(0, 31), 2.0, month(2), 29, 2)],
    )


def test_series_outliers(answer):
    rows = make_monthly_rows("RATE", [1.0, 2.0, 3.0, 4.0, 10.5]) + make_monthly_rows(
        "RATE", [1.0, 2.0, 3.0, 4.0, 10.4], entity=2
    )
    rows += make_monthly_rows("PAY", [1.0, 1.0, 1.0, 99.0])
    assert_rows_equal(
        answer("series_outliers", observations=rows),
        [(1, "RATE", month(4), 10.5, 3.0, 1.0)],
    )


def test_rate_spreads(answer):
    rows = make_real_rate_rows([50.0]) + make_monthly_rows(
        "CPIAUCSL", [125.0, 0.0], first=12
    )
    rows += make_monthly_rows("FEDFUNDS", [30.0]) + make_monthly_rows(
        "MORTGAGE30US", [53.0]
    )
    expected = [
        (1, month(12), 20.0, 3.0, None, 5.0, 20.0),
        (1, month(13), 20.0, 3.0, None, 130.0, None),
    ]
    assert_rows_equal(answer("rate_spreads", observations=rows), expected)


def test_daily_real_rate(answer):
    rows = make_dated_rows("CPIAUCSL", {"2009-01-01": 100.0, "2010-01-01": 103.0})
    rows += make_dated_rows(
        "DGS10",
        {"2010-01-31": 4.0, "2010-02-01": 5.0, "2010-02-02": None, "2019-01-01": 1.0},
    )
    result_df = answer("daily_real_rate", observations=rows).drop("entity_id", "date")
    assert_rows_equal(
        result_df,
        [
            (4.0, None, None, None),
            (5.0, month(0), 3.0, 2.0),
            (1.0, month(0), 3.0, -2.0),
        ],
    )


def test_negative_rate_episodes(answer):
    assert_rows_equal(
        answer(
            "negative_rate_episodes",
            observations=make_real_rate_rows([-1.0, -4.0, -4.0, 0.0, -2.0]),
        ),
        [
            (1, month(12), month(14), 3, -3.0, -4.0, month(13), False),
            (1, month(16), month(16), 1, -2.0, -2.0, month(16), True),
        ],
    )


def test_savings_real_value(answer):
    rows = make_monthly_rows("MMNRNJ", [99.0, 120.0, 0.0]) + make_monthly_rows(
        "CPIAUCSL", [0.0, 10.0, 0.0, 20.0]
    )
    expected = [
        (1, month(1), 100.0, 100.0, 0.0),
        (1, month(2), 110.0, None, None),
        (1, month(3), 110.0, 55.0, -45.0),
    ]
    assert_rows_equal(answer("savings_real_value", observations=rows), expected)


def test_zone_rollup(answer):
    entities_by_id = {
        1: ("bank", "north", 1.0, -2.0),
        2: ("region", "north", 3.0, 2.0),
        3: ("bank", None, 4.0, 5.0),
    }
    entities_by_id[4] = ("bank", "north", 0.0, 99.0)
    result_df = answer(
        "zone_rollup",
        entities=[
            (entity_id, "name", kind, zone, None, weight)
            for entity_id, (kind, zone, weight, _) in entities_by_id.items()
        ],
        observations=[
            row
            for entity_id, (*_, rate) in entities_by_id.items()
            for row in make_real_rate_rows([rate], entity_id)
        ],
    )
    expected = [
        ("zone_kind", "north", "bank", 1, 1, -2.0),
        ("zone_kind", "north", "region", 1, 0, 2.0),
    ]
    expected += [
        ("zone_kind", None, "bank", 1, 0, 5.0),
        ("zone", "north", None, 2, 1, 1.0),
    ]
    expected += [("zone", None, None, 1, 0, 5.0), ("all", None, None, 3, 1, 3.0)]
    assert_rows_equal(result_df.drop("date", "inflation_yoy"), expected)


def test_trend_backtest(answer):
    rows = make_real_rate_rows([1.0] * 6 + [3.0] * 12 + [9.0]) + make_real_rate_rows(
        [1.0] * 17, entity=2
    )
    assert_rows_equal(
        answer("trend_backtest", observations=rows),
        [(1, "up", "down", 1, 0.0), (1, "up", "up", 1, 1.0)],
    )


def test_policy_lead_lag(answer):
    policy_rates = [float(n * n % 7) for n in range(25)]
    rows = make_monthly_rows("FEDFUNDS", policy_rates) + make_monthly_rows(
        "DGS10", [9 - 2 * rate for rate in policy_rates], first=2
    )
    result_df = answer(
        "policy_lead_lag", observations=rows + make_monthly_rows("MMNRNJ", [1.0] * 25)
    )
    assert_rows_equal(
        result_df, [(1, "DGS10", 2, 24, -1.0), (1, "MMNRNJ", 0, 24, None)]
    )


def test_fisher_regression(answer):
    prices, rows = [100.0] * 24 + [150.0], []
    for entity_id, yields in {
        1: [1.0] * 12 + [26.0] * 12,
        2: [4.0] * 24,
        3: [4.0] * 23,
    }.items():
        rows += make_monthly_rows("CPIAUCSL", prices, entity_id) + make_monthly_rows(
            "DGS10", yields, entity_id, first=12
        )
    assert_rows_equal(
        answer("fisher_regression", observations=rows),
        [(1, 24, 0.5, 1.0, 1.0), (2, 24, 0.0, 4.0, None)],
    )


def test_revision_stats(answer):
    updates = [
        update(1, month(0), "PAY", 10.0, "2024-01-01"),
        update(2, month(0), "PAY", 7.0, "2024-01-02 12:00"),
        update(3, month(0), "PAY", 99.0, "2024-01-09", withdrawn=True),
        update(4, month(1), "PAY", 5.0, "2024-01-01"),
        update(5, month(1), "PAY", 6.0, "2024-01-01"),
        *(
            update(6 + n, month(0), "RATE", value, "2024-01-01")
            for n, value in enumerate([1.0, 2.0, 1.0])
        ),
    ]
    expected = [
        ("PAY", 2, 2, -1.0, 2.0, 3.0, 0.75),
        ("RATE", 1, 0, None, None, None, None),
    ]
    assert_rows_equal(answer("revision_stats", observation_updates=updates), expected)


def test_real_rate_as_known(answer):
    updates = [
        update(1, month(13), "CPIAUCSL", 101.0, "2024-01-31 23:59:59"),
        update(2, month(13), "DGS10", 7.0, "2024-02-01"),
        update(3, month(1), "CPIAUCSL", 0.0, "2024-03-05"),
        update(4, month(0), "CPIAUCSL", None, "2024-05-05", withdrawn=True),
    ]
    rows = make_real_rate_rows([2.0, 3.0]) + make_monthly_rows(
        "CPIAUCSL", [100.0], first=2
    )
    result_df = answer(
        "real_rate_as_known", observations=rows, observation_updates=updates
    )
    expected = {
        "2024-02-01": (month(13), 1.0, 2.0),
        "2024-03-01": (month(13), 1.0, 6.0),
        "2024-04-01": (month(12), 0.0, 2.0),
    }
    assert_rows_equal(
        result_df,
        [
            (parse_date(cutoff), 1, *latest_values)
            for cutoff, latest_values in expected.items()
        ],
    )


def test_reconcile_sources(answer):
    fetched_values = {1: None, 2: "2.0", 4: 9, 5: 1}
    records = [
        {"date": str(month(n)), "series_id": "RATE", "value": value}
        for n, value in fetched_values.items()
    ]
    stored_rows = make_monthly_rows("RATE", [0.0, None, 2.0, 3.0, 4.0])
    result_df = answer(
        "reconcile_sources",
        observations=stored_rows,
        query_responses=make_response_rows({"rows": records}),
    )
    assert_rows_equal(result_df, [(1, "RATE", 2, 1, 1, 1)])


def test_export_entity_bundles(answer):
    entities = [
        (1, "one", "bank", None, None, None, ["z", "a"], {}),
        (2, "two", "bank"),
    ]
    rows = [
        *make_monthly_rows("b", [1.0, None]),
        *make_monthly_rows("B", [1.0]) * 2,
        (1, None, None, None),
        *make_monthly_rows("b", [1.0], entity=3),
    ]
    expected = [
        (1, "one", ["z", "a"], (None, None), ["B", "b"], 5, month(1)),
        (2, "two", None, None, [], 0, None),
    ]
    assert_rows_equal(
        answer("export_entity_bundles", entities=entities, observations=rows), expected
    )


def test_audit_json_responses(answer):
    bodies = [
        None,
        "[]",
        '{"rows": []} {}',
        {"rows": 7, "columns": ["a"]},
        {"rows": [0] * 1000},
        {"rows": [0] * 1001},
    ]
    expected = [(n, "malformed", None, None) for n in range(3)]
    expected += [(3, "empty", 0, 1), (4, "at_cap", 1000, 0), (5, "ok", 1001, 0)]
    assert_rows_equal(
        answer("audit_json_responses", query_responses=make_response_rows(*bodies)),
        expected,
    )


def test_infer_json_types(answer):
    cases = {
        "a": ("1", "1.0", 2, "double"),
        "A": ("1" + "0" * 19 + ".0", "null", 1, "double"),
        "9" * 30: ("9" * 40, "-3", 2, "bigint"),
        "day": ('"2024-02-29"', '"2023-02-29"', 2, "string"),
        "mixed": ("true", "1", 2, "json"),
        "void": ("null", "null", 0, "unknown"),
    }
    records = (
        ", ".join(f'"{name}": {case[row_index]}' for name, case in cases.items())
        for row_index in (0, 1)
    )
    result_df = answer(
        "infer_json_types",
        query_responses=make_response_rows(
            '{{"rows": [{{{}}}, {{{}}}, 5]}}'.format(*records)
        ),
    )
    assert_rows_equal(
        result_df, [("t", name, 2, *case[2:]) for name, case in cases.items()]
    )


def test_write_rows(answer):
    payloads = ['[[1, "2020-01-01"], 5, {"a": 1}, [2]]', "[[3], null]", '[["4"], []]']
    result_df = answer(
        "write_rows",
        row_batches=[
            (batch_id, "d", payload, ["entity_id", "date"])
            for batch_id, payload in enumerate(payloads)
        ],
    )
    assert_rows_equal(
        result_df.select("batch_id", "row_no", "entity_id"), [(2, 0, 4), (2, 1, None)]
    )


def test_rate_trend_classifies_short_constant_series_as_down(answer):
    rows = [
        row
        for month_count in range(7, 13)
        for row in make_real_rate_rows([0.35] * month_count, entity=month_count)
    ]
    assert_rows_equal(
        answer("rate_trend", observations=rows),
        [(n, 0.35, 0.35, 0.0, "down") for n in range(7, 13)],
        0,
    )


def make_progress_event(pct, second):
    return {"type": "progress", "pct": pct, "ts": f"2024-06-01 12:00:{second:02}"}


def make_completion_event(second):
    return {
        "type": "status",
        "state": "complete",
        "ts": f"2024-06-01 12:00:{second:02}",
    }


def test_run_outcomes(answer):
    log_rows = (
        make_log_rows(
            1,
            make_progress_event(80, 9),
            make_progress_event(20, 2),
            '{"type": "sta',
            make_completion_event(5),
        )
        * 2
        + make_log_rows(2, "plain")
        + make_log_rows(9, "x")
    )
    result_df = answer(
        "run_outcomes",
        report_runs=[(run_id, 1, 1, NOON) for run_id in (1, 2, 3)],
        run_logs=log_rows,
    )
    expected = [
        (1, "complete", 3, 1, 20, 9),
        (2, "unfinished", 0, 1, None, None),
        (3, "no_log", 0, 0, None, None),
    ]
    assert_rows_equal(result_df, expected)


def test_load_timings(answer):
    message_suffixes = [
        "1.0s — 1,000 rows (http)",
        "2.0s — 0 rows (http)",
        "4.0s — 1,000 rows (flight)",
        "9.0s - 5 rows (http)",
    ]
    log_rows = make_log_rows(
        1,
        *(
            {"type": "log", "message": f"[query:raw] Completed in {suffix}"}
            for suffix in message_suffixes
        ),
    )
    expected = [
        ("raw", "http", 2, 1000, 1, 1, 1.5, 2.0),
        ("raw", "flight", 1, 1000, 0, 0, 4.0, 4.0),
    ]
    assert_rows_equal(answer("load_timings", run_logs=log_rows * 2), expected)


def test_run_step_timings(answer):
    log_rows = make_log_rows(
        1,
        make_progress_event(10, 0),
        make_progress_event(50, 4),
        make_completion_event(5),
    ) + make_log_rows(2, make_progress_event(10, 0), make_progress_event(50, 7))
    assert_rows_equal(
        answer("run_step_timings", run_logs=log_rows),
        [(10, 2, 0, 5.5, 7), (50, 2, 1, 1.0, 1)],
    )


def test_run_lineage(answer):
    payload = {"lineage": {"inputs": ["raw", "raw", 5], "outputs": ["kpis"]}}
    log_rows = make_log_rows(1, {"type": "payload", "data": payload}) + make_log_rows(
        2, {"type": "log", "data": payload}
    )
    assert_rows_equal(
        answer("run_lineage", run_logs=log_rows),
        [(1, "input", "raw"), (1, "output", "kpis")],
    )
