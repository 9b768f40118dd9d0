"""Test boundary conditions of the time series analyses on data small enough to verify by hand."""

import datetime as dt
import itertools

import pytest

from macropanel.plans.rates.spreads import compute_spread_to_parent
from macropanel.plans.report.provenance import build_headline_provenance
from macropanel.plans.series import calendars, quality, smoothing
from tests.helpers import (
    assert_rows_equal,
    parse_date,
    month,
    count_shuffled_rows,
    settings,
    table,
)

CATALOG = [
    ("OLD", "First basket", "index", "quarterly", "NEW"),
    ("NEW", "Second basket", "index", "monthly", None),
    ("ALONE", "No successor", "index", "monthly", None),
]


def add_days(start, days):
    return parse_date(start) + dt.timedelta(days=days)


def test_exponential_smoothing_matches_recurrence_over_centuries(spark):
    gaps = [0, *[1, 7, 30, 90] * 150, 100_000, 3]
    dates = (add_days("1900-01-01", days) for days in itertools.accumulate(gaps))
    points = [(date, 1e6 * (n % 7 - 3)) for n, date in enumerate(dates)]
    expected, level = [], None
    for gap, (date, value) in zip(gaps, points):
        forecast_error = None if level is None else value - level
        level = value if level is None else value - 0.5 ** (gap / 30) * forecast_error
        expected.append((1, "PAY", date, value, level, forecast_error))
    observations = table(
        spark, "observations", [(1, date, "PAY", value) for date, value in points]
    )
    assert_rows_equal(smoothing.apply_exponential_smoothing(observations), expected)


def compute_volatility(spark, rows):
    catalog = table(
        spark,
        "series_catalog",
        [*CATALOG, *[("DGS10", "Yield", "percent", "daily")] * 2],
    )
    return smoothing.rolling_volatility(table(spark, "observations", rows), catalog)


def test_volatility_shuffles_series_without_duplicates_once(spark):
    rows = [
        (entity, add_days("2020-01-01", n), "DGS10", n / 7)
        for entity in range(20)
        for n in range(200)
    ]
    assert (
        len(rows)
        <= count_shuffled_rows(compute_volatility(spark, rows))
        < 1.2 * len(rows)
    )


def test_volatility_aggregates_duplicate_heavy_series_before_shuffle(spark):
    rows = [(1, add_days("2020-01-01", n % 20), "DGS10", n / 7) for n in range(10_000)]
    assert count_shuffled_rows(compute_volatility(spark, rows)) < len(rows) / 20


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_volatility_uses_max_value_per_date_and_skips_invalid_rows(
    spark, broadcast_bytes
):
    dates = [add_days("2020-01-01", 100 * n) for n in range(40)]
    quotes = [(date, "DGS10", 2.0) for date in dates]
    quotes += [(dates[0], "DGS10", value) for value in (1.0, 2.0, None)] + [
        (dates[-1], "DGS10", -3.0)
    ]
    quotes += [
        (None, "DGS10", 9.0),
        (dates[0], None, 9.0),
        (dates[0], "NEW", 9.0),
        (month(0), "DGS10", None),
    ]
    copies = {1: 1, 2: 10, None: 1}
    rows = [
        (entity, *quote) for entity, count in copies.items() for quote in quotes * count
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        expected = [
            (entity, "DGS10", date, 1, 2.0, None) for entity in copies for date in dates
        ]
        assert_rows_equal(compute_volatility(spark, rows), expected)


def test_weekly_panel_forward_fills_up_to_92_days(spark):
    rows = [
        (1, parse_date("2020-01-01"), "FEDFUNDS", 1.0),
        (1, parse_date("2020-01-02"), "DGS10", 2.0),
    ]
    rows.append((1, parse_date("2020-04-11"), "MMNRNJ", 3.0))
    weekly_panel = calendars.build_weekly_panel(table(spark, "observations", rows))
    last_weeks = weekly_panel.filter("week_end >= '2020-04-03'").select(
        "week_end", "fedfunds", "dgs10", "mmnrnj"
    )
    expected = [(None, 2.0, None), (None, None, None), (None, None, 3.0)]
    assert_rows_equal(
        last_weeks,
        [(add_days("2020-04-03", 7 * n), *values) for n, values in enumerate(expected)],
    )


def test_parent_yield_expires_after_31_days(spark):
    child_rows = [
        (2, add_days("2020-01-01", days), "DGS10", 5.0) for days in (-1, 0, 31, 32)
    ]
    observations = table(
        spark,
        "observations",
        [(1, parse_date("2020-01-01"), "DGS10", 3.0), *child_rows],
    )
    spreads = compute_spread_to_parent(
        observations, table(spark, "entities", [(2, "Child", "bank", None, 1)])
    )
    assert [row.spread for row in spreads.orderBy("date").collect()] == [
        None,
        2.0,
        2.0,
        None,
    ]


def test_two_missing_months_are_not_a_gap_in_quarterly_series(spark):
    observations = table(
        spark, "observations", [(1, month(n), "OLD", 2.0 * n) for n in (0, 3, 7)]
    )
    catalog = table(spark, "series_catalog", CATALOG)
    assert_rows_equal(
        quality.find_gaps(observations, catalog),
        [(1, "OLD", month(4), month(6), 3, 6.0, 14.0)],
    )
    interpolated_rows = [
        (1, "OLD", month(n), 2.0 * n, n not in (0, 3, 7)) for n in range(8)
    ]
    assert_rows_equal(
        calendars.interpolate_months(observations, catalog), interpolated_rows
    )


def test_series_is_spliced_only_if_in_a_successor_chain(spark):
    old_rows = [(1, month(0), "OLD", 1.0), (1, month(1), "OLD", 2.0)]
    other_rows = [
        (1, month(1), "NEW", 3.0),
        (1, month(2), "NEW", 4.0),
        (1, month(0, 9), "ALONE", 5.0),
    ]
    tables = table(spark, "observations", old_rows + other_rows), table(
        spark, "series_catalog", CATALOG
    )
    spliced_rows = [
        (1, month(n), "OLD", value) for n, value in enumerate([1.0, 3.0, 4.0])
    ]
    assert_rows_equal(
        calendars.replace_with_spliced_series(*tables, "OLD"), spliced_rows + other_rows
    )
    assert_rows_equal(
        calendars.replace_with_spliced_series(*tables, "ALONE"), old_rows + other_rows
    )


def test_unpublished_cpi_shortens_inflation_span(spark):
    rows = [(1, month(n), "CPIAUCSL", 100.0) for n in range(14)] + [
        (1, month(14, 9), "DGS10", 4.0)
    ]
    provenance = build_headline_provenance(table(spark, "observations", rows))
    assert_rows_equal(
        provenance, [(1, month(14), month(14, 9), month(13), None, None, month(2), 11)]
    )
