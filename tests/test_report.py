"""Test the report on a sample dataset small enough to verify by hand."""

import logging

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from macropanel.plans.report import dashboard, publish, summaries
from macropanel.plans.report.panel import (
    monthly_panel,
    filter_report_input,
    compute_monthly_metrics,
)
from macropanel.plans.report.requests import process_report_requests
from tests.helpers import (
    assert_rows_equal,
    parse_date,
    parse_timestamp,
    month,
    collect_sorted_rows,
    table,
)


def worked_case(entity=1):
    """Build 26 months with superseded early-month values, a null month-end yield and a discontinued deposit series."""
    rows = [
        (parse_date("2013-01-01"), "OTHER", 1.0),
        (parse_date("2009-12-31"), "DGS10", 99.0),
    ]
    for n in range(26):
        rows += [
            (month(n, 5), "DGS10", 9.0),
            (month(n, 20), "DGS10", None if n == 20 else (30 + n) / 10),
            (month(n), "FEDFUNDS", 0.25),
            (month(n, 7), "MORTGAGE30US", 9.0),
            (month(n, 28), "MORTGAGE30US", 6.5 if n == 25 else 6.0),
        ]
    rows += [(month(n), "CPIAUCSL", [100.0, 102.0, 107.1][n // 12]) for n in range(25)]
    rows += [(month(n, 10), "MMNRNJ", 0.5) for n in range(15)]
    return [(entity, *row) for row in rows]


def make_rows_without_series(*series):
    return [row for row in worked_case() if row[2] not in series]


def make_rows_with_constants(**value_by_series):
    return [(*row[:3], value_by_series.get(row[2], row[3])) for row in worked_case()]


def report(spark, rows, by=(), **options):
    return summaries.build_report_tables(
        compute_monthly_metrics(table(spark, "observations", rows), by, **options), by
    )


def test_report_matches_hand_calculated_values(spark):
    observations = table(spark, "observations", worked_case())
    assert filter_report_input(observations).count() == 170
    assert monthly_panel(observations).count() == 26

    tables = report(spark, worked_case())
    yields = {n: 4.9 if n == 20 else (30 + n) / 10 for n in range(12, 26)}
    inflation = {n: 2.0 if n < 24 else 5.0 for n in yields}
    expected = [
        (month(n), yields[n], inflation[n], yields[n] - inflation[n]) for n in yields
    ]
    assert_rows_equal(tables["fisher_gap"], expected)
    assert_rows_equal(
        tables["deposit_vs_loan"],
        [("mortgage_30y", 6.5, 1.5), ("deposit_savings", 0.5, -4.5)],
    )
    assert_rows_equal(tables["trend"], [(13.4 / 6, 2.65, -2.5 / 6, "down")])
    assert_rows_equal(tables["kpis"], [(0.5, 5.0, 5.5, 6.0, parse_date("2012-02-01"))])
    assert_rows_equal(
        summaries.kpi_summary(tables["kpis"], ()),
        [("2012-02-01", "5.50", "5.00", "0.50", "6.00")],
    )


@pytest.mark.parametrize(
    ("start_date", "first_month", "count"),
    [
        ("2009-01-01", "2011-01-01", 14),
        ("2010-01-15", "2011-02-01", 13),
        ("2010-10-01", "2011-10-01", 5),
    ],
)
def test_lookback_excludes_rows_before_start_date(
    spark, start_date, first_month, count
):
    months = collect_sorted_rows(
        report(spark, worked_case(), start_date=start_date)["fisher_gap"]
    )
    assert (min(months)[0], len(months)) == (parse_date(first_month), count)


def test_calendar_start_is_independent_of_start_date(spark):
    observations = table(
        spark, "observations", [(1, parse_date("2009-12-31"), "DGS10", 99.0)]
    )
    assert monthly_panel(observations, start_date="2009-01-01").isEmpty()
    extended_panel = monthly_panel(
        observations, start_date="2009-01-01", calendar_start="2009-11-20"
    )
    assert_rows_equal(
        extended_panel.select("date", "dgs10"), [(month(-2), None), (month(-1), 99.0)]
    )


@pytest.mark.parametrize(
    "rows",
    [[], make_rows_without_series("DGS10"), make_rows_without_series("CPIAUCSL")],
)
def test_only_ungrouped_trend_has_a_row_when_no_month_is_valid(spark, rows):
    ungrouped = {
        name: collect_sorted_rows(df) for name, df in report(spark, rows).items()
    }
    assert ungrouped.pop("trend") == [(None, None, None, "down")]
    assert not any(ungrouped.values())
    assert report(spark, rows, by=["entity_id"])["trend"].isEmpty()


def test_trend_direction(spark):
    short_report = report(spark, worked_case(), start_date="2010-10-01")
    assert_rows_equal(short_report["trend"], [(2.1, None, None, "down")])
    flat_report = report(spark, make_rows_with_constants(CPIAUCSL=100.0, DGS10=4.0))
    assert_rows_equal(flat_report["trend"], [(4.0, 4.0, 0.0, "down")])
    assert (
        report(spark, make_rows_with_constants(CPIAUCSL=100.0))["trend"]
        .first()
        .trend_direction
        == "up"
    )


@pytest.mark.parametrize("order", [1, -1])
def test_duplicate_observations_resolve_to_max_value(spark, order):
    rows = [
        *worked_case(),
        (1, month(25, 20), "DGS10", 5.7),
        (1, month(25, 20), "DGS10", None),
    ]
    assert report(spark, rows[::order])["kpis"].first().current_dgs10 == 5.7


def test_month_with_zero_base_cpi_is_dropped(spark):
    rows = [
        (*row[:3], 0.0) if row[1:3] == (month(0), "CPIAUCSL") else row
        for row in worked_case()
    ]
    assert min(collect_sorted_rows(report(spark, rows)["fisher_gap"]))[0] == month(13)


def test_real_rate_is_nominal_rate_minus_inflation(spark):
    products = report(spark, make_rows_with_constants(MMNRNJ=2.0))["deposit_vs_loan"]
    assert_rows_equal(
        products.filter("product = 'deposit_savings'"), [("deposit_savings", 2.0, -3.0)]
    )


@pytest.mark.parametrize("missing", [["MMNRNJ"], ["MMNRNJ", "MORTGAGE30US"]])
def test_deposit_loan_gap_is_na_when_product_is_missing(spark, missing):
    tables = report(spark, make_rows_without_series(*missing), by=["entity_id"])
    assert tables["deposit_vs_loan"].count() == 2 - len(missing)
    assert summaries.kpi_summary(tables["kpis"]).first().deposit_loan_gap == "N/A"


def test_any_report_series_extends_the_calendar(spark):
    tables = report(
        spark, [*worked_case(), (1, parse_date("2012-04-15"), "FEDFUNDS", None)]
    )
    assert tables["kpis"].first().last_observation_date == parse_date("2012-04-01")


def test_grouped_report_matches_per_entity_reports(spark, awkward):
    grouped = dashboard.union_datasets(
        report(spark, awkward["observations"], by=["entity_id"])
    ).collect()
    for entity in (1, 2, 7):
        entity_report = report(
            spark, [row for row in awkward["observations"] if row[0] == entity]
        )
        assert_rows_equal(
            dashboard.union_datasets(entity_report, ()),
            [row[:1] + row[2:] for row in grouped if row[1] == entity],
        )


def test_each_request_uses_its_own_start_date(spark):
    start_dates = [None, "2010-01-15", "2010-10-01", "2011-06-01", "2010-01-01'; --"]
    runs = [
        (run_id, 1, 1, parse_timestamp("2024-01-01"), start_date)
        for run_id, start_date in enumerate(start_dates)
    ]
    results = process_report_requests(
        table(spark, "report_runs", runs), table(spark, "observations", worked_case())
    )
    expected = [
        (0, "ok", 14, month(12), month(25), 0.5, -2.5 / 6),
        (1, "ok", 13, month(13), month(25), 0.5, -2.5 / 6),
        (2, "ok", 5, month(21), month(25), 0.5, None),
        (3, "empty", 0, None, None, None, None),
        (4, "bad_start_date", None, None, None, None, None),
    ]
    assert_rows_equal(results, expected)


class TestPublishing:
    def test_records_inputs_and_outputs(self, spark, tmp_path, caplog):
        table(spark, "observations", worked_case()).createOrReplaceTempView(
            "worked_case"
        )
        with caplog.at_level(logging.INFO, "macropanel"):
            published = publish.publish_report(spark, "worked_case", tmp_path)
        counts = {
            name: dataset.row_count for name, dataset in published.datasets.items()
        }
        assert counts == {"fisher_gap": 14, "deposit_vs_loan": 2, "trend": 1, "kpis": 1}
        assert published.inputs == ("worked_case",)
        assert publish.get_current_report(spark, tmp_path) == published
        assert "wrote fisher_gap: 14 rows" in caplog.text

    @pytest.mark.parametrize(
        "start_date", ["not-a-date", "2011-02-30", "20110101", "2011-01-01' --"]
    )
    def test_rejects_invalid_start_date_before_reading(
        self, spark, tmp_path, start_date
    ):
        with pytest.raises(ValueError, match="date"):
            publish.publish_report(spark, "no_such_table", tmp_path, start_date)

    def test_writes_each_entity_to_one_file_sorted_by_date(
        self, spark, awkward_dir, tmp_path
    ):
        publish.publish_report(spark, f"{awkward_dir}/observations.parquet", tmp_path)
        seen = set()
        for path in tmp_path.glob("*/fisher_gap/*.parquet"):
            keys = [
                (row["entity_id"], row["date"])
                for row in pq.read_table(path).to_pylist()
            ]
            entities = {entity for entity, _ in keys}
            assert keys == sorted(keys) and not entities & seen
            seen |= entities
        assert len(seen) > 5

    def test_failed_run_keeps_current_report_and_rerun_replaces_it(
        self, spark, tmp_path, monkeypatch
    ):
        def publish_rows(rows):
            return publish.publish_report(
                spark, table(spark, "observations", rows), tmp_path
            )

        def failing_trend(metrics, by):
            return metrics.select(
                *by, F.raise_error("disk lost").cast("string").alias("trend")
            )

        with pytest.raises(FileNotFoundError):
            publish.get_current_report(spark, tmp_path)
        initial_report = publish_rows(worked_case(1))
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="disk lost"
        ):
            patch.setitem(summaries.DATASET_BUILDERS, "trend", failing_trend)
            publish_rows(worked_case(2))
        assert publish.get_current_report(spark, tmp_path) == initial_report

        publish_rows(worked_case(2))
        combined = dashboard.union_datasets(
            publish.get_current_report(spark, tmp_path).read(spark)
        )
        assert collect_sorted_rows(combined.groupBy("entity_id").count()) == [(2, 18)]

    def test_dashboard_supports_table_without_entity_column(self, spark, tmp_path):
        observations = table(
            spark, "observations", make_rows_without_series("MMNRNJ")
        ).drop("entity_id")
        tables = publish.publish_report(spark, observations, tmp_path, by=()).read(
            spark
        )
        last_point = dashboard.build_chart_rows(tables, ()).filter("point_no = 14")
        assert_rows_equal(
            last_point, [(month(25), 14, 5.5, 5.0, 0.5, 0.5, 1.5, None, -2.5 / 6)]
        )
