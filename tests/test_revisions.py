"""Test update feed merges and report refreshes, including batched updates and failure recovery."""

import re

import pytest
from pyspark.sql import functions as F

from macropanel.operators import lookups
from macropanel.plans.report import dashboard
from macropanel.plans.report.panel import monthly_quotes
from macropanel.plans.report.publish import get_current_report, publish_report
from macropanel.plans.revisions import month_ends
from macropanel.plans.revisions.history import (
    expand_candidates_by_cutoff,
    build_observation_vintages,
    real_rate_as_known,
)
from macropanel.plans.revisions.merge import ObservationStore, apply_updates
from macropanel.plans.revisions.refresh import find_changed_months, refresh_report
from macropanel.schemas import ENTITY
from macropanel.sources import merged_table
from macropanel.sources.tables import read_tables
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    failing_commit,
    parse_timestamp,
    month,
    get_executed_plan,
    table,
    written_plans,
)


@pytest.fixture
def snapshot_and_feed(spark, awkward_dir):
    return read_tables(spark, awkward_dir, "observations", "observation_updates")


@pytest.mark.parametrize("small_change_bytes", [merged_table.SMALL_CHANGE_BYTES, 0])
def test_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward, awkward_dir, tmp_path, monkeypatch, small_change_bytes
):
    monkeypatch.setattr(merged_table, "SMALL_CHANGE_BYTES", small_change_bytes)
    newest_first = sorted(
        awkward["observation_updates"], key=lambda row: row[6], reverse=True
    )
    for batch in (
        newest_first[:200],
        newest_first[600:],
        newest_first[150:650],
        newest_first[:50],
    ):
        store = ObservationStore(spark, tmp_path)
        store.create(table(spark, "observations", awkward["observations"]))
        store.merge(table(spark, "observation_updates", batch))
    assert_matches_sql(store.read(), "merge_observation_updates", awkward_dir)


def test_failed_merge_leaves_table_unchanged(
    spark, snapshot_and_feed, awkward_dir, tmp_path
):
    observations, updates = snapshot_and_feed
    store = ObservationStore(spark, tmp_path)
    store.create(observations)
    initial_rows = store.read().collect()
    with failing_commit(), pytest.raises(OSError):
        store.merge(updates)
    assert_rows_equal(ObservationStore(spark, tmp_path).read(), initial_rows)

    store.merge(updates)
    assert_matches_sql(store.read(), "merge_observation_updates", awkward_dir)


@pytest.mark.parametrize("by", [ENTITY, ()])
def test_refresh_matches_full_rebuild_and_recovers_from_failed_commit(
    spark, snapshot_and_feed, tmp_path, by
):
    observations, updates = (
        df if by else df.drop("entity_id") for df in snapshot_and_feed
    )
    out_dir = tmp_path / "refreshed"
    start_date = "2010-03-10"
    initial_report = publish_report(spark, observations, out_dir, start_date, by)
    with failing_commit(), pytest.raises(OSError):
        refresh_report(spark, observations, updates, out_dir)
    assert get_current_report(spark, out_dir) == initial_report

    first_refresh, second_refresh = (
        refresh_report(spark, observations, updates, out_dir).read(spark)
        for _ in range(2)
    )
    rebuilt = publish_report(
        spark,
        apply_updates(observations, updates, by),
        tmp_path / "full",
        start_date,
        by,
    )
    for refreshed in (first_refresh, second_refresh):
        assert_rows_equal(
            dashboard.union_datasets(refreshed, by),
            dashboard.union_datasets(rebuilt.read(spark), by),
        )
    if by:
        assert find_changed_months(
            first_refresh["fisher_gap"], second_refresh["fisher_gap"]
        ).isEmpty()


def test_cutoff_lookback_is_one_year_regardless_of_history_length(spark):
    rows = [
        (1, month(n), series, 5.0)
        for n in range(160)
        for series in ("DGS10", "CPIAUCSL")
    ]
    validity_cols = {
        "known_from": F.add_months("date", 1),
        "known_until": F.lit(None).cast("date"),
    }
    candidates = monthly_quotes(
        table(spark, "observations", rows).withColumns(validity_cols),
        [*ENTITY, *validity_cols],
    )
    months = expand_candidates_by_cutoff(
        candidates, F.lit([month(n) for n in range(41, 161)])
    )
    assert_rows_equal(months.groupBy("cutoff").count().drop("cutoff"), [(13,)] * 120)


def test_point_in_time_rate_aggregates_by_month_before_shuffle(
    spark, snapshot_and_feed
):
    with written_plans() as plans:
        plans.append(get_executed_plan(real_rate_as_known(*snapshot_and_feed)))
    (scan_stage,) = get_observation_scan_stages(plans)
    assert "partial_max_by" in scan_stage
    assert "collect_list" not in plans[-1]


def get_observation_scan_stages(plans):
    plan_fragments = re.split(
        r"FileScan parquet \[entity_id#\w+,date#\w+,series_id#\w+,value#\w+\]",
        "".join(plans),
    )
    return [fragment.rsplit("Exchange", 1)[1] for fragment in plan_fragments[:-1]]


@pytest.fixture(params=["filter", "filter that errs", "too many for the filter"])
def any_marking(request, monkeypatch):
    """Parametrize over each strategy for flagging months that contain a withdrawn observation."""
    if request.param == "filter that errs":
        monkeypatch.setattr(lookups, "may_broadcast", lambda spark: False)
    elif request.param == "too many for the filter":
        monkeypatch.setattr(month_ends, "FILTER_KEYS", 0)


@pytest.fixture
def revised_january(spark):
    """Build synthetic zero-inflation panels with a January 2011 month-end yield of 5, plus per-entity updates."""
    february = parse_timestamp("2011-02-05")
    march = parse_timestamp("2011-03-05")
    releases_by_entity = {
        1: [(20, 1.0, False, february)] * 2,
        2: [(10, 9.0, False, february)],
        3: [(20, None, True, february), (20, 2.0, False, march)],
        4: [(20, 9.0, None, february)],
        5: [(20, 1.0, False, None)],
        6: [(20, None, False, march)],
        7: [(25, 7.0, False, february), (25, None, True, march)],
        8: [],
        None: [(20, 1.0, False, february)],
    }
    quotes = [
        (month(0), "CPIAUCSL", 100.0),
        (month(11), "DGS10", 6.0),
        (month(12, 10), "DGS10", 3.0),
    ]
    quotes += [(month(12, 20), "DGS10", value) for value in (4.0, 5.0, 5.0, None)]
    quotes += [(None, "DGS10", 8.0), (month(12, 28), None, 8.0)]
    updates = [
        (
            10 * entity_index + releases.index(release),
            entity,
            month(12, release[0]),
            "DGS10",
            *release[1:],
        )
        for entity_index, (entity, releases) in enumerate(releases_by_entity.items())
        for release in releases
    ]
    observations = [
        (entity, *quote) for entity in releases_by_entity for quote in quotes
    ]
    return table(spark, "observations", observations), table(
        spark, "observation_updates", updates
    )


def test_point_in_time_rate_handles_revisions_withdrawals_and_edge_cases(
    revised_january, any_marking
):
    rates = {
        1: (1, 1),
        2: (5, 5),
        3: (3, 2),
        4: (3, 3),
        5: (5, 5),
        6: (5, 6),
        7: (7, 5),
        8: (5, 5),
        None: (5, 5),
    }
    expected = [
        (cutoff, entity, month(12), 0.0, float(rate))
        for entity, entity_rates in rates.items()
        for cutoff, rate in zip((month(14), month(15)), entity_rates)
    ]
    assert_rows_equal(real_rate_as_known(*revised_january), expected)


def test_refresh_scans_observations_once(spark, snapshot_and_feed, tmp_path):
    observations, updates = snapshot_and_feed
    publish_report(spark, observations, tmp_path)
    with written_plans() as plans:
        refresh_report(spark, observations, updates, tmp_path)
    (scan_stage,) = get_observation_scan_stages(plans)
    assert "partial_max_by" in scan_stage


def test_apply_updates_scans_each_table_once(snapshot_and_feed):
    assert get_executed_plan(apply_updates(*snapshot_and_feed)).count("FileScan") == 2


def test_refresh_handles_revisions_withdrawals_and_edge_cases(
    spark, revised_january, any_marking, tmp_path
):
    observations, updates = revised_january
    publish_report(spark, observations, tmp_path)
    refreshed = refresh_report(spark, observations, updates, tmp_path).read(spark)[
        "fisher_gap"
    ]
    rates = {1: 1.0, 2: 5.0, 3: 2.0, 4: 3.0, 5: 1.0, 6: 6.0, 7: 5.0, 8: 5.0, None: 5.0}
    assert_rows_equal(
        refreshed,
        [(entity, month(12), rate, 0.0, rate) for entity, rate in rates.items()],
    )


def test_refresh_groups_null_entity_updates_into_one_panel(spark, tmp_path):
    quotes = [(month(0), "CPIAUCSL", 100.0), (month(12), "DGS10", 4.0)]
    updates = [
        (n, None, *quote, False, parse_timestamp("2011-02-05"))
        for n, quote in enumerate(quotes)
    ]
    observations = table(spark, "observations", [])
    publish_report(spark, observations, tmp_path)
    refreshed = refresh_report(
        spark, observations, table(spark, "observation_updates", updates), tmp_path
    )
    assert_rows_equal(
        refreshed.read(spark)["fisher_gap"], [(None, month(12), 4.0, 0.0, 4.0)]
    )


def test_vintages_skip_unchanged_values_and_withdrawn_periods(spark):
    def make_timestamp(day):
        return parse_timestamp(f"2024-01-0{day}")

    key = (1, month(0), "DGS10")
    releases = [(1, 1.0, False), (2, 9.0, False), (2, 2.0, False)]
    releases += [(3, 7.0, True), (4, 8.0, True), (5, None, False)]
    updates = [
        (n, *key, value, withdrawn, make_timestamp(day), make_timestamp(9))
        for n, (day, value, withdrawn) in enumerate(releases)
    ]
    vintages = build_observation_vintages(
        table(spark, "observations", [(*key, 1.0)]),
        table(spark, "observation_updates", updates),
    )
    expected = [
        (1, 1.0, None, make_timestamp(2)),
        (2, 2.0, make_timestamp(2), make_timestamp(3)),
        (3, None, make_timestamp(5), None),
    ]
    assert_rows_equal(
        vintages.select("version_no", "value", "valid_from", "valid_to"), expected
    )
