"""Test the CLI using the shared test SparkSession."""

import pytest

from macropanel import cli
from macropanel.plans.report.dashboard import STATEMENTS
from macropanel.plans.report.publish import get_current_report
from macropanel.plans.revisions.merge import ObservationStore
from macropanel.registry import QUERIES
from macropanel.sources.datasets import get_current_datasets, read_dataset
from macropanel.sources.versions import Versions
from macropanel.streaming.queries import LIVE_TABLES
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    parse_date,
    failing_commit,
)


@pytest.fixture
def run(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a CLI runner that replaces SOURCE, FEED, DATA and OUT placeholders with test paths."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    paths = {
        "SOURCE": f"{awkward_dir}/observations.parquet",
        "FEED": f"{awkward_dir}/observation_updates.parquet",
        "DATA": awkward_dir,
        "OUT": str(tmp_path),
    }
    return lambda command, *extra_args: cli.main(
        [*(paths.get(arg, arg) for arg in command.split()), *extra_args]
    )


def test_report_and_refresh(spark, run, tmp_path, capsys):
    run("report --source SOURCE --out OUT --start-date 2010-06-01")
    assert "deposit_loan_gap" in capsys.readouterr().out
    run("refresh --source SOURCE --feed FEED --out OUT")
    report = get_current_report(spark, tmp_path)
    assert (report.start_date, len(report.inputs)) == (parse_date("2010-06-01"), 2)
    run("unused --out OUT")
    assert capsys.readouterr().out.split() == [
        str(version_dir) for version_dir in tmp_path.glob("v000001-*")
    ]


def test_dashboard_reads_latest_committed_report_by_table_name(
    spark, run, tmp_path, monkeypatch
):
    run("report --source SOURCE --out OUT")
    run("report --source SOURCE --out OUT --start-date 2010-06-01")
    latest_tables = get_current_report(spark, tmp_path).read(spark)
    with failing_commit(), pytest.raises(OSError):
        run("report --source SOURCE --out OUT --start-date 2011-01-01")

    monkeypatch.setattr(cli, "build_session", lambda settings: spark.newSession())
    for name, sql in STATEMENTS.items():
        run("sql --report OUT --out", str(tmp_path / "answers"), sql)
        assert_rows_equal(
            read_dataset(spark, tmp_path / "answers", "result"), latest_tables[name]
        )


def test_invalid_start_date_is_a_usage_error(run):
    with pytest.raises(SystemExit):
        run("report --source SOURCE --out OUT --start-date yesterday")


def test_merge(spark, run, awkward_dir, tmp_path):
    run("merge --source SOURCE --feed FEED --out OUT")
    assert_matches_sql(
        ObservationStore(spark, tmp_path).read(),
        "merge_observation_updates",
        awkward_dir,
    )


def test_stream(spark, run, awkward_dir, tmp_path):
    run("stream apply_updates --path FEED --out OUT")
    current_df = LIVE_TABLES["apply_updates"].read(spark, tmp_path)
    assert_matches_sql(current_df, "stream_apply_updates", awkward_dir)


def test_validate_ingest_and_query_write_datasets(spark, run, tmp_path):
    for command in ("validate", "ingest", "query revision_stats"):
        run(f"{command} --data DATA --out OUT")
    dataset_names = set(get_current_datasets(Versions(spark, tmp_path)))
    assert dataset_names == {
        "clean",
        "quarantine",
        "ingest",
        "refused",
        "revision_stats",
    }


def test_sql_and_list(run, capsys):
    run("sql --data DATA", "SELECT max(title) FROM series_catalog")
    assert "Yield" in capsys.readouterr().out
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
