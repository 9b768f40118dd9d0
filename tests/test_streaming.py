"""Test that live table results are independent of micro-batch boundaries and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from macropanel.schemas import TABLE_SCHEMAS
from macropanel.sources.versions import Versions
from macropanel.streaming.queries import LIVE_TABLES
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    failing_commit,
    parse_timestamp,
    month,
    collect_sorted_rows,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes one file per batch, processes pending files, and returns the live table's result."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def process_batches(name, *batches):
        live_table = LIVE_TABLES[name]
        for file_index, rows in enumerate(
            batches, start=len(list(input_dir.iterdir()))
        ):
            pq.write_table(
                make_arrow_table(TABLE_SCHEMAS[live_table.source], rows),
                input_dir / f"{file_index}.parquet",
            )
        return live_table.catch_up(
            spark, input_dir, tmp_path / "out", files_per_batch=1
        )

    return process_batches


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_result_is_unaffected_by_batching_failures_and_replays(
    deliver, awkward, awkward_dir, name
):
    rows = awkward[LIVE_TABLES[name].source]
    with failing_commit(after_writing=True), pytest.raises(StreamingQueryException):
        deliver(name, rows[5::3])
    deliver(name, [])
    with failing_commit(after_writing=True), pytest.raises(StreamingQueryException):
        deliver(name, rows[6::3])
    with failing_commit(), pytest.raises(StreamingQueryException):
        deliver(name, rows[7::3])
    assert_matches_sql(deliver(name, rows[:5]), f"stream_{name}", awkward_dir)


def update(update_id, time, value=1.0, series_id="DGS10", withdrawn=False):
    published_at = parse_timestamp(f"2024-06-20 {time}")
    return (
        update_id,
        1,
        month(0),
        series_id,
        value,
        withdrawn,
        published_at,
        published_at,
    )


@pytest.mark.parametrize("name", ["kpis", "release_sessions", "revision_alerts"])
def test_small_batch_writes_only_affected_groups(
    spark, deliver, data_root, tmp_path, name
):
    live_table = LIVE_TABLES[name]
    data_dir = data_root / "sf0.01"
    rows = list(
        zip(
            *pq.read_table(data_dir / f"{live_table.source}.parquet")
            .to_pydict()
            .values()
        )
    )
    small_batch = rows[:: len(rows) // 49]
    del rows[:: len(rows) // 49]
    original_files = set(deliver(name, rows).inputFiles())
    result_df = deliver(name, small_batch)
    assert_matches_sql(result_df, f"stream_{name}", data_dir)
    assert original_files < set(result_df.inputFiles())

    version_log = Versions(spark, tmp_path / "out" / "result")
    written_keys_df = spark.read.parquet(
        f"{version_log.root}/{version_log.record['newest']}"
    ).select(*live_table.derived.group)
    key_indices = [
        TABLE_SCHEMAS[live_table.source].names.index(column)
        for column in live_table.derived.group
    ]
    assert set(collect_sorted_rows(written_keys_df)) <= {
        tuple(row[index] for index in key_indices) for row in small_batch
    }


def test_late_update_does_not_restore_withdrawn_key(deliver):
    assert deliver("apply_updates", [update(1, "10:00")]).count() == 1
    assert deliver("apply_updates", [update(3, "12:00", withdrawn=True)]).isEmpty()
    assert deliver("apply_updates", [update(2, "11:00")]).isEmpty()


def test_late_update_merges_release_sessions(deliver):
    assert (
        deliver("release_sessions", [update(1, "10:00"), update(3, "11:00")]).count()
        == 2
    )
    assert collect_sorted_rows(
        deliver("release_sessions", [update(2, "10:30")]).select("update_count")
    ) == [(3,)]


def test_late_update_retracts_alert(deliver):
    assert (
        deliver(
            "revision_alerts", [update(1, "10:00", 100.0), update(3, "12:00", 100.8)]
        ).count()
        == 1
    )
    assert deliver("revision_alerts", [update(2, "11:00", 100.4)]).isEmpty()


def test_late_yield_backfills_null_spread(deliver):
    assert (
        deliver("mortgage_spread", [update(2, "10:00", 7.0, "MORTGAGE30US")])
        .first()
        .spread
        is None
    )
    assert deliver("mortgage_spread", [update(3, "10:00", 4.0)]).first().spread == 3.0
