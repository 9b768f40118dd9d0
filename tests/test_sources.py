"""Tests for data readers and writers. The malformed JSON is synthetic test data."""

import logging
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from macropanel import scratch
from macropanel.plans.intake import downloads, validation
from macropanel.schemas import (
    OBSERVATION_KEY,
    OBSERVATIONS_SCHEMA,
    UNKEYED_OBSERVATIONS_SCHEMA,
)
from macropanel.sources import (
    catalog,
    exports,
    inferred_tables,
    json_records,
    row_batches,
)
from macropanel.sources.datasets import read_dataset, write_dataset
from macropanel.sources.merged_table import MergeStrategy, MergedTable
from macropanel.sources.tables import read_table, read_tables
from macropanel.sources.versions import Versions
from tests.helpers import (
    assert_rows_equal,
    parse_date,
    make_df,
    parse_timestamp,
    collect_sorted_rows,
    table,
)


class TestDatasets:
    def test_overwrite_replaces_data_and_preserves_nested_columns(
        self, spark, tmp_path
    ):
        schema = "`odd name` array<string>, pair struct<a: int, b: string>, extras map<string, int>"
        df = make_df(
            spark,
            [(["b", None], {"a": None, "b": None}, {"k": 1}), ([], None, None)],
            schema,
        )
        write_dataset(spark.range(5), tmp_path, "nested")
        dataset = write_dataset(df, tmp_path, "nested")
        assert dataset.row_count == 2
        assert dataset.read(spark).schema == df.schema
        assert_rows_equal(spark.read.parquet(dataset.path), df)
        assert_rows_equal(read_dataset(spark, tmp_path, "nested"), df)

    def test_sorted_dataset_rows_are_not_double_counted(self, spark, tmp_path):
        assert (
            write_dataset(
                spark.range(100).orderBy(F.desc("id")), tmp_path, "sorted"
            ).row_count
            == 100
        )

    @pytest.mark.parametrize("name", ["", ".", "..", "../up", "a/b"])
    def test_rejects_unsafe_dataset_names(self, spark, tmp_path, name):
        with pytest.raises(ValueError):
            write_dataset(spark.range(1), tmp_path / "a" / "b", name)

    def test_export_partitions_by_year_and_preserves_all_rows(
        self, spark, awkward, tmp_path
    ):
        observations_df = table(spark, "observations", awkward["observations"])
        export = exports.export_by_year(observations_df, tmp_path, "all")
        assert_rows_equal(
            export.read(spark).drop("calendar_year"), awkward["observations"], 0
        )
        assert Path(export.path, "calendar_year=2011").is_dir()


class TestCatalog:
    def test_empty_load_replaces_table_and_preserves_schema(self, spark, awkward_dir):
        source = catalog.register_table(spark, awkward_dir, "observations")
        assert (
            catalog.load_series(
                spark, "loaded", source, ["DGS10"], "2010-01-01"
            ).count()
            > 0
        )
        catalog.load_series(spark, "loaded", source, ["DGS10"], "2099-01-01")
        assert (
            spark.table("loaded").isEmpty()
            and spark.table("loaded").schema == OBSERVATIONS_SCHEMA
        )

    def test_query_parameters_prevent_sql_injection(self, spark):
        loaded_df = catalog.load_query(
            spark, "loaded", "SELECT :text AS text", {"text": "' OR 1=1 --"}
        )
        assert loaded_df.first().text == "' OR 1=1 --"

    def test_loaded_result_is_unaffected_by_source_changes_or_failed_reload(
        self, spark, tmp_path, caplog
    ):
        catalog.create_table(spark.range(3), "changing", tmp_path)
        with caplog.at_level(logging.INFO, "macropanel"):
            catalog.load_query(spark, "loaded", "SELECT id FROM changing WHERE id > 0")
        assert (
            "s: SELECT id FROM changing" in caplog.text
            and "loaded loaded: 2 rows" in caplog.text
        )
        catalog.insert_rows(spark.range(5), "changing")
        with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
            catalog.load_query(spark, "loaded", "SELECT 1 / id FROM changing")
        assert collect_sorted_rows(spark.table("loaded")) == [(1,), (2,)]

    @pytest.mark.parametrize(
        "sql",
        [
            "SELECT id, id, count(*) FROM range(2) GROUP BY id",
            "SELECT NULL, array()",
            "SELECT map(1, id) FROM range(0)",
        ],
    )
    def test_load_query_supports_arbitrary_schemas(self, spark, sql):
        loaded_df = catalog.load_query(spark, "loaded", sql)
        assert (loaded_df.dtypes, collect_sorted_rows(loaded_df)) == (
            spark.sql(sql).dtypes,
            collect_sorted_rows(spark.sql(sql)),
        )

    def test_working_table_can_be_replaced_queried_and_dropped(self, spark):
        catalog.stage_table(spark.range(3), "numbers")
        catalog.stage_table(spark.table("numbers").filter("id > 0"), "numbers")
        sql = "WITH both AS (SELECT id FROM numbers JOIN others USING (id)) SELECT count(*) FROM both"
        assert catalog.query_tables(spark, sql, others=spark.range(9)).first()[0] == 2
        assert [catalog.drop_working_table(spark, "numbers") for _ in range(2)] == [
            True,
            False,
        ]

    def test_build_ledger_is_idempotent(self, spark, awkward_dir, tmp_path):
        tables = read_tables(spark, awkward_dir, "observations", "observation_updates")
        row_counts = []
        for _ in range(2):
            exports.build_ledger(*tables, "rebuilt_ledger", tmp_path / "ledger")
            row_counts.append(spark.table("rebuilt_ledger").count())
        assert row_counts[0] == row_counts[1] > tables[0].count()

    def test_create_table_does_not_drop_managed_table(self, spark, tmp_path):
        spark.range(3).write.saveAsTable("managed_numbers")
        with pytest.raises(ValueError, match="not an external table"):
            catalog.create_table(spark.range(1), "managed_numbers", tmp_path)
        assert spark.table("managed_numbers").count() == 3


class TestJson:
    RECORD = '{"date": "2010-01-01", "series_id": "DGS10", "value": 3.5}'

    @pytest.mark.parametrize(
        ("text", "lines", "count"),
        [(f"[\n{RECORD}]", False, 1), ("[]", False, 0), (f"{RECORD}\n" * 2, True, 2)],
    )
    def test_reads_json_arrays_and_json_lines(
        self, spark, tmp_path, text, lines, count
    ):
        (tmp_path / "records.json").write_text(text)
        records_df = json_records.read_json_files(
            spark, tmp_path, UNKEYED_OBSERVATIONS_SCHEMA, lines
        )
        assert_rows_equal(
            records_df, [(parse_date("2010-01-01"), "DGS10", 3.5)] * count
        )

    def test_infers_file_schema_when_not_provided(self, spark, tmp_path):
        (tmp_path / "records.json").write_text(
            '[{"n": 1, "value": 3}, {"value": 3.5, "ok": true}]'
        )
        records_df = json_records.read_json_files(spark, tmp_path)
        assert records_df.dtypes == [
            ("n", "bigint"),
            ("ok", "boolean"),
            ("value", "double"),
        ]

    def test_infers_working_table_schemas_from_records(self, spark):
        bodies = [
            (
                "a.b",
                '{"rows": [7, {"n": 1, "N": "2024-01-31", "n": 2, "any": "x"},'
                ' {"n": 99999999999999999999, "any": [1]}]}',
            ),
            ("a.b", '{"rows": [{"n": "cut off'),
            ("A.B", '{"rows": [{"x": 1e999, "void": null}, {"x": 2}]}'),
            ("none", '{"columns": ["z", "a"], "rows": []}'),
        ]
        responses = [
            (response_id, 9, name, parse_timestamp("2024-01-01"), body)
            for response_id, (name, body) in enumerate(bodies)
        ]
        tables = inferred_tables.load_inferred_tables(
            table(spark, "query_responses", responses)
        )
        assert {
            target: spark.table(inferred_table.name).dtypes[2:]
            for target, inferred_table in tables.items()
        } == {
            "a.b": [("N", "date"), ("any", "string"), ("n", "bigint")],
            "A.B": [("void", "string"), ("x", "double")],
            "none": [("z", "string"), ("a", "string")],
        }
        unpivoted_rows = inferred_tables.unpivot_tables(spark, tables).collect()
        expected = [
            ("a.b", 0, 1, "n", "bigint", 2),
            ("a.b", 0, 1, "N", "date", parse_date("2024-01-31")),
        ]
        expected += [
            ("a.b", 0, 1, "any", "json", '"x"'),
            ("a.b", 0, 2, "any", "json", "[1]"),
        ]
        expected += [("A.B", 2, 1, "x", "double", 2.0)]
        assert_rows_equal(
            [[value for value in row if value is not None] for row in unpivoted_rows],
            expected,
        )

    @pytest.mark.parametrize("limit", ["size", "depth", "number", "name"])
    def test_valid_json_exceeding_parser_limits_raises(self, spark, limit):
        oversized_value = {
            "size": f'"{"a" * 21_000_000}"',
            "depth": "[" * 1100 + "]" * 1100,
            "number": "1" * 1100,
            "name": f'{{"{"a" * 60_000}": 1}}',
        }[limit]
        body = f'{{"rows": [], "extra": {oversized_value}}}'
        valid_rows, truncated_rows = (
            [(1, 9, "t", parse_timestamp("2024-01-01"), text)]
            for text in (body, body[:-1])
        )
        assert (
            json_records.audit_responses(
                table(spark, "query_responses", truncated_rows)
            )
            .first()
            .status
            == "malformed"
        )
        with pytest.raises(PySparkException, match="beyond the parser"):
            json_records.audit_responses(
                table(spark, "query_responses", valid_rows)
            ).collect()

    def test_malformed_responses_are_quarantined_in_full(self, spark, tmp_path):
        bodies = [
            f'{{"rows": [7, {self.RECORD}]}}',
            f'{{"rows": [{self.RECORD}, {{"da',
            None,
            "{}",
        ]
        responses = [
            (response_id, 9, "t", parse_timestamp("2024-01-01"), body)
            for response_id, body in enumerate(bodies)
        ]
        datasets = json_records.load_responses(
            table(spark, "query_responses", responses), tmp_path
        )
        assert_rows_equal(
            datasets["records"].read(spark),
            [(0, 1, 9, parse_date("2010-01-01"), "DGS10", 3.5)],
        )
        assert_rows_equal(datasets["quarantine"].read(spark), responses[1:3])

    def test_positional_values_map_to_batch_column_names(self, spark):
        batch = (
            1,
            "d",
            '[[2.5, "it\'s", "4", "extra"], [null, "é"], []]',
            ["value", "note", "entity_id"],
        )
        unnested_df = row_batches.unnest_json_rows(table(spark, "row_batches", [batch]))
        expected = [(0, 4, 2.5, "it's"), (1, None, None, "é"), (2, None, None, None)]
        assert_rows_equal(
            unnested_df.select("row_no", "entity_id", "value", "note"), expected
        )

    def test_batches_overwrite_only_target_datasets(self, spark, tmp_path, caplog):
        def write_batches(**json_by_dataset):
            batches = [
                (batch_id, *batch, ["entity_id"])
                for batch_id, batch in enumerate(json_by_dataset.items())
            ]
            row_batches.write_row_batches(
                table(spark, "row_batches", batches), tmp_path
            )

        write_batches(kept="[[1]]", replaced="[[2], [3]]", emptied="[[4]]")
        with caplog.at_level(logging.INFO, "macropanel"):
            write_batches(replaced="[[5]]", emptied="[]")
        for name, expected in {
            "kept": [(1,)],
            "replaced": [(5,)],
            "emptied": [],
        }.items():
            assert (
                collect_sorted_rows(
                    read_dataset(spark, tmp_path, name).select("entity_id")
                )
                == expected
            )
        assert (
            "wrote replaced: 1 rows" in caplog.text
            and "wrote emptied: 0 rows" in caplog.text
        )

    def test_bulk_write_omits_dataset_names_from_version_record(self, spark, tmp_path):
        for name in ("set 0", "plain"):
            batches = [
                (batch_id, f"set {batch_id}", f"[[{batch_id}]]", ["entity_id"])
                for batch_id in range(1, 40)
            ]
            write_dataset(spark.range(5), tmp_path, "plain")
            row_batches.write_row_batches(
                table(spark, "row_batches", [*batches, (0, name, "[[0]]", [])]),
                tmp_path,
            )
        version_log = Versions(spark, tmp_path)
        assert (
            "set " not in str(version_log.record)
            and len(version_log.unused_folders()) == 2
        )
        assert read_dataset(spark, tmp_path, "set 39").first().entity_id == 39
        assert [
            read_dataset(spark, tmp_path, name).count() for name in ("set 0", "plain")
        ] == [1, 1]


class TestIntake:
    def test_valid_and_rejected_rows_reconcile_with_input(
        self, spark, awkward, awkward_dir, tmp_path
    ):
        tables = read_tables(
            spark, awkward_dir, "observations", "series_catalog", "entities"
        )
        result = validation.validate_observations(*tables, tmp_path)
        valid_df = result.clean.read(spark)
        rejected_df = result.quarantine.read(spark)
        assert_rows_equal(
            valid_df.union(rejected_df.drop("reason")), awkward["observations"], 0
        )
        assert (
            valid_df.select(*OBSERVATION_KEY).distinct().count()
            == result.clean.row_count
        )
        assert len(result.rejected_by_reason) == 7
        assert sum(result.rejected_by_reason.values()) == result.quarantine.row_count

    def test_rejects_schema_mismatch(self, spark, awkward_dir, tmp_path):
        invalid_df = (
            read_table(spark, awkward_dir, "observations")
            .drop("date")
            .withColumn("value", F.lit("1"))
        )
        with pytest.raises(
            ValueError,
            match="date should be date but is missing; value should be double",
        ):
            validation.validate_observations(
                invalid_df, invalid_df, invalid_df, tmp_path
            )

    def test_destinations_are_deduplicated_and_scoped_to_user_home(
        self, spark, awkward_dir, tmp_path
    ):
        plan_df = downloads.plan_ingest(
            *read_tables(spark, awkward_dir, "fetch_requests", "host_addresses")
        )
        datasets = downloads.write_ingest_lists(plan_df, tmp_path)
        requests = plan_df.collect()
        accepted_requests = [request for request in requests if request.destination]
        destinations = [
            row.destination for row in datasets["ingest"].read(spark).collect()
        ]
        assert sorted(destinations) == sorted(
            {request.destination for request in accepted_requests}
        )
        assert all(
            row.destination.rsplit("/", 1)[0] == f"home/{row.user_id}"
            for row in accepted_requests
        )
        assert datasets["refused"].row_count == len(requests) - len(accepted_requests)


class TestMergedTable:
    @staticmethod
    def open(spark, root, partition_expr="key % 2"):
        sum_strategy = MergeStrategy(
            ["key"], lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
        )
        return MergedTable(spark, root, partition_expr, sum_strategy)

    def test_small_merges_are_compacted_without_rewriting_base_files(
        self, spark, tmp_path
    ):
        merged_table = self.open(spark, tmp_path)
        merged_table.merge(
            make_df(spark, [(key, 1) for key in range(20_000)], "key int, n long")
        )
        original_files = set(merged_table.read().inputFiles())
        for expected_total in range(2, 10):
            merged_table = self.open(spark, tmp_path, "ignored once created")
            merged_table.merge(make_df(spark, [(1, 1)], "key int, n long"))
            assert collect_sorted_rows(merged_table.read().filter("key < 3")) == [
                (0, 1),
                (1, expected_total),
                (2, 1),
            ]
            assert original_files < set(merged_table.read().inputFiles())
            assert len(merged_table.read().inputFiles()) <= len(original_files) + 3

    def test_rejects_commit_from_stale_writer(self, spark, tmp_path):
        stale_writer = self.open(spark, tmp_path)
        concurrent_writer = self.open(spark, tmp_path)
        concurrent_writer.merge(make_df(spark, [(0, 1)], "key int, n long"))
        with pytest.raises(FileExistsError):
            stale_writer.merge(make_df(spark, [(0, 5)], "key int, n long"))
        assert collect_sorted_rows(self.open(spark, tmp_path).read()) == [(0, 1)]

    def test_version_log_loads_latest_version(self, spark, tmp_path):
        for version in range(1, 12):
            Versions(spark, tmp_path).commit([], text=f"é{version}")
            version_log = Versions(spark, tmp_path)
            assert (version_log.number, version_log.record["text"]) == (
                version,
                f"é{version}",
            )

    def test_unused_folders_excludes_active_and_uncommitted_folders(
        self, spark, tmp_path
    ):
        _, superseded, _ = (
            write_dataset(spark.range(1), tmp_path, name) for name in ("a", "b", "b")
        )
        version_log = Versions(spark, tmp_path)
        (tmp_path / version_log.new_folder()).mkdir()
        (tmp_path / "notes").mkdir()
        assert version_log.unused_folders() == [str(Path(superseded.path).parent)]


class TestSharedFolder:
    @staticmethod
    def session_without_the_setting(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    def test_materialize_uses_configured_scratch_dir(self, spark):
        scratch_dir = spark.conf.get(scratch.SCRATCH_DIR_SETTING)
        assert (
            scratch_dir
            in scratch.materialize(spark.range(3), "numbers").inputFiles()[0]
        )

    def test_falls_back_to_temp_dir_only_in_local_mode(self):
        assert scratch.get_scratch_dir(self.session_without_the_setting("local[2]"))
        with pytest.raises(RuntimeError, match=scratch.SCRATCH_DIR_SETTING):
            scratch.get_scratch_dir(self.session_without_the_setting("yarn"))
