"""Run the real-rate report and the jobs around it."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from macropanel.functions.dates import date_parameter
from macropanel.plans.intake.downloads import plan_ingest, write_ingest_lists
from macropanel.plans.intake.validation import validate_observations
from macropanel.plans.report.publish import get_current_report, publish_report
from macropanel.plans.report.summaries import kpi_summary
from macropanel.plans.revisions.merge import ObservationStore
from macropanel.plans.revisions.refresh import refresh_report
from macropanel.registry import QUERIES
from macropanel.schemas import DEFAULT_START, ENTITY, TABLE_SCHEMAS
from macropanel.session import build_session, local_settings
from macropanel.sources import files
from macropanel.sources.catalog import query_tables
from macropanel.sources.datasets import write_dataset
from macropanel.sources.tables import (
    open_source,
    read_table,
    read_tables,
    stream_table,
    table_path,
)
from macropanel.sources.versions import Versions
from macropanel.streaming.queries import LIVE_TABLES

Arguments = argparse.Namespace

_OPTIONS = {
    "source": "the observations: a catalog table, or a Parquet path with a slash in it",
    "feed": "the updates: a catalog table or a Parquet path",
    "data": "a folder of input tables, each named <table>.parquet",
    "out": "the output folder",
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("macropanel").setLevel(logging.INFO)
    arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="macropanel", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[Arguments], None], *required: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.strip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in required:
            added.add_argument(f"--{name}", required=True, help=_OPTIONS[name])
        return added

    report = command(_report, "source", "out")
    report.add_argument(
        "--start-date", type=date_parameter, default=DEFAULT_START, help="yyyy-MM-dd"
    )
    report.add_argument(
        "--single", action="store_true", help="treat the whole source as one panel"
    )
    command(_refresh, "source", "feed", "out")
    command(_merge, "source", "feed", "out")
    command(_validate, "data", "out")
    command(_ingest, "data", "out")

    stream = command(_stream, "out")
    stream.add_argument("name", choices=LIVE_TABLES)
    stream.add_argument("--path", required=True, help="where the Parquet files arrive")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files to take in at once"
    )

    query = command(_query, "data")
    sql = command(_sql)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of those that 'list' shows"
    )
    sql.add_argument("text", help="a statement in Spark SQL")
    sql.add_argument("--data", help=_OPTIONS["data"])
    sql.add_argument(
        "--report",
        help="the folder of a published report, whose datasets go by their names",
    )
    for answering in (query, sql):
        answering.add_argument(
            "--out", help="write the whole result here instead of showing its start"
        )
    command(_list)
    command(_unused, "out")
    return parser


def _create_session(arguments: Arguments) -> SparkSession:
    local = local_settings(arguments.local) if arguments.local else {}
    return build_session(
        local | dict(setting.split("=", 1) for setting in arguments.conf)
    )


def _report(arguments: Arguments) -> None:
    """Publish the report's four datasets."""
    spark = _create_session(arguments)
    by = () if arguments.single else ENTITY
    report = publish_report(
        spark, arguments.source, arguments.out, arguments.start_date, by
    )
    kpi_summary(report.datasets["kpis"].read(spark), by).show()


def _refresh(arguments: Arguments) -> None:
    """Bring a published report up to date with the feed."""
    refresh_report(
        _create_session(arguments), arguments.source, arguments.feed, arguments.out
    )


def _merge(arguments: Arguments) -> None:
    """Merge the feed into a keyed store of the observations, creating that on the first run."""
    spark = _create_session(arguments)
    store = ObservationStore(spark, arguments.out)
    store.create(open_source(spark, arguments.source))
    store.merge(open_source(spark, arguments.feed))


def _validate(arguments: Arguments) -> None:
    """Split the observations into a clean table and a quarantine."""
    spark = _create_session(arguments)
    observations = open_source(spark, table_path(arguments.data, "observations"))
    registers = read_tables(spark, arguments.data, "series_catalog", "entities")
    validate_observations(observations, *registers, arguments.out)


def _ingest(arguments: Arguments) -> None:
    """Turn the download requests into an ingest list and a list of refusals."""
    tables = read_tables(
        _create_session(arguments), arguments.data, "fetch_requests", "host_addresses"
    )
    write_ingest_lists(plan_ingest(*tables), arguments.out)


def _stream(arguments: Arguments) -> None:
    """Start or resume a live table; by default, stop once it has caught up."""
    table = LIVE_TABLES[arguments.name]
    stream = stream_table(
        _create_session(arguments),
        arguments.path,
        table.source,
        arguments.files_per_batch,
    )
    trigger = {"processingTime": arguments.every} if arguments.every else {}
    table.start(stream, arguments.out, **trigger).awaitTermination()


def _query(arguments: Arguments) -> None:
    """Run a named query."""
    _write_or_show(
        QUERIES[arguments.name](_create_session(arguments), arguments.data),
        arguments.out,
        arguments.name,
    )


def _sql(arguments: Arguments) -> None:
    """Run SQL over the input tables, the newest published report, or both."""
    spark = _create_session(arguments)
    data_dir = arguments.data
    present = (
        name
        for name in TABLE_SCHEMAS
        if data_dir and files.exists(spark, table_path(data_dir, name))
    )
    tables = {name: read_table(spark, data_dir, name) for name in present}
    if arguments.report:
        tables |= get_current_report(spark, arguments.report).read(spark)
    _write_or_show(
        query_tables(spark, arguments.text, **tables), arguments.out, "result"
    )


def _list(_arguments: Arguments) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:27}{query.__doc__}")


def _unused(arguments: Arguments) -> None:
    """List the superseded folders of an output folder, for a clean-up job to delete."""
    for folder in Versions(_create_session(arguments), arguments.out).unused_folders():
        print(folder)


def _write_or_show(rows: DataFrame, out_dir: str | None, name: str) -> None:
    if out_dir:
        write_dataset(rows, out_dir, name)
    else:
        rows.show(truncate=False)
