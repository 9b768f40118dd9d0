"""Publish the report's four datasets atomically and look up the current version."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from macropanel.functions.dates import date_parameter
from macropanel.plans.report.panel import compute_monthly_metrics
from macropanel.plans.report.summaries import DATASET_BUILDERS, build_report_tables
from macropanel.schemas import DEFAULT_START, ENTITY
from macropanel.scratch import cached
from macropanel.sources.datasets import Dataset, get_current_datasets, write_datasets
from macropanel.sources.tables import Location, Source, describe_source, open_source
from macropanel.sources.versions import Versions

log = logging.getLogger(__name__)

# These columns are never published, so drop them to avoid unnecessary computation and caching.
UNPUBLISHED_COLUMNS = ("cpiaucsl", "fedfunds", "cpi_lag_12")


@dataclass(frozen=True)
class Report:
    """The inputs, parameters and output datasets of a completed report run."""

    inputs: tuple[str, ...]
    start_date: dt.date
    by: tuple[str, ...]
    datasets: Mapping[str, Dataset]

    def read(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {name: dataset.read(spark) for name, dataset in self.datasets.items()}


def publish_report(
    spark: SparkSession,
    source: Source,
    out_dir: Location,
    start_date: str | dt.date = DEFAULT_START,
    by: Sequence[str] = ENTITY,
) -> Report:
    """Build the full report from ``source`` and publish it as the current version in ``out_dir``.

    The observations are scanned once. ``by=()`` treats the entire source as one panel.
    """
    start = date_parameter(start_date)
    metrics = compute_monthly_metrics(open_source(spark, source), by, start).drop(
        *UNPUBLISHED_COLUMNS
    )
    with cached(metrics) as cached_metrics:
        return write_report(
            build_report_tables(cached_metrics, by), out_dir, [source], start, by
        )


def write_report(
    tables: Mapping[str, DataFrame],
    out_dir: Location,
    sources: Sequence[Source],
    start_date: dt.date,
    by: Sequence[str],
) -> Report:
    """Write ``tables`` and commit the run, replacing the previous report only after all writes succeed."""
    inputs = tuple(map(describe_source, sources))
    run_metadata = {"inputs": inputs, "start_date": start_date.isoformat(), "by": by}
    datasets = write_datasets(tables, out_dir, report=run_metadata)
    log.info(
        "report complete: %s -> %s in %s",
        ", ".join(inputs),
        ", ".join(datasets),
        out_dir,
    )
    return Report(inputs, start_date, tuple(by), datasets)


def get_current_report(spark: SparkSession, out_dir: Location) -> Report:
    """Return the latest complete report in ``out_dir``, or raise ``FileNotFoundError`` if there is none."""
    version_log = Versions(spark, out_dir)
    if "report" not in version_log.record:
        raise FileNotFoundError(f"no report has been completed at {out_dir}")
    run_metadata = version_log.record["report"]
    datasets = get_current_datasets(version_log)
    return Report(
        inputs=tuple(run_metadata["inputs"]),
        start_date=date_parameter(run_metadata["start_date"]),
        by=tuple(run_metadata["by"]),
        datasets={name: datasets[name] for name in DATASET_BUILDERS},
    )
