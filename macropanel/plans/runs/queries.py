"""Run log analyses over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macropanel.plans.runs import logs
from macropanel.sources.tables import read_table, read_tables


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the state and progress of each report run to identify those that need a restart."""
    return logs.run_outcomes(*read_tables(spark, data_dir, "report_runs", "run_logs"))


def load_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logged load durations and row counts, including the number of empty and capped loads."""
    return logs.load_timings(read_table(spark, data_dir, "run_logs"))


def run_step_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duration and number of stalled runs for each step."""
    return logs.summarize_step_timings(read_table(spark, data_dir, "run_logs"))


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's reported inputs and outputs, for tracing the downstream impact of a bad table."""
    return logs.run_lineage(read_table(spark, data_dir, "run_logs"))
