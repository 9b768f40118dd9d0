"""A live table that tracks the progress of each report run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.plans.runs.logs import LINE_KEY, parse_lines
from macropanel.sources.merged_table import MergeStrategy
from macropanel.streaming.live_table import LiveTable, first_arrivals, hash_buckets


def _deduplicate_lines(logs: DataFrame) -> DataFrame:
    return first_arrivals(parse_lines(logs).select(*LINE_KEY, "progress", "finished"))


def _aggregate_by_run(rows: DataFrame) -> DataFrame:
    return rows.groupBy("run_id").agg(
        F.sum("line_count").alias("line_count"),
        F.max("progress").alias("progress"),
        F.bool_or("finished").alias("finished"),
    )


def _select_progress(state: DataFrame) -> DataFrame:
    return state.select(
        "run_id",
        "line_count",
        F.col("progress.pct").alias("last_pct"),
        F.col("progress.message").alias("last_message"),
        "finished",
    )


RUN_PROGRESS = LiveTable(
    source="run_logs",
    intake=_deduplicate_lines,
    prepare=lambda lines: lines.withColumn("line_count", F.lit(1)),
    folding=MergeStrategy(["run_id"], _aggregate_by_run),
    partition=hash_buckets("run_id"),
    view=_select_progress,
)
