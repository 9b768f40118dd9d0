"""Parse and summarize run logs. Only lines consisting of one complete JSON object are treated as events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.dates import parse_iso_timestamp, whole_seconds_between
from macropanel.functions.json_values import (
    as_bare_integer,
    as_string,
    get_field,
    parse_object,
    configure_json_parsing,
)
from macropanel.operators.blocked import min_after, with_running_aggregates
from macropanel.operators.filters import compute_once
from macropanel.operators.ranking import with_median
from macropanel.sources.json_records import RESPONSE_ROW_CAP

LINE_KEY = ("run_id", "line_no")
_LINES_PER_BLOCK = 100_000

# Matches the load completion message. Capture groups: working table, seconds, row count and transport.
LOAD_MESSAGE_PATTERN = (
    r"\A\[query:([^\]]*)\] Completed in ([0-9]+\.[0-9])s — "
    r"([0-9]{1,3}(?:,[0-9]{3})*) rows \((flight|http)\)\z"
)


def parse_lines(logs: DataFrame) -> DataFrame:
    """Parse each log line, selecting only its key and the required fields to avoid shuffling long strings."""
    event = F.col("event")

    def get_string(path: str) -> Column:
        return as_string(get_field(event, path))

    def parse_progress(pct_path: str, message_path: str) -> Column:
        percent = as_bare_integer(get_field(event, pct_path)).try_cast("int")
        progress = F.struct(
            "line_no", percent.alias("pct"), get_string(message_path).alias("message")
        )
        return F.when(percent.isNotNull(), progress)

    event_type = get_string("type")
    return compute_once(
        configure_json_parsing(logs), "event", parse_object(F.col("line_text"))
    ).select(
        *LINE_KEY,
        event.isNotNull().alias("is_event"),
        parse_iso_timestamp(get_string("ts")).alias("logged_at"),
        F.when(event_type == "log", get_string("message")).alias("message"),
        F.when(
            event_type == "payload",
            parse_progress("data.progress_pct", "data.progress_message"),
        )
        .when(event_type == "progress", parse_progress("pct", "message"))
        .alias("progress"),
        (
            event_type.eqNullSafe("status") & get_string("state").eqNullSafe("complete")
        ).alias("finished"),
    )


def run_outcomes(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Summarize each run's state ('complete', 'unfinished' or 'no_log') and last reported progress."""
    log_summary = (
        parse_lines(logs)
        .select(*LINE_KEY, "is_event", "logged_at", "progress.pct", "finished")
        .distinct()
        .groupBy("run_id")
        .agg(
            F.when(F.bool_or("finished"), "complete")
            .otherwise("unfinished")
            .alias("state"),
            F.count_if("is_event").alias("event_count"),
            F.count_if(~F.col("is_event")).alias("other_lines"),
            F.max_by("pct", F.when(F.col("pct").isNotNull(), F.col("line_no"))).alias(
                "last_pct"
            ),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
    elapsed = whole_seconds_between(F.col("last_logged_at"), F.col("submitted_at"))
    return (
        runs.join(log_summary, "run_id", "left")
        .fillna({"state": "no_log", "event_count": 0, "other_lines": 0})
        .select(
            "run_id",
            "state",
            "event_count",
            "other_lines",
            "last_pct",
            elapsed.alias("elapsed_seconds"),
        )
    )


def load_timings(logs: DataFrame) -> DataFrame:
    """Aggregate load counts, row counts and durations by working table and transport."""

    def extract_group(index: int) -> Column:
        return F.regexp_extract("message", LOAD_MESSAGE_PATTERN, index)

    loads = (
        parse_lines(logs)
        .filter(F.col("message").rlike(LOAD_MESSAGE_PATTERN))
        .select(
            *LINE_KEY,
            extract_group(1).alias("target_name"),
            extract_group(2).try_cast("double").alias("seconds"),
            F.translate(extract_group(3), ",", "").try_cast("bigint").alias("rows"),
            extract_group(4).alias("transport"),
        )
        .distinct()
    )
    by = ["target_name", "transport"]
    row_count = F.col("rows")
    agg_exprs = {
        "load_count": F.count("*"),
        "total_rows": F.sum(row_count),
        "empty_loads": F.count_if(row_count == 0),
        "capped_loads": F.count_if(
            (row_count == RESPONSE_ROW_CAP) & (F.col("transport") == "http")
        ),
    }
    duration_histogram = loads.groupBy(*by, "seconds").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return (
        with_median(duration_histogram, "seconds", "load_count", by)
        .groupBy(*by)
        .agg(
            *(F.sum(name).alias(name) for name in agg_exprs),
            F.max("median").alias("median_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def summarize_step_timings(logs: DataFrame) -> DataFrame:
    """Aggregate step durations and stalled run counts by progress percentage.

    A step ends at the run's next progress or completion event. Events without a valid timestamp are ignored.
    """
    step_events = (
        parse_lines(logs)
        .select(*LINE_KEY, "progress.pct", "finished", "logged_at")
        .filter(
            F.col("logged_at").isNotNull()
            & (F.col("pct").isNotNull() | F.col("finished"))
        )
        .distinct()
    )
    block = F.floor(F.col("line_no") / _LINES_PER_BLOCK)
    next_event = min_after(F.struct("line_no", "logged_at"))
    duration = whole_seconds_between(F.col("next.logged_at"), F.col("logged_at"))
    duration_histogram = (
        with_running_aggregates(
            step_events, ["run_id"], ["line_no"], block, next=next_event
        )
        .filter(F.col("pct").isNotNull())
        .groupBy("pct", duration.alias("seconds"), duration.isNull().alias("stalled"))
        .count()
    )
    return (
        with_median(duration_histogram, "seconds", "count", ["pct", "stalled"])
        .groupBy("pct")
        .agg(
            F.sum("count").alias("step_count"),
            F.sum(F.col("count") * F.col("stalled").cast("int")).alias("stalled_count"),
            F.max("median").alias("median_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def run_lineage(logs: DataFrame) -> DataFrame:
    """Extract each run's distinct lineage entries as a ``name`` and a ``role`` ('input' or 'output')."""
    event = F.col("event")
    inputs, outputs = (
        get_field(event, f"data.lineage.{field}", "array<variant>")
        for field in ("inputs", "outputs")
    )
    names_by_role = F.create_map(F.lit("input"), inputs, F.lit("output"), outputs)
    return (
        compute_once(
            configure_json_parsing(logs), "event", parse_object(F.col("line_text"))
        )
        .filter(as_string(get_field(event, "type")) == "payload")
        .select("run_id", F.explode(names_by_role).alias("role", "names"))
        .select(
            "run_id", "role", F.explode(F.transform("names", as_string)).alias("name")
        )
        .dropna()
        .distinct()
    )
