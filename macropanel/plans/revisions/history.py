"""Revision history: observation vintages, revision statistics and point-in-time reports at each month end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.dates import (
    month_index,
    month_start,
    seconds_between,
    time_bucket,
)
from macropanel.operators.blocked import (
    count_before,
    max_before,
    min_after,
    with_running_aggregates,
)
from macropanel.operators.resample import daily_values, merge_latest_quotes
from macropanel.operators.spine import history_window
from macropanel.plans.report.panel import (
    MONTHS_PER_YEAR,
    monthly_quotes,
    filter_report_input,
    compute_monthly_metrics_from_quotes,
)
from macropanel.plans.report.summaries import kpis
from macropanel.plans.revisions.merge import RELEASE_COLUMNS
from macropanel.plans.revisions.month_ends import split_snapshot, with_precedence
from macropanel.schemas import ENTITY, OBSERVATION_KEY, REPORT_SERIES
from macropanel.scratch import materialize, materialize_measuring

SECONDS_PER_DAY = 86_400
# Updates to an observation only need to share a task if they are published in the same time block of this size.
RELEASE_BLOCK_SECONDS = 600
_SNAPSHOT_BLOCK = -(2**62)


def valued_releases(updates: DataFrame) -> DataFrame:
    """Return the updates that have a non-null value and are not withdrawals."""
    valid_updates = updates.filter(~F.col("withdrawn") & F.col("value").isNotNull())
    return valid_updates.select("update_id", *OBSERVATION_KEY, "value", "published_at")


def revision_stats(updates: DataFrame) -> DataFrame:
    """Compute the size and lag of revisions between first and latest releases for each series."""
    release = F.struct("published_at", "update_id", "value")
    is_revised = F.col("last.value") != F.col("first.value")
    revision = F.when(is_revised, F.col("last.value") - F.col("first.value"))
    lag_seconds = seconds_between(
        F.col("last.published_at"), F.col("first.published_at")
    ).cast("double")
    return (
        valued_releases(updates)
        .groupBy(*OBSERVATION_KEY)
        .agg(F.min(release).alias("first"), F.max(release).alias("last"))
        .groupBy("series_id")
        .agg(
            F.count("*").alias("key_count"),
            F.count(revision).alias("revised_count"),
            F.avg(revision).alias("mean_revision"),
            F.avg(F.abs(revision)).alias("mean_abs_revision"),
            F.max(F.abs(revision)).alias("max_abs_revision"),
            F.avg(F.when(is_revised, lag_seconds / SECONDS_PER_DAY)).alias("mean_days"),
        )
    )


def build_observation_vintages(
    observations: DataFrame, updates: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history of each updated observation, with one row per value and validity interval.

    ``valid_from`` is null for the snapshot value and ``valid_to`` is null for the current value.
    Intervals during which an observation is withdrawn have no row.
    """
    valid_from = F.col("valid_from")
    is_present = F.col("state.present")
    block = F.coalesce(
        time_bucket(valid_from, RELEASE_BLOCK_SECONDS), F.lit(_SNAPSHOT_BLOCK)
    )
    window_kwargs = {"by": OBSERVATION_KEY, "order": ["valid_from"], "block": block}

    states = materialize(_build_state_history(observations, updates), "vintages")
    changes = with_running_aggregates(
        states, **window_kwargs, before=max_before(F.struct(valid_from, "state"))
    ).filter(~F.col("state").eqNullSafe(F.col("before.state")))
    intervals = with_running_aggregates(
        materialize(changes.drop("before"), "vintages"),
        **window_kwargs,
        valid_to=min_after(valid_from),
        earlier=count_before(is_present),
    )
    return intervals.filter(is_present).select(
        *OBSERVATION_KEY,
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "state.value",
        "valid_from",
        "valid_to",
    )


def _build_state_history(observations: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each updated observation's ``state`` in the snapshot and at every publication timestamp."""
    is_present = ~F.col("withdrawn")
    state = F.struct(
        is_present.alias("present"), F.when(is_present, F.col("value")).alias("value")
    )
    release_states = updates.groupBy(
        *OBSERVATION_KEY, F.col("published_at").alias("valid_from")
    ).agg(F.max_by(state, "update_id").alias("state"))
    snapshot_states = (
        daily_values(observations, ENTITY)
        .join(
            updates.select(*OBSERVATION_KEY).distinct(),
            list(OBSERVATION_KEY),
            "left_semi",
        )
        .select(
            *OBSERVATION_KEY,
            F.struct(F.lit(True).alias("present"), "value").alias("state"),
        )
    )
    return release_states.unionByName(snapshot_states, allowMissingColumns=True)


def real_rate_as_known(observations: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute each entity's headline real rate as of the end of every month with published updates.

    ``cutoff`` is the first day of the next month. Each table is scanned once, and a month is replicated only
    for the cutoffs whose headline rate it can still affect, usually those within about the following year.
    """
    first_cutoff = F.add_months(
        month_start(F.col("published_at").cast("date")), 1
    ).alias("known_from")
    latest_per_cutoff = updates.groupBy(*OBSERVATION_KEY, first_cutoff).agg(
        F.max(F.struct(*RELEASE_COLUMNS)).alias("release")
    )
    # Safe to collect: there are at most twelve cutoffs per year, regardless of feed size.
    cutoffs = F.collect_set("known_from").cast("array<string>")
    releases, stats = materialize_measuring(
        latest_per_cutoff, "releases", cutoffs=cutoffs
    )

    by = ["entity_id", "cutoff"]
    candidates = _get_monthly_candidates(
        filter_report_input(observations), filter_report_input(releases)
    )
    as_of_quotes = expand_candidates_by_cutoff(
        candidates, F.lit(list(stats["cutoffs"])).cast("array<date>")
    )
    metrics = compute_monthly_metrics_from_quotes(
        merge_latest_quotes(as_of_quotes, REPORT_SERIES.values(), by), by
    )
    return kpis(metrics, by).select(
        "cutoff",
        "entity_id",
        "last_observation_date",
        F.col("current_inflation_yoy").alias("inflation_yoy"),
        F.col("current_real_rate_10y").alias("real_rate_10y"),
    )


def expand_candidates_by_cutoff(candidates: DataFrame, cutoffs: Column) -> DataFrame:
    """Explode each monthly candidate into one row per ``cutoff`` where it is known and may affect the headline rate.

    A month is final as of the last cutoff that changes it. Once a positive price, a yield within the next
    year and any month at least a year after that price are all final, there is a valid month whose metrics
    do not depend on data before that price, so earlier candidates can be pruned.
    """
    month_desc_window = Window.partitionBy(*ENTITY).orderBy(F.desc("number"))

    def max_over_month(value: Column) -> Column:
        return F.max(value).over(
            month_desc_window.rangeBetween(Window.currentRow, Window.currentRow)
        )

    is_final = F.col("known_until").isNull()
    final_from = F.coalesce(
        max_over_month(F.greatest("known_from", "known_until")), F.array_min(cutoffs)
    )
    months = candidates.withColumn("number", month_index("date")).withColumns(
        {
            "price": F.when(
                max_over_month(F.when(is_final, F.col("cpiaucsl")))["value"] > 0,
                final_from,
            ),
            "yield": F.when(
                max_over_month(F.when(is_final, F.col("dgs10")))["value"].isNotNull(),
                final_from,
            ),
            "month": F.when(max_over_month(is_final), final_from),
        }
    )
    input_cutoffs = (
        F.col("price"),
        F.min("yield").over(month_desc_window.rangeBetween(-MONTHS_PER_YEAR, 0)),
        F.min("month").over(
            month_desc_window.rangeBetween(Window.unboundedPreceding, -MONTHS_PER_YEAR)
        ),
    )
    all_final_from = F.when(
        input_cutoffs[0].isNotNull()
        & input_cutoffs[1].isNotNull()
        & input_cutoffs[2].isNotNull(),
        F.greatest(*input_cutoffs),
    )

    def is_relevant_at(cutoff: Column) -> Column:
        start = F.col("known_from")
        end = F.least("known_until", "obsolete_from")
        return (start.isNull() | (start <= cutoff)) & (end.isNull() | (cutoff < end))

    return (
        months.withColumn("base_from", all_final_from)
        .withColumn(
            "obsolete_from",
            F.min("base_from").over(
                month_desc_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(*candidates.columns, "obsolete_from")
        .withColumn("cutoff", F.explode(F.filter(cutoffs, is_relevant_at)))
    )


def _get_monthly_candidates(observations: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the candidate month-end quotes, each with the range of cutoffs at which it is known.

    In months without a withdrawal, the snapshot quote remains a candidate but a same-date release takes precedence.
    """
    month_end_quotes, daily_rows = split_snapshot(
        observations, releases.select(*OBSERVATION_KEY, "release.withdrawn"), ENTITY
    )
    release_versions = (
        releases.withColumn(
            "known_until",
            F.lead("known_from").over(history_window(OBSERVATION_KEY, "known_from")),
        )
        .filter(~F.col("release.withdrawn"))
        .select(*OBSERVATION_KEY, "release.value", "known_from", "known_until")
    )
    snapshot_end_dates = releases.groupBy(*OBSERVATION_KEY).agg(
        F.min("known_from").alias("known_until")
    )
    snapshot_versions = daily_values(daily_rows, ENTITY).join(
        snapshot_end_dates, list(OBSERVATION_KEY), "left"
    )
    all_versions = release_versions.unionByName(
        snapshot_versions, allowMissingColumns=True
    )
    # A release with a null timestamp or entity supersedes nothing; it is only an additional candidate.
    supersedes = F.col("known_from").isNotNull() & F.col("entity_id").isNotNull()
    versioned_quotes = with_precedence(
        monthly_quotes(all_versions, [*ENTITY, "known_from", "known_until"]), supersedes
    )
    return versioned_quotes.unionByName(
        with_precedence(month_end_quotes, F.lit(False)), allowMissingColumns=True
    )
