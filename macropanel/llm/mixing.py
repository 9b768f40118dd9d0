"""Source mixing to target weights with Pareto order sampling, using built-in Spark expressions.

If a source's target is 2.4 times its size, every document gets two full copies. The remaining 0.4 is
sampled without replacement: each document gets an inclusion probability and is ranked by the ratio of
its random odds to its inclusion odds, and the lowest ranks are selected. Only sizes and ranks are
shuffled; the text stays in its original partition, where a per-source sampling rule is applied.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.llm.documents import text_or_empty
from macropanel.llm.staging import store, materialize_for_join, materialize_with_metrics
from macropanel.operators.blocked import (
    RunningAggregate,
    count_before,
    with_running_aggregates,
)

WORD = r"[^\x20\x09-\x0D]+"
MIX_COLUMNS = ("size", "source_size", "target", "inclusion", "copies")
# A source with n documents gets _BANDS_PER_ROOT * sqrt(n) rank bands, keeping the largest under sqrt(n) rows.
_BANDS_PER_ROOT = 6


def cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin to sources in code point order, nulls last."""
    sources = store(docs.select("source", _source_key()).distinct(), "sources")
    partitioned = sources.repartitionByRange("source_key").withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = store(partitioned.withColumn("all", F.lit(0)), "ranged-sources")
    indexed = with_running_aggregates(
        partitioned,
        ["all"],
        ["source_key"],
        F.col("range"),
        place=count_before(F.lit(True)),
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("place") % len(weight_cycle)).cast("int")
    ]
    return indexed.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    length_exponent: float = 0.5,
    fix: Literal["words", "documents"] = "words",
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target``, ``inclusion`` and ``copies`` to each row.

    The budget, ``share`` times the corpus word count, is allocated by ``weights (source, weight)``. Each target
    is capped at ``max_copies`` times the source size, and the excess is redistributed. Beyond the source's full
    copies, a document's ``inclusion`` probability is proportional to ``size ** length_exponent``, capped at 1.
    With ``fix="documents"``, the sample has the expected number of documents. With ``"words"``, it is cut off
    at the word count closest to the target, so the error is at most half a document.

    Null is treated as its own source, and sources without a positive weight get no copies. Null and blank
    texts have size 0 and get only the full copies. Sampling depends on ``seed`` and the document ID (or the
    text if the ID is null), so it is deterministic and duplicate rows are selected or dropped together.
    Existing columns with the output names are overwritten, and empty input returns no rows.
    """
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint").alias("size")
    docs_with_size = docs.select(
        F.struct("*").alias("row"), _source_key(), size, _random_odds(seed)
    )
    sizes = store(docs_with_size.drop("row"), "sizes")
    size_counts = store(
        sizes.groupBy("source_key", "size").agg(F.count("*").alias("documents")),
        "size-tally",
    )
    sampling_params = materialize_for_join(
        _compute_sampling_params(
            size_counts,
            _compute_source_targets(size_counts, weights, share, max_copies),
            length_exponent,
        ),
        "designs",
    )

    inclusion_prob = F.when(
        F.col("size") > 0,
        F.least(F.lit(1.0), F.col("scale") * F.pow("size", length_exponent)),
    )
    rank = F.try_divide(F.col("random_odds") * (1 - inclusion_prob), inclusion_prob)
    cutoffs = materialize_for_join(
        _compute_rank_cutoffs(
            sizes.join(sampling_params, "source_key").withColumn("rank", rank), fix
        ),
        "cuts",
    )
    copies = F.col("whole") + F.when(rank <= F.col("cut"), 1).otherwise(0)
    mix_plan = docs_with_size.join(sampling_params, "source_key").join(
        cutoffs, "source_key", "left"
    )
    mix_plan = mix_plan.withColumns(
        {"inclusion": F.zeroifnull(inclusion_prob), "copies": copies.cast("int")}
    )
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in MIX_COLUMNS
    )
    return mix_plan.select(*passthrough_cols, *MIX_COLUMNS)


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per copy, with a 1-based ``copy`` index."""
    copies = F.col("copies")
    return mix_plan.withColumn(
        "copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))
    )


def _source_key() -> Column:
    """Build a non-null join key that preserves the sort order of ``source``, with nulls last."""
    return F.coalesce(F.concat(F.lit("+"), "source"), F.lit("-")).alias("source_key")


def _random_odds(seed: int) -> Column:
    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    uniform = (F.shiftrightunsigned(doc_hash, 12) + 0.5) / 2.0**52
    return (uniform / (1 - uniform)).alias("random_odds")


def _compute_source_targets(
    size_counts: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute ``source_size`` and ``target`` per source, redistributing excess until no more sources hit their cap."""
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    source_sizes = size_counts.groupBy("source_key").agg(
        F.expr("sum(size * documents)").alias("source_size")
    )
    sources, metrics = materialize_with_metrics(
        source_sizes.join(positive_weights, "source_key", "left").withColumn(
            "weight", F.zeroifnull("weight").cast("double")
        ),
        "source-sizes",
        words=F.zeroifnull(F.sum("source_size")),
    )
    weight = F.col("weight")
    max_words = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, max_words)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (share * metrics["words"] - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.select(
                "source_key",
                "source_size",
                F.least(max_words, weight * words_per_weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _compute_sampling_params(
    size_counts: DataFrame, targets: DataFrame, length_exponent: float
) -> DataFrame:
    """Compute each source's ``whole`` copies, word ``remainder`` and the probability ``scale`` that meets it.

    If documents above a given size are always included, the expected word count is linear in the scale. The
    true expectation is the minimum of these linear functions, so the scale is the maximum of their solutions.
    """
    full_copies = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    remainder = F.greatest(
        F.col("target") - full_copies * F.col("source_size"), F.lit(0.0)
    )
    targets = targets.withColumns({"whole": full_copies, "remainder": remainder})

    size = F.col("size")
    doc_count = F.col("documents")
    source_window = Window.partitionBy("source_key")
    cumulative_window = source_window.orderBy(size)
    length_weight = F.when(size > 0, F.pow(size, length_exponent)).otherwise(0.0)
    guaranteed_words = F.col("source_size") - F.sum(size * doc_count).over(
        cumulative_window
    )
    candidate_scale = F.try_divide(
        F.col("remainder") - guaranteed_words,
        F.sum(size * doc_count * length_weight).over(cumulative_window),
    )
    return (
        size_counts.join(targets, "source_key")
        .withColumn("solution", candidate_scale)
        .withColumn("scale", F.zeroifnull(F.max("solution").over(source_window)))
        .groupBy(*targets.columns, "scale")
        .agg(
            F.sum(
                doc_count * F.least(F.lit(1.0), F.col("scale") * length_weight)
            ).alias("expected_documents"),
            F.ceil(_BANDS_PER_ROOT * F.sqrt(F.sum(doc_count))).alias("bands"),
        )
    )


def _compute_rank_cutoffs(ranked: DataFrame, fix: str) -> DataFrame:
    """Return the highest sampled rank per source. Running sums are banded so no single task processes a whole source."""
    cost, budget = {
        "words": (F.col("size"), F.col("remainder")),
        "documents": (F.lit(1), F.col("expected_documents")),
    }[fix]
    rank = F.col("rank")
    # Band on a sigmoid of log(rank), since log(rank) typically lies within a few units of zero.
    band = F.floor(F.col("bands") * (1 - 1 / (1 + F.pow(rank, 0.25))))
    cost_by_rank = (
        ranked.filter(rank.isNotNull())
        .groupBy("source_key", rank, band.alias("band"), budget.alias("budget"))
        .agg(F.sum(cost).alias("cost"))
    )
    running_cost = RunningAggregate(
        F.col("cost"),
        F.sum,
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )
    return (
        with_running_aggregates(
            cost_by_rank, ["source_key"], ["rank"], F.col("band"), spent=running_cost
        )
        .filter("spent + cost / 2 <= budget")
        .groupBy("source_key")
        .agg(F.max(rank).alias("cut"))
    )
