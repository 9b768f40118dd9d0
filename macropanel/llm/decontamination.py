"""Detect benchmark contamination with a prefix-filtered set similarity join, using built-in expressions.

Each window of a benchmark item is a set of positional word shingles. A document span that contains
``needed`` of a window's ``n`` shingles must contain at least one of any ``n - needed + 1`` of them, so
only that many, the rarest in the corpus, are joined. Length and positional filters then align the
window with the document, and candidates are verified by exact word comparison.

A window shared by many items, such as a preamble, is joined and compared once. Its items are looked up
afterwards, once per document and only when the output includes them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.llm.documents import (
    KEY,
    document_key_columns,
    document_join_condition,
    text_or_empty,
)
from macropanel.llm.staging import (
    BROADCAST_BYTES,
    store,
    materialize_for_join,
    materialize_with_metrics,
)
from macropanel.operators.lookups import lookup

# A word is a run of ASCII letters, digits and non-ASCII characters. The characters are listed explicitly
# because Java matches those with a single lookup table, which is three times as fast as testing ranges.
WORD = rf"[{string.ascii_letters}{string.digits}\x80-\x{{10FFFF}}]+"
_BYTES_PER_SHINGLE = 8


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 5,
    containment: float = 1.0,
    max_hit_percent: int = 5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``hits``, ``item_ids`` and ``contaminated`` for each input row.

    A window is ``window_words`` consecutive words of an item in ``benchmark (item_id, text)``, with ASCII
    letters lowercased; a shorter item is one window. It matches a document span of equal length if at least
    a ``containment`` fraction of its shingles (by default all) appear at the same offsets. ``hits`` lists the
    matching spans by 1-based start position and length; ``n_hit`` counts the words they cover. A document is
    contaminated if ``n_hit`` is positive and at least ``max_hit_percent`` percent of ``n_words``.

    Null and empty texts have no words, in either input. Duplicate documents produce duplicate rows, and
    documents with a null id are evaluated normally. Duplicate items count once. An item with a null id can
    match but is omitted from ``item_ids``. Other columns are ignored, and an empty benchmark matches nothing.
    """
    windows, item_sets = _build_benchmark_windows(benchmark, window_words)
    overlaps = store(
        _compute_overlaps(
            docs, windows, window_words, shingle_words, containment, broadcast_bytes
        ),
        "overlaps",
    )
    items = (
        overlaps.select(*KEY, F.explode("item_sets").alias("item_set"))
        .join(item_sets, "item_set")
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    overlaps = materialize_for_join(
        overlaps.select(*KEY, "n_hit", "hits").join(items, list(KEY)),
        "items-found",
        broadcast_bytes,
    )
    n_words = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint")
    return (
        docs.select("doc_id", *document_key_columns(docs), n_words.alias("n_words"))
        .join(overlaps, list(KEY), "left")
        .select(
            "doc_id",
            "n_words",
            F.zeroifnull("n_hit").alias("n_hit"),
            *(F.coalesce(name, F.array()).alias(name) for name in ("hits", "item_ids")),
        )
        .withColumn("contaminated", _is_contaminated(max_hit_percent))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 5,
    containment: float = 1.0,
    max_hit_percent: int = 5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` would flag as contaminated, preserving all columns."""
    windows, _ = _build_benchmark_windows(benchmark, window_words)
    overlaps = _compute_overlaps(
        docs, windows, window_words, shingle_words, containment, broadcast_bytes
    )
    contaminated_keys = overlaps.filter(_is_contaminated(max_hit_percent)).select(*KEY)
    contaminated_keys = materialize_for_join(
        contaminated_keys, "contaminated", broadcast_bytes
    )
    return docs.join(
        contaminated_keys, document_join_condition(docs, contaminated_keys), "left_anti"
    )


def _is_contaminated(max_hit_percent: int) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= max_hit_percent * F.col("n_words")
    )


def _tokenize() -> Column:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD), 0).alias("words")


def _explode_start_positions(words: str, length: Column) -> Column:
    last_start = F.size(words) - length + 1
    return F.explode(
        F.when((last_start >= 1) & (length > 0), F.sequence(F.lit(1), last_start))
    )


def _shingle_hash(words: str, start_col: str) -> Column:
    return F.xxhash64(F.slice(words, F.col(start_col), F.col("width"))).alias("shingle")


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct windows with their ``item_set`` hash, and the ``item_set`` to ``item_id`` mapping."""
    length = F.least(F.size("words"), F.lit(window_words))
    item_windows = (
        benchmark.select("item_id", _tokenize())
        .withColumn("start", _explode_start_positions("words", length))
        .select("item_id", F.slice("words", F.col("start"), length).alias("window"))
        .distinct()
    )
    windows = item_windows.groupBy("window").agg(
        F.bit_xor(F.xxhash64("item_id")).alias("item_set")
    )
    return (
        windows,
        lookup(item_windows, windows, ["window"])
        .select("item_set", "item_id")
        .distinct(),
    )


def _compute_overlaps(
    docs: DataFrame,
    windows: DataFrame,
    window_words: int,
    shingle_words: int,
    containment: float,
    broadcast_bytes: int,
) -> DataFrame:
    """Compute ``n_words``, ``n_hit``, ``hits`` and ``item_sets`` for documents that match at least one window."""
    if not 0 < containment <= 1:
        raise ValueError("containment must lie above 0 and be at most 1")
    shingles, metrics = materialize_with_metrics(
        _window_shingles(windows, shingle_words, containment),
        "benchmark-shingles",
        count=F.count("*"),
        widths=F.collect_set("width"),
    )
    can_broadcast = metrics["count"] * _BYTES_PER_SHINGLE <= broadcast_bytes
    # A shorter shingle spans a whole item, so it needs no context however often it occurs.
    context_words = F.when(
        F.col("width") == shingle_words, max(window_words - shingle_words, 0)
    ).otherwise(0)
    matches = store(
        _find_shingle_matches(
            docs, shingles, sorted(metrics["widths"]), context_words, can_broadcast
        ),
        "sightings",
    )
    prefixes = materialize_for_join(
        _select_prefix_shingles(shingles, matches), "prefixes", broadcast_bytes
    )

    start, length = F.col("start"), F.col("length")
    span = F.slice("context", start - F.col("context_start") + 1, length)
    matching_offsets = F.filter(
        F.sequence(F.lit(1), F.col("shingles")),
        lambda offset: F.slice(span, offset, F.col("width"))
        == F.slice("window", offset, F.col("width")),
    )
    within_bounds = (length <= F.col("n_words")) & start.between(
        1, F.col("n_words") - length + 1
    )
    return (
        matches.join(prefixes, ["shingle", "width"])
        .withColumn("start", F.col("position") - F.col("offset") + 1)
        .filter(F.when(within_bounds, F.size(matching_offsets) >= F.col("needed")))
        .groupBy(*KEY, "n_words")
        .agg(
            F.sort_array(F.collect_set(F.struct(start, length))).alias("hits"),
            F.collect_set("item_set").alias("item_sets"),
        )
        .withColumn("n_hit", _count_covered_words("hits"))
    )


def _window_shingles(
    windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Explode each window into one row per shingle, with the shingle's ``offset`` in the window."""
    length = F.col("length")
    return (
        windows.withColumn("length", F.size("window"))
        .withColumn("width", F.least(length, F.lit(shingle_words)))
        .withColumn("shingles", length - F.col("width") + 1)
        .withColumn("needed", F.ceil(F.round(F.col("shingles") * containment, 9)))
        .withColumn("offset", _explode_start_positions("window", F.col("width")))
        .withColumn("shingle", _shingle_hash("window", "offset"))
    )


def _find_shingle_matches(
    docs: DataFrame,
    shingles: DataFrame,
    widths: list[int],
    context_words: Column,
    can_broadcast: bool,
) -> DataFrame:
    """Find every benchmark shingle occurrence in ``docs``, with ``context_words`` words on either side.

    If the shingle hashes can be broadcast, this is a single scan with no shuffle. Otherwise the corpus
    hashes are shuffled without their words, and the matching positions are joined back to the texts.
    """
    tokenized = docs.select(*document_key_columns(docs), _tokenize())
    benchmark_hashes = shingles.select("shingle").distinct()
    doc_shingles = (
        tokenized.withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
        .withColumn("position", _explode_start_positions("words", F.col("width")))
        .withColumn("shingle", _shingle_hash("words", "position"))
    )
    if can_broadcast:
        doc_shingles = doc_shingles.join(
            F.broadcast(benchmark_hashes), "shingle", "left_semi"
        )
    else:
        matches = doc_shingles.drop("words").join(
            store(benchmark_hashes, "known-shingles"), "shingle", "left_semi"
        )
        doc_matches = matches.groupBy(*KEY).agg(
            F.collect_set(F.struct("width", "position", "shingle")).alias("at")
        )
        texts = docs.select(*document_key_columns(docs), "text").join(
            doc_matches, list(KEY)
        )
        doc_shingles = texts.select(*KEY, _tokenize(), "at").select(
            *KEY, "words", F.inline("at")
        )
    context_start = F.greatest(F.col("position") - context_words, F.lit(1))
    return doc_shingles.select(
        *KEY,
        "shingle",
        "width",
        "position",
        F.size("words").cast("bigint").alias("n_words"),
        context_start.alias("context_start"),
        F.slice("words", context_start, F.col("width") + 2 * context_words).alias(
            "context"
        ),
    )


def _select_prefix_shingles(shingles: DataFrame, matches: DataFrame) -> DataFrame:
    """Select each window's rarest shingles, enough that any matching span must contain at least one."""
    frequencies = matches.groupBy("shingle").agg(F.count("*").alias("frequency"))
    by_rarity = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumn("rarity", F.row_number().over(by_rarity))
        .filter("rarity <= shingles - needed + 1 AND frequency > 0")
        .drop("rarity", "frequency")
    )


def _count_covered_words(hits_col: str) -> Column:
    """Count the words in the union of the spans, which must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["start"] + span["length"])
        covered = acc["covered"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(covered.alias("covered"), end.alias("end"))

    initial_state = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    return F.aggregate(hits_col, initial_state, merge_span)["covered"].cast("bigint")
