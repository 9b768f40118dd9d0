"""Exact substring deduplication using run-length indexes over shards of the corpus.

The corpus is too large to index in one task, so sliding windows of the minimum match length are
sharded by an anchor (a minimizer): the minimum hash of their substrings of a fixed, shorter length.
Equal windows have equal anchors and always land in the same shard. Consecutive windows with the same
anchor are shuffled as one chunk, and anchors that occur only once are filtered out. Each shard indexes
its distinct chunks and finds long matches from their matching statistics.

Chunks with a hot anchor, one with too much data for a single shard, are split recursively using longer
anchors. In the limit the anchor is the whole window, so even a very common passage cannot overload a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.llm.batches import flatten_to_bytes, list_array
from macropanel.llm.documents import (
    KEY,
    KEY_SCHEMA,
    document_key_columns,
    text_or_empty,
)
from macropanel.llm.run_length_index import (
    build_index,
    concat_with_separators,
    matching_statistics,
)
from macropanel.llm.staging import store, materialize_for_join, materialize_with_metrics

SHARD_BYTES = 1 << 18
_SHARDS_PER_ANCHOR = 4
_WINDOWS_PER_BATCH = 1 << 16
_LONG_CHUNK_BYTES = 1024
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove repeated substrings of at least ``min_bytes`` bytes from every document.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of length ``min_bytes`` that also occurs
    at another position, in the same or another document. All occurrences are removed, including the first.
    Spans are maximal, with a zero-based ``start`` and an exclusive ``end``. They may split a multi-byte
    character, which is why ``kept`` is binary.

    Null text is treated as empty. Duplicate rows count as separate occurrences, and rows with a null id
    are processed normally. Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = docs.select(
        "doc_id",
        *document_key_columns(docs),
        text_or_empty().cast("binary").alias("bytes"),
    )
    strings = texts.select(*KEY, "bytes", F.lit(False).alias("copied"))
    matches = _find_repeated_spans(
        strings, min_bytes, math.ceil(2 * min_bytes / 3), shard_bytes
    )
    remove_spans_udf = F.arrow_udf(_remove_spans, "binary")
    return texts.join(matches, list(KEY), "left").select(
        "doc_id",
        F.length("bytes").cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("removed"),
        remove_spans_udf("bytes", "spans").alias("kept"),
    )


def _find_repeated_spans(
    strings: DataFrame, window_size: int, hashes_per_window: int, shard_bytes: int
) -> DataFrame:
    """Return the maximal ``spans`` of each string that are covered by repeated windows.

    A window's anchor is the minimum of its ``hashes_per_window`` substring hashes.
    """
    chunks = store(
        _chunks_with_shared_anchor(strings, window_size, hashes_per_window), "pieces"
    )
    distinct_chunks, metrics = materialize_with_metrics(
        chunks.groupBy("anchor", "bytes").agg(
            ((F.count("*") > 1) | F.bool_or("copied")).alias("copied")
        ),
        "variants",
        size=F.zeroifnull(F.sum(F.length("bytes"))),
    )
    distinct_chunks = distinct_chunks.select(*_content_key(), "*")
    anchor_sizes = distinct_chunks.groupBy("anchor").agg(
        F.sum(F.length("bytes")).alias("size")
    )
    hot_anchors = materialize_for_join(
        anchor_sizes.filter(F.col("size") > _SHARDS_PER_ANCHOR * shard_bytes), "crowded"
    )
    num_shards = max(1, math.ceil(metrics["size"] / shard_bytes))
    if hashes_per_window == 1 or hot_anchors.isEmpty():
        matches = _match_within_shards(distinct_chunks, window_size, num_shards)
    else:
        hot_matches = _find_repeated_spans(
            distinct_chunks.join(hot_anchors, "anchor", "left_semi"),
            window_size,
            math.ceil(hashes_per_window / 8),
            shard_bytes,
        )
        matches = _match_within_shards(
            distinct_chunks.join(hot_anchors, "anchor", "left_anti"),
            window_size,
            num_shards,
        ).unionByName(hot_matches)

    locations = chunks.select(F.struct(*KEY).alias("origin"), "offset", *_content_key())
    absolute_span = F.struct(
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end"))
    )
    merge_spans_udf = F.arrow_udf(_merge_spans, _SPANS_TYPE)
    return store(
        locations.join(matches, list(KEY))
        .select("origin.*", "offset", F.inline("spans"))
        .groupBy(*KEY)
        .agg(
            merge_spans_udf(F.sort_array(F.collect_list(absolute_span))).alias("spans")
        ),
        "matches",
    )


def _content_key() -> list[Column]:
    """Return a chunk's key columns: its anchor and content hash, in place of a document's id and text."""
    return [F.col("anchor").alias(KEY[0]), F.xxhash64("bytes").alias(KEY[1])]


def _chunks_with_shared_anchor(
    strings: DataFrame, window_size: int, hashes_per_window: int
) -> DataFrame:
    """Return the ``bytes``, ``offset`` and ``anchor`` of every chunk whose anchor occurs more than once."""

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_duplicate = batch["copied"].to_numpy(zero_copy_only=False)
            for row_ids, offsets, lengths, anchors, anchor_repeats in split_into_chunks(
                *flatten_to_bytes(batch["bytes"]), window_size, hashes_per_window
            ):
                columns = [
                    *batch.select(KEY).take(row_ids).columns,
                    offsets,
                    lengths,
                    anchors,
                    anchor_repeats | is_duplicate[row_ids],
                ]
                yield pa.record_batch(
                    columns, [*KEY, "offset", "length", "anchor", "recurs"]
                )

    strings = strings.select(*KEY, "bytes", "copied").filter(
        F.length("bytes") >= window_size
    )
    schema = f"{KEY_SCHEMA}, offset int, length int, anchor bigint, recurs boolean"
    locations = store(strings.mapInArrow(compute_anchors, schema), "anchors")
    anchor_counts = locations.groupBy("anchor").agg(
        F.sum(1 + F.col("recurs").cast("int")).alias("sightings")
    )
    # Both sides of these joins grow with the corpus, so neither gets a broadcast hint.
    shared_anchors = store(
        anchor_counts.filter("sightings > 1").select("anchor"), "shared-anchors"
    )
    candidates = locations.join(shared_anchors, "anchor", "left_semi").groupBy(*KEY)
    candidates = store(
        candidates.agg(
            F.collect_set(F.struct("anchor", "offset", "length")).alias("at")
        ),
        "wanted",
    )
    return (
        strings.join(candidates, list(KEY))
        .select(*KEY, "bytes", "copied", F.inline("at"))
        .select(
            *KEY,
            "copied",
            "anchor",
            "offset",
            F.expr("substring(bytes, offset + 1, length)").alias("bytes"),
        )
    )


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray, window_size: int, hashes_per_window: int
) -> Iterator[list[np.ndarray]]:
    """Split the strings delimited by ``offsets`` into chunks so that each window is in exactly one chunk.

    Yields arrays of each chunk's row index, offset, length and anchor, and whether the anchor repeats
    within the chunk, which is always the case if two of the chunk's own windows are equal.
    """
    for batch_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        symbols = data[
            batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1
        ].astype(np.uint64)
        hashes = (
            _sliding_reduce(
                symbols, window_size - hashes_per_window + 1, _combine_hashes
            )
            * _HASH_MULTIPLIER
        )
        anchors = _sliding_reduce(hashes, hashes_per_window, np.minimum)

        is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        sampled_anchors = anchors[::_LONG_CHUNK_BYTES]
        is_boundary[_LONG_CHUNK_BYTES:-1:_LONG_CHUNK_BYTES] |= (
            sampled_anchors[1:] == sampled_anchors[:-1]
        )
        string_bounds = (
            np.concatenate([offsets, offsets - window_size + 1]) - batch_start
        )
        is_boundary[
            string_bounds[(string_bounds > 0) & (string_bounds < len(anchors))]
        ] = True
        bounds = np.flatnonzero(is_boundary)

        anchor_repeats_in_next = (hashes[: len(anchors)] == anchors) & ~is_boundary[1:]
        anchor_repeats = np.logical_or.reduceat(anchor_repeats_in_next, bounds[:-1])
        starts = bounds[:-1] + batch_start
        lengths = np.diff(bounds) + window_size - 1
        row_ids = np.searchsorted(offsets, starts, side="right") - 1
        locations = (starts - offsets[row_ids]).astype(np.int32), lengths.astype(
            np.int32
        )
        within_one_string = starts + lengths <= offsets[row_ids + 1]
        yield [
            column[within_one_string]
            for column in (
                row_ids,
                *locations,
                anchors[bounds[:-1]].view(np.int64),
                anchor_repeats,
            )
        ]


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling; the last step may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _match_within_shards(
    distinct_chunks: DataFrame, window_size: int, num_shards: int
) -> DataFrame:
    """Return the spans of each chunk whose windows occur elsewhere in its shard. Duplicated chunks match in full."""

    def match_shard(shard: pa.Table) -> pa.Table:
        data, offsets = flatten_to_bytes(shard["bytes"].combine_chunks())
        text = concat_with_separators(data, offsets)
        starts = offsets + np.arange(len(offsets))
        row_ids = np.repeat(np.arange(len(shard)), np.diff(starts))
        remaining_bytes = starts[row_ids + 1] - 1 - np.arange(len(text))
        match_lengths = np.minimum(
            matching_statistics(build_index(text)), remaining_bytes
        )
        match_lengths = np.where(
            shard["copied"].to_numpy()[row_ids], remaining_bytes, match_lengths
        )
        run_starts, run_ends = (
            np.flatnonzero(np.diff(match_lengths >= window_size, prepend=False))
            .reshape(-1, 2)
            .T
        )
        chunk_starts, (matched_rows, counts) = starts[row_ids[run_starts]], np.unique(
            row_ids[run_starts], return_counts=True
        )
        spans = pa.StructArray.from_arrays(
            [run_starts - chunk_starts, run_ends - 1 + window_size - chunk_starts],
            ["start", "end"],
        )
        return (
            shard.select(KEY)
            .take(matched_rows)
            .append_column("spans", list_array(spans, counts))
        )

    sharded = distinct_chunks.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), F.lit(num_shards))
    )
    return sharded.groupBy("shard").applyInArrow(
        match_shard, f"{KEY_SCHEMA}, spans {_SPANS_TYPE}"
    )


def _merge_spans(lists: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans in each sorted list."""
    row_ids = np.repeat(np.arange(len(lists)), lists.value_lengths())
    # Pack the row index into the upper bits so that a single running maximum works across all lists.
    starts, ends = (
        field.to_numpy() | row_ids << 32 for field in lists.flatten().flatten()
    )
    max_ends = np.maximum.accumulate(ends)
    is_new_span = starts > np.append(-1, max_ends[:-1])
    bounds = [
        starts[is_new_span] % (1 << 32),
        max_ends[np.roll(is_new_span, -1)] % (1 << 32),
    ]
    counts = np.bincount(row_ids[is_new_span], minlength=len(lists))
    return list_array(pa.StructArray.from_arrays(bounds, ["start", "end"]), counts)


def _remove_spans(texts: pa.Array, lists: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, spans: list[dict[str, int]] | None) -> bytes:
        bounds = [
            0,
            *(bound for span in spans or () for bound in span.values()),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    return pa.array(
        map(remove_from_text, texts.to_pylist(), lists.to_pylist()), texts.type
    )
