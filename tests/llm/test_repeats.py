"""Test run-length indexes against naive suffix arrays and repeat removal against brute-force window counts."""

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from macropanel.llm import queries
from macropanel.llm.repeats import split_into_chunks, remove_repeats
from macropanel.llm.run_length_index import (
    build_index,
    concat_with_separators,
    matching_statistics,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_all_rows,
    with_clashing_columns,
)

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes),
    min_size=1,
    max_size=4,
)


def flatten_strings(strings):
    return np.frombuffer(b"".join(strings), np.uint8), np.cumsum(
        [0, *map(len, strings)]
    )


def sliding_windows(text, length):
    return [text[start : start + length] for start in range(len(text) - length + 1)]


def brute_force_remove_repeats(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        window for text in texts for window in sliding_windows(text, min_bytes)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for start, window in enumerate(sliding_windows(text, min_bytes)):
            if window_counts[window] > 1:
                repeat_mask[start : start + min_bytes] = True
        spans = (
            np.flatnonzero(np.diff(repeat_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(text), list(map(tuple, spans)), bytes(
            itertools.compress(text, ~repeat_mask)
        )


@given(STRINGS)
@settings(deadline=None)
def test_bwt_and_matching_statistics_match_naive_suffix_array(strings):
    text = concat_with_separators(*flatten_strings(strings + strings[:1])).tolist()
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:])
    index = build_index(np.array(text))
    assert np.repeat(index.symbols, index.lengths).tolist() == [
        text[pos - 1] if pos else -1 for pos in suffix_array
    ]
    max_match_lengths = [0] * len(text)
    for pair in itertools.pairwise(suffix_array):
        for pos in pair:
            max_match_lengths[pos] = max(
                max_match_lengths[pos],
                len(os.path.commonprefix([text[start:] for start in pair])),
            )
    assert matching_statistics(index).tolist() == max_match_lengths


@given(STRINGS, st.integers(1, 6))
@settings(deadline=None)
def test_chunks_cover_each_window_once_and_equal_windows_share_anchor(
    strings, num_anchor_candidates
):
    window_counts, anchor_by_window = Counter(), {}
    chunks = (
        chunk
        for batch in split_into_chunks(
            *flatten_strings(strings), 6, num_anchor_candidates
        )
        for chunk in zip(*batch)
    )
    for row_index, offset, length, anchor, may_have_repeats in chunks:
        chunk_windows = sliding_windows(strings[row_index][offset : offset + length], 6)
        assert may_have_repeats or len(set(chunk_windows)) == len(chunk_windows)
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor
            for window in chunk_windows
        )
        window_counts.update(chunk_windows)
    assert window_counts == Counter(
        window for text in strings for window in sliding_windows(text, 6)
    )


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    rows = read_all_rows(data_root / "sf0.001/documents.parquet", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_remove_repeats(rows, 400)
    ]
    assert_rows_equal(queries.repeated_passages(spark, data_root / "sf0.001"), expected)


def test_handles_min_length_overlaps_document_boundaries_and_edge_case_rows(spark):
    min_length_text = generate_text(99, 1)[:400]
    short_text = generate_text(99, 2)[:399]
    split_text = generate_text(99, 3)[:500]
    rows = [
        (1, f"<{min_length_text}>"),
        (2, min_length_text),
        (3, f"<{short_text}>"),
        (4, short_text),
        (5, split_text),
        (6, split_text[:250]),
    ]
    rows += [
        (7, split_text[250:]),
        (8, "a" * 400),
        (9, "b" * 401),
        (10, "é日" * 30_000),
        (11, f"({generate_text(99, 4)})" * 2),
    ]
    rows += [
        (12, f"é{generate_text(99, 5)}é"),
        (13, f"©{generate_text(99, 5)}è"),
        *make_edge_case_rows(),
    ]
    assert_rows_equal(
        remove_repeats(with_clashing_columns(make_documents_df(spark, rows))),
        brute_force_remove_repeats(rows, 400),
    )


def test_skewed_anchors_are_split_without_losing_matches(spark):
    rng = random.Random(0)
    padding = ["".join(rng.choices("abc", k=9)) for _ in range(600)]
    rows = [
        (doc_id, f"{padding[2 * doc_id]}common passage{padding[2 * doc_id + 1]}")
        for doc_id in range(300)
    ]
    assert_rows_equal(
        remove_repeats(make_documents_df(spark, rows), min_bytes=21, shard_bytes=64),
        brute_force_remove_repeats(rows, 21),
    )


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()
