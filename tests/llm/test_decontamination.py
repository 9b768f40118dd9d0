"""Test the prefix-filtered join against a brute-force sliding-window implementation."""

import hashlib
import math
import re

import pytest

from macropanel.llm import queries
from macropanel.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.helpers import assert_rows_equal, make_df, settings
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    run_and_assert_native,
    read_all_rows,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def make_ngrams(words, length):
    return (
        [words[start : start + length] for start in range(len(words) - length + 1)]
        if length
        else []
    )


def brute_force_decontaminate(rows, items, containment=1.0):
    item_ids_by_window = {}
    for record_id, text in items:
        for window in make_ngrams(tokenize(text), min(13, len(tokenize(text)))):
            item_ids_by_window.setdefault(window, set()).add(record_id)

    def find_matching_windows(doc_window):
        if containment == 1:
            return [doc_window] if doc_window in item_ids_by_window else []
        shingle_size = min(5, len(doc_window))
        min_matches = math.ceil(containment * (len(doc_window) - shingle_size + 1))
        candidates = (
            window for window in item_ids_by_window if len(window) == len(doc_window)
        )
        return [
            candidate
            for candidate in candidates
            if sum(
                map(
                    tuple.__eq__,
                    make_ngrams(candidate, shingle_size),
                    make_ngrams(doc_window, shingle_size),
                )
            )
            >= min_matches
        ]

    for record_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_window)):
            for start, doc_window in enumerate(make_ngrams(words, length)):
                for window in find_matching_windows(doc_window):
                    matched_positions |= set(range(start, start + length))
                    matched_item_ids |= item_ids_by_window[window] - {None}
        yield record_id, len(words), len(matched_positions), sorted(
            matched_item_ids
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    rows = read_all_rows(data_root / "sf0.01/documents.parquet", "doc_id", "text")
    items = read_all_rows(data_root / "sf0.01/benchmark.parquet", "item_id", "text")
    expected = [
        (
            *fields,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for *fields, item_ids, is_contaminated in brute_force_decontaminate(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        run_and_assert_native(
            queries.benchmark_contamination, spark, data_root / "sf0.01"
        ),
        expected,
    )


@pytest.fixture(scope="module")
def case():
    long_item_words = generate_text(30, 1).split()
    single_window_text = generate_text(13, 2)
    items = [
        (2, " ".join(long_item_words)),
        (10, single_window_text),
        (10, single_window_text),
        (11, single_window_text),
        (3, "École"),
        (4, "a b"),
        (5, "x " * 20),
    ]
    items += [(6, None), (7, "?!"), (None, generate_text(7, 3))]
    rows = [
        (1, ", ".join(long_item_words[3:20]).upper()),
        (2, " ".join(long_item_words[:12])),
        (3, " ".join([*long_item_words[:14], "other", *long_item_words[15:]])),
        (4, f"{generate_text(247, 4)} {single_window_text}"),
        (5, f"{single_window_text} {generate_text(248, 5)}"),
        (6, "école A_B " + "x-" * 40),
        (7, "ÉCOLE"),
        (8, " ".join(["other", *long_item_words[1:12], "other"])),
        (9, " ".join(["other", *long_item_words[1:13]])),
        *[(None, generate_text(7, 3))] * 2,
    ]
    return rows, items


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_overlap_handles_boundaries_short_items_and_edge_case_rows(
    spark, case, broadcast_bytes
):
    rows = [*case[0], *make_edge_case_rows()]
    items = case[1]
    input_dfs = map(
        with_clashing_columns,
        (make_documents_df(spark, rows), make_df(spark, items, ITEMS_SCHEMA)),
    )
    assert_rows_equal(
        benchmark_overlap(*input_dfs, broadcast_bytes=broadcast_bytes).drop("hits"),
        brute_force_decontaminate(rows, items),
    )


def test_partial_containment_matches_brute_force(spark, case):
    rows, items = case
    overlap_df = benchmark_overlap(
        make_documents_df(spark, rows),
        make_df(spark, items, ITEMS_SCHEMA),
        containment=0.85,
    ).drop("hits")
    expected = list(brute_force_decontaminate(rows, items, 0.85))
    assert expected != list(brute_force_decontaminate(rows, items))
    assert_rows_equal(overlap_df, expected)


def test_shared_preamble_is_deduplicated_before_join(spark, tmp_path):
    preamble = generate_text(20, 1)
    items = [
        (item_id, f"{preamble} question{item_id} {generate_text(5, item_id)}")
        for item_id in range(300)
    ]
    rows = [
        (1, f"{preamble} " * 50),
        (2, items[7][1].split(maxsplit=10)[-1]),
        (3, generate_text(40, 2)),
    ]
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            overlap_df = benchmark_overlap(
                make_documents_df(spark, rows), make_df(spark, items, ITEMS_SCHEMA)
            )
    assert_rows_equal(overlap_df.drop("hits"), brute_force_decontaminate(rows, items))
    windows_per_item = len(make_ngrams(tokenize(items[7][1]), 13))
    assert spark.read.parquet(f"{tmp_path}/prefixes-*").count() == windows_per_item


def test_drops_only_contaminated_documents(spark, case):
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*case[0], (None, "clean")])
    )
    clean_df = drop_contaminated(docs_df, make_df(spark, case[1], ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id"), [(2,), (5,), (8,), (9,), (None,)])


def test_handles_empty_inputs(spark, case):
    assert benchmark_overlap(
        make_documents_df(spark, []), make_df(spark, case[1], ITEMS_SCHEMA)
    ).isEmpty()
    assert_rows_equal(
        benchmark_overlap(
            make_documents_df(spark, [(1, "a b")]), make_df(spark, [], ITEMS_SCHEMA)
        ),
        [(1, 2, 0, [], [], False)],
    )
