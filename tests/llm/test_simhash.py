"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from macropanel.llm import queries, simhash
from macropanel.llm.components import find_component_roots
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_all_rows,
    with_clashing_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return groups


def brute_force_near_duplicates(rows, radius):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    groups = reference_connected_components(
        range(len(rows)),
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
        ],
    )
    member_ids = [
        [rows[member][0] for member in group if rows[member][0] is not None]
        for group in groups.values()
    ]
    return [
        (row[0], fingerprint, min(ids, default=None))
        for row, fingerprint, ids in zip(rows, fingerprints, member_ids)
    ]


def test_query_matches_brute_force_on_sample_table(spark, data_root):
    rows = read_all_rows(data_root / "sf0.001/documents.parquet", "doc_id", "text")
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in brute_force_near_duplicates(rows, 3)
    ]
    assert_rows_equal(queries.simhash_groups(spark, data_root / "sf0.001"), expected)


@pytest.mark.parametrize(("radius", "tile_size"), [(3, 2), (6, 1024)])
def test_groups_match_brute_force_with_large_cluster_and_edge_cases(
    spark, radius, tile_size
):
    near_duplicates = [
        (doc_id, f"{generate_text(150)} {generate_text(1 + doc_id % 9, doc_id)}")
        for doc_id in range(150)
    ]
    rows = [
        *near_duplicates,
        *(
            (doc_id, generate_text(doc_id % 5 * 9 + 1, doc_id))
            for doc_id in range(150, 400)
        ),
        *make_edge_case_rows(),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    actual = simhash.near_duplicate_groups(
        docs, radius=radius, tile_size=tile_size
    ).collect()
    assert_rows_equal(
        [
            (doc_id, fingerprint % 2**64, component)
            for doc_id, fingerprint, component in actual
        ],
        brute_force_near_duplicates(rows, radius),
    )
    assert len({row.fingerprint for row in actual if row.component_id == 0}) > 20


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (5, generate_text(900)),
        (3, generate_text(900).upper() + " more"),
        (None, generate_text(900)),
        *make_edge_case_rows(),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (3, 9001, 9004, 9005, 9006, 9007, 9007, None, None)],
    )


def test_empty_input_returns_empty_result(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("radius", [0, 1, 3])
@pytest.mark.parametrize("shelves", [0, 30, 2**16, 2**22, 2**32])
def test_fingerprints_within_radius_share_at_least_one_bucket(radius, shelves):
    masks = simhash.bucket_masks(radius, shelves)
    assert all(2 ** (mask % 2**64).bit_count() >= min(shelves, 2**30) for mask in masks)
    for flipped_bits in itertools.combinations(range(64), radius):
        assert any(mask & sum(1 << bit for bit in flipped_bits) == 0 for mask in masks)


def test_tiles_are_bounded_and_pruned_by_popcount(spark):
    fingerprints = spark.range(3000).selectExpr("xxhash64(id) AS fingerprint")
    for tiles in simhash.tile_pairs(
        fingerprints, [0], radius=3, tile_size=100
    ).collect():
        (low,), (high,) = (
            set(np.bitwise_count(np.array(tile).view(np.uint64)).tolist())
            for tile in tiles
        )
        assert 0 <= high - low <= 3 and max(map(len, tiles)) < 150


@pytest.mark.parametrize("broadcast_links", [0, 10**6])
def test_connected_components_of_chain_and_star_graphs(spark, broadcast_links):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(300, 400)),
        (7, 7),
        (500, 501),
        (501, 500),
    ]
    groups = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = find_component_roots(
        make_df(spark, edges, "node long, other long"), broadcast_links
    )
    assert_rows_equal(
        roots,
        [(node, min(group)) for node, group in groups.items() if node != min(group)],
    )
