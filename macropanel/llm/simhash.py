"""Near-duplicate detection by exact, tiled comparison of SimHash fingerprints.

Distinct fingerprints are grouped into tiles with the same popcount. Two tiles are compared pairwise
by Hamming distance (XOR and bit count), unless their popcounts differ by more than the radius.

To keep the number of tile pairs linear in the corpus size, tiles are compared only within a bucket.
A bucket key is the fingerprint's value under one of several bit masks, chosen so that two fingerprints
within the radius always agree under at least one. No match is missed, and a skewed bucket is simply
split into more tiles.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.llm.components import find_component_roots, spanning_forest_edges
from macropanel.llm.documents import KEY, document_key_columns, document_join_condition
from macropanel.llm.staging import store, materialize_for_join, materialize_with_metrics
from macropanel.operators.lookups import lookup

HASH_SEED = 42
TILE_SIZE = 1024
TILES_PER_BUCKET = 8
_SHINGLES_PER_BATCH = 1 << 16


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the text's word shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text shorter than a shingle is
    treated as a single shingle. Null or blank text has fingerprint zero.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [_simhash(value.as_py() or b"", shingle_words) for value in encoded],
            pa.int64(),
        )

    return simhash(text)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        itertools.islice(words, shift, None)
        for shift in range(min(shingle_words, len(words)))
    )
    digests = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), itertools.repeat(HASH_SEED)
    )
    votes = np.zeros(64, np.int64)
    while chunk := b"".join(itertools.islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and ``component_id`` is
    the smallest id in the connected component. Null and blank texts share fingerprint zero. Duplicate
    rows are preserved. Rows with a null id are clustered normally, and a component with only such rows
    has a null ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, radius, tile_size
    )
    component_ids = clusters.select(
        "fingerprint", F.col("first.doc_id").alias("component_id")
    )
    return lookup(fingerprints, component_ids, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Keep one row, with all its columns, from each cluster found by ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Rows with the same id and text are deduplicated.
    """
    fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, radius, tile_size
    )
    representatives = store(
        clusters.filter("fingerprint = root").select("first.*"), "kept"
    )
    excluded = fingerprints.join(
        representatives.filter("rows = 1"), list(KEY), "left_anti"
    )
    excluded = materialize_for_join(
        excluded.select(*KEY).distinct(), "dropped-or-repeated"
    )
    duplicate_keys = materialize_for_join(
        representatives.filter("rows > 1").select(*KEY), "kept-repeated"
    )
    result = docs.join(excluded, document_join_condition(docs, excluded), "left_anti")
    if duplicate_keys.isEmpty():
        return result
    is_first = (
        F.row_number().over(Window.partitionBy(*KEY).orderBy(F.to_json("row"))) == 1
    )
    duplicate_docs = docs.join(
        duplicate_keys, document_join_condition(docs, duplicate_keys), "left_semi"
    )
    packed = duplicate_docs.select(
        *document_key_columns(docs), F.struct("*").alias("row")
    )
    return result.union(
        packed.withColumn("first", is_first).filter("first").select("row.*")
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's cluster ``root`` and representative document (``first``)."""
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = store(
        docs.select("doc_id", *document_key_columns(docs), fingerprint_col),
        "fingerprints",
    )
    document = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", *KEY, "rows"
    )
    distinct_fingerprints, metrics = materialize_with_metrics(
        fingerprints.groupBy(*fingerprints.columns)
        .agg(F.count("*").alias("rows"))
        .groupBy("fingerprint")
        .agg(F.min(document).alias("first")),
        "distinct-fingerprints",
        size=F.count("*"),
    )
    masks = bucket_masks(radius, metrics["size"] / (tile_size * TILES_PER_BUCKET))
    # A retried task may emit different edges for the same components, so materialize them before any shuffle.
    edges = store(
        _find_near_duplicate_edges(
            tile_pairs(distinct_fingerprints, masks, radius, tile_size), radius
        ),
        "tile-links",
    )
    roots = materialize_for_join(
        find_component_roots(edges).toDF("fingerprint", "root"), "roots"
    )
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    return fingerprints, lookup(with_roots.drop("first"), representatives, ["root"])


def bucket_masks(radius: int, num_buckets: float) -> list[int]:
    """Return bit masks that each split the fingerprints into about ``num_buckets`` buckets.

    Two fingerprints within ``radius`` agree under at least one mask: they differ in at most ``radius``
    of ``radius + k`` blocks, and there is a mask for every combination of ``k`` matching blocks.
    ``k`` is chosen to minimise the number of comparisons.
    """
    target_bits = math.ceil(math.log2(max(num_buckets, 1)))

    def count_mask_bits(num_matching: int) -> int:
        return min(target_bits, num_matching * (64 // max(radius + num_matching, 1)))

    num_matching = min(
        range(4), key=lambda k: math.comb(radius + k, k) / 2 ** count_mask_bits(k)
    )
    num_blocks = radius + num_matching
    mask_positions = (
        [bit for block in blocks for bit in range(block, 64, num_blocks)][
            : count_mask_bits(num_matching)
        ]
        for blocks in itertools.combinations(range(num_blocks), num_matching)
    )
    return [
        sum(-(1 << 63) if bit == 63 else 1 << bit for bit in positions)
        for positions in mask_positions
    ]


def tile_pairs(
    distinct_fingerprints: DataFrame, masks: list[int], radius: int, tile_size: int
) -> DataFrame:
    """Return the candidate tile pairs (``low``, ``high``) that share a bucket and may contain a match.

    Each pair has its own join key, so the pairs of a skewed bucket are distributed across executors.
    """
    value = F.col("fingerprint")
    bucket_key = ["mask", "shelf"]
    bucketed = distinct_fingerprints.select(
        value,
        F.bit_count(value).alias("ones"),
        F.posexplode(F.array(*(value.bitwiseAND(mask) for mask in masks))).alias(
            *bucket_key
        ),
    )
    counts_by_bucket = (
        bucketed.groupBy(*bucket_key, "ones").count().groupBy(*bucket_key)
    )
    slot_counts = materialize_for_join(
        counts_by_bucket.agg(F.ceil(F.max("count") / tile_size).alias("slots")),
        "shelves",
    )
    tiles = (
        bucketed.join(slot_counts, bucket_key)
        .groupBy(
            *bucket_key,
            "slots",
            "ones",
            F.pmod(F.xxhash64(value), F.col("slots")).alias("slot"),
        )
        .agg(F.collect_list(value).alias("tile"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(radius))))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
    )
    join_key = [*bucket_key, "step", "low_ones", "low_slot", "high_slot"]
    low = tiles.select(*bucket_key, "step", "ones", "slot", "partner", "tile").toDF(
        *join_key, "low"
    )
    high = tiles.select(
        *bucket_key, "step", F.expr("ones - step"), "partner", "slot", "tile"
    ).toDF(*join_key, "high")
    return (
        low.join(high, join_key)
        .filter("step > 0 OR low_slot <= high_slot")
        .select("low", "high")
    )


def _find_near_duplicate_edges(pairs: DataFrame, radius: int) -> DataFrame:
    def compare_tiles(
        low: pa.ListScalar, high: pa.ListScalar
    ) -> tuple[np.ndarray, np.ndarray]:
        left = low.values.to_numpy()
        right = high.values.to_numpy()
        distances = np.bitwise_count(
            left.view(np.uint64)[:, None] ^ right.view(np.uint64)
        )
        rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
        return spanning_forest_edges(left[rows], right[columns])

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = map(
                np.concatenate, zip(*map(compare_tiles, batch["low"], batch["high"]))
            )
            yield pa.record_batch(
                list(spanning_forest_edges(src, dst)), names=["node", "other"]
            )

    return pairs.mapInArrow(find_edges, "node bigint, other bigint")
