"""Exact top-k inner-product search with pivot-based pruning.

Each index block stores the distances from its vectors to a set of pivots. By the triangle inequality, the
maximum difference between a query's and a vector's pivot distances is a lower bound on the distance between
them, which gives an upper bound on their inner product. Candidates are scored in descending order of that
bound until no remaining bound reaches the query's k-th best score. This threshold carries over between the
blocks of a stripe, so later blocks score and emit fewer candidates.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from macropanel.llm.batches import list_array
from macropanel.llm.staging import store

_QUERIES_PER_BATCH = 16
_CANDIDATES_PER_BATCH = 256
_MAX_STRIPE_BLOCKS = 64
# Bounds are relaxed by this fraction of the squared norms, which far exceeds any rounding error.
_TOLERANCE = 1e-9


class PivotIndex(NamedTuple):
    """Materialized blocks of vectors with their pivot tables, numbered from 0 to ``size - 1``."""

    blocks: DataFrame
    size: int


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if that does not fit in a 64-bit integer."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def build_index(
    vectors: DataFrame, pivots: int = 32, block_rows: int = 4096
) -> PivotIndex:
    """Index every valid ``(vec_id, vector)`` row, in blocks of about ``block_rows`` rows."""

    def add_pivot_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, members in enumerate(batch["members"]):
                pivot_idx, distances = build_pivot_table(
                    _unpack_block(members)[1], pivots
                )
                block = batch[row : row + 1].append_column(
                    "pivots", list_array(pivot_idx, [len(pivot_idx)])
                )
                yield block.append_column(
                    "distances", list_array(distances.ravel(), [distances.size])
                )

    packed, num_blocks = _pack_blocks(vectors, block_rows)
    schema = f"{packed.schema.toDDL()}, pivots array<bigint>, distances array<double>"
    return PivotIndex(
        store(packed.mapInArrow(add_pivot_tables, schema), "pivot-index"), num_blocks
    )


def top_k(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    exclude_own: bool = True,
    block_rows: int = 2048,
    stripe_blocks: int | None = None,
) -> DataFrame:
    """Return the ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` must have the columns ``vec_id`` and ``vector``; others are ignored. Ties are broken by the
    smaller id, and ``exclude_own`` excludes vectors with the same id as the query. In both the index and the
    queries, rows with a null id, a null vector or a null or non-finite component are dropped, and rows are
    deduplicated by id, keeping the lexicographically largest vector. Shorter vectors are zero-padded. The
    result is empty if either input is empty. Integer vectors are scored exactly, and raise an error if
    their norms are large enough to overflow a 64-bit score.

    Each block of about ``block_rows`` queries is searched against stripes of ``stripe_blocks`` index blocks.
    By default, stripes are as large as possible while keeping every core busy. Neither setting affects the result.
    """
    packed, num_query_blocks = _pack_blocks(queries, block_rows)
    is_integral = all(
        _is_integral(df.select(F.inline("members"))) for df in (packed, index.blocks)
    )
    cores = queries.sparkSession.sparkContext.defaultParallelism
    stripe_blocks = stripe_blocks or min(
        math.ceil(index.size * num_query_blocks / (2 * cores)), _MAX_STRIPE_BLOCKS
    )
    num_stripes = math.ceil(index.size / stripe_blocks)
    partition_keys = ["query_block", "stripe"]
    index_df = index.blocks.withColumns(
        {
            "stripe": F.col("block") % num_stripes,
            "query_block": _explode_range(num_query_blocks),
        }
    )
    query_df = packed.toDF("query_block", "queries").withColumn(
        "stripe", _explode_range(num_stripes)
    )
    # Searching a (query block, stripe) pair costs far more than shuffling it, so size partitions by pairs, not bytes.
    num_partitions = min(num_stripes * num_query_blocks, 64 * cores)
    # Query rows have a null ``block``, so they sort before the index blocks of their stripe.
    pairs = query_df.unionByName(index_df, allowMissingColumns=True).repartition(
        num_partitions, *partition_keys
    )
    pairs = pairs.sortWithinPartitions(*partition_keys, "block")

    def search_stripe(
        query_block: pa.ListScalar, stripe: Iterator[pa.StructScalar]
    ) -> Iterator[pa.RecordBatch]:
        top_scores = sentinel_scores(
            (len(query_block), k), np.int64 if is_integral else np.float64
        )
        for row in stripe:
            ids, vectors = _unpack_block(row["members"])
            query_ids, query_vectors = _unpack_block(query_block, vectors.shape[1])
            block = IndexBlock(
                ids,
                vectors,
                row["pivots"].values.to_numpy(),
                row["distances"].values.to_numpy(),
            )
            for start in range(0, len(query_vectors), _QUERIES_PER_BATCH):
                chunk = slice(start, start + _QUERIES_PER_BATCH)
                exclude_ids = query_ids[chunk] if exclude_own else None
                query_idx, vec_ids, scores, _ = block.search(
                    query_vectors[chunk], top_scores[chunk], exclude_ids
                )
                yield pa.record_batch(
                    [query_ids[chunk][query_idx], vec_ids, scores],
                    ["query_id", "vec_id", "score"],
                )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for _, stripe in itertools.groupby(
            rows, lambda row: [row[name].as_py() for name in partition_keys]
        ):
            if (query_block := next(stripe)["queries"]).is_valid:
                yield from search_stripe(query_block, stripe)

    candidates = pairs.mapInArrow(
        search_partition,
        f"query_id bigint, vec_id bigint, score {'bigint' if is_integral else 'double'}",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def build_pivot_table(
    vectors: np.ndarray, pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select pivots by farthest-first traversal. Return their row indices and their distances to every row."""
    points = vectors.astype(np.float64)
    min_distances = np.full(len(points), np.inf)
    pivot_idx, distances = [], []
    for _ in range(min(pivots, len(points))):
        pivot_idx.append(min_distances.argmax())
        distances.append(np.linalg.norm(points - points[pivot_idx[-1]], axis=1))
        min_distances = np.minimum(min_distances, distances[-1])
    return np.array(pivot_idx), np.array(distances)


def sentinel_scores(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Return an array of sentinel values that are lower than any valid score."""
    return np.full(shape, np.iinfo(dtype).min if dtype == np.int64 else -np.inf, dtype)


class IndexBlock:
    """A single index block, unpacked into NumPy arrays within a task."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        pivots: np.ndarray,
        distances: np.ndarray,
    ):
        self.ids, self.vectors = ids, vectors
        self.pivots = vectors[pivots].astype(np.float64)
        self.distances = distances.reshape(len(pivots), -1)
        self.squares = np.square(vectors, dtype=np.float64).sum(axis=1)

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score of each (query, vector) pair."""
        sq_norms = np.square(queries, dtype=np.float64).sum(axis=1, keepdims=True)
        if (
            queries.dtype == self.vectors.dtype == np.int64
            and sq_norms.max() * self.squares.max() >= 2.0**126
        ):
            raise OverflowError("these integer vectors are too long for 64-bit scores")
        lower_bounds = np.zeros((len(queries), len(self.ids)))
        for pivot, distances in zip(self.pivots, self.distances):
            diffs = np.linalg.norm(queries - pivot, axis=1, keepdims=True) - distances
            np.maximum(lower_bounds, np.abs(diffs, out=diffs), out=lower_bounds)
        return (sq_norms + self.squares - lower_bounds**2) / 2 + _TOLERANCE * (
            sq_norms + self.squares.max()
        )

    def search(
        self,
        queries: np.ndarray,
        top_scores: np.ndarray,
        exclude_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Return the query indices, vector ids and scores of new top-k entries, and the number of pairs scored.

        ``top_scores`` holds each query's running top-k scores in ascending order and is updated in place.
        """
        upper_bounds = self.ceilings(queries)
        order = np.argsort(-upper_bounds, axis=1)
        k = top_scores.shape[1]
        sentinel = sentinel_scores((), top_scores.dtype)
        scores = sentinel_scores(upper_bounds.shape, top_scores.dtype)
        active = np.flatnonzero(upper_bounds.max(axis=1) >= top_scores[:, 0])
        offset = 0
        num_scored = 0
        while len(active) and offset < len(self.ids):
            candidates = order[
                active, offset : offset + min(max(offset, 2 * k), _CANDIDATES_PER_BATCH)
            ]
            products = np.einsum(
                "qcd,qd->qc", self.vectors.take(candidates, axis=0), queries[active]
            )
            if exclude_ids is not None:
                products[self.ids[candidates] == exclude_ids[active, None]] = sentinel
            scores[active[:, None], candidates] = products
            top_scores[active] = np.sort(
                np.hstack([top_scores[active], products]), axis=1
            )[:, -k:]
            active = active[
                upper_bounds[active, candidates[:, -1]] >= top_scores[active, 0]
            ]
            offset = offset + candidates.shape[1]
            num_scored = num_scored + candidates.size

        query_idx, vec_idx = np.nonzero(
            (scores >= top_scores[:, :1]) & (scores > sentinel)
        )
        ranked = np.lexsort((self.ids[vec_idx], -scores[query_idx, vec_idx], query_idx))
        top = ranked[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        return (
            query_idx[top],
            self.ids[vec_idx[top]],
            scores[query_idx[top], vec_idx[top]],
            num_scored,
        )


def _is_integral(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _pack_blocks(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Group valid, deduplicated rows into one ``members`` array per ``block``. Also return the number of blocks."""
    num_blocks = max(1, math.ceil(vectors.count() / block_rows))
    vector_type = "array<bigint>" if _is_integral(vectors) else "array<double>"
    is_finite = F.forall(
        "vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast(vector_type)
    )
    packed = (
        typed_df.filter(F.col("vec_id").isNotNull() & is_finite)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .groupBy(
            F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int").alias("block")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias("members")
        )
    )
    return packed, num_blocks


def _unpack_block(
    members: pa.ListScalar, dim: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's ids and its vectors as a zero-padded matrix.

    Components beyond ``dim`` are dropped, since they would only be multiplied by zeros.
    """
    ids, vectors = members.values.flatten()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(ids), max(lengths.max(), dim or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return ids.to_numpy(), matrix[:, :dim]
