"""Nearest-neighbour search over entities without an all-pairs comparison.

Points are indexed in a tree of Voronoi cells. An oversized cell is split around a sample of its own
points, so dense regions get more levels and leaves stay small. Each query first searches its own
leaf to get a search radius, then descends into every cell whose boundary is close enough for it to
contain a nearer neighbour. During descent, it is compared only with the centres of the cells it visits.
"""

from __future__ import annotations

import datetime as dt
import functools
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.dates import date_parameter, months_apart
from macropanel.operators.lookups import lookup
from macropanel.schemas import ENTITY
from macropanel.scratch import materialize, materialize_measuring

# Maximum number of children per cell, and target number of rows per salted group within a cell.
BRANCHING = 256
GROUP_SIZE = 2048
# A cell is split when it exceeds this multiple of the target cell size.
_CELL_OVERFLOW_FACTOR = 6


def similar_entities(
    metrics: DataFrame,
    first_month: str | dt.date = "2021-01-01",
    months: int = 36,
    num_peers: int = 5,
) -> DataFrame:
    """Find each entity's ``num_peers`` nearest peers by real-rate series, among those valid in all ``months``."""
    month_offset = months_apart("date", F.lit(date_parameter(first_month)))
    rate_vector = F.sort_array(F.collect_list(F.struct("date", "real_rate_10y")))[
        "real_rate_10y"
    ]
    vectors = (
        metrics.where(month_offset.between(0, months - 1))
        .groupBy(*ENTITY)
        .agg(rate_vector.alias("vector"))
        .where(F.size("vector") == months)
    )
    return nearest_neighbours(materialize(vectors, "paths"), num_peers)


def nearest_neighbours(
    points: DataFrame, num_peers: int, reach: float = 0.4, cell_size: int = 512
) -> DataFrame:
    """Find the ``num_peers`` nearest neighbours of each ``entity_id`` by ``vector``, with exact distances.

    A cell is probed if its boundary is within ``reach`` times the distance to the farthest peer found in
    the query's own leaf. A value of 1 gives exact results; 0.4 gives near-perfect recall with far fewer probes.
    """
    # Each point matches itself until the final filter. Duplicate vectors share one search, and only
    # the first few duplicates can be returned as peers, because ties are broken by lowest id.
    wanted = num_peers + 1
    duplicate_rank = F.row_number().over(
        Window.partitionBy("vector").orderBy("entity_id")
    )
    candidates = points.select(
        "entity_id", "vector", duplicate_rank.alias("copy")
    ).where(F.col("copy") <= wanted)
    indexed_points, levels = _build_cell_tree(candidates, cell_size)

    queries = indexed_points.where("copy = 1").drop("copy")
    matches = local_matches = materialize(
        _search_cells(queries, indexed_points, wanted), "neighbours"
    )
    if levels:
        radius = F.coalesce(F.get("distances", wanted - 1), F.lit(math.inf))
        probes = queries.join(
            local_matches.select("entity_id", (reach * radius).alias("limit")),
            "entity_id",
        )
        probes = probes.withColumnRenamed("cell", "home").withColumn("cell", F.lit(""))
        for centres in levels:
            probes = materialize(
                _assign_child_cells(
                    probes, centres, functools.partial(_cells_within_limit, wanted)
                ),
                "visits",
            )
        matches = local_matches.union(
            _search_cells(probes.where("cell != home"), indexed_points, wanted)
        )

    nearest = F.slice(
        F.sort_array(F.flatten(F.collect_list(F.arrays_zip("distances", "peer_ids")))),
        1,
        wanted,
    )
    matches_by_vector = (
        matches.groupBy("entity_id")
        .agg(nearest.alias("found"))
        .join(queries, "entity_id")
    )
    non_self_matches = F.filter(
        "found", lambda peer: peer["peer_ids"] != F.col("entity_id")
    )
    return (
        lookup(points, matches_by_vector.select("vector", "found"), ["vector"], "inner")
        .select(
            "entity_id",
            F.posexplode(F.slice(non_self_matches, 1, num_peers)).alias(
                "position", "peer"
            ),
        )
        .select(
            "entity_id",
            (F.col("position") + 1).alias("peer_rank"),
            F.col("peer.peer_ids").alias("peer_id"),
            F.col("peer.distances").alias("distance"),
        )
    )


def _build_cell_tree(
    points: DataFrame, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points labelled with their leaf ``cell``, and the child-cell centres for each tree level."""
    indexed_points = materialize(points.withColumn("cell", F.lit("")), "residents")
    levels = []
    sample_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.xxhash64("entity_id", "cell"), "entity_id")
    )
    while True:
        distinct = indexed_points.where("copy = 1")
        oversized = (
            distinct.groupBy("cell")
            .count()
            .where(F.col("count") > _CELL_OVERFLOW_FACTOR * cell_size)
        )
        sampled = (
            distinct.withColumn("lot", sample_rank)
            .where(F.col("lot") <= BRANCHING)
            .join(oversized, "cell")
        )
        centres, stats = materialize_measuring(
            sampled.where(F.col("lot") * cell_size <= F.col("count")),
            "centres",
            size=F.count("*"),
        )
        if not stats["size"]:
            return indexed_points, levels
        levels.append(centres)
        indexed_points = materialize(
            _assign_child_cells(indexed_points, centres, _nearest_centre_mask),
            "residents",
        )


def _cogroup_by_cell(
    rows: DataFrame,
    candidates: DataFrame,
    func: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to bounded, salted groups of each cell's ``rows``, replicating its few ``candidates`` to each."""
    group_counts = rows.groupBy("cell").agg(
        F.ceil(F.count("*") / GROUP_SIZE).alias("groups")
    )
    salted = lookup(rows, group_counts, ["cell"]).withColumn(
        "group", F.pmod(F.xxhash64("entity_id"), F.col("groups"))
    )
    salt_values = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    replicated = candidates.join(group_counts, "cell").select(
        "cell", salt_values, "entity_id", "vector"
    )
    replicated = replicated.toDF("host_cell", "host_group", "host_id", "place")
    cogrouped = salted.groupBy("cell", "group").cogroup(
        replicated.groupBy("host_cell", "host_group")
    )
    return cogrouped.applyInPandas(func, schema)


def _assign_child_cells(
    rows: DataFrame,
    centres: DataFrame,
    mask_func: Callable[[pd.DataFrame, pd.DataFrame], np.ndarray],
) -> DataFrame:
    """Assign each split cell's rows to the children selected by ``mask_func``, named ``<parent>/<centre id>``."""
    columns = rows.columns

    def assign_group(rows_pdf: pd.DataFrame, centres_pdf: pd.DataFrame) -> pd.DataFrame:
        if centres_pdf.empty:
            return rows_pdf[columns]
        centres_pdf = centres_pdf.sort_values("host_id")
        row_idx, child_idx = np.nonzero(mask_func(rows_pdf, centres_pdf))
        child_cells = (
            centres_pdf["host_cell"] + "/" + centres_pdf["host_id"].astype(str)
        )
        return (
            rows_pdf[columns]
            .iloc[row_idx]
            .assign(cell=child_cells.to_numpy()[child_idx])
        )

    return _cogroup_by_cell(rows, centres, assign_group, rows.schema.toDDL())


def _squared_distances(rows: pd.Series, others: pd.Series) -> np.ndarray:
    """Compute pairwise squared distances, centring on the first of ``others`` to keep precision far from the origin."""
    left, right = (
        np.stack(vectors.to_numpy()) - others.iloc[0] for vectors in (rows, others)
    )
    return np.maximum(
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T, 0
    )


def _nearest_centre_mask(points: pd.DataFrame, centres: pd.DataFrame) -> np.ndarray:
    """Return a mask of each point's nearest centre.

    A centre is always assigned to its own cell, regardless of rounding error, so every split makes progress.
    """
    sq_dists = _squared_distances(points["vector"], centres["place"])
    sq_dists[
        points["entity_id"].to_numpy()[:, None] == centres["host_id"].to_numpy()
    ] = -1
    return sq_dists.argmin(axis=1)[:, None] == np.arange(len(centres))


def _cells_within_limit(
    wanted: int, visitors: pd.DataFrame, centres: pd.DataFrame
) -> np.ndarray:
    """Return a mask of each query's nearest child cell and those whose boundary with it is within ``limit``."""
    sq_dists = _squared_distances(visitors["vector"], centres["place"])
    limit = visitors["limit"].to_numpy()
    if wanted <= len(centres):
        # Centres are data points too, so a radius covering the nearest ``wanted`` always has enough neighbours.
        limit = np.minimum(
            limit, np.sqrt(np.partition(sq_dists, wanted - 1)[:, wanted - 1])
        )
    centre_dists = np.sqrt(_squared_distances(centres["place"], centres["place"]))[
        sq_dists.argmin(axis=1)
    ]
    excess_sq_dists = sq_dists - sq_dists.min(axis=1, keepdims=True)
    return excess_sq_dists / np.maximum(2 * centre_dists, 1e-12) <= limit[:, None] * (
        1 + 1e-9
    )


def _search_cells(
    visitors: DataFrame, indexed_points: DataFrame, wanted: int
) -> DataFrame:
    """Return the ``peer_ids`` and ascending ``distances`` of each query's nearest points within its cell."""

    def search_cell(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        sq_dists = _squared_distances(queries["vector"], candidates["place"])
        k = min(wanted, len(candidates))
        # Re-rank by exact distance, including candidates within rounding error of the top k. Break ties by lowest id.
        kth_sq_dist = np.partition(sq_dists, k - 1)[:, [k - 1]]
        row_idx, peer_idx = np.nonzero(
            sq_dists <= kth_sq_dist + 1e-12 * (kth_sq_dist + sq_dists[:, :1])
        )
        diffs = (
            np.stack(queries["vector"].to_numpy())[row_idx]
            - np.stack(candidates["place"].to_numpy())[peer_idx]
        )
        exact_dists = np.linalg.norm(diffs, axis=1)
        peer_ids = candidates["host_id"].to_numpy()[peer_idx]
        top_k_positions = np.searchsorted(row_idx, np.arange(len(queries)))[
            :, None
        ] + np.arange(k)
        top_k_idx = np.lexsort((peer_ids, exact_dists, row_idx))[top_k_positions]
        return queries[["entity_id"]].assign(
            peer_ids=list(peer_ids[top_k_idx]), distances=list(exact_dists[top_k_idx])
        )

    return _cogroup_by_cell(
        visitors,
        indexed_points,
        search_cell,
        "entity_id bigint, peer_ids array<bigint>, distances array<double>",
    )
