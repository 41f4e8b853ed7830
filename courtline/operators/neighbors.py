"""Exact k-nearest-neighbor search in low dimensions, without comparing all pairs.

A k-d tree splits the space recursively at the medians of a sample, giving cells with similar numbers
of points. Each point first finds its neighbors within its own cell. The distance to the farthest of
them bounds the search radius, so only the other cells within that radius need to be searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc,
    col,
    collect_list,
    count,
    explode,
    lit,
    pandas_udf,
    size,
    sort_array,
    when,
    xxhash64,
)

from courtline.operators.joins import join_summary
from courtline.operators.picks import top_n_per_group
from courtline.session import get_shuffle_partitions
from courtline.sources.scratch import materialize, materialize_with_metrics

MIN_CELL_POINTS = 1024
MAX_CELL_POINTS = 262_144

_MAX_DEPTH = 16
_SAMPLES_PER_CELL = 32
_LEAF_POINTS = 64
_QUERY_BATCH_SIZE = 32_768
_PAIRS_SCHEMA = "id long, neighbor_id long, distance double"


class KDTree:
    """A k-d tree with ``2 ** depth`` leaves. Node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth = depth
        self.axis = np.zeros(1 << depth, dtype=int)
        self.border = np.zeros(1 << depth)
        points_by_node = {1: points}
        for node in range(1, 1 << depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                self.axis[node] = node_points.var(axis=0).argmax()
                node_points = node_points[node_points[:, self.axis[node]].argsort()]
                self.border[node] = node_points[len(node_points) // 2, self.axis[node]]
            points_by_node[2 * node], points_by_node[2 * node + 1] = np.split(
                node_points, [len(node_points) // 2]
            )

    def homes(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each point's leaf. Points on a split boundary are assigned by a hash of their id to avoid skew."""
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            offset = points[np.arange(len(points)), self.axis[node]] - self.border[node]
            tie_breaker = (
                pd.util.hash_array(
                    pd.util.hash_array(ids)
                    ^ pd.util.hash_array(self.border[node] + node)
                )
                % 2
                == 1
            )
            node = 2 * node + np.where(offset == 0, tie_breaker, offset > 0)
        return node

    def within_reach(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with every leaf within that point's search ``radius``."""
        index = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        offsets = np.zeros_like(points)
        for _ in range(self.depth):
            split_offset = points[index, self.axis[node]] - self.border[node]
            near_child = 2 * node + (split_offset > 0)
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(index)), self.axis[node]] = split_offset
            crosses_split = np.linalg.norm(far_offsets, axis=1) <= radius[index] * (
                1 + 1e-12
            )
            index = np.concatenate([index, index[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            offsets = np.concatenate([offsets, far_offsets[crosses_split]])
        return index, node


class _CellIndex:
    """A k-d tree index over one cell's points, with leaves small enough for brute-force search."""

    def __init__(self, cell_pdf: pd.DataFrame) -> None:
        self.ids = cell_pdf["id"].to_numpy()
        self.points = np.stack(cell_pdf["point"])
        self.leaves = KDTree(
            self.points, max(0, (len(self.ids) // _LEAF_POINTS).bit_length() - 1)
        )
        self.homes = self.leaves.homes(self.points, self.ids)
        self.members = pd.Series(self.homes).groupby(self.homes).indices

    def _distances(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        index: np.ndarray,
        leaf_ids: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the query indices, member indices and distance matrix for each leaf. Self-distances are NaN."""
        for leaf_id, positions in pd.Series(leaf_ids).groupby(leaf_ids).indices.items():
            if leaf_id in self.members:
                query_idx = index[positions]
                member_idx = self.members[leaf_id]
                axes = zip(points[query_idx].T, self.points[member_idx].T, strict=True)
                distances = np.sqrt(
                    sum(np.subtract.outer(query, member) ** 2 for query, member in axes)
                )
                yield query_idx, member_idx, np.where(
                    np.equal.outer(ids[query_idx], self.ids[member_idx]),
                    np.nan,
                    distances,
                )

    def first_reach(self, k: int) -> np.ndarray:
        """Return an upper bound on each point's distance to its ``k``-th neighbor, using only its own leaf."""
        radius = np.full(len(self.ids), np.inf)
        for query_idx, member_idx, distances in self._distances(
            self.ids, self.points, np.arange(len(radius)), self.homes
        ):
            if len(member_idx) > k:
                radius[query_idx] = np.partition(distances, k - 1, axis=1)[:, k - 1]
        return radius

    def nearest(
        self, ids: np.ndarray, points: np.ndarray, radius: np.ndarray, k: int
    ) -> pd.DataFrame:
        """Find each query point's ``k`` nearest neighbors in this cell within its radius, breaking ties by lowest id."""
        batches = (
            slice(start, start + _QUERY_BATCH_SIZE)
            for start in range(0, len(ids), _QUERY_BATCH_SIZE)
        )
        return pd.concat(
            [
                self._nearest(ids[batch], points[batch], radius[batch], k)
                for batch in batches
            ]
        )

    def _nearest(
        self, ids: np.ndarray, points: np.ndarray, radius: np.ndarray, k: int
    ) -> pd.DataFrame:
        matches = [(ids[:0], ids[:0], radius[:0])]
        for query_idx, member_idx, distances in self._distances(
            ids, points, *self.leaves.within_reach(points, radius)
        ):
            row, column = np.nonzero(distances <= radius[query_idx, None])
            matches.append(
                (
                    ids[query_idx[row]],
                    self.ids[member_idx[column]],
                    distances[row, column],
                )
            )
        query_id, neighbor_id, distance = map(
            np.concatenate, zip(*matches, strict=True)
        )
        pairs_pdf = pd.DataFrame(
            {"id": query_id, "neighbor_id": neighbor_id, "distance": distance}
        )
        return pairs_pdf.iloc[np.lexsort((neighbor_id, distance))].groupby("id").head(k)


def _plan_cells(points_df: DataFrame, num_points: int) -> KDTree:
    """Build a tree targeting one cell per task, within the cell size limits. The maximum depth bounds the sample size."""
    num_tasks = get_shuffle_partitions(points_df.sparkSession)
    target_cells = max(
        num_points / MAX_CELL_POINTS, min(num_points / MIN_CELL_POINTS, num_tasks), 1
    )
    depth = min(math.ceil(math.log2(target_cells)), _MAX_DEPTH)
    if depth == 0:
        return KDTree(np.empty(0), 0)
    sample_df = points_df.where(
        xxhash64("id") % max(1, num_points // (_SAMPLES_PER_CELL << depth)) == 0
    )
    return KDTree(
        np.stack(sample_df.select("point").toArrow()["point"].to_numpy()), depth
    )


def _find_candidate_pairs(points_df: DataFrame, num_points: int, k: int) -> DataFrame:
    """Return candidate pairs that include every point's true nearest neighbors."""
    tree = _plan_cells(points_df, num_points)

    @pandas_udf("long")
    def assign_cell(ids: pd.Series, points: pd.Series) -> pd.Series:
        return pd.Series(tree.homes(np.stack(points), ids.to_numpy()))

    def search_within_cell(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        cell_index = _CellIndex(cell_pdf)
        return cell_index.nearest(
            cell_index.ids, cell_index.points, cell_index.first_reach(k), k
        )

    def build_cross_cell_queries(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            index, cell = tree.within_reach(
                np.stack(batch["point"]), batch["reach"].to_numpy()
            )
            is_other_cell = cell != batch["cell"].to_numpy()[index]
            yield batch.iloc[index[is_other_cell]].assign(cell=cell[is_other_cell])

    def search_other_cell(
        queries_pdf: pd.DataFrame, cell_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if queries_pdf.empty or cell_pdf.empty:
            return pd.DataFrame()
        ids = queries_pdf["id"].to_numpy()
        radius = queries_pdf["reach"].to_numpy()
        return _CellIndex(cell_pdf).nearest(
            ids, np.stack(queries_pdf["point"]), radius, k
        )

    assigned_df = materialize(points_df.withColumn("cell", assign_cell("id", "point")))
    local_pairs_df = materialize(
        assigned_df.groupBy("cell").applyInPandas(search_within_cell, _PAIRS_SCHEMA)
    )
    radius_df = local_pairs_df.groupBy("id").agg(
        when(count("*") == k, F.max("distance")).alias("reach")
    )
    queries_df = assigned_df.join(radius_df, "id", "left").fillna({"reach": math.inf})
    cross_cell_df = queries_df.mapInPandas(build_cross_cell_queries, queries_df.schema)
    return local_pairs_df.union(
        cross_cell_df.groupBy("cell")
        .cogroup(assigned_df.groupBy("cell"))
        .applyInPandas(search_other_cell, _PAIRS_SCHEMA)
    )


def find_nearest_neighbors(points_df: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest neighbors of each ``id`` and ``point``, excluding itself and breaking ties by lowest id.

    The result has ``id``, ``neighbor_id``, the Euclidean ``distance``, and the 1-based rank ``place``.
    Among duplicate points, only the lowest ``k + 1`` ids can be neighbors of any point, so only those
    are searched. The remaining duplicates are assigned the lowest ``k`` ids directly.
    """
    searchable_df, metrics = materialize_with_metrics(
        top_n_per_group(points_df, ["point"], [asc("id")], k + 1), rows=count("*")
    )
    duplicates_df = (
        searchable_df.groupBy("point")
        .agg(sort_array(collect_list("id")).alias("ids"))
        .where(size("ids") > k)
    )
    duplicate_pairs_df = (
        join_summary(points_df, duplicates_df, ["point"])
        .where(col("id") > array_max("ids"))
        .select(
            "id",
            explode(F.slice("ids", 1, k)).alias("neighbor_id"),
            lit(0.0).alias("distance"),
        )
    )
    pairs_df = _find_candidate_pairs(
        searchable_df.select("id", "point"), metrics["rows"], k
    ).union(duplicate_pairs_df)
    return top_n_per_group(pairs_df, ["id"], [asc("distance"), asc("neighbor_id")], k)
