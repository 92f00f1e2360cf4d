"""Per-task compute kernels that operate on a bounded block of points, with Arrow input and output."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, combinations_with_replacement, groupby, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablemill.operators.neighbours.kdtree import (
    KdTree,
    build_kd_tree,
    reduced_distance,
)

_LEAF_SIZE = 256
_PAIRS_PER_CHUNK = 1 << 16
_NEIGHBOURS_PER_SLICE = 1 << 16
_PAIRS_BEFORE_TRIM = 2 * _NEIGHBOURS_PER_SLICE
_VISITS_PER_CHUNK = 1 << 17
_ROUNDING_MARGIN = 1e-12
_MAX_TABLE_SIZE = 1 << 20
_FACTOR_PRECISION = 1e-14
_TERMS_PER_CHUNK = 1 << 13

Similarities = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Rule(NamedTuple):
    """Criteria for selecting a point's nearest neighbours from the indexed rows.

    Rows are ranked by reduced distance, optionally rounded to ``decimals`` so that floating-point error cannot
    reorder equidistant rows. Ties are broken by ascending ``id``. With ``share_ties``, all rows tied with the
    k-th are included instead, and rows with the same rank and ``id`` are merged by summing their weights.
    A positive ``slack`` enables approximate search: each distance is at most ``1 + slack`` times the true one.
    """

    k: int
    metric: str = "euclidean"
    decimals: int | None = None
    share_ties: bool = False
    slack: float = 0.0

    def rank_of(self, reduced_dist: np.ndarray) -> np.ndarray:
        if self.decimals is None:
            return reduced_dist
        rounded = np.round(reduced_dist, self.decimals)
        return np.where(np.isfinite(rounded), rounded, reduced_dist)

    def reach_of(self, reduced_dist: np.ndarray) -> np.ndarray:
        """Return the reduced search radius beyond which no row can outrank or tie with the given distance."""
        return reduced_dist * (1 + _ROUNDING_MARGIN) + (
            0.0 if self.decimals is None else 10.0**-self.decimals
        )

    def box_reach(self, reach: np.ndarray) -> np.ndarray:
        """Return the reduced distance beyond which a bounding box is pruned."""
        return reach / (1 + self.slack) ** (2 if self.metric == "euclidean" else 1)


def as_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length arrays to a matrix with one column per point."""
    return np.ascontiguousarray(
        np.asarray(pc.list_flatten(points)).reshape(len(points), -1).T
    )


def _as_reordered_matrix(points: pa.ChunkedArray, order: np.ndarray) -> np.ndarray:
    """Return :func:`as_matrix` of the reordered points, filled chunk by chunk to avoid an extra full copy."""
    matrix = np.empty((len(points[0]), len(points)))
    inverse_order = np.argsort(order)
    start = 0
    for chunk in filter(len, points.chunks):
        matrix[:, inverse_order[start : start + len(chunk)]] = as_matrix(chunk)
        start += len(chunk)
    return matrix


def _to_list_array(
    parent_indices: np.ndarray, items: pa.Array, count: int
) -> pa.ListArray:
    """Group items into one list per parent index from 0 to ``count - 1``. Items must be sorted by parent index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(count + 1)).astype(np.int32), items
    )


def _codes(values: pa.ChunkedArray) -> np.ndarray:
    """Encode values as zero-based dense ranks, preserving their sort order."""
    return np.asarray(pc.rank(values, tiebreaker="dense")).astype(np.int64) - 1


def _group_indices_by_key(keys: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys, np.split(order, starts[1:])))


def _iter_chunks(
    indices: np.ndarray, pairs_per_index: int, max_pairs: int = _PAIRS_PER_CHUNK
) -> Iterator[np.ndarray]:
    chunk_size = max(1, max_pairs // pairs_per_index)
    return (
        indices[start : start + chunk_size]
        for start in range(0, indices.size, chunk_size)
    )


class Block:
    """A k-d tree index over rows with ``point``, ``id`` and ``weight``. Other columns are passed through."""

    def __init__(self, table: pa.Table, rule: Rule):
        id_order = np.asarray(pc.sort_indices(table["id"]))
        matrix = _as_reordered_matrix(table["point"], id_order)
        table = table.drop_columns("point").take(id_order)
        self.rule = rule
        self.payload = table.drop_columns("weight").combine_chunks().to_batches()[0]
        self.ids = _codes(table["id"])
        self.weights = np.asarray(table["weight"])
        tree = build_kd_tree(matrix, max(_LEAF_SIZE, 2 * rule.k), rule.k)
        self.members = _group_indices_by_key(tree.leaf_of(matrix))
        self.leaves = {
            leaf: matrix.take(indices, axis=1) for leaf, indices in self.members.items()
        }
        self.tree = tree.with_boxes(
            np.array(list(self.leaves)),
            np.array([points.min(axis=1) for points in self.leaves.values()]),
            np.array([points.max(axis=1) for points in self.leaves.values()]),
        )

    def slices(self, queries: pa.Table) -> Iterator[pa.Table]:
        """Sort queries by the leaf containing their ``point`` and batch them so their neighbours fit in memory."""
        leaf_order = np.argsort(
            self.tree.leaf_of(as_matrix(queries["point"])), kind="stable"
        )
        return map(
            queries.combine_chunks().take,
            _iter_chunks(leaf_order, self.rule.k, _NEIGHBOURS_PER_SLICE),
        )

    def nearest(
        self, queries: np.ndarray, reach: np.ndarray | None = None
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each query's neighbours in this block within search radius ``reach``, and its updated radius."""
        top_k = _TopKBuffer(
            self, np.full(queries.shape[1], np.inf) if reach is None else reach.copy()
        )
        with np.errstate(over="ignore", invalid="ignore"):
            query_leaves = self.tree.leaf_of(queries)
            for leaf, indices in _group_indices_by_key(query_leaves).items():
                self._search_home(queries, indices, leaf, top_k)
            top_k.trim()
            for leaf, indices, _ in self.tree.within(
                queries, self.rule.box_reach(top_k.reach), self.rule.metric
            ):
                self._search_away(
                    queries, indices[query_leaves[indices] != leaf], leaf, top_k
                )
            return top_k.as_lists(), top_k.reach

    def _search_home(
        self, queries: np.ndarray, indices: np.ndarray, leaf: int, top_k: _TopKBuffer
    ) -> None:
        """Search the leaf containing the queries, using its k-th nearest row to set each initial search radius."""
        points, k = self.leaves[leaf], self.rule.k
        for chunk in _iter_chunks(indices, points.shape[1]):
            distances = reduced_distance(
                self.rule.metric, queries[:, chunk, None], points[:, None, :]
            )
            if points.shape[1] >= k:
                kth_distance = np.partition(distances, k - 1, axis=1)[:, k - 1]
                top_k.reach[chunk] = np.minimum(
                    top_k.reach[chunk], self.rule.reach_of(kth_distance)
                )
            query, row = np.nonzero(distances <= top_k.reach[chunk, None])
            top_k.add(chunk[query], self.members[leaf][row], distances[query, row])

    def _search_away(
        self, queries: np.ndarray, indices: np.ndarray, leaf: int, top_k: _TopKBuffer
    ) -> None:
        points = self.leaves[leaf]
        metric = self.rule.metric
        for chunk in _iter_chunks(indices, points.shape[1]):
            batch = queries.take(chunk, axis=1)
            reach = top_k.reach[chunk]
            query, row = np.divmod(
                np.flatnonzero(_prefilter_pairs(metric, batch, reach, points)),
                points.shape[1],
            )
            distances = reduced_distance(
                metric, batch.take(query, axis=1), points.take(row, axis=1)
            )
            in_radius = distances <= reach[query]
            top_k.add(
                chunk[query[in_radius]],
                self.members[leaf][row[in_radius]],
                distances[in_radius],
            )


def _prefilter_pairs(
    metric: str, queries: np.ndarray, reach: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Cheaply compute a mask of all pairs within the search radius. It may include false positives."""
    if metric == "euclidean":
        return _prefilter_by_matmul(
            queries - points[:, :1], reach, points - points[:, :1]
        )
    if metric == "hamming":
        # Truncating to one byte can make distinct codes collide, but never causes false negatives.
        queries, points = (
            matrix.astype(np.int64).astype(np.uint8) for matrix in (queries, points)
        )
    return (
        reduced_distance(metric, queries[:, :, None], points[:, None, :])
        <= reach[:, None]
    )


def _prefilter_by_matmul(
    queries: np.ndarray, reach: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Test ``|q|^2 - 2 dot(q, p) + |p|^2 <= reach`` in one matrix product, with a tolerance for rounding error."""
    query_norms = np.square(queries).sum(axis=0)
    point_norms = np.square(points).sum(axis=0)
    scale = query_norms + point_norms.max()
    dtype = np.float32 if 1e-20 < scale.min() and scale.max() < 1e20 else np.float64
    threshold = (
        reach - query_norms + 8 * (len(points) + 2) * np.finfo(dtype).eps * scale
    )
    left = np.vstack([-2 * queries, np.ones_like(threshold), -threshold], dtype=dtype)
    right = np.vstack([points, point_norms, np.ones_like(point_norms)], dtype=dtype)
    return ~(left.T @ right > 0)


class _TopKBuffer:
    """A buffer of the nearest candidate pairs, trimmed as it grows to bound memory use when there are many ties."""

    def __init__(self, block: Block, reach: np.ndarray):
        self.block, self.reach = block, reach
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.untrimmed = 0

    def add(self, query: np.ndarray, row: np.ndarray, reduced_dist: np.ndarray) -> None:
        self.parts.append(
            (query, row, reduced_dist.astype(float), self.block.weights[row])
        )
        self.untrimmed += query.size
        if self.untrimmed > _PAIRS_BEFORE_TRIM:
            self.trim()

    def trim(self) -> None:
        """Keep each query's top-k candidates in rank order and shrink its search radius."""
        rule = self.block.rule
        query, row, reduced_dist, weight = map(np.concatenate, zip(*self.parts))
        rank, ids = rule.rank_of(reduced_dist), self.block.ids[row]
        order = np.lexsort((ids, rank, query))
        starts = _mark_run_starts(query[order], rank[order], ids[order])
        weight = np.add.reduceat(weight[order], np.flatnonzero(starts))
        query, row, reduced_dist, rank = (
            column[order[starts]] for column in (query, row, reduced_dist, rank)
        )

        preceding_weight = np.cumsum(weight) - weight
        if rule.share_ties:
            preceding_weight = np.maximum.accumulate(
                preceding_weight * _mark_run_starts(query, rank)
            )
        query_offset = np.maximum.accumulate(preceding_weight * _mark_run_starts(query))
        in_top_k = preceding_weight - query_offset < rule.k
        is_kth = in_top_k & (np.cumsum(weight) - query_offset >= rule.k)
        np.minimum.at(self.reach, query[is_kth], rule.reach_of(reduced_dist[is_kth]))
        self.parts, self.untrimmed = [
            (query[in_top_k], row[in_top_k], reduced_dist[in_top_k], weight[in_top_k])
        ], 0

    def as_lists(self) -> pa.ListArray:
        self.trim()
        rule = self.block.rule
        query, row, reduced_dist, weight = self.parts[0]
        payload = self.block.payload.take(row)
        distance = np.sqrt(reduced_dist) if rule.metric == "euclidean" else reduced_dist
        entries = pa.StructArray.from_arrays(
            [rule.rank_of(reduced_dist), *payload.columns, weight, distance],
            ["rank", *payload.column_names, "weight", "distance"],
        )
        return _to_list_array(query, entries, self.reach.size)


def _mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal values in sorted columns."""
    starts = np.ones(columns[0].size, dtype=bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def group_sorted_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Lazily group batches sorted by ``key``, yielding one batch iterator per key value."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(_mark_run_starts(np.asarray(batch[key])))
        return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))

    return (
        group
        for _, group in groupby(
            chain.from_iterable(map(split_by_key, batches)), lambda b: b[key][0].as_py()
        )
    )


def find_nearest_neighbours(
    block: Block, points: pa.Array, result_type: pa.DataType
) -> pa.Array:
    """Return each point's neighbours, or null for a null point. Points are deduplicated before the search."""
    non_null_points = points.drop_null()
    if not len(non_null_points):
        return pa.nulls(len(points), result_type)
    queries = as_matrix(non_null_points)
    order = np.lexsort(queries)
    is_first = _mark_run_starts(*queries[:, order])
    neighbours, _ = block.nearest(queries.take(order[is_first], axis=1))
    is_null = np.asarray(points.is_null())
    result_indices = np.zeros(len(points), dtype=np.int64)
    result_indices[np.flatnonzero(~is_null)[order]] = np.cumsum(is_first) - 1
    return neighbours.take(pa.array(result_indices, mask=is_null))


class BlockMap:
    """A mapping from spatial cells to blocks: a k-d tree with each node's first block and block count.

    It is constructed from plain arrays, the format in which it is broadcast.
    """

    def __init__(
        self,
        tree: tuple[np.ndarray, ...],
        first_block: np.ndarray,
        n_blocks: np.ndarray,
    ):
        self.tree = KdTree(*tree)
        self.first_block = first_block
        self.n_blocks = n_blocks

    def home_of(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's home block, the first block of the cell that contains it."""
        return self.first_block[self.tree.leaf_of(queries)]

    def in_reach(
        self, queries: np.ndarray, reach: np.ndarray, rule: Rule, limit: float = np.inf
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return up to ``limit`` non-home candidate blocks per query, nearest first, and whether more remain."""
        block_lists = []
        has_more = np.zeros(reach.size, dtype=bool)
        reach = rule.box_reach(reach)
        for chunk in self._chunks_by_visits(queries, reach, rule.metric):
            query, block = self._visits(
                queries.take(chunk, axis=1), reach[chunk], rule.metric
            )
            in_limit = np.arange(query.size) - np.searchsorted(query, query) < limit
            has_more[chunk[query[~in_limit]]] = True
            block_lists.append(
                _to_list_array(
                    query[in_limit], pa.array(block[in_limit], pa.int32()), chunk.size
                )
            )
        return pa.concat_arrays(block_lists), has_more

    def _chunks_by_visits(
        self, queries: np.ndarray, reach: np.ndarray, metric: str
    ) -> list[np.ndarray]:
        """Chunk query indices by cumulative candidate block count to limit the query-block pairs per chunk."""
        n_visits = np.zeros(reach.size, dtype=np.int64)
        for cell, indices, _ in self.tree.within(queries, reach, metric):
            n_visits[indices] += self.n_blocks[cell]
        return list(
            _group_indices_by_key(np.cumsum(n_visits) // _VISITS_PER_CHUNK).values()
        )

    def _visits(
        self, queries: np.ndarray, reach: np.ndarray, metric: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, non-home block) pairs within the search radius, sorted by query and then distance."""
        visits = [np.empty((3, 0))]
        for cell, indices, box_distances in self.tree.within(queries, reach, metric):
            for block in self.first_block[cell] + np.arange(self.n_blocks[cell]):
                visits.append(
                    np.array([np.full_like(indices, block), box_distances, indices])
                )
        pairs = np.hstack(visits)
        block, query = pairs[::2, np.lexsort(pairs)].astype(np.int64)
        is_other_block = block != self.home_of(queries)[query]
        return query[is_other_block], block[is_other_block]


def similarity_sums(tile: pa.Table) -> pa.Table:
    """Compute each entry's weighted sums of ``1 / (1 + d)`` over its same-label and other-label pairs in a tile.

    A tile holds either two blocks, with ``side`` -1 and 1, or one block with ``side`` 0 that is paired with itself.
    Similarity is symmetric, so each pair of chunks is evaluated once and contributes to the sums of both.
    """
    points = as_matrix(tile["point"])
    labels = _codes(tile["label"])
    side = np.asarray(tile["side"])
    label_mask = labels[:, None] == np.arange(labels.max() + 1)
    weights = label_mask * np.asarray(tile["weight"], dtype=float)[:, None]

    def get_chunks(side_id: int) -> list[np.ndarray]:
        return list(_iter_chunks(np.flatnonzero(side == side_id), _LEAF_SIZE))

    chunk_pairs = chain(
        product(get_chunks(-1), get_chunks(1)),
        combinations_with_replacement(get_chunks(0), 2),
    )
    similarity_fn = _build_lookup_similarity(points) or _build_formula_similarity(
        points
    )
    sums = np.zeros_like(weights)
    for left, right in chunk_pairs:
        similarity = similarity_fn(left, right)
        if left is right:
            np.fill_diagonal(similarity, 0)
        else:
            sums[right] += similarity.T @ weights.take(left, axis=0)
        sums[left] += similarity @ weights.take(right, axis=0)
    return pa.table(
        {
            "entry": tile["entry"],
            "same": sums[label_mask],
            "other": (sums * ~label_mask).sum(axis=1),
        }
    )


def _build_formula_similarity(points: np.ndarray) -> Similarities:
    def compute_similarities(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        left = points.take(rows, axis=1)
        right = points.take(columns, axis=1)
        return 1 / (
            1
            + np.sqrt(
                reduced_distance("euclidean", left[:, :, None], right[:, None, :])
            )
        )

    return compute_similarities


def _build_lookup_similarity(points: np.ndarray) -> Similarities | None:
    """Build a similarity function backed by a lookup table, or return ``None`` if the points are unsuitable.

    Coordinate offsets must be small integers, so that squared distances are exact in a matrix product and
    few enough to precompute.
    """
    points = points - points.min(axis=1, keepdims=True)
    max_sq_distance = np.square(points.max(axis=1)).sum()
    if max_sq_distance > _MAX_TABLE_SIZE or (points != np.rint(points)).any():
        return None
    lookup_table = 1 / (1 + np.sqrt(np.arange(max_sq_distance + 1)))
    norms = np.square(points).sum(axis=0)
    ones = np.ones(points.shape[1])
    left = np.column_stack([*(-2 * points), norms, ones]).astype(np.float32)
    right = np.column_stack([*points, ones, norms]).astype(np.float32)
    return lambda rows, columns: lookup_table.take(
        (left[rows] @ right[columns].T).astype(np.intp)
    )


def sums_by_halves(tile: pa.Table) -> pa.Table:
    """Sum each target's weighted similarity to a tile's same-label and other-label sources, excluding itself."""
    is_source = np.asarray(tile["is_source"])
    labels = _codes(tile["label"])
    sources = np.flatnonzero(is_source)
    targets = np.flatnonzero(~is_source)
    heads = as_matrix(tile["head"])
    tails = as_matrix(tile["tail"])
    weights = np.asarray(tile["weight"], dtype=float)
    factors = _factorize_similarity_table(
        max(np.square(np.ptp(half, axis=1)).sum() for half in (heads, tails))
    )

    sources = sources[np.lexsort([*heads[:, sources], labels[sources]])]
    sorted_targets = targets[np.lexsort(tails[:, targets])]
    tail_groups = np.split(
        sorted_targets, np.flatnonzero(_mark_run_starts(*tails[:, sorted_targets]))
    )[1:]
    same = -weights * np.isin(tile["entry"], tile["entry"].take(sources))
    other = np.zeros(len(tile))
    # Each term is a full row of factors, so process the sources in chunks to bound memory use.
    for source_chunk in _iter_chunks(sources, 1, _TERMS_PER_CHUNK):
        starts = np.flatnonzero(
            _mark_run_starts(*heads[:, source_chunk], labels[source_chunk])
        )
        groups = source_chunk[starts]
        source_weights = weights[source_chunk, None]
        group_heads = heads.take(groups, axis=1)
        source_tails = tails.take(source_chunk, axis=1)
        for tail_group in tail_groups:
            tail_sq = reduced_distance(
                "euclidean", tails[:, tail_group[:1]], source_tails
            ).astype(np.intp)
            weighted_factors = factors.take(tail_sq, axis=0)
            weighted_factors *= source_weights
            group_sums = np.add.reduceat(weighted_factors, starts)
            for chunk in _iter_chunks(tail_group, groups.size, _TERMS_PER_CHUNK):
                head_sq = reduced_distance(
                    "euclidean", heads[:, chunk, None], group_heads[:, None, :]
                ).astype(np.intp)
                terms = np.einsum(
                    "tgf,gf->tg", factors.take(head_sq, axis=0), group_sums
                )
                is_same_label = labels[chunk, None] == labels[groups]
                same[chunk] += terms.sum(axis=1, where=is_same_label)
                other[chunk] += terms.sum(axis=1, where=~is_same_label)
    return pa.table({"entry": tile["entry"], "same": same, "other": other}).take(
        targets
    )


def _factorize_similarity_table(max_sq_distance: float) -> np.ndarray:
    """Compute a pivoted Cholesky factor whose rows ``a`` and ``b`` have dot product ``1 / (1 + sqrt(a + b))``.

    The similarity table is positive definite, so the residual diagonal bounds the error of every element.
    """
    sq_distances = np.arange(max_sq_distance + 1)
    diagonal = 1 / (1 + np.sqrt(2 * sq_distances))
    factors = np.empty((0, sq_distances.size))
    residual = np.ones(sq_distances.size)
    while residual[pivot := residual.argmax()] > _FACTOR_PRECISION:
        column = 1 / (1 + np.sqrt(sq_distances + pivot)) - factors[:, pivot] @ factors
        factors = np.vstack([factors, column / np.sqrt(column[pivot])])
        residual -= np.square(factors[-1]) / diagonal
    return np.ascontiguousarray(factors.T)
