"""Exact top-k inner product search using no-random-access aggregation (Fagin et al., 2001).

Candidates and queries are partitioned into blocks of bounded size, and each pair of blocks goes to
a task. The task builds a sorted list of candidates per dimension and scans it from both ends, since
query weights can have either sign. Unread values lie between the list's two cursors, which gives
lower and upper bounds on each candidate's score. A query stops scanning once no candidate outside
its top k has an upper bound that reaches the k-th lower bound. Exact scores are computed only for
the remaining candidates. Per-block results are merged with a window function, whose limit Spark
applies before the shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
)

from feedsieve.llm.batches import concat_ranges, find_run_starts
from feedsieve.operators.ranking import get_top_n_per_group

#: Target number of vector components per block of candidates or queries.
BLOCK_VALUES = 1 << 20

_MAX_BOUNDS_PER_BATCH = 1 << 21
# By Cauchy-Schwarz, inner products of vectors with a squared norm below this fit in 64 bits.
_MAX_SQUARED_LENGTH = 9.2e18
_HITS_DDL = "query_id bigint, vec_id bigint, score bigint"


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: float = 1024,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` candidates for each query.

    Both inputs have an integer ``vec_id`` and an ``embedding``. The output columns are
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Each component x is quantized to ``floor(scale * x)``, so scores are exact integers. Ties go to
    the smaller id, and a query never matches a candidate with the same id. Shorter vectors are
    zero-padded. A row is excluded if its id, its vector or a component is null, if a component is
    not finite, or if its squared norm would overflow 64 bits. Duplicate candidates are ranked
    separately. Duplicate queries are deduplicated, and different queries with the same id share
    one ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df = _quantize_vectors(queries, scale).distinct()
    candidate_df = _quantize_vectors(candidates, scale)
    query_blocks, candidate_blocks = (
        _count_blocks(df, block_values) for df in (queries, candidates)
    )
    candidate_blocks = max(
        candidate_blocks,
        candidates.sparkSession.sparkContext.defaultParallelism // query_blocks,
    )

    def assign_block(n_blocks: int) -> Column:
        return pmod(F.hash("vec_id"), lit(n_blocks))

    def replicate(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    query_df = query_df.select(
        "*",
        assign_block(query_blocks).alias("row"),
        replicate(candidate_blocks).alias("column"),
    )
    candidate_df = candidate_df.select(
        "*",
        replicate(query_blocks).alias("row"),
        assign_block(candidate_blocks).alias("column"),
    )
    hits = (
        query_df.groupBy("row", "column")
        .cogroup(candidate_df.groupBy("row", "column"))
        .applyInArrow(lambda left, right: _search_block(left, right, k), _HITS_DDL)
    )
    top_hits = get_top_n_per_group(hits, "query_id", [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")


class SortedLists:
    """Per-dimension lists of a block's candidates, sorted by component value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._members = np.argsort(vectors.T, axis=1)
        self._values = np.take_along_axis(vectors.T, self._members, axis=1).astype(
            np.float64
        )

    def contenders(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        """Return a mask of each query's possible top ``k`` candidates, and the scan depth.

        More than ``k`` candidates remain for a query only if they tie for the last rank.
        """
        dimensions, size = self._values.shape
        weights = queries.astype(np.float64)
        # Allow for rounding error in the bounds. The margin is far below 1 for typical vectors.
        margin = (
            np.abs(weights)
            @ np.abs(self._values).max(axis=1)
            * (dimensions + 4)
            * 2.0**-51
        )
        seen_values = np.zeros((dimensions, size))
        unread = np.ones((dimensions, size))
        is_candidate = ids[:, None] != self._ids
        depth = 0
        while (
            2 * depth < size
            and (active := np.flatnonzero(is_candidate.sum(axis=1) > k)).size
        ):
            step = max(1, (size - 2 * depth) // 3)
            ranks = np.r_[depth : depth + step, size - depth - step : size - depth]
            np.put_along_axis(
                seen_values, self._members[:, ranks], self._values[:, ranks], axis=1
            )
            np.put_along_axis(unread, self._members[:, ranks], 0, axis=1)
            depth += step
            low = self._values[:, depth - 1, None]
            high = self._values[:, size - depth, None]

            remaining = np.flatnonzero(is_candidate[active].any(axis=0))
            cells = np.ix_(active, remaining)
            missing = unread[:, remaining]
            midpoint = weights[active] @ (
                seen_values[:, remaining] + missing * (low + high) / 2
            )
            radius = (
                np.abs(weights[active]) @ (missing * (high - low) / 2)
                + margin[active, None]
            )
            midpoint[~is_candidate[cells]] = -np.inf
            kth_lower_bound = np.partition(midpoint - radius, -k, axis=1)[:, -k, None]
            is_candidate[cells] = midpoint + radius >= kth_lower_bound
        return is_candidate, depth


def _quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    # The norm check also filters out vectors with a null, infinite or NaN component.
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, value: acc + value * value)
    return vectors.filter(
        isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_LENGTH)
    ).select(
        col("vec_id").cast("bigint").alias("vec_id"),
        transform(scaled, lambda value: floor(value)).alias("vector"),
    )


def _count_blocks(vectors: DataFrame, block_values: int) -> int:
    (n_values,) = vectors.agg(F.sum(array_size("embedding") + 1)).first()
    return (n_values or 0) // block_values + 1


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        lengths = (
            pc.list_value_length(table["vector"]) for table in (queries, candidates)
        )
        dimensions = max(
            1, *(pc.max(table_lengths).as_py() for table_lengths in lengths)
        )
        query_ids, query_matrix = _to_matrix(queries, dimensions)
        ids, candidate_matrix = _limit_duplicate_vectors(
            *_to_matrix(candidates, dimensions), k
        )
        index = SortedLists(ids, candidate_matrix)
        batch_size = max(1, _MAX_BOUNDS_PER_BATCH // len(ids))
        for start in range(0, len(query_matrix), batch_size):
            batch = slice(start, start + batch_size)
            masks, _ = index.contenders(query_ids[batch], query_matrix[batch], k)
            for query_id, query, mask in zip(
                query_ids[batch], query_matrix[batch], masks
            ):
                hit_ids = ids[mask]
                scores = candidate_matrix[mask] @ query
                top_k = np.lexsort((hit_ids, -scores))[:k]
                hits.append(
                    np.stack(
                        [np.full(len(top_k), query_id), hit_ids[top_k], scores[top_k]]
                    )
                )
    return pa.table(list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(vectors["vector"]).to_numpy()
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors["vector"]
    ).to_numpy()
    return vectors["vec_id"].to_numpy(), matrix


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``k + 1`` smallest ids in each group of identical vectors.

    Identical vectors tie, so larger ids cannot reach the top ``k``. The extra id is needed because
    one of them may be the query's own.
    """
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    pairs, pair_index = np.unique(
        np.stack([group_ids, ids], axis=1), axis=0, return_inverse=True
    )
    starts = find_run_starts(pairs[:, 0])
    ranks = concat_ranges(np.zeros_like(starts), np.diff(starts, append=len(pairs)))
    keep_mask = ranks[pair_index] <= k
    return ids[keep_mask], vectors[keep_mask]
