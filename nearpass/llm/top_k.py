"""Exact top-k search by inner product with the threshold algorithm (Fagin, Lotem and Naor, 2003).

Candidates and queries are partitioned into blocks of bounded size. Each task sorts a candidate block once per
dimension and scans the sorted lists for a query block. The values at the current depth give an upper bound on
the score of any unseen row, so a query terminates once that bound cannot beat its k-th result. Spark then merges
the per-block top-k results. Early termination depends on the data: it is effective with few or correlated
dimensions, and rare with many independent ones.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nearpass.sources.scratch import materialize_to_parquet

_MATCH_SCHEMA = pa.schema(
    {
        "query_row": pa.int64(),
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
    }
)
_QUERY_BATCH_SIZE = 128
_LONG = np.iinfo(np.int64)


def quantise_embedding(column_name: str, scale: int) -> Column:
    """Return the integer vector ``floor(scale * x)``, or null if the embedding is null or has a non-finite component."""
    values = col(column_name).cast("array<double>")
    is_finite = forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(is_finite, transform(values, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    candidate_block_size: int = 16_384,
    query_block_size: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller
    id, and candidates with the query's own id are excluded. Rows with a null id, vector or component are dropped.
    Shorter or empty vectors are zero-padded. Neither queries nor candidates are deduplicated.
    Scores are clamped to the int64 range. If either input is empty, the result is empty.
    """
    if min(k, candidate_block_size, query_block_size) < 1:
        raise ValueError("k and the block sizes must be positive")
    queries, num_query_blocks = _assign_blocks(queries, query_block_size, "query_block")
    candidates, num_candidate_blocks = _assign_blocks(
        candidates, candidate_block_size, "candidate_block"
    )

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_block(query_block, candidate_block, k), _MATCH_SCHEMA
        )

    tile_keys = "query_block", "candidate_block"
    grouped_queries = _replicate_across_blocks(
        queries, "candidate_block", num_candidate_blocks
    ).groupBy(*tile_keys)
    grouped_candidates = _replicate_across_blocks(
        candidates, "query_block", num_query_blocks
    ).groupBy(*tile_keys)
    matches = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        search_tile, from_arrow_schema(_MATCH_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _assign_blocks(
    vectors: DataFrame, block_size: int, block_column: str
) -> tuple[DataFrame, int]:
    """Hash-partition valid rows into blocks by a materialised row id, so duplicate rows do not cause skew."""
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_vectors = typed_vectors.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    materialized, num_rows = materialize_to_parquet(
        valid_vectors.withColumn("row", monotonically_increasing_id())
    )
    num_blocks = max(1, -(-num_rows // block_size))
    return (
        materialized.withColumn(
            block_column, pmod(xxhash64("row"), lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


def _replicate_across_blocks(
    df: DataFrame, block_column: str, num_blocks: int
) -> DataFrame:
    return df.withColumn(block_column, explode(sequence(lit(0), lit(num_blocks - 1))))


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    if not queries.num_rows or not candidates.num_rows:
        return
    candidates = candidates.sort_by("vec_id")
    num_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, candidates)
        ),
    )
    sorted_lists = SortedLists(
        candidates["vec_id"].to_numpy(), _to_matrix(candidates, num_dims)
    )
    for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_ids = batch["vec_id"].to_numpy()
        query_indices, ids, scores = sorted_lists.search(
            query_ids, _to_matrix(batch, num_dims), k
        )
        yield pa.record_batch(
            [
                batch["row"].to_numpy()[query_indices],
                query_ids[query_indices],
                ids,
                scores,
            ],
            schema=_MATCH_SCHEMA,
        )


def _to_matrix(table: pa.Table, num_dims: int) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((table.num_rows, num_dims), np.int64)
    matrix[np.arange(num_dims) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix


class SortedLists:
    """A search index with one sorted list per dimension. Vectors must be given in ascending id order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)
        self.scores_computed = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return up to ``k`` matches per query as arrays of query indices, matched ids and scores."""
        num_vectors = len(self.ids)
        abs_score_bound = (
            np.abs(queries.astype(float)).sum(axis=1).max()
            * np.abs(self.values[[0, -1]].astype(float)).max()
        )
        fits_float64 = abs_score_bound < min(2.0**52, 2.0**61 / num_vectors)
        # A sort key is score * num_vectors + the reversed row index, so a single comparison also breaks ties.
        sentinel = _LONG.min if fits_float64 else (_LONG.min - 1) * num_vectors
        top_keys = np.full(
            (len(queries), k), sentinel, np.int64 if fits_float64 else object
        )
        seen = np.zeros(num_vectors, bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active) and not seen.all():
            active_queries = queries[active]
            start = depth
            depth = min(num_vectors, max(k + 1, 2 * depth))
            rows = self._sorted_access(active_queries, start, depth, seen)
            sort_keys = _exact_inner_products(
                active_queries, self.vectors[rows], fits_float64
            ) * num_vectors + (num_vectors - 1 - rows)
            sort_keys[query_ids[active, None] == self.ids[rows]] = sentinel
            self.scores_computed += sort_keys.size
            top_keys[active] = np.partition(
                np.hstack([top_keys[active], sort_keys]), -k, axis=1
            )[:, -k:]

            weights_by_sign = np.hstack(
                [np.maximum(active_queries, 0), np.minimum(active_queries, 0)]
            )
            upper_bound = _exact_inner_products(
                weights_by_sign,
                np.hstack([self.values[-depth], self.values[depth - 1]])[None],
                fits_float64,
            )[:, 0]
            first_unseen = int(seen.argmin())
            active = active[
                upper_bound * num_vectors + (num_vectors - 1 - first_unseen)
                > top_keys[active].min(axis=1)
            ]
        query_indices, slots = np.nonzero(top_keys != sentinel)
        match_keys = top_keys[query_indices, slots]
        return (
            query_indices,
            self.ids[num_vectors - 1 - (match_keys % num_vectors).astype(np.int64)],
            (match_keys // num_vectors).astype(np.int64),
        )

    def _sorted_access(
        self, queries: np.ndarray, start: int, stop: int, seen: np.ndarray
    ) -> np.ndarray:
        """Return the unseen rows between two depths and mark them seen. Negative weights scan in ascending order."""
        accessed = np.zeros_like(seen)
        accessed[self.order[::-1][start:stop, (queries >= 0).any(axis=0)]] = True
        accessed[self.order[start:stop, (queries < 0).any(axis=0)]] = True
        rows = np.flatnonzero(accessed & ~seen)
        seen[rows] = True
        return rows


def _exact_inner_products(
    left: np.ndarray, right: np.ndarray, fits_float64: bool
) -> np.ndarray:
    """Compute inner products in float64 if every partial sum is exact, otherwise in Python ints clamped to int64."""
    if fits_float64:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return np.clip(left.astype(object) @ right.astype(object).T, _LONG.min, _LONG.max)
