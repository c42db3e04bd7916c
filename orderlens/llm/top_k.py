"""Exact top-k inner product search using the no-random-access (NRA) algorithm of Fagin, Lotem and Naor.

Candidates are partitioned into shards and queries into blocks, and a task searches one shard for one block. It sorts
the shard by each dimension and scans each list in the direction given by the query's sign. The scanned values give a
lower and an upper bound on every score. A query is done when no upper bound outside its top k reaches the k-th best
lower bound; only then are its exact top-k scores computed. The per-shard results are merged at the end.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from orderlens.llm.corpus import materialize_with_metric

# Fractions of the lists to scan before each bounds check. Skewed scores converge early and flat ones late.
_DEPTHS = (1 / 64, 1 / 8, 1 / 2, 7 / 8, 63 / 64, 1)
_QUERIES_AT_ONCE = 64
_LONG = np.iinfo(np.int64)
_FOUND = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of floor(scale * x) for each component x of ``embedding``.

    Embeddings that are null, or contain a null or non-finite component, are dropped.
    """
    is_valid = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_valid).select("vec_id", vector.alias("vector"))


def _bounds(lists: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan each row of ``lists`` in descending order, yielding every entry's lower and upper bound at each depth."""
    order = np.argsort(-lists, axis=1)
    sorted_values = np.take_along_axis(lists, order, axis=1)
    lower = np.repeat(sorted_values[:, -1:], lists.shape[1], axis=1)
    prev_depth = 0
    for depth in sorted({math.ceil(fraction * lists.shape[1]) for fraction in _DEPTHS}):
        np.put_along_axis(
            lower,
            order[:, prev_depth:depth],
            sorted_values[:, prev_depth:depth],
            axis=1,
        )
        yield lower, np.maximum(lower, sorted_values[:, depth - 1 : depth])
        prev_depth = depth


def select_top_candidates(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and scores of each query's top ``k`` candidates, breaking ties by lower row index."""
    num_candidates = len(candidates)
    k = min(k, len(candidates))
    score_bound = np.abs(queries.astype(float)).sum(axis=1).max() * np.abs(
        candidates.astype(float)
    ).max(initial=0)
    # Doubles represent integers exactly below 2**53. Beyond that, fall back to Python's arbitrary-precision integers.
    dtype = float if (score_bound + 1) * num_candidates < 2**52 else object
    queries, candidates = queries.astype(dtype), candidates.astype(dtype)
    # Negative components scan their list in reverse. Scaling by the candidate count leaves room for the tie-breaker.
    weights = np.maximum(np.hstack([queries, -queries]), 0) * num_candidates
    tie_breaker = np.arange(num_candidates)[::-1].astype(dtype)
    top_indices = np.zeros((len(queries), k), int)
    is_pending = np.ones(len(queries), bool)
    for lower, upper in _bounds(np.vstack([candidates.T, -candidates.T])):
        for batch in np.array_split(
            np.flatnonzero(is_pending), math.ceil(is_pending.sum() / _QUERIES_AT_ONCE)
        ):
            threshold = np.partition(weights[batch] @ lower + tie_breaker, -k, axis=1)[
                :, [-k]
            ]
            meets_threshold = weights[batch] @ upper + tie_breaker >= threshold
            is_done = np.count_nonzero(meets_threshold, axis=1) == k
            top_indices[batch[is_done]] = np.nonzero(meets_threshold[is_done])[
                1
            ].reshape(-1, k)
            is_pending[batch[is_done]] = False
        if not is_pending.any():
            break
    scores = np.column_stack(
        [(queries * candidates[indices]).sum(axis=1) for indices in top_indices.T]
    )
    return top_indices, np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    non_null_vectors = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    ).dropna()
    valid_vectors = non_null_vectors.filter(
        forall("vector", lambda component: component.isNotNull())
    )
    return materialize_with_metric(
        valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")), count("*")
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return each query's top ``k`` candidates, excluding itself: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Ties go to the smaller id. Rows with a null in either
    column are dropped, and ids are deduplicated by keeping the greatest vector. Shorter vectors are zero-padded.
    Scores are clamped to the range of a long. A task holds about ``block_rows`` rows of each input.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return _FOUND.empty_table()
        shard = shard.sort_by("vec_id")
        width = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (block, shard)
        )
        # Fetch one extra candidate, since the query may match itself.
        top_indices, scores = select_top_candidates(
            _to_matrix(block["vector"], width),
            _to_matrix(shard["vector"], width),
            k + 1,
        )
        query_ids = np.repeat(block["vec_id"].to_numpy(), top_indices.shape[1])
        return pa.table(
            [query_ids, shard["vec_id"].take(top_indices.ravel()), scores.ravel()],
            schema=_FOUND,
        )

    def assign_bucket(row_count: int) -> Column:
        return pmod(F.hash("vec_id"), lit(row_count // block_rows + 1))

    def explode_buckets(row_count: int) -> Column:
        return explode(sequence(lit(0), lit(row_count // block_rows)))

    (queries, query_count), (candidates, candidate_count) = _deduplicate_vectors(
        queries
    ), _deduplicate_vectors(candidates)
    blocks = queries.withColumn("block", assign_bucket(query_count)).withColumn(
        "shard", explode_buckets(candidate_count)
    )
    shards = candidates.withColumn("shard", assign_bucket(candidate_count)).withColumn(
        "block", explode_buckets(query_count)
    )
    tiles = blocks.groupBy("block", "shard").cogroup(shards.groupBy("block", "shard"))
    matches = tiles.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score bigint"
    ).filter("query_id != vec_id")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
