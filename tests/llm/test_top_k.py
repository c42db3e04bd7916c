"""Tests for top-k vector search against brute-force scoring of all pairs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import top_k
from orderlens.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.samples import with_conflicting_columns

EMBEDDING_COLUMNS = "vec_id bigint, embedding array<float>"


def top_k_neighbours(query, candidates, k):
    scores = [
        (sum(a * b for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in candidates
    ]
    return sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]


def brute_force_top_k(vectors, k):
    for query_id, query in vectors:
        candidates = [
            (vec_id, vector) for vec_id, vector in vectors if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(
            top_k_neighbours(query, candidates, k), start=1
        ):
            yield query_id, rank, vec_id, score


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 80),
    st.integers(1, 6),
    st.sampled_from([1, 100, 10**9]),
)
def test_shard_search_is_exact_with_ties_and_large_values(seed, count, k, max_abs):
    queries, candidates = np.split(
        np.random.default_rng(seed).integers(-max_abs, max_abs + 1, (count + 5, 4)), [5]
    )
    top_indices, scores = top_k.select_top_candidates(queries, candidates, k)
    for query, query_scores, query_indices in zip(
        queries.tolist(), scores.tolist(), top_indices.tolist(), strict=True
    ):
        assert set(zip(query_scores, query_indices)) == set(
            top_k_neighbours(query, enumerate(candidates.tolist()), k)
        )


def test_search_terminates_early_when_top_candidates_dominate(monkeypatch):
    iterations, original_bounds = [], top_k._bounds
    monkeypatch.setattr(
        top_k,
        "_bounds",
        lambda lists: (iterations.append(1) or step for step in original_bounds(lists)),
    )
    candidates = np.random.default_rng(0).integers(0, 10, (640, 3))
    candidates[[7, 300]] += 100
    top_indices, _ = top_k.select_top_candidates(np.array([[1, 2, 3]]), candidates, 2)
    assert top_indices.tolist() == [[7, 300]] and len(iterations) == 1


@pytest.mark.parametrize("block_rows", [4096, 40])
def test_shard_and_block_merge_is_exact_with_duplicate_vectors(spark, block_rows):
    embeddings = np.random.default_rng(1).normal(0, 0.1, (150, 8)).astype(np.float32)
    embeddings[::3] = embeddings[0]
    df = top_k.quantize_embeddings(
        create_small_dataframe(
            spark, list(enumerate(embeddings.tolist())), EMBEDDING_COLUMNS
        )
    )
    quantized = list(
        enumerate(np.floor(256 * embeddings.astype(float)).astype(int).tolist())
    )
    assert_same_rows(
        top_k.top_k(df, df, 5, block_rows), brute_force_top_k(quantized, 5)
    )


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, [1.0, -float("inf")]),
        (None, [1.0, 1.0]),
    ]
    rows = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, 2.0, 1.0]),
        *invalid_rows,
    ]
    df = with_conflicting_columns(
        top_k.quantize_embeddings(
            create_small_dataframe(spark, rows, EMBEDDING_COLUMNS)
        )
    )
    expected = brute_force_top_k(
        [(1, [256, -1]), (2, [128]), (3, []), (4, [0, 512, 256])], 5
    )
    assert_same_rows(top_k.top_k(df, df, 5), expected)
    assert (
        top_k.top_k(df, df.limit(0), 5).isEmpty()
        and top_k.top_k(df.limit(0), df, 5).isEmpty()
    )


def test_overflowing_score_is_clamped_to_long_range(spark):
    df = top_k.quantize_embeddings(
        create_small_dataframe(spark, [(1, [1e30]), (2, [-1e30])], EMBEDDING_COLUMNS)
    )
    assert_same_rows(top_k.top_k(df, df, 1), [(1, 1, 2, -(2**63)), (2, 1, 1, -(2**63))])
