"""Tests for SimHash fingerprints, Golay join keys and connected components against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from orderlens.llm import golay, simhash
from orderlens.llm.components import connected_components, build_spanning_stars
from orderlens.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows, collect_column
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def lowest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_components(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    values = [value for _, value in fingerprints]
    roots = lowest_reachable(values, near_pairs(values))
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other in fingerprints
            if roots[other] == roots[value] and other_id is not None
        ]
        yield doc_id, f"{value:016x}", min(ids, default=None)


def test_neighbor_indices_match_codewords_within_hamming_distance_four():
    def multiply_by_generator(message):
        return int(
            np.bitwise_xor.reduce(
                [0, *(0xC75 << bit for bit in range(12) if message >> bit & 1)]
            )
        )

    codewords = np.array([multiply_by_generator(message) for message in range(4096)])
    words = np.random.default_rng(0).integers(0, 2**23, 500)
    for word, indices in zip(words, golay.neighbor_indices(words), strict=True):
        distances = np.bitwise_count(codewords ^ word)
        assert [indices[0]] == list(codewords[distances <= 3] >> 11)
        assert sorted(indices[indices >= 0]) == sorted(codewords[distances <= 4] >> 11)


@given(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), min_size=2, max_size=4))
def test_similar_fingerprints_always_share_a_join_key(value, flipped_bits):
    pair = np.array(
        [value, value ^ sum(1 << bit for bit in flipped_bits)], np.uint64
    ).view(np.int64)
    row_indices, keys, is_primary = golay.join_keys(pair)
    assert set(keys[row_indices == 0]) & set(keys[(row_indices == 1) & is_primary])


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_spanning_stars_preserve_connectivity(edges):
    expected = lowest_reachable({node for edge in edges for node in edge}, edges)
    stars = dict(zip(*build_spanning_stars(np.array(edges).T).tolist(), strict=True))
    assert stars == {node: root for node, root in expected.items() if node != root}


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(0).sample(range(1000), 40)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(2000, 2100)),
        (7001, 7000),
        (7001, 7000),
    ]
    edges_df = create_small_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "high bigint, low bigint"
    )
    expected = lowest_reachable({node for edge in edges for node in edge}, edges)
    assert_same_rows(connected_components(edges_df), expected.items())


@pytest.mark.parametrize(
    ("tile_side", "distance"), [(simhash.TILE_SIDE, 4), (3, 4), (3, 2)]
)
def test_components_match_brute_force_regardless_of_tile_size(
    spark, tile_side, distance
):
    rng = random.Random(1)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(300)]
    values = {
        *centres,
        *(flip_bits(centre, rng.randint(2, 5)) for centre in centres),
        *(flip_bits(0, 3) for _ in range(60)),
    }
    values = [value - 2**64 * (value >= 2**63) for value in values]
    edges = near_pairs(values, distance)
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    expected = lowest_reachable({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        simhash.fingerprint_components(fingerprints_df, distance, tile_side),
        expected.items(),
    )


def test_edge_case_fingerprints_and_components_match_brute_force(odd_docs):
    assert_same_rows(
        simhash.near_duplicate_components(odd_docs),
        brute_force_components(EDGE_CASE_ROWS),
    )


def test_large_near_duplicate_cluster_matches_brute_force(spark, without_broadcasts):
    rows = [
        (doc_id, f"{generate_text(0, 400)} variant {doc_id % 50}")
        for doc_id in range(100)
    ]
    rows += [(doc_id, generate_text(doc_id)) for doc_id in range(100, 130)]
    assert_same_rows(
        simhash.near_duplicate_components(documents(spark, rows)),
        brute_force_components(rows),
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert sorted(collect_column(deduplicated_df, "doc_id"), key=str) == [
        -9,
        1,
        4,
        5,
        5,
        6,
        7,
        None,
    ]


def test_empty_input_returns_no_components_and_unsupported_distance_raises(no_docs):
    assert simhash.near_duplicate_components(no_docs).isEmpty()
    with pytest.raises(ValueError, match="distances up to 4"):
        simhash.near_duplicate_components(no_docs, max_distance=5)
