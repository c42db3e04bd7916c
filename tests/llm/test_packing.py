"""Tests that encoding matches the reference tokenizer and that sequence packing round-trips exactly."""

import json
import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import packing, subwords
from orderlens.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, with_conflicting_columns

FRAGMENTS = [
    *" \n\t\r\x1c\x85     　",
    *"a1.'àé地🎈",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return subwords.SubwordEncoder.from_definition(tokenizer.to_str())


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_cached_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert_same_ids(encoder, tokenizer, texts)


def test_cache_eviction_does_not_change_token_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(subwords, "_REMEMBERED_BYTES", 500)
    for seed in range(8):
        assert_same_ids(encoder, tokenizer, [generate_text(seed, 300)])


def test_tiktoken_rank_file_produces_same_token_ids(spark, tokenizer):
    tiktoken_encoder = subwords.SharedTokenizer(
        spark, subwords.resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    ).encoder()
    assert_same_ids(
        tiktoken_encoder,
        tokenizer,
        [*(text or "" for _, text, _ in EDGE_CASE_ROWS), " " * 1_100_000 + "end"],
    )


def test_rejects_tokenizer_with_cross_word_dependencies(spark, tokenizer, tmp_path):
    definition = json.loads(tokenizer.to_str())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "changed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="byte-level"):
        subwords.SharedTokenizer(spark, tmp_path / "changed.json")


def test_best_fit_selects_tightest_bin():
    bins, offsets = packing.pack_best_fit([7, 6, 6, 3, 3, 1], 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 2, 0, 1, 1], [0, 0, 0, 7, 6, 9])
    with pytest.raises(ValueError, match="exceeds"):
        packing.pack_best_fit([11], 10)


def reference_packed_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(piece.length for piece in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


def test_packing_round_trips_edge_case_rows(odd_docs, tokenizer):
    expected = []
    for doc_id, text, _ in EDGE_CASE_ROWS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        parts = enumerate(zip(starts, np.split(ids, starts[1:]), strict=True))
        expected += [
            (doc_id, piece, start, len(part), part.tobytes())
            for piece, (start, part) in parts
        ]

    packed_df = packing.pack_pieces(
        with_conflicting_columns(packing.split_into_token_pieces(odd_docs))
    )
    assert_same_rows(
        packed_df.select("doc_id", "piece", "length", "ids"),
        [row[:2] + row[3:] for row in expected],
    )
    assert_same_rows(packing.split_into_token_pieces(odd_docs), expected)
    sequences = reference_packed_sequences(packed_df.collect(), 2048)
    expected_sequences = [
        (sequence_id, b"".join(row.ids for row in rows))
        for sequence_id, rows in sequences.items()
    ]
    assert_same_rows(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids"),
        expected_sequences,
    )


@pytest.mark.parametrize("longest", [12, 70])
def test_merging_underfull_bins_gives_near_optimal_sequence_count(
    spark, longest, without_broadcasts
):
    lengths = random.Random(0).choices(range(1, longest), k=640)
    pieces_df = create_small_dataframe(
        spark, [(length,) for length in lengths], "length int"
    )
    packed_rows = packing.pack_pieces(
        pieces_df, capacity=100, group_items=40, fan_in=4
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert (
        len(reference_packed_sequences(packed_rows, 100))
        <= math.ceil(sum(lengths) / 100 * 1.03) + 1
    )


def test_pieces_over_half_capacity_get_separate_sequences(spark):
    packed_df = packing.pack_pieces(
        create_small_dataframe(spark, [(51,)] * 50, "length int"),
        capacity=100,
        group_items=8,
        fan_in=8,
    )
    assert len(reference_packed_sequences(packed_df.collect(), 100)) == 50


def test_empty_input_returns_no_sequences(no_docs):
    assert packing.assemble_sequences(
        packing.pack_pieces(packing.split_into_token_pieces(no_docs))
    ).isEmpty()
