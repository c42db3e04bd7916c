"""Test exact deduplication against a brute-force reference that groups by full text."""

import hashlib

import xxhash

from orderlens.llm import exact_dedup
from tests.compare import assert_same_rows, collect_column
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text


def brute_force_groups(rows):
    normalized = [(doc_id, (text or "").encode().lower()) for doc_id, text, *_ in rows]
    for doc_id, text in normalized:
        ids = [other_id for other_id, other_text in normalized if other_text == text]
        keep_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(ids), doc_id == keep_id, hashlib.sha256(
            text
        ).hexdigest()


def test_edge_case_groups_match_brute_force(odd_docs):
    assert_same_rows(
        exact_dedup.find_duplicate_groups(odd_docs), brute_force_groups(EDGE_CASE_ROWS)
    )


def test_grouping_respects_chunk_order_and_repetition_under_skew(
    spark, without_broadcasts
):
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    texts = [
        first + second,
        second + first,
        first + first,
        first,
        "z" * 512,
        "z" * 1024,
    ]
    rows = list(enumerate(texts + [second, second.title()] * 20))
    assert_same_rows(
        exact_dedup.find_duplicate_groups(documents(spark, rows), chunk_bytes=32),
        brute_force_groups(rows),
    )


def test_insertion_changes_only_nearby_chunks(spark):
    def collect_chunks(text):
        return set(
            collect_column(
                exact_dedup.distinct_chunks(documents(spark, [(1, text)]), 128), "chunk"
            )
        )

    text = generate_text(3, 3000)
    original = collect_chunks(text)
    shifted = collect_chunks("a new beginning " + text)
    assert sum(map(len, original)) == len(text.encode())
    assert len(original) > 50 and len(original - shifted) <= 2


def test_hash_collision_triggers_retry_with_new_seed(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup,
        "chunk_id",
        lambda chunk, seed: xxhash.xxh3_128_digest(chunk if seed else b""),
    )
    rows = [(1, "one"), (2, "two"), (3, "ONE")]
    assert_same_rows(
        exact_dedup.find_duplicate_groups(documents(spark, rows)),
        brute_force_groups(rows),
    )


def test_keeps_one_row_per_text_and_preserves_columns(odd_docs):
    deduplicated = exact_dedup.drop_exact_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    expected = {row for row in EDGE_CASE_ROWS if row[1] is not None and row[0] != 6}
    assert_same_rows(deduplicated.select("doc_id", "text", "source"), expected)


def test_empty_input_returns_no_groups(no_docs):
    assert exact_dedup.find_duplicate_groups(no_docs).isEmpty()
