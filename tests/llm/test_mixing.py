"""Tests for source mixing: targets against iterative redistribution, hypergeometric shard assignment, and the output."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, split

from orderlens.llm.mixing import MixConfig, mix_sources, plan_mix, sampled_word_counts
from orderlens.llm.shard_tree import assign_slots_to_shards
from orderlens.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

RECIPE = MixConfig((5, 2, 1), block_words=50, shard_words=2000)
SOURCES = ["hot"] * 12 + ["Zeitung", "b", "b", "b", "é", "é", None, ""]
ROWS = [
    (doc_id, generate_text(doc_id, doc_id % 31), SOURCES[doc_id % 20])
    for doc_id in range(1000)
]


def count_words(text):
    return len((text or "").encode().split())


def redistribute_targets(sizes, weights, total):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        per_weight = (total - sum(capped.values())) / sum(uncapped.values())
        targets = {source: per_weight * weight for source, weight in uncapped.items()}
        over_cap = {
            source: 3.0 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not over_cap:
            return targets | capped
        capped |= over_cap


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    return sizes, redistribute_targets(sizes, weights, sizes.total())


@pytest.fixture(scope="module")
def taken(spark):
    return sampled_word_counts(plan_mix(documents(spark, ROWS), RECIPE)).collect()


def test_each_source_is_within_half_a_document_of_target(taken):
    sizes, targets = expected_targets(ROWS)
    assert any(targets[source] == 3 * sizes[source] for source in sizes)
    expected = [
        (doc_id, count_words(text), sizes[source], targets[source])
        for doc_id, text, source in ROWS
    ]
    assert_same_rows([row[:4] for row in taken], expected)
    for source, target in targets.items():
        source_rows = [
            row for row in taken if ROWS[row.doc_id][2] == source and row.size
        ]
        assert abs(sum(row.taken for row in source_rows) - target) <= 15
        epochs = target / sizes[source]
        assert {row.taken / row.size for row in source_rows} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }


def test_mix_matches_plan_regardless_of_partitioning(spark, taken, without_broadcasts):
    mixed = mix_sources(
        documents(spark, ROWS[::-1]).repartition(5), RECIPE, "shard"
    ).collect()
    assert Counter(row.doc_id for row in mixed) == {
        row.doc_id: row.taken // row.size for row in taken if row.taken
    }
    shard_words = Counter()
    for row in mixed:
        shard_words[row.shard] += count_words(row.text)
    assert sorted(shard_words) == list(range(8)) and max(
        shard_words.values()
    ) < 1.25 * min(shard_words.values())
    assert all(
        len({row.source for row in mixed if row.shard == shard}) >= 4
        for shard in shard_words
    )
    assert (
        sum(prev.source != curr.source for prev, curr in zip(mixed, mixed[1:]))
        > len(mixed) / 2
    )


def test_named_weights_exclude_unlisted_sources(spark):
    mixed_df = mix_sources(
        documents(spark, ROWS), MixConfig({"b": 3, None: 1}, share=0.1)
    )
    source_words = dict(
        collect_rows(mixed_df.groupBy("source").agg(F.sum(size(split("text", " ")))))
    )
    total = 0.1 * sum(count_words(text) for _, text, _ in ROWS)
    assert source_words == pytest.approx(
        {"b": 0.75 * total, None: 0.25 * total}, abs=15
    )


def test_shard_tree_assigns_each_block_once_with_hypergeometric_variance(spark):
    quotas = {0: 3000, 1: 0, 2: 2399, 3: 600, 4: 1}
    shards = 300
    assigned = assign_slots_to_shards(
        create_small_dataframe(
            spark, list(quotas.items()), "source_number int, blocks bigint"
        ),
        shards,
    ).collect()
    expected_slots = [
        (source, slot) for source, quota in quotas.items() for slot in range(quota)
    ]
    assert sorted(row[:2] for row in assigned) == expected_slots
    assert Counter(row.shard for row in assigned) == dict.fromkeys(range(shards), 20)
    for source, share in ((0, 0.5), (3, 0.1)):
        counts = Counter(row.shard for row in assigned if row.source_number == source)
        variance = (
            sum((counts[shard] - 20 * share) ** 2 for shard in range(shards)) / shards
        )
        assert variance == pytest.approx(20 * share * (1 - share), rel=0.25)


@pytest.mark.parametrize("shards", [1, 7, 300])
def test_multiple_trees_assign_each_block_once_and_balance_shards(spark, shards):
    quotas = [(source, source % 5 + 400 * (source == 30)) for source in range(100)]
    quotas_df = create_small_dataframe(
        spark, quotas, "source_number bigint, blocks bigint"
    )
    assigned = assign_slots_to_shards(quotas_df, shards, sources_per_tree=8).collect()
    assert sorted(row[:2] for row in assigned) == [
        (source, slot) for source, quota in quotas for slot in range(quota)
    ]
    block_counts = Counter(row.shard for row in assigned)
    assert (
        sorted(block_counts) == list(range(shards))
        and max(block_counts.values()) - min(block_counts.values()) <= 1
    )


def test_weights_and_targets_for_thousands_of_sources_across_partitions(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, doc_id % 97),
            f"site{doc_id}" if doc_id % 3 else None,
        )
        for doc_id in range(3000)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    sizes, targets = expected_targets(rows)
    sampled = sampled_word_counts(plan_mix(documents(session, rows), RECIPE)).collect()
    expected = [
        (doc_id, count_words(text), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:4] for row in sampled], expected)
    assert all(
        abs(row.taken - row.target) <= row.size / 2 for row in sampled if row.doc_id % 3
    )


def test_oversized_mix_caps_every_source_at_max_epochs(spark):
    sampled = sampled_word_counts(
        plan_mix(documents(spark, ROWS[:60]), MixConfig((5, 2, 1), share=10))
    ).collect()
    assert all(
        row.target == 3 * row.source_size and row.taken == 3 * row.size
        for row in sampled
    )


def test_mix_counts_edge_case_rows_and_preserves_columns(odd_docs):
    sizes, targets = expected_targets(EDGE_CASE_ROWS)
    config = MixConfig((5, 2, 1))
    sampled = sampled_word_counts(plan_mix(odd_docs, config)).collect()
    expected = [
        (doc_id, count_words(text), sizes[source], targets[source])
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    assert_same_rows([row[:4] for row in sampled], expected)
    mixed_df = mix_sources(odd_docs, config)
    assert mixed_df.columns == odd_docs.columns
    expected_ids = [
        (row.doc_id,)
        for row in sampled
        if row.size
        for _ in range(row.taken // row.size)
    ]
    assert_same_rows(mixed_df.select("doc_id"), expected_ids)


def test_each_duplicate_row_is_sampled(spark):
    assert (
        mix_sources(
            documents(spark, [(1, "same words")] * 5), MixConfig((1,), share=2)
        ).count()
        == 10
    )


def test_empty_input_returns_empty_mix(no_docs):
    assert sampled_word_counts(plan_mix(no_docs, RECIPE)).isEmpty()
