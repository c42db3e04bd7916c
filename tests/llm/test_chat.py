"""Round-trip tests for chat training examples. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, spark_partition_id

from orderlens.llm import chat
from orderlens.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.samples import with_conflicting_columns

FRAGMENTS = (
    "<turn>",
    "</turn>\n",
    "assistant\n",
    "&",
    "&lt;",
    "&amp;",
    "&#10;",
    "\\",
    "\n",
    "🎈",
    "ok ",
)


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def test_builds_one_example_per_reply_with_loss_on_reply_only(spark):
    rows = [
        (1, 3, "assistant", "Bye"),
        (1, 0, "user", "a < b?"),
        (1, 1, "assistant", "Yes🎈"),
    ]
    rows += [(1, 2, "user", "Thanks"), (1, 4, "user", "Wait"), (2, 0, "user", "Hi")]
    first = "<turn>user\na &lt; b?</turn>\n<turn>assistant\nYes🎈</turn>\n"
    second = first + "<turn>user\nThanks</turn>\n<turn>assistant\nBye</turn>\n"
    expected = [(1, 0, False, first, 44, 48), (1, 1, True, second, 97, 100)]
    assert (first[44:48], second[97:100]) == ("Yes🎈", "Bye")
    assert_same_rows(chat.build_prefix_examples(make_turns_df(spark, rows)), expected)


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    roles = ["assistant", "assistant", "user", None, "a\n</turn>\n&#10;"]

    def make_random_turn():
        texts = [None, *["".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))] * 5]
        return tuple(
            map(rng.choice, ([None, *range(25)], [None, *range(6)], roles, texts))
        )

    rows = [make_random_turn() for _ in range(150)]
    rows += [
        *rows[:10],
        (30, 0, "user", "no reply"),
        (31, 0, "assistant", "very long " * 50_000),
    ]
    examples = chat.build_prefix_examples(
        make_turns_df(spark, rows), keep_unanswered=True
    )

    expected_prefixes, expected_audit = [], []
    for conv_id in {row[0] for row in rows}:
        turns = [
            (turn is None, turn or 0, role or "", text or "")
            for conv, turn, role, text in rows
            if conv == conv_id
        ]
        messages = [turn[2:] for turn in sorted(turns)]
        replies = [content if role == "assistant" else "" for role, content in messages]
        ends = [
            end
            for end, (role, _) in enumerate(messages, start=1)
            if role == "assistant" or end == len(messages)
        ]
        expected_prefixes += [
            (conv_id, index, messages[:end], replies[end - 1])
            for index, end in enumerate(ends)
        ]
        transcript, target_text = "".join(
            f"{role}\n{content}\n" for role, content in messages
        ), "".join(replies)
        sha256 = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, target_text)
        ]
        expected_audit.append(
            (conv_id, len(messages), sha256[0], len(target_text), sha256[1])
        )

    parsed = examples.select(
        "conv_id", "example", chat.parse_turns(col("text")), chat.extract_target_text()
    ).collect()
    assert_same_rows(
        [(*row[:2], [tuple(turn) for turn in row[2]], row[3]) for row in parsed],
        expected_prefixes,
    )
    assert_same_rows(
        chat.audit_examples(examples).drop("formatted_chars"), expected_audit
    )


@pytest.mark.parametrize("keep_unanswered", [False, True])
def test_concatenated_parts_match_full_examples(spark, keep_unanswered):
    rng = random.Random(1)
    choices = (
        [None, *range(9)],
        [None, -(2**63), 2**63 - 1, *range(-3, 9)],
        ["assistant", "user", None],
        FRAGMENTS,
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(120)]
    turns = make_turns_df(
        spark, [*rows, *rows[:10], (20, 0, "user", None), (20, 5, "user", "no reply")]
    )
    full_examples = chat.build_prefix_examples(turns, keep_unanswered=keep_unanswered)
    parts = chat.build_prefix_example_parts(
        turns, keep_unanswered=keep_unanswered, section_turns=2
    )

    reassembled = {}
    for row in parts.orderBy("part").collect():
        prefix, start, end = reassembled.get(row[:3], ("", 0, 0))
        assert (
            start == end
            and row.length == len(row.text)
            and bool(prefix) == bool(row.part)
        )
        reassembled[row[:3]] = (
            prefix + row.text,
            len(prefix) + row.loss_start,
            len(prefix) + row.loss_end,
        )
    assert_same_rows(
        full_examples, [(*key, *example) for key, example in reassembled.items()]
    )
    assert_same_rows(chat.audit_examples(parts), chat.audit_examples(full_examples))


def test_long_conversation_is_split_into_short_rows_across_partitions(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"{turn:04}") for turn in range(2000)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    parts = chat.build_prefix_example_parts(
        make_turns_df(session, rows), section_turns=20
    )
    partition_stats = (
        parts.groupBy(spark_partition_id())
        .agg(F.sum(length("text")), F.max(length("text")))
        .collect()
    )
    _, char_counts, max_lengths = zip(*partition_stats)
    exchange_length = len("<turn>user\n0000</turn>\n<turn>assistant\n0001</turn>\n")
    assert (
        sum(char_counts) == exchange_length * 1000 * 1001 // 2
        and max(max_lengths) == 10 * exchange_length
    )
    assert max(char_counts) < sum(char_counts) / 2


def test_empty_input_returns_no_examples(spark):
    assert chat.audit_examples(
        chat.build_prefix_examples(make_turns_df(spark, []))
    ).isEmpty()
    assert chat.audit_examples(
        chat.build_prefix_example_parts(make_turns_df(spark, []))
    ).isEmpty()
