"""Tests for PII detection against reference Python regexes. All addresses and numbers are synthetic."""

import random
import re

import pytest

from orderlens.llm import pii
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = (
    *"@.+- (🎈é\n70",
    "ann@mail.invalid",
    "_x@y.z",
    "10.0.0.255",
    "1.2.3.256",
    "000000000001.2.3.4",
    "4111 1111-1111 1111",
    "4111111111111112",
    "+1 (555) 555-0100",
    "+30569309025904",
    "٣",
)


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    valid_spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[1])


def collect_spans(docs_df, config=pii.BootstrapConfig()):
    return [
        (doc_id, [tuple(span) for span in spans])
        for doc_id, spans in pii.find_spans(docs_df, config).collect()
    ]


def test_known_formats_match_reference_patterns(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))))
        for doc_id in range(100, 1600)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *rows[:20],
        (None, "ann@mail.invalid"),
        (100, "another text, 10.0.0.1"),
    ]
    actual = collect_spans(
        with_conflicting_columns(documents(spark, rows)), pii.BootstrapConfig(rounds=0)
    )
    assert_same_rows(
        actual, [(doc_id, reference_spans(text)) for doc_id, text, *_ in rows]
    )


def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark):
    runs = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000,
        "a." * 100_000,
        "(" * 200_000,
        "+1" + " " * 200_000,
    ]
    actual = collect_spans(
        documents(
            spark,
            [(doc_id, f"{run}, ann@mail.invalid") for doc_id, run in enumerate(runs)],
        )
    )
    assert_same_rows(
        actual,
        [
            (doc_id, [("email", len(run) + 2, len(run) + 18)])
            for doc_id, run in enumerate(runs)
        ],
    )


@pytest.mark.parametrize(("rounds", "small_tables"), [(1, True), (3, False)])
def test_bootstrapping_discovers_new_identifiers_and_cues_from_seeds(
    spark, request, rounds, small_tables
):
    if not small_tables:
        request.getfixturevalue("without_broadcasts")
    seeds = [f"Ring me on: +1 (555) 555-01{i:02}" for i in range(30)]
    first_hop = [
        f"{cue} 555-014{i}" for i in range(6) for cue in ("ring me on", "PAGER #")
    ]
    second_hop = ["pager QX-99817"]
    stopword_phrases = [f"the 10.0.0.{i} and the rest of the day" for i in range(9)]
    phrases = [
        *seeds,
        *first_hop,
        *second_hop,
        *stopword_phrases,
        "the 1234567th",
        "part AB-77012",
    ]
    texts = [
        f"{generate_text(i, 5)} {phrase}. {generate_text(i, 5)}"
        for i, phrase in enumerate(phrases)
    ]

    actual = collect_spans(
        documents(spark, list(enumerate(texts))), pii.BootstrapConfig(rounds=rounds)
    )
    discovered = [
        texts[doc][start:end]
        for doc, spans in actual
        for kind, start, end in spans
        if kind == pii.DISCOVERED_KIND
    ]
    assert sorted(discovered) == sorted(
        phrase.split()[-1] for phrase in first_hop + second_hop * (rounds > 1)
    )
    assert all(
        set(reference_spans(texts[doc_id])) <= set(spans) for doc_id, spans in actual
    )


def test_labelled_credential_is_detected_in_other_documents(spark):
    rows = [
        (1, "🎈 Password=made-up-4711 and on"),
        (2, "it was made-up-4711."),
        (3, "a password is not made-up-4712"),
    ]
    expected = [(1, [("identifier", 11, 23)]), (2, [("identifier", 7, 19)]), (3, [])]
    assert_same_rows(collect_spans(documents(spark, rows)), expected)


def collect_discovered_pii(spark, texts):
    rows = sorted(collect_spans(documents(spark, list(enumerate(texts)))))
    return [
        [
            texts[doc][start:end]
            for kind, start, end in spans
            if kind == pii.DISCOVERED_KIND
        ]
        for doc, spans in rows
    ]


def test_each_seed_counts_once_towards_cue_support(spark):
    seeds = [f"contact {name}@mail.invalid" for name in "abcdefghijklmnopqrstuvwxyz"]
    # Both numbers match as a phone and a card but count once each, and two seeds are too few to learn a cue.
    overlapping = ["dial +30569309025904", "dial +38520000023237", "dial QX-99818"]
    actual = collect_discovered_pii(
        spark, ["contact QX-99817", "contact q7", *seeds, *overlapping]
    )
    assert actual[:2] == [["QX-99817"], ["q7"]] and not any(actual[2:])


def test_labelled_credential_is_fully_matched_regardless_of_length_or_digits(spark):
    # All credentials are synthetic.
    key = "0a1b" * 32
    signed_token = f"eyJ0{'made' * 20}.up-_9x._not--real"
    expected = {
        f'token = "{key}" and on': [key],
        f"it was {key}.": [key],
        f"🎈 token {signed_token}, and on": [signed_token],
        "note: password madeup2.": ["madeup2"],
        "password: made-up": ["made-up"],
        "login: password=m@de!up": ["m@de!up"],
        '{"api_key": "all made up!"}': ["all made up!"],
        "token 7": ["7"],
        "7 made-up days": [],
        "a token. 7 days": [],
        "the password is long": [],
        "password: ann@mail.invalid": [],
    }
    assert (
        dict(zip(expected, collect_discovered_pii(spark, list(expected)))) == expected
    )


def test_confidence_propagates_until_convergence(spark):
    hops = [("token", "badge", 500), ("badge", "locker", 50), ("locker", "pager", 5)]
    chain = [
        " ".join(f"{cue} QX-{size}-{n:03}" for cue in cues for n in range(size))
        for *cues, size in hops
    ]
    assert collect_discovered_pii(spark, ["pager ZZ-99817", *chain])[0] == ["ZZ-99817"]


def test_empty_input_returns_no_rows(no_docs):
    assert pii.find_spans(no_docs).isEmpty()
