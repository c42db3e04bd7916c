"""Test the quality and toxicity classifiers on held-out text. All low-quality texts and insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import classifiers, quality, toxicity
from orderlens.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows, collect_column
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

INSULTS = ("grumphead", "snorgle", "Snorgles!", "“blighter”")


def labels(spark, rows):
    return create_small_dataframe(
        spark, [(*row, row[1]) for row in rows], "doc_id bigint, quality int, toxic int"
    )


def make_quality_sample(doc_id):
    words = generate_text(doc_id, 40 + doc_id % 200).split()
    low_quality_texts = [
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * len(words)),
    ]
    return low_quality_texts[doc_id % 3] if doc_id % 4 == 0 else " ".join(words)


def make_toxicity_sample(doc_id):
    insults = random.Random(doc_id).choices(INSULTS, k=2) if doc_id % 8 == 0 else []
    return " ".join([generate_text(doc_id), *insults, generate_text(-doc_id)])


@pytest.fixture(scope="module")
def quality_model(spark):
    docs = documents(
        spark, [(doc_id, make_quality_sample(doc_id)) for doc_id in range(400)]
    )
    return quality.train_quality_model(
        docs, labels(spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)])
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    """Train on positive-unlabeled data: a third of the toxic texts are labeled, and there are no negative labels."""
    docs = documents(
        spark, [(doc_id, make_toxicity_sample(doc_id)) for doc_id in range(800)]
    )
    positive_labels = labels(spark, [(doc_id, 1) for doc_id in range(0, 800, 24)])
    return toxicity.train_toxicity_model(docs, positive_labels, prior=1 / 8)


def test_quality_model_classifies_held_out_texts_of_any_length(quality_model):
    doc_ids = range(1000, 1200)
    scores = quality_model.probabilities(
        pa.array([make_quality_sample(doc_id) for doc_id in doc_ids])
    )
    assert (
        np.mean((scores >= quality.THRESHOLD) == [doc_id % 4 > 0 for doc_id in doc_ids])
        >= 0.97
    )
    long_good = generate_text(1, 50_000)
    long_bad_with_good_prefix = generate_text(1, 2000) + generate_text(
        2, 50_000
    ).replace(" ", "$$$ ")
    assert quality_model.probabilities(
        pa.array([long_good, long_bad_with_good_prefix])
    ).round().tolist() == [1, 0]


def test_toxicity_model_learns_without_negative_labels(toxicity_model):
    doc_ids = range(1000, 1400)
    scores = toxicity_model.probabilities(
        pa.array([make_toxicity_sample(doc_id) for doc_id in doc_ids])
    )
    assert (scores >= toxicity.THRESHOLD).tolist() == [
        doc_id % 8 == 0 for doc_id in doc_ids
    ]
    long_clean = generate_text(1, 50_000)
    long_scores = toxicity_model.probabilities(
        pa.array([long_clean, f"{long_clean} SNORGLE, grumphead, snorgle!"])
    )
    assert long_scores.round().tolist() == [0, 1]


def test_non_negative_risk_correction_prevents_overfitting_to_positives():
    one_hot_features = toxicity.SparseFeatures(
        np.arange(200), np.arange(200), np.ones(200)
    )
    is_toxic = np.arange(200) < 50
    weights, bias = toxicity.fit_non_negative_risk(
        one_hot_features, is_toxic, 200, prior=0.3
    )
    probabilities = 1 / (1 + np.exp(-bias - weights))
    assert (
        probabilities[~is_toxic].mean() - 0.3 * probabilities[is_toxic].mean() > -0.03
    )


@pytest.mark.parametrize("name", ["quality_model", "toxicity_model"])
def test_scores_every_edge_case_row_using_only_its_text(
    request, name, odd_docs, no_docs
):
    model = request.getfixturevalue(name)
    expected = [
        (doc_id, model.probabilities(pa.array([text or ""])).item())
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert all(0 <= score <= 1 for _, score in expected)
    assert_same_rows(model.score(odd_docs).select("doc_id", "score"), expected)
    assert model.score(no_docs).isEmpty()


def test_quality_filter_preserves_columns_and_duplicates(quality_model, odd_docs):
    filtered = quality_model.keep_good(odd_docs)
    assert filtered.columns == odd_docs.columns and set(
        collect_column(filtered, "score")
    ) == {"in the way"}
    assert collect_column(filtered, "doc_id").count(4) == 2


@pytest.mark.parametrize(
    "known",
    [
        [],
        [(4, 1), (4, 1), (5, 1), (1, 1), (6, 0), (6, 1), (7, None), (None, 0), (8, 7)],
    ],
)
def test_training_handles_missing_and_invalid_labels(spark, odd_docs, known):
    texts = pa.array(["", generate_text(0)])
    quality_scores = quality.train_quality_model(
        odd_docs, labels(spark, known)
    ).probabilities(texts)
    toxicity_scores = toxicity.train_toxicity_model(
        odd_docs, labels(spark, known)
    ).probabilities(texts)
    assert (quality_scores >= quality.THRESHOLD).all()
    assert (
        np.isfinite(toxicity_scores).all()
        if known
        else (toxicity_scores < toxicity.THRESHOLD).all()
    )


def test_training_handles_empty_input(spark, no_docs):
    assert (
        toxicity.train_toxicity_model(no_docs, labels(spark, [(1, 1)])).probabilities(
            pa.array(["text"])
        )
        < 0.5
    )


@pytest.mark.parametrize(("bound", "size"), [((7, 10**6), 7), ((100, 1000), 10)])
def test_sampling_respects_limits_and_deduplicates_texts(spark, bound, size):
    docs = documents(spark, [(doc_id, f"{doc_id % 50:0100}") for doc_id in range(200)])
    sample = classifiers.sample_texts(
        docs,
        {"all": classifiers.build_text_index(docs)},
        classifiers.SampleLimit(*bound),
    )
    texts = collect_column(sample, "text")
    assert len(texts) == len(set(texts)) == size
