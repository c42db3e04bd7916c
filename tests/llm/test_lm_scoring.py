"""Test the attention model against a per-token reference and numerical gradients, and test scoring on held-out text."""

import math
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from orderlens.llm import lm_scoring
from orderlens.llm.attention import AttentionModel, ModelConfig, Vocabulary
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


@pytest.fixture
def model():
    """A small model with random parameters in double precision."""
    small_model = AttentionModel(
        Vocabulary(np.array([9.0, 0, 50, 3, 3, 1, 7, 0, 2]), 3), ModelConfig(4, 6, 4, 3)
    )
    small_model.parameters = np.random.default_rng(0).normal(
        0, 0.5, small_model.parameters.size
    )
    return small_model


@pytest.fixture
def one_epoch(monkeypatch):
    monkeypatch.setattr(lm_scoring, "_MOST_EPOCHS", 1)


def predict_probabilities(model, texts, *args):
    return model.chances(
        *model.runs(np.concatenate(texts), np.array([len(text) for text in texts])),
        *args,
    )


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def reference_probability(model, prefix, token):
    layers = model._layers(model.parameters)
    vocabulary = model.vocabulary
    reversed_window = layers.embedding[[*[vocabulary.padding] * 5, *prefix][:-6:-1]]
    context = (
        softmax(reversed_window @ (reversed_window[0] @ layers.query) + layers.nearness)
        @ reversed_window
    )
    hidden = np.maximum(
        layers.hidden @ np.append(reversed_window[0], context)
        + layers.hidden_bias[:, 0],
        0,
    )
    hidden[-1] = 1
    token_class = vocabulary.class_of[token]
    start, stop = vocabulary.class_starts[token_class : token_class + 2]
    class_logits, token_logits = np.split(
        layers.output @ hidden, [len(vocabulary.class_starts) - 1]
    )
    return (
        softmax(class_logits)[token_class]
        * softmax(token_logits[start:stop])[token - start]
    )


def test_windowed_probabilities_match_per_token_reference(model):
    texts = [
        np.random.default_rng(length).integers(0, 8, length)
        for length in (1, 1300, 3, 499)
    ]
    expected = [
        reference_probability(model, text[:index], token)
        for text in texts
        for index, token in enumerate(text)
    ]
    assert predict_probabilities(model, texts) == pytest.approx(expected)


def test_next_token_probabilities_sum_to_one(model):
    assert sum(
        predict_probabilities(model, [[3, 1, 4, token]])[-1] for token in range(8)
    ) == pytest.approx(1)


def test_softmax_is_numerically_stable_for_large_logits(model):
    model._layers(model.parameters).output[1, -1] += 1000
    probabilities = np.array(
        [predict_probabilities(model, [[token]]).item() for token in range(8)]
    )
    assert (
        probabilities.sum()
        == pytest.approx(1)
        == probabilities[model.vocabulary.class_of[:8] == 1].sum()
    )


def test_gradients_match_finite_differences(model):
    texts = [np.random.default_rng(length).integers(0, 8, length) for length in (30, 7)]
    gradient, output_gradient, numerical_gradient = np.zeros((3, model.parameters.size))
    predict_probabilities(model, texts, gradient)
    predict_probabilities(model, texts, output_gradient, True)
    for index in range(model.parameters.size):
        for step in (1e-6, -1e-6):
            model.parameters[index] += step
            numerical_gradient[index] -= np.log(
                predict_probabilities(model, texts)
            ).sum() / (2 * step)
            model.parameters[index] -= step
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)
    assert model._layers(output_gradient).output == pytest.approx(
        model._layers(gradient).output
    )
    assert not model._layers(output_gradient).embedding.any()


def test_gradients_handle_odd_layer_sizes_and_overwrite_stale_values(model):
    odd_sized_model = AttentionModel(model.vocabulary, ModelConfig(3, 5, 2, 3))
    odd_sized_model.parameters, direction = np.random.default_rng(0).normal(
        0, 0.5, (2, odd_sized_model.parameters.size)
    )
    gradient = np.ones_like(direction)
    texts = [[3, 1, 4, 1, 3, 3]]
    initial_log_prob = np.log(
        predict_probabilities(odd_sized_model, texts, gradient)
    ).sum()
    odd_sized_model.parameters += 1e-7 * direction
    assert (
        initial_log_prob - np.log(predict_probabilities(odd_sized_model, texts)).sum()
    ) / 1e-7 == pytest.approx(gradient @ direction, abs=1e-4)


def test_attention_does_not_exponentiate_masked_logits(model, monkeypatch):
    inputs, targets = model.runs(np.arange(2000) % 8, np.array([2000]))
    original_exp, exp_sizes = np.exp, []
    monkeypatch.setattr(
        np,
        "exp",
        lambda logits, **kwargs: exp_sizes.append(logits.size)
        or original_exp(logits, **kwargs),
    )
    model.chances(inputs, targets)
    assert 0 < sum(exp_sizes) <= inputs.size * (model.shape.stride + 1)


def brute_force_base_scores(rows, is_held_out):
    tokenized = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text, *_ in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized:
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score


def test_edge_case_rows_get_exact_unigram_scores_and_finite_model_scores(
    odd_docs, one_epoch
):
    scored = lm_scoring.score_documents(odd_docs, col("doc_id").isin(2, 7)).collect()
    assert_same_rows(
        [row[:-1] for row in scored],
        brute_force_base_scores(EDGE_CASE_ROWS, lambda doc_id: doc_id in (2, 7)),
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_rare_word_join_matches_brute_force(
    spark, monkeypatch, one_epoch, without_broadcasts
):
    monkeypatch.setattr(lm_scoring, "COMMON_SHARE", 0.01)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id)} {'long' * 10} {'unseen ' * (doc_id % 3 == 0)}",
        )
        for doc_id in range(40)
    ]
    scored = lm_scoring.score_documents(documents(spark, rows), col("doc_id") % 3 == 0)
    assert_same_rows(
        scored.select(*BASE_COLUMNS),
        brute_force_base_scores(rows, lambda doc_id: doc_id % 3 == 0),
    )


def test_attention_learns_dependencies_on_earlier_words(spark):
    def generate_sentences(seed, pairs):
        return " ".join(
            f"{name} has a {noun}"
            for name, noun in random.Random(seed).choices(pairs, k=100)
        )

    names = ["tom", "ann", "max", "sue"]
    nouns = ["dog", "cat", "car", "hat"]
    training_pairs = list(zip(names, nouns))
    swapped_pairs = list(zip(names, nouns[::-1]))
    rows = [
        (doc_id, generate_sentences(doc_id, training_pairs))
        for doc_id in range(-1, 400)
    ] + [(-2, generate_sentences(-1, swapped_pairs))]
    scored = lm_scoring.score_documents(
        documents(spark, rows).coalesce(1), col("doc_id") < 0
    )
    swapped, correct = scored.filter("held_out").orderBy("doc_id").collect()
    assert correct.score > 0.3 * correct.base_score
    assert swapped.score < 2 * correct.score and swapped.base_score == pytest.approx(
        correct.base_score, rel=0.01
    )


@pytest.mark.parametrize("lots", [range(64), [63]], ids=["all_lots", "last_lot"])
def test_single_epoch_trains_all_layers_on_every_bucket(spark, one_epoch, lots):
    # Each bucket spans several training steps, because a new model's first step only updates the output layer.
    rows = [
        (bucket, np.tile(np.uint8([2 * bucket, 2 * bucket + 1]), 13_000).tobytes())
        for bucket in lots
    ]
    training_df = spark.createDataFrame(rows, "first_lot int, subwords binary")
    trained = lm_scoring._train_model(
        training_df, SimpleNamespace(size=128), ModelConfig()
    )
    updated = trained._layers(
        np.abs(
            trained.parameters
            - AttentionModel(trained.vocabulary, ModelConfig()).parameters
        )
        > 1e-4
    )
    assert all(layer.any() for layer in vars(updated).values())
    assert updated.embedding[: trained.vocabulary.unseen].any(axis=1).sum() == 2 * len(
        lots
    )


def test_subword_distribution_is_uniform_without_training_data(spark, no_docs):
    (row,) = lm_scoring.score_documents(
        documents(spark, [(1, "the cat")]), lit(True)
    ).collect()
    assert row == (1, True, 3, 0, 0, 0.0, pytest.approx(-3 * math.log10(50_257)))
    assert lm_scoring.score_documents(no_docs, lit(False)).isEmpty()
