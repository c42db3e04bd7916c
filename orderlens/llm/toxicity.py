"""A toxicity classifier trained with positive-unlabelled (PU) learning, which needs no examples labelled as clean.

Unlabelled text is a mixture with a known fraction, the *prior*, of toxic text. The loss on clean text can therefore be
estimated as the loss on unlabelled text minus the prior times the loss on toxic text. Overfitting drives this estimate
below zero, so the non-negative risk estimator of Kiryo et al. corrects it whenever it becomes negative.

The model is linear in term *strengths* (capped term frequencies), where a term is a word or a word prefix. Strength
saturates at one occurrence per 200 words or three in total, so a toxic passage is not diluted in a long text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, log

from orderlens.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    split_words,
    slice_text_batches,
    to_bytes,
)
from orderlens.llm.classifiers import (
    SampleLimit,
    sample_texts,
    build_text_index,
    with_labels,
    with_scores,
)
from orderlens.llm.corpus import coalesce_summary
from orderlens.llm.optimizer import Adam, sigmoid
from orderlens.sources.scratch import Scratch

THRESHOLD = 0.5
SAMPLE_LIMIT = SampleLimit(texts=30_000, text_bytes=96 * 2**20)
MAX_TERMS = 2**15
_PREFIX_LENGTHS = range(3, 9)
_FULL_STRENGTH_WORDS = 200
_FULL_STRENGTH_COUNT = 3
_STEPS, _RATE, _DECAY = 400, 0.05, 1e-5
# Treat non-alphanumeric ASCII bytes as word separators.
_BYTE_TRANSLATION_TABLE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)],
    np.uint8,
)


class SparseFeatures(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format."""

    text: np.ndarray
    term: np.ndarray
    strength: np.ndarray

    def margins(self, weights: np.ndarray, num_texts: int) -> np.ndarray:
        """Return the weighted sum of term strengths for each text."""
        return np.bincount(self.text, weights[self.term] * self.strength, num_texts)


def _words_and_prefixes(words: pa.Array) -> list[pa.Array]:
    """Return the lowercased words, then their prefixes of each length, ending in ``*`` or null if a word is shorter."""
    words = pc.utf8_trim(pc.utf8_lower(words.cast(pa.string())), "«»‘’‚“”„¡¿…–—")
    word_lengths = pc.utf8_length(words)
    eligible_by_size = {
        size: pc.if_else(pc.greater_equal(word_lengths, size), words, None)
        for size in _PREFIX_LENGTHS
    }
    prefixes = (
        pc.utf8_slice_codeunits(eligible_words, 0, size)
        for size, eligible_words in eligible_by_size.items()
    )
    return [
        words,
        *(pc.binary_join_element_wise(prefix, "*", "") for prefix in prefixes),
    ]


def extract_term_features(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, SparseFeatures]:
    """Return the ``terms`` (by default, all that occur) and their strengths in the texts, sorted by text."""
    data, offsets = to_bytes(texts)
    words, word_indices, text_indices = split_words(
        from_bytes(_BYTE_TRANSLATION_TABLE.take(data), offsets, pa.large_string())
    )
    forms = _words_and_prefixes(words)
    terms = pa.concat_arrays(forms).drop_null().unique() if terms is None else terms
    term_lookup = (
        pc.index_in(pa.concat_arrays(forms), value_set=terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(forms), -1)
    )
    has_term = (term_lookup >= 0).any(axis=0).take(word_indices)
    term_ids = term_lookup[:, word_indices[has_term]]
    pairs, counts = np.unique(
        (text_indices[has_term].astype(np.int64) << 32 | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    saturation_counts = (np.bincount(text_indices) / _FULL_STRENGTH_WORDS).clip(
        1, _FULL_STRENGTH_COUNT
    )[pairs >> 32]
    return terms, SparseFeatures(
        pairs >> 32, pairs.astype(np.int32), np.minimum(counts / saturation_counts, 1)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """The selected ``terms``, their ``weights``, and the ``bias``: the log odds of a text containing none of them."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each text, where higher means more likely toxic."""
        _, features = extract_term_features(texts, self.terms)
        return sigmoid(self.bias + features.margins(self.weights, len(texts)))

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the toxicity score to ``docs`` as ``output_col``. Null and empty texts are scored by the bias alone."""
        return with_scores(docs, self.probabilities, output_col)


def _term_total_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        terms, features = extract_term_features(batch["text"])
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[features.text]
        totals = (
            np.bincount(features.term, features.strength * mask, len(terms))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            [terms, *(total.astype(float) for total in totals)],
            ["term", "toxic", "unlabelled"],
        )


def _select_discriminative_terms(
    sample: DataFrame, num_toxic: int, num_unlabelled: int, max_terms: int
) -> pa.Array:
    """Select terms over twice as strong in toxic texts whose likelihood ratio exceeds the BIC threshold."""
    partial_totals = sample.mapInArrow(
        _term_total_batches, "term string, toxic double, unlabelled double"
    )
    totals = partial_totals.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled")
    )
    observed = col("toxic")
    expected = (col("unlabelled") + 1) * num_toxic / (num_unlabelled + 1)
    log_likelihood_ratio = F.round(
        observed * log(observed / expected) - observed + expected, 6
    ).alias("surprise")
    candidate_terms = totals.filter(observed > 2 * expected).select(
        "term", log_likelihood_ratio
    )
    significant_terms = candidate_terms.filter(
        col("surprise") > math.log(num_toxic + num_unlabelled) / 2
    )
    return (
        significant_terms.orderBy(desc("surprise"), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .combine_chunks()
    )


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], terms: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        _, features = extract_term_features(batch["text"], terms)
        offsets = lengths_to_offsets(np.bincount(features.text, minlength=len(batch)))
        lists = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (features.term, features.strength)
        )
        yield pa.record_batch(
            [batch["lot"], batch["is_toxic"], *lists],
            ["lot", "is_toxic", "terms", "strengths"],
        )


def fit_non_negative_risk(
    features: SparseFeatures, is_toxic: np.ndarray, terms: int, prior: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimize non-negative risk under sigmoid loss. Texts not ``is_toxic`` are unlabelled."""
    toxic_weights, unlabelled_weights = (
        mask / max(mask.sum(), 1) for mask in (is_toxic, ~is_toxic)
    )
    clean_weights = unlabelled_weights - prior * toxic_weights
    parameters = np.append(np.zeros(terms), math.log(prior / (1 - prior)))
    weights = parameters[:-1]
    optimizer = Adam(parameters, _RATE)
    for _ in range(_STEPS):
        probabilities = sigmoid(
            parameters[-1] + features.margins(weights, len(is_toxic))
        )
        clean_risk = clean_weights @ probabilities
        loss_weights = (
            clean_weights - prior * toxic_weights if clean_risk >= 0 else -clean_weights
        )
        margin_grads = loss_weights * probabilities * (1 - probabilities)
        weight_grads = (
            np.bincount(
                features.term, margin_grads[features.text] * features.strength, terms
            )
            + _DECAY * weights
        )
        optimizer.step(np.append(weight_grads, margin_grads.sum()))
        # Keep weights non-negative so that padding a text with harmless words cannot cancel out toxic terms.
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    prior: float | None = None,
    sample_limit: SampleLimit = SAMPLE_LIMIT,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train on a sample of the ``docs`` labelled 1 and a sample of all ``docs``, each capped by ``sample_limit``.

    ``prior`` is the fraction of toxic documents. It defaults to the smoothed positive rate in ``labels``, which is the
    only use of 0 labels; set it if the labels are not a random sample. The model uses the sample's ``max_terms`` most
    discriminative terms. With no confirmed toxic text, all scores are equal and below 0.5.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("the prior must lie strictly between 0 and 1")
    index = build_text_index(docs)
    labelled = with_labels(index, labels, label_col)
    prior = (
        prior
        or labelled.agg((count_if(col("label") == 1) + 0.5) / (count("*") + 2)).first()[
            0
        ]
    )
    sample = coalesce_summary(
        sample_texts(
            docs,
            {"toxic": labelled.filter("label = 1"), "unlabelled": index},
            sample_limit,
        )
    )
    with Scratch(docs.sparkSession) as scratch:
        sample = scratch.keep(
            sample.select(
                "lot", "text", (col("class_name") == "toxic").alias("is_toxic")
            )
        )
        num_toxic, num_texts = sample.agg(count_if("is_toxic"), count("*")).first()
        terms = _select_discriminative_terms(
            sample, max(num_toxic, 1), num_texts - num_toxic, max_terms
        )
        schema = (
            "lot bigint, is_toxic boolean, terms array<int>, strengths array<double>"
        )
        rows = sample.mapInArrow(
            partial(_featurize_batches, terms=terms), schema
        ).toArrow()
    rows = rows.sort_by([("lot", "ascending"), ("is_toxic", "ascending")])
    coo_arrays = (
        pc.list_parent_indices(rows["terms"]),
        pc.list_flatten(rows["terms"]),
        pc.list_flatten(rows["strengths"]),
    )
    features = SparseFeatures(*(array.to_numpy() for array in coo_arrays))
    return ToxicityModel(
        terms,
        *fit_non_negative_risk(
            features, rows["is_toxic"].to_numpy(), len(terms), prior
        ),
    )
