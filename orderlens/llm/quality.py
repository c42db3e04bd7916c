"""A compression-based text quality classifier.

One Zstandard dictionary is trained on text labelled good and one on text labelled bad. A document is compressed with
each, in segments short enough for the dictionary to matter at any document length. Logistic regression converts the
bytes saved by the good dictionary, per byte of text, into a probability.

A dictionary overfits its training texts, so the model uses two-fold cross-fitting: each fold trains its own pair, the
regression is fitted on out-of-fold savings, and new texts are scored on the mean features of both pairs.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlens.llm.classifiers import (
    SampleLimit,
    sample_texts,
    build_text_index,
    with_labels,
    with_scores,
)
from orderlens.llm.corpus import unique_column_name
from orderlens.llm.optimizer import sigmoid

THRESHOLD = 0.7
SAMPLE_LIMIT = SampleLimit(texts=4000, text_bytes=16 * 2**20)
DICTIONARY_BYTES = 2**17
_SEGMENT_BYTES, _SNIPPET_BYTES = 1024, 200
_COMPRESSION_LEVEL = 3
# At this length, a text's own savings and the short-text baseline are weighted equally.
_SHRINKAGE_BYTES = 256
_RIDGE_PENALTY = 0.01
# Prior log odds when the labels are uninformative: just high enough to pass the threshold.
_PRIOR_STRENGTH = 1.0


def _split_segments(text: bytes) -> list[bytes]:
    return [
        text[start : start + _SEGMENT_BYTES]
        for start in range(0, len(text), _SEGMENT_BYTES)
    ]


def _train_dictionary(texts: pa.Array, dict_size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to evenly spaced snippets if there is too little text."""
    segments = [
        segment
        for text in texts.cast(pa.binary()).to_pylist()
        for segment in _split_segments(text)
    ]
    if min(dict_size, sum(map(len, segments))) < 16 * _SEGMENT_BYTES:
        content = b"".join(segments)
        starts = np.linspace(
            0, len(content), dict_size // _SNIPPET_BYTES, endpoint=False, dtype=int
        )
        return b"".join(content[start : start + _SNIPPET_BYTES] for start in starts)
    return zstandard.train_dictionary(
        dict_size, segments, k=_SNIPPET_BYTES, d=8, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
    return np.array(
        [
            sum(map(len, map(compressor.compress, _split_segments(text))))
            for text in texts
        ],
        float,
    )


def _fit_logistic_regression(features: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit with damped Newton steps from zero. The ridge penalty keeps the weights finite for separable classes."""
    weights = np.zeros(features.shape[1])
    ridge = _RIDGE_PENALTY * np.eye(features.shape[1])
    for _ in range(100):
        probabilities = sigmoid(_PRIOR_STRENGTH + features @ weights)
        hessian = features.T * (probabilities * (1 - probabilities)) @ features + ridge
        weights -= 0.5 * np.linalg.solve(
            hessian, features.T @ (probabilities - is_good) + ridge @ weights
        )
    return weights


class DictionaryPair(NamedTuple):
    """Dictionaries for good and bad text. They are the same size, or the larger would compress every text better."""

    good: bytes
    bad: bytes

    @classmethod
    def built_from(cls, good_texts: pa.Array, bad_texts: pa.Array) -> "DictionaryPair":
        """Train a dictionary pair on the given good and bad texts."""
        dict_size = min(DICTIONARY_BYTES, good_texts.nbytes // 2, bad_texts.nbytes // 2)
        return cls(
            _train_dictionary(good_texts, dict_size),
            _train_dictionary(bad_texts, dict_size),
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return three features per text: percentage saved, long-text weight and short-text weight."""
        encoded = texts.cast(pa.binary()).to_pylist()
        bytes_saved = _compressed_sizes(encoded, self.bad) - _compressed_sizes(
            encoded, self.good
        )
        lengths = pc.binary_length(texts).to_numpy()
        raw_features = np.column_stack(
            [100 * bytes_saved, lengths, np.full(len(lengths), _SHRINKAGE_BYTES)]
        )
        return raw_features / (lengths + _SHRINKAGE_BYTES)[:, None]


@dataclass(frozen=True)
class QualityModel:
    """Dictionary pairs and the logistic regression weights that map their features to a probability."""

    pairs: list[DictionaryPair]
    calibration: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good. Empty texts get the short-text baseline."""
        features = np.mean([pair.evidence(texts) for pair in self.pairs], axis=0)
        return sigmoid(_PRIOR_STRENGTH + features @ self.calibration)

    def score(self, docs: DataFrame, score_col: str = "score") -> DataFrame:
        """Return ``docs`` with the quality probability added as ``score_col``."""
        return with_scores(docs, self.probabilities, score_col)

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows scoring at least ``threshold``, unchanged. Duplicate rows are kept or dropped together."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .filter(col(score_col) >= threshold)
            .drop(score_col)
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_limit: SampleLimit = SAMPLE_LIMIT,
) -> QualityModel:
    """Train on a sample of the ``docs`` that ``labels`` marks 1 (good) or 0 (bad), up to ``sample_limit`` per class.

    With no labelled text, every text passes. With only one class, scores are biased towards that class.
    """
    labelled = with_labels(build_text_index(docs), labels, label_col)
    classes = {
        "good": labelled.filter("label = 1"),
        "bad": labelled.filter("label = 0"),
    }
    sample = (
        sample_texts(docs, classes, sample_limit)
        .toArrow()
        .sort_by([("class_name", "ascending"), ("lot", "ascending")])
    )
    texts = sample["text"].combine_chunks()
    is_good = pc.equal(sample["class_name"], "good").to_numpy()
    pairs, features = [], np.zeros((len(texts), 3))
    for fold in (0, 1):
        train_mask = np.arange(len(texts)) % 2 == fold
        pairs.append(
            DictionaryPair.built_from(
                texts.filter(train_mask & is_good), texts.filter(train_mask & ~is_good)
            )
        )
        features[~train_mask] = pairs[-1].evidence(texts.filter(~train_mask))
    return QualityModel(pairs, _fit_logistic_regression(features, is_good))
