"""A small causal self-attention model over subword ids, with backpropagation, in NumPy.

Text is processed in sliding windows of twice the stride with 50% overlap. A window predicts only its second half, so
each token is scored once, and a mask lets each position attend to itself and the previous ``stride`` positions. Scores
are therefore independent of window alignment. There is one head, so the key projection is folded into the query
projection and the value projection into the hidden layer, which takes the attention context and the current token. The
next token is predicted with a two-level hierarchical softmax: first its frequency class, then the token within that
class. This gives a normalized distribution and is far cheaper than a full softmax over the vocabulary.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderlens.llm.arrays import lengths_to_offsets

SEQUENCE_TOKENS = 512
_LOGIT_LIMIT = 30.0
# exp2 is faster than exp, so weights are scaled by log2(e) before their logits are exponentiated.
_LOG2_E = math.log2(math.e)


@dataclass(frozen=True)
class ModelConfig:
    """Hyperparameters: embedding size, hidden size, window stride (a divisor of 256) and number of classes."""

    width: int = 16
    hidden: int = 24
    stride: int = 8
    classes: int = 24


class Vocabulary:
    """Maps token ids to *symbols*: ranks by training ``counts``, then one for all unseen ids and one for padding."""

    def __init__(self, counts: np.ndarray, num_classes: int):
        seen_ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        self.unseen = len(seen_ids)
        self.padding = len(seen_ids) + 1
        self.unseen_ids = max(len(counts) - len(seen_ids), 1)
        self.symbol_of = np.full(len(counts), self.unseen, np.int32)
        self.symbol_of[seen_ids] = np.arange(len(seen_ids))
        self.counts = np.append(counts[seen_ids], 1 + np.count_nonzero(counts == 1))
        # Balancing classes by their sum of sqrt(count) minimizes the expected size of the second softmax.
        sqrt_counts = np.sqrt(self.counts)
        bins = (sqrt_counts.cumsum() - sqrt_counts) * num_classes // sqrt_counts.sum()
        _, class_ids, class_sizes = np.unique(
            bins, return_inverse=True, return_counts=True
        )
        self.class_starts = lengths_to_offsets(class_sizes)
        self.class_of = np.append(class_ids, len(class_sizes)).astype(np.uint16)


class _SoftmaxBlock(NamedTuple):
    """One softmax in the hierarchy: its level (``step``; 0: class, 1: symbol), output layer rows and token range."""

    step: int
    outputs: slice
    tokens: slice


class _HierarchicalSoftmax:
    """Two-level softmax for targets sorted by class. ``chances`` holds the target probabilities, one row per level.

    Exponentiated logits are retained only when ``training``. Otherwise blocks can reuse memory that stays in CPU cache.
    """

    def __init__(
        self,
        output: np.ndarray,
        hidden: np.ndarray,
        targets: np.ndarray,
        vocabulary: Vocabulary,
        training: bool,
    ):
        starts = vocabulary.class_starts
        num_classes = len(vocabulary.class_starts) - 1
        bounds = vocabulary.class_of.take(targets).searchsorted(
            np.arange(num_classes + 1, dtype=np.uint16)
        )
        spans = zip(
            pairwise((num_classes + starts).tolist()), pairwise(bounds.tolist())
        )
        self._blocks = [_SoftmaxBlock(0, slice(num_classes), slice(None))]
        self._blocks += [
            _SoftmaxBlock(1, slice(*outputs), slice(*tokens))
            for outputs, tokens in spans
        ]
        # Compute each target's index into the flattened logits of its two blocks.
        sizes = np.diff(bounds)
        positions = np.arange(len(targets))
        offsets = targets * np.repeat(sizes, sizes) - np.repeat(
            starts[:-1] * sizes + bounds[:-1], sizes
        )
        self._cells = (
            np.repeat(np.arange(num_classes) * len(targets), sizes) + positions,
            offsets + positions,
        )
        # Subtracting each block's first logit leaves the probabilities unchanged and keeps every denominator >= 1.
        block_starts = np.append(0, num_classes + starts)
        self._output = output
        self._hidden = hidden
        self._learns = training
        self._weights = np.repeat(
            -output[block_starts[:-1]], np.diff(block_starts), axis=0
        )
        self._weights += output
        self._weights *= _LOG2_E
        # Subtracting each token's max logit costs two more passes, so do it only if a denominator nears overflow.
        with np.errstate(over="ignore", invalid="ignore"):
            self._evaluate(shifted=False)
        if not self._totals.max(initial=1) < 1e30:
            self._evaluate(shifted=True)

    def _evaluate(self, shifted: bool) -> None:
        weights, ones, self._odds = self._weights, np.ones_like(self._output[:, 0]), []
        self.chances, self._totals = np.empty(
            (2, 2, self._hidden.shape[1]), weights.dtype
        )
        for level, outputs, tokens in self._blocks:
            scores = weights[outputs] @ self._hidden[:, tokens]
            if shifted:
                scores -= scores.max(axis=0)
            np.exp2(scores, out=scores)
            if self._learns:
                self._odds.append(scores)
            np.dot(ones[outputs], scores, out=self._totals[level, tokens])
            self.chances[level, tokens] = scores.take(self._cells[level][tokens])
        self.chances /= self._totals

    def backward(
        self, grad_weights: np.ndarray, grad_hidden: np.ndarray | None
    ) -> None:
        """Write the output layer's gradient to ``grad_weights`` and, if given, each level's to ``grad_hidden``."""
        inverse_totals = 1 / self._totals
        grad_targets = self.chances - 1
        for (level, outputs, tokens), grad_logits in zip(self._blocks, self._odds):
            grad_logits *= inverse_totals[level, tokens]
            grad_logits.ravel()[self._cells[level][tokens]] = grad_targets[
                level, tokens
            ]
            np.matmul(grad_logits, self._hidden[:, tokens].T, out=grad_weights[outputs])
            if grad_hidden is not None:
                np.matmul(
                    self._output[outputs].T,
                    grad_logits,
                    out=grad_hidden[level, :, tokens],
                )


def _sliding_windows(matrix: np.ndarray, stride: int, axis: int) -> np.ndarray:
    """Return a view of half-overlapping windows along ``axis``, with dimensions (window, feature, position)."""
    position_stride = matrix.strides[axis]
    feature_stride = matrix.strides[1 - axis]
    shape = (matrix.shape[axis] // stride - 1, matrix.shape[1 - axis], 2 * stride)
    return np.ndarray(
        shape,
        matrix.dtype,
        matrix,
        strides=(stride * position_stride, feature_stride, position_stride),
    )


def _skewed_view(rows: np.ndarray, stride: int) -> np.ndarray:
    """View per-position rows as one matrix per window, with a column for each token in the window.

    Each input row has one extra element, so it starts one column further right: at the first token it can attend to.
    """
    num_windows = len(rows) // stride
    return rows.reshape(num_windows, -1)[:, :-stride].reshape(
        num_windows, -1, 2 * stride
    )


def _band(queries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the unmasked query-key dot products of all windows, with one row per distance in descending order."""
    num_windows, stride, _ = queries.shape
    products = np.empty((num_windows * stride, 2 * stride + 1), queries.dtype)
    np.matmul(queries, keys, out=_skewed_view(products, stride))
    return products[:, : stride + 1].T.copy()


def _band_to_masked_matrices(band: np.ndarray) -> np.ndarray:
    """Expand a ``_band`` result into one matrix per window, with zeros at masked positions."""
    stride = len(band) - 1
    rows = np.zeros((band.shape[1], 2 * stride + 1), band.dtype)
    rows[:, : stride + 1] = band.T
    return _skewed_view(rows, stride)


class _WindowedAttention:
    """Masked attention, vectorized over all windows of a sequence. Writes its output to ``context[stride:]``.

    The softmax is computed over unmasked positions only.
    """

    def __init__(
        self,
        layers: SimpleNamespace,
        symbols: np.ndarray,
        embedded: np.ndarray,
        context: np.ndarray,
    ):
        stride = len(layers.nearness) - 1
        embed_dim = embedded.shape[1]
        distance = stride + np.arange(stride)[:, None] - np.arange(2 * stride)
        mask = (distance >= 0) & (distance <= stride)
        self._layers = layers
        self._distance = distance * mask
        self._current = embedded[stride:]
        # A query depends only on its token, so compute it once per unique symbol.
        unique_symbols = np.flatnonzero(np.bincount(symbols))
        queries = np.empty_like(layers.embedding)
        queries[unique_symbols] = (
            layers.embedding.take(unique_symbols, axis=0) @ layers.query
        )
        self._queries = queries.take(symbols[stride:], axis=0).reshape(
            -1, stride, embed_dim
        )
        self._keys = _sliding_windows(embedded.T.copy(), stride, 1)
        self._values = _sliding_windows(embedded, stride, 0).mT
        attn_weights = _band(self._queries, self._keys)
        np.exp(
            attn_weights.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=attn_weights),
            out=attn_weights,
        )
        attn_weights *= np.exp(layers.nearness)[::-1, None]
        attn_weights /= attn_weights.sum(axis=0)
        self._band = attn_weights
        self._shares = _band_to_masked_matrices(attn_weights)
        np.matmul(
            self._shares,
            self._values,
            out=context[stride:].reshape(self._queries.shape),
        )

    def backward(
        self, grad_current: np.ndarray, grad_context: np.ndarray, grads: SimpleNamespace
    ) -> np.ndarray:
        """Write this layer's parameter gradients to ``grads`` and return the gradient for the input embeddings."""
        num_windows, stride, embed_dim = self._queries.shape
        grad_context = grad_context.reshape(self._queries.shape)
        grad_band = _band(grad_context, self._keys)
        grad_band *= self._band
        grad_band -= self._band * grad_band.sum(axis=0)
        grad_logits = _band_to_masked_matrices(grad_band)
        grad_queries = (grad_logits @ self._values).reshape(-1, embed_dim)
        grads.nearness[:] = np.bincount(
            self._distance.ravel(), grad_logits.sum(axis=0).ravel()
        )
        grads.query[:] = self._current.T @ grad_queries
        grad_windows = grad_logits.mT @ self._queries
        grad_windows += self._shares.mT @ grad_context
        grad_embedded = np.zeros(
            (num_windows + 1, stride, embed_dim), grad_windows.dtype
        )
        np.add(
            grad_queries @ self._layers.query.T,
            grad_current,
            out=grad_embedded[1:].reshape(-1, embed_dim),
        )
        grad_embedded[:-1] += grad_windows[:, :stride]
        grad_embedded[1:] += grad_windows[:, stride:]
        return grad_embedded.reshape(-1, embed_dim)


def _backprop_hidden(
    layers: SimpleNamespace,
    grad_hidden: np.ndarray,
    hidden: np.ndarray,
    features: np.ndarray,
    grads: SimpleNamespace,
) -> np.ndarray:
    """Write the hidden layer's gradients to ``grads``. Return its input gradient, plus a zero row for padding."""
    grad_hidden *= hidden > 0
    grad_hidden[-1] = 0
    grads.hidden[:] = grad_hidden @ features
    grads.hidden_bias[:, 0] = grad_hidden.sum(axis=1)
    grad_features = np.empty((len(features) + 1, features.shape[1]), hidden.dtype)
    grad_features[-1] = 0
    np.matmul(grad_hidden.T, layers.hidden, out=grad_features[:-1])
    return grad_features


class AttentionModel:
    """Language model with ``parameters`` in one flat array, output layer last. Initialized as a unigram model."""

    def __init__(self, vocabulary: Vocabulary, config: ModelConfig, seed: int = 0):
        self.vocabulary, self.shape = vocabulary, config
        self._sizes = {
            "embedding": (vocabulary.padding + 1, config.width),
            "query": (config.width, config.width),
            "nearness": (config.stride + 1,),
            "hidden": (config.hidden, 2 * config.width),
            "hidden_bias": (config.hidden, 1),
            # One row per class, followed by one row per symbol.
            "output": (
                len(vocabulary.class_starts) - 1 + vocabulary.padding,
                config.hidden,
            ),
        }
        self.parameters = np.zeros(
            sum(map(math.prod, self._sizes.values())), np.float32
        )
        layers = self._layers(self.parameters)
        rng = np.random.default_rng(seed)
        for layer, std in (
            (layers.embedding, 0.5),
            (layers.query, 0.05),
            (layers.hidden, 0.2),
        ):
            layer[:] = rng.normal(0, std, layer.shape)
        layers.nearness[:] = -np.abs(np.arange(config.stride + 1) - 1)
        class_counts = np.add.reduceat(vocabulary.counts, vocabulary.class_starts[:-1])
        within_class_probs = vocabulary.counts / class_counts[vocabulary.class_of[:-1]]
        layers.output[:, -1] = np.log(
            np.append(class_counts / class_counts.sum(), within_class_probs)
        )

    def _layers(self, flat: np.ndarray) -> SimpleNamespace:
        bounds = pairwise(accumulate(map(math.prod, self._sizes.values()), initial=0))
        layout = zip(self._sizes.items(), bounds)
        return SimpleNamespace(
            **{
                name: flat[start:stop].reshape(shape)
                for (name, shape), (start, stop) in layout
            }
        )

    def runs(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pack texts of the given lengths into input and target sequences. Every symbol is a target once, in order.

        Texts are left-padded so attention never crosses text boundaries. Sequences overlap by ``stride`` context tokens.
        """
        stride = self.shape.stride
        padding = self.vocabulary.padding
        segment_lengths = np.column_stack([np.full_like(lengths, stride + 1), lengths])
        step = SEQUENCE_TOKENS - stride
        is_text = np.tile([False, True], len(lengths)).repeat(segment_lengths.ravel())
        stream = np.full(
            len(is_text) // step * step + SEQUENCE_TOKENS + 1, padding, np.int32
        )
        stream[: len(is_text)][is_text] = symbols
        sequences = sliding_window_view(stream, SEQUENCE_TOKENS + 1)[::step]
        targets = sequences[:, 1:].copy()
        targets[:, :stride] = padding
        return sequences[:, :-1], targets

    def chances(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        gradient: np.ndarray | None = None,
        output_only: bool = False,
    ) -> np.ndarray:
        """Return the probability of each non-padding target in a batch of sequences from ``runs``.

        If ``gradient`` is given, it is filled with the gradient of the summed negative log-likelihood: for all
        layers, or for just the output layer if ``output_only`` is set.
        """
        layers = self._layers(self.parameters)
        grads = None if gradient is None else self._layers(gradient)
        inputs = inputs.ravel()
        targets = targets.ravel()[self.shape.stride :]
        is_scored = targets != self.vocabulary.padding
        class_order = np.argsort(self.vocabulary.class_of.take(targets), kind="stable")[
            : np.count_nonzero(is_scored)
        ]

        activations = np.empty(
            (2, len(inputs), self.shape.width), self.parameters.dtype
        )
        symbols = inputs.astype(np.intp)
        training = grads is not None
        attention = _WindowedAttention(
            layers,
            symbols,
            layers.embedding.take(symbols, 0, activations[0], "clip"),
            activations[1],
        )
        row_indices = np.column_stack(
            [
                class_order + self.shape.stride,
                class_order + (len(inputs) + self.shape.stride),
            ]
        )
        features = (
            activations.reshape(-1, self.shape.width)
            .take(row_indices, axis=0)
            .reshape(-1, 2 * self.shape.width)
        )
        hidden = layers.hidden @ features.T
        hidden += layers.hidden_bias
        hidden.clip(0, np.inf, out=hidden)
        # Fix the last hidden unit at 1 to provide the output layer's bias term.
        hidden[-1] = 1
        softmax = _HierarchicalSoftmax(
            layers.output, hidden, targets.take(class_order), self.vocabulary, training
        )
        probs = np.empty(len(targets), hidden.dtype)
        probs[class_order] = softmax.chances[0] * softmax.chances[1]

        if training and output_only:
            softmax.backward(grads.output, None)
        elif training:
            grad_hidden = np.empty((2, *hidden.shape), hidden.dtype)
            softmax.backward(grads.output, grad_hidden)
            # Free arrays early so later allocations reuse their memory instead of requesting new pages.
            del softmax
            grad_features = _backprop_hidden(
                layers,
                np.add(*grad_hidden, out=grad_hidden[0]),
                hidden,
                features,
                grads,
            )
            del grad_hidden, hidden, features
            inverse_order = np.full(len(targets), len(class_order))
            inverse_order[class_order] = np.arange(len(class_order))
            grad_embedded = attention.backward(
                *np.hsplit(grad_features.take(inverse_order, axis=0), 2), grads
            )
            grads.embedding.T[:] = [
                np.bincount(symbols, column, len(grads.embedding))
                for column in grad_embedded.T
            ]
        return probs[is_scored]
