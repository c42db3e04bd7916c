"""Document-level language model scoring with a causal self-attention model and a unigram baseline.

Each text is treated as its ASCII-lowercased words followed by an end token. It is tokenized into subword ids once and
materialized. The attention model is then fit on all training documents by parameter averaging: in each round, every
task trains a local replica on its partition, and the updates are averaged with a Spark aggregation. Early rounds are
small so that the replicas' hidden units are aligned before they train independently for longer. Every training
document updates every layer, regardless of corpus size. Task retries are deterministic.
"""

import copy
import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from orderlens.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    lookup_indices,
    split_words,
    slice_text_batches,
    to_bytes,
)
from orderlens.llm.attention import AttentionModel, ModelConfig, Vocabulary
from orderlens.llm.corpus import document_id, sanitized_text
from orderlens.llm.optimizer import Adam
from orderlens.llm.subwords import SharedTokenizer, resolve_tokenizer_path
from orderlens.sources.scratch import materialize

# A word is common if its share of training tokens is at least COMMON_SHARE per _COMMON_BYTES of its length. This bounds
# both the total size of the common words, which are broadcast, and the frequency of each rare word, which is joined.
COMMON_SHARE = 2**-22
_COMMON_BYTES = 24
_SLICE_BYTES = 2**23
_RUNS_AT_ONCE = 24
_ENTRIES_PER_ROW = 32
_LOTS = 64
# Train for multiple epochs if the corpus has fewer subwords than this.
_ENOUGH_SUBWORDS, _MOST_EPOCHS = 2**22, 8


class _TrainingRound(NamedTuple):
    """Document hash buckets (``lots``), learning rate and batch size for one training round."""

    lots: range
    rate: float
    runs_per_step: int


_OPENING_ROUNDS = (
    _TrainingRound(range(0, 1), 0.02, 4),
    _TrainingRound(range(1, 4), 0.02, 8),
    _TrainingRound(range(4, 16), 0.01, 16),
)
_FURTHER_EPOCH = _TrainingRound(range(_LOTS), 0.01, 8)
_CLOSING_ROUND = _TrainingRound(range(16, _LOTS), 0.003, _RUNS_AT_ONCE)


def _token_id_dtype(tokenizer: SharedTokenizer) -> np.dtype:
    """Return the smallest dtype that fits all token ids, including the end token (id ``tokenizer.size``)."""
    return np.min_scalar_type(tokenizer.size).newbyteorder("<")


def _word_count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 2 * _SLICE_BYTES):
        counts = (
            pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
            .flatten()
            .value_counts()
        )
        yield pa.record_batch(counts.flatten(), ["word", "count"])


def word_counts(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each lowercased ``word``."""
    partial_counts = docs.select(sanitized_text()).mapInArrow(
        _word_count_batches, "word string, count bigint"
    )
    return (
        partial_counts.filter("word != ''")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: SharedTokenizer, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    common_words, common_log_counts = common.value
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words, word_indices, row_indices = split_words(pc.ascii_lower(batch["text"]))
        doc_lengths = np.bincount(row_indices, minlength=len(batch))
        log_counts = (
            np.append(common_log_counts, 0)
            .take(lookup_indices(words, common_words))
            .take(word_indices)
        )
        is_rare = log_counts == 0
        rare_offsets = lengths_to_offsets(
            np.bincount(row_indices[is_rare], minlength=len(batch))
        )
        ids, word_offsets = tokenizer.encoder().encode_words(
            pc.binary_join_element_wise("", words, " "), word_indices
        )
        offsets = word_offsets[lengths_to_offsets(doc_lengths)]
        ids = np.insert(
            ids.astype(_token_id_dtype(tokenizer)), offsets[1:], tokenizer.size
        )
        subwords = from_bytes(
            ids.view(np.uint8),
            (offsets + np.arange(len(offsets))) * ids.itemsize,
            pa.large_binary(),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "words": doc_lengths,
                "common_log": np.bincount(row_indices, log_counts, len(batch)).astype(
                    float
                ),
                "rare_words": pa.ListArray.from_arrays(
                    rare_offsets, words.take(word_indices[is_rare])
                ),
                "subwords": subwords.cast(pa.binary()),
            }
        )


def _encode_documents(
    docs: DataFrame, counts: DataFrame, is_common: Column, tokenizer: SharedTokenizer
) -> DataFrame:
    """Materialize each row's ``subwords``, sum of log10(count + 1) over common words, and ``rare_words`` to join later.

    Training rows are partitioned by their round's first bucket (``first_lot``), so each round scans only its own files.
    """
    common_counts = counts.filter(is_common).toArrow()
    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        (
            common_counts["word"].combine_chunks(),
            np.log10(common_counts["count"].to_numpy() + 1),
        )
    )
    schema = "doc_id bigint, held_out boolean, words bigint, common_log double, rare_words array<string>, subwords binary"
    encoded = docs.mapInArrow(
        partial(_encode_batches, tokenizer=tokenizer, common=common_broadcast), schema
    )
    bucket = pmod(xxhash64("doc_id", "words"), lit(_LOTS))
    starts = [
        training_round.lots.start
        for training_round in (*_OPENING_ROUNDS, _CLOSING_ROUND)
    ]
    derived_columns = {
        "row": monotonically_increasing_id(),
        "common_words": col("words") - F.size("rare_words"),
        "first_lot": when(
            ~col("held_out"),
            greatest(*(when(bucket >= start, start) for start in starts)),
        ),
    }
    return materialize(encoded.withColumns(derived_columns), partition_by="first_lot")


def _iter_token_slices(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[tuple]:
    """Yield each slice of encoded rows with its flattened subword ids and per-row token counts."""
    for batch in slice_text_batches(batches, column="subwords"):
        data, offsets = to_bytes(batch["subwords"])
        yield batch, data.view(id_type), np.diff(offsets) // id_type.itemsize


def _sum_partition_arrays(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Compute one array per partition and sum them element-wise, without collecting the individual arrays."""
    value_cols = [f"entry_{i}" for i in range(_ENTRIES_PER_ROW)]
    num_rows = math.ceil(size / _ENTRIES_PER_ROW)

    def compute_partition_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = np.pad(
            partition_fn(batches).astype(float), (0, num_rows * len(value_cols) - size)
        ).reshape(-1, num_rows)
        yield pa.record_batch([np.arange(num_rows), *columns], ["line", *value_cols])

    partials = rows.mapInArrow(
        compute_partition_rows,
        ", ".join(["line bigint", *(f"{name} double" for name in value_cols)]),
    )
    row_indices, *sums = (
        column.to_numpy()
        for column in partials.groupBy("line").sum(*value_cols).toArrow().columns
    )
    total = np.zeros((len(value_cols), num_rows))
    total[:, row_indices] = sums
    return total.ravel()[:size]


def _compute_weighted_update(
    batches: Iterator[pa.RecordBatch],
    start: AttentionModel,
    lesson: _TrainingRound,
    id_type: np.dtype,
) -> np.ndarray:
    """Train a replica on one partition. Return its parameter delta times its token count, with that count appended."""
    model = copy.deepcopy(start)
    rng = np.random.default_rng(0)
    token_count = 0
    optimizer = Adam(model.parameters, lesson.rate)
    gradient = np.zeros_like(model.parameters)
    for _, ids, lengths in _iter_token_slices(batches, id_type):
        inputs, targets = model.runs(model.vocabulary.symbol_of.take(ids), lengths)
        for minibatch in np.array_split(
            rng.permutation(len(inputs)), math.ceil(len(inputs) / lesson.runs_per_step)
        ):
            token_count += len(
                model.chances(inputs[minibatch], targets[minibatch], gradient)
            )
            optimizer.step(gradient)
    return (
        np.append((model.parameters - start.parameters).astype(float), 1) * token_count
    )


def _train_model(
    train_docs: DataFrame, tokenizer: SharedTokenizer, config: ModelConfig
) -> AttentionModel:
    id_type = _token_id_dtype(tokenizer)
    vocab_size = tokenizer.size + 1

    def count_token_ids(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        slice_counts = (
            np.bincount(ids, minlength=vocab_size)
            for _, ids, _ in _iter_token_slices(batches, id_type)
        )
        return sum(slice_counts, np.zeros(vocab_size))

    counts = _sum_partition_arrays(
        train_docs.select("subwords"), count_token_ids, vocab_size
    )
    model = AttentionModel(Vocabulary(counts, config.classes), config)
    if not counts.any():
        return model
    epochs = min(math.ceil(_ENOUGH_SUBWORDS / counts.sum()), _MOST_EPOCHS)
    for training_round in (
        *_OPENING_ROUNDS,
        *[_FURTHER_EPOCH] * (epochs - 1),
        _CLOSING_ROUND,
    ):
        rows = train_docs.filter(
            col("first_lot").between(training_round.lots[0], training_round.lots[-1])
        ).select("subwords")
        update_fn = partial(
            _compute_weighted_update,
            start=model,
            lesson=training_round,
            id_type=id_type,
        )
        total = _sum_partition_arrays(rows, update_fn, model.parameters.size + 1)
        model.parameters += total[:-1] / max(total[-1], 1)
    return model


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: AttentionModel, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch, ids, lengths in _iter_token_slices(batches, id_type):
        symbols = model.vocabulary.symbol_of.take(ids)
        inputs, targets = model.runs(symbols, lengths)
        minibatches = (
            slice(start, start + _RUNS_AT_ONCE)
            for start in range(0, len(inputs), _RUNS_AT_ONCE)
        )
        probs = np.concatenate(
            [
                model.chances(inputs[minibatch], targets[minibatch])
                for minibatch in minibatches
            ]
        )
        log_probs = np.log10(
            probs.clip(np.finfo(probs.dtype).tiny, 1, out=probs), out=probs
        )
        log_probs[symbols == model.vocabulary.unseen] -= math.log10(
            model.vocabulary.unseen_ids
        )
        scores = np.add.reduceat(log_probs, lengths_to_offsets(lengths)[:-1]).astype(
            float
        )
        yield batch.drop_columns("subwords").append_column("score", pa.array(scores))


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tokenizer_path: str | None = None,
    config: ModelConfig = ModelConfig(),
) -> DataFrame:
    """Train on rows where ``held_out`` is false or null, then score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words plus the end token), ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities of the text: ``base_score`` from a unigram model with add-one
    smoothing, and ``score`` from the attention model. Null or empty text consists of just the end token. Duplicate rows
    and rows with a null id are trained on and scored normally. With no training data, all subwords are equally likely.
    """
    tokenizer = SharedTokenizer(
        docs.sparkSession,
        tokenizer_path or resolve_tokenizer_path("byte_bpe_50k.tiktoken"),
    )
    docs = docs.select(
        document_id(), held_out.eqNullSafe(True).alias("held_out"), sanitized_text()
    )
    counts = materialize(word_counts(docs.filter("NOT held_out")))
    end_token_count = docs.filter("NOT held_out").count()
    distinct_words, total_words = counts.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    train_tokens = total_words + end_token_count
    distinct_tokens = distinct_words + bool(end_token_count)
    is_common = col("count") >= ceil(octet_length("word") / _COMMON_BYTES) * (
        train_tokens * COMMON_SHARE
    )
    encoded = _encode_documents(docs, counts, is_common, tokenizer)

    model = _train_model(encoded.filter("first_lot IS NOT NULL"), tokenizer, config)
    scoring_input = encoded.drop("rare_words", "first_lot")
    schema = scoring_input.drop("subwords").withColumn("score", lit(0.0)).schema
    scored = scoring_input.mapInArrow(
        partial(_score_batches, model=model, id_type=_token_id_dtype(tokenizer)), schema
    )

    rare_words = encoded.select("row", explode("rare_words").alias("word"))
    known_rare = rare_words.join(
        counts.filter(~is_common).hint("shuffle_hash"), "word"
    ).groupBy("row")
    rare_sums = known_rare.agg(
        count("*").alias("known_rare"), F.sum(log10(col("count") + 1)).alias("rare_log")
    )
    token_count = col("words") + 1
    log_counts = col("common_log") + col("rare_log") + math.log10(end_token_count + 1)
    return (
        scored.join(rare_sums, "row", "left")
        .fillna(0, ["known_rare", "rare_log"])
        .select(
            "doc_id",
            "held_out",
            token_count.alias("n_tokens"),
            (col("common_words") + col("known_rare") + int(end_token_count > 0)).alias(
                "n_known"
            ),
            lit(train_tokens).cast("bigint").alias("train_tokens"),
            (
                log_counts
                - token_count * math.log10(train_tokens + distinct_tokens + 1)
            ).alias("base_score"),
            "score",
        )
    )
