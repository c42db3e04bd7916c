"""Build a training mix that gives each source its target share of words, in shuffled, evenly sized shards.

Each source's documents are shuffled with a seed and repeated over epochs until the source's target is reached.
That stream is split into equal-sized blocks, which gives the source's exact block quota. ``shard_tree`` distributes
the quotas across shards, a permutation maps blocks to shard slots, and each shard shuffles its own rows.
There is no global sort of documents and no Python code runs on executors.

Documents are never split, so a source misses its target by at most half a document. Documents without words are not
sampled. A null source is treated as a regular source, and duplicate rows and null ids as regular documents. Both
extreme skew (one source holds nearly all documents) and high cardinality (one source per document) are supported.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    sqrt,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from orderlens.llm.corpus import (
    WORD_PATTERN,
    document_key,
    filter_selected_documents,
    materialize_with_metric,
    materialize_summary,
    unique_column_name,
    sanitized_text,
)
from orderlens.llm.shard_tree import assign_slots_to_shards
from orderlens.operators.joins import join_lookup
from orderlens.sources.scratch import materialize

# A prime larger than any block quota, so multiplying by it modulo the quota permutes a source's blocks.
_PRIME = 2**31 - 1


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a training mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned round-robin
    to the sources in code point order, nulls last. The mix size is ``share`` times the corpus word count. No source is
    read more than ``max_epochs`` times; any shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: float = 3.0
    block_words: int = 2**14
    shard_words: int = 2**20
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix, without the document text.

    ``documents`` has one ``row`` number per input row, with ``doc_id``, ``size``, ``source_size`` and ``target``.
    ``draws`` has one record per sampled copy of a ``row``, with its ``shard`` and ``place``, the in-shard sort key.
    Both include the ``document`` key for joining back to the input.
    """

    documents: DataFrame
    draws: DataFrame


def _source_key() -> Column:
    """Return a non-null key for the source that sorts null sources last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _row_key() -> Column:
    return document_key().withField("source_hash", xxhash64(_source_key()))


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            (col("source_number") % len(weights)).cast("int")
        ]
    weight_cases = (
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return coalesce(*weight_cases, lit(0.0))


def _index_sources(doc_sizes: DataFrame) -> DataFrame:
    """Compute each source's ``rows``, ``source_size`` and ``source_number``, its index in code point order.

    Sources are range-partitioned and numbered per partition. Only the per-partition counts go through a single task.
    """
    totals = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    position_columns = {
        "range": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    sorted_sources = materialize(
        totals.orderBy("source_key").withColumns(position_columns)
    )
    partition_stats = sorted_sources.groupBy("range").agg(
        count("*").alias("sources"), F.min("serial").alias("first_serial")
    )
    offset = (
        F.sum("sources").over(Window.orderBy("range"))
        - col("sources")
        - col("first_serial")
    )
    with_offsets = sorted_sources.join(
        broadcast(partition_stats.select("range", offset.alias("shift"))), "range"
    )
    return with_offsets.select(
        *totals.columns, (col("serial") + col("shift")).alias("source_number")
    )


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Solve for words per unit of weight by water-filling: redistribute shortfalls until no more sources are exhausted.

    This is Newton's method on a concave function, so the pass count is logarithmic in the range of sizes and weights.
    """
    words_per_weight = 0.0
    while True:
        is_exhausted = col("supply") < col("weight") * words_per_weight
        remaining_words = F.sum("source_size") * float(share) - F.sum(
            when(is_exhausted, col("supply")).otherwise(0)
        )
        next_estimate = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_exhausted, col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` word count and its quota of ``blocks``."""
    allocation_columns = {
        "weight": _source_weight(config.weights),
        "supply": col("source_size") * float(config.max_epochs),
    }
    sources = materialize(_index_sources(doc_sizes).withColumns(allocation_columns))
    target = least(
        "supply", col("weight") * _solve_words_per_weight(sources, config.share)
    )
    block_quota = ceil(target / config.block_words).alias("blocks")
    return sources.select(
        "source_key",
        "source_number",
        "rows",
        "source_size",
        target.alias("target"),
        block_quota,
    )


def _with_shuffled_position(documents: DataFrame, seed: int) -> DataFrame:
    """Add ``middle``, the word offset of each document's midpoint in a seeded shuffle of its source.

    The running sum over a source of n rows uses sqrt(n) buckets, so no window partition far exceeds sqrt(n) rows.
    """
    shuffle_key = xxhash64(lit(seed), "document")
    bucketed = documents.withColumn("bucket", pmod(shuffle_key, ceil(sqrt("rows"))))
    bucket_totals = bucketed.groupBy("source_number", "bucket").agg(
        F.sum("size").alias("words")
    )
    bucket_start = F.sum("words").over(
        Window.partitionBy("source_number").orderBy("bucket")
    ) - col("words")
    bucket_offsets = bucket_totals.select(
        "source_number", "bucket", bucket_start.alias("start")
    )
    bucket_window = Window.partitionBy("source_number", "bucket").orderBy(
        shuffle_key, "document", "row"
    )
    midpoint = col("start") + F.sum("size").over(bucket_window) - col("size") / 2
    return bucketed.join(bucket_offsets, ["source_number", "bucket"]).withColumn(
        "middle", midpoint
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan how often each row of ``docs`` is sampled, by ``source`` and word count, and assign each copy to a shard."""
    doc_sizes = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            _row_key().alias("document"),
            _source_key().alias("source_key"),
            col("source").cast("string").alias("source"),
            regexp_count(sanitized_text(), lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
        )
    )
    sources, total_words = materialize_with_metric(
        _source_targets(doc_sizes, config), F.sum(ceil("target"))
    )
    documents = join_lookup(doc_sizes, sources, ["source_key"], "rows")
    shuffled = _with_shuffled_position(documents.filter("size > 0"), config.seed)
    epochs = sequence(lit(0), lit(math.ceil(config.max_epochs)))
    word_offset = col("epoch") * col("source_size") + col("middle")
    copies = shuffled.withColumn("epoch", explode(epochs)).filter(
        word_offset < col("target")
    )
    slot_offset = pmod(xxhash64(lit(config.seed), "source_number"), lit(_PRIME))
    slot = try_mod(
        floor(word_offset / config.block_words) * _PRIME + slot_offset, col("blocks")
    )
    slot_assignments = materialize(
        assign_slots_to_shards(
            sources, max(math.ceil(total_words / config.shard_words), 1), config.seed
        )
    )
    sort_key = xxhash64(lit(config.seed), "source_number", word_offset).alias("place")
    draws = copies.withColumn("slot", slot).join(
        slot_assignments, ["source_number", "slot"]
    )
    return MixPlan(
        documents.select(
            "row", "document", "document.doc_id", "size", "source_size", "target"
        ),
        draws.select("row", "document", "shard", sort_key),
    )


def sampled_word_counts(plan: MixPlan) -> DataFrame:
    """Return each input row's ``doc_id``, ``size``, ``source_size``, source ``target`` and sampled words, ``taken``."""
    copy_counts = plan.draws.groupBy("row").agg(count("shard").alias("copies"))
    sampled_words = (col("size") * coalesce("copies", lit(0))).alias("taken")
    return plan.documents.join(copy_counts, "row", "left").select(
        "doc_id", "size", "source_size", "target", sampled_words
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, shard_column: str | None = None
) -> DataFrame:
    """Return the rows of ``docs``, repeated once per draw, partitioned by shard and shuffled within each shard.

    If ``shard_column`` is given, the shard number is added under that name, replacing any existing column.
    """
    key_col, shard_id_col, sort_col = (
        unique_column_name(docs, name) for name in ("document", "mix_shard", "place")
    )
    plan = plan_mix(docs, config)
    draws = materialize_summary(
        plan.draws.drop("row").toDF(key_col, shard_id_col, sort_col)
    )
    # Duplicate rows share a join key. Deduplicate them first, or each would match every draw and fan out the join.
    deduplicated = filter_selected_documents(
        docs, plan.documents.select("document", lit(True).alias("stays")), _row_key
    )
    sampled = (
        deduplicated.withColumn(key_col, _row_key()).join(draws, key_col).drop(key_col)
    )
    mixed = (
        sampled.repartition(shard_id_col)
        .sortWithinPartitions(shard_id_col, sort_col)
        .drop(sort_col)
    )
    if shard_column is None:
        return mixed.drop(shard_id_col)
    return (
        mixed.withColumn(sort_col, col(shard_id_col))
        .drop(shard_id_col, shard_column)
        .withColumnRenamed(sort_col, shard_column)
    )
