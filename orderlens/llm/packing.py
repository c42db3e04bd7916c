"""Pack documents into fixed-capacity training sequences using hierarchical best-fit bin packing.

Pieces are distributed across groups of bounded size, and each group is packed with best-fit decreasing. Nearly full
bins are final. Underfull bins become the items of the next round, which merges several groups, and this repeats up a
tree until one group remains. Only item ids and lengths are shuffled between rounds.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
)

from orderlens.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from orderlens.llm.corpus import (
    document_id,
    materialize_with_metric,
    unique_column_name,
    sanitized_text,
)
from orderlens.llm.subwords import SharedTokenizer, resolve_tokenizer_path
from orderlens.sources.scratch import materialize

CAPACITY = 2048
_SLICE_BYTES = 2**22


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer: SharedTokenizer,
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        token_ids, offsets = tokenizer.encoder().encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_index = np.repeat(np.arange(len(batch)), piece_counts)
        piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = (
            token_counts[doc_index]
            - (piece_counts[doc_index] - 1 - piece_index) * capacity
        )
        start = np.maximum(end - capacity, 0)
        piece_tokens = from_bytes(
            token_ids.view(np.uint8),
            lengths_to_offsets(end - start) * token_ids.itemsize,
            pa.large_binary(),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": piece_tokens.cast(pa.binary()),
            }
        )


def split_into_token_pieces(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers). All pieces except a document's first are full. Null or empty text yields one piece
    containing ``end_id``. Duplicate rows and rows with a null id are processed normally.
    """
    tokenizer = SharedTokenizer(
        docs.sparkSession, tokenizer_path or resolve_tokenizer_path("byte_bpe_50k.json")
    )
    tokenize = partial(
        _tokenize_batches, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(document_id(), sanitized_text()).mapInArrow(tokenize, schema)


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item to the fullest bin it fits in. Return bin ids (each bin's first item index) and offsets."""
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets = [], []
    for item_index, length in enumerate(lengths):
        best_fit_index = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(best_fit_index)
            if best_fit_index < len(open_bins)
            else (capacity, item_index)
        )
        if length > free_space:
            raise ValueError(
                f"a piece of {length} tokens exceeds the capacity of {capacity}"
            )
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return np.array(bin_ids), np.array(offsets)


def _pack_groups(
    items: DataFrame, capacity: int, nearly_full: float, passed_up: int
) -> DataFrame:
    """Run one packing round. A bin promoted to the next round stores its length in its first item's ``residual``."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = group["length"].to_numpy()
        bin_ids, offsets = pack_best_fit(lengths.tolist(), capacity)
        bin_lengths = np.bincount(bin_ids, lengths, len(lengths)).astype(np.int64)
        underfull_bins = np.flatnonzero(
            (bin_lengths > 0) & (bin_lengths < nearly_full * capacity)
        )
        is_final = np.ones(len(lengths), bool)
        is_final[
            underfull_bins[
                np.argsort(bin_lengths[underfull_bins], kind="stable")[:passed_up]
            ]
        ] = False
        placement_columns = {
            "bin": group["item"].take(bin_ids),
            "offset": offsets,
            "residual": pa.array(bin_lengths, mask=is_final),
        }
        return pa.table(
            {"group": group["group"], "item": group["item"], **placement_columns}
        )

    schema = "group bigint, item bigint, bin bigint, offset bigint, residual bigint"
    return materialize(items.groupBy("group").applyInArrow(pack_group, schema))


def _resolve_placements(rounds: list[DataFrame]) -> DataFrame:
    """Resolve each first-round item to its final bin, summing its offsets across rounds."""
    placements = rounds[-1].select("item", "bin", "offset")
    for previous_round in reversed(rounds[:-1]):
        parent_placements = placements.toDF("bin", "outer_bin", "outer_offset")
        placements = previous_round.join(parent_placements, "bin", "left").select(
            "item",
            coalesce("outer_bin", "bin").alias("bin"),
            (col("offset") + coalesce("outer_offset", lit(0))).alias("offset"),
        )
    return placements


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    group_items: int = 2**14,
    fan_in: int = 16,
    nearly_full: float = 0.99,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in it, based on its ``length`` (1 to ``capacity`` tokens).

    Existing columns with those two names are replaced; others are preserved. Each task packs about ``group_items``
    items, and ``fan_in`` groups are merged in the next round. A bin is final once its fill ratio hits ``nearly_full``.
    To bound group size, each group promotes only its ``group_items / fan_in`` emptiest bins and emits the rest as is.
    Best fit leaves at most one bin half empty, so the emitted bins could not have been merged with each other.
    """
    if not 2 <= fan_in <= group_items:
        raise ValueError("fan_in must lie between 2 and group_items")
    item_col = unique_column_name(pieces, "item")
    indexed = pieces.drop("sequence_id", "offset").withColumn(
        item_col, monotonically_increasing_id()
    )
    materialized, num_pieces = materialize_with_metric(indexed, count("*"))
    num_groups = max(math.ceil(num_pieces / group_items), 1)
    pack_round = partial(
        _pack_groups,
        capacity=capacity,
        nearly_full=nearly_full,
        passed_up=group_items // fan_in,
    )
    # Assign sorted pieces round-robin so every group gets the same length distribution.
    group_id = pmod(
        monotonically_increasing_id() + F.hash(spark_partition_id()), lit(num_groups)
    )
    items = (
        materialized.select(item_col, col("length").cast("bigint"))
        .sortWithinPartitions("length", item_col)
        .select(group_id, "*")
    )
    rounds = [pack_round(items.toDF("group", "item", "length"))]
    while num_groups > 1:
        num_groups = math.ceil(num_groups / fan_in)
        items = (
            rounds[-1]
            .filter(col("residual").isNotNull())
            .select(col("group") % num_groups, "bin", "residual")
        )
        rounds.append(pack_round(items.toDF("group", "item", "length")))
    return materialized.join(
        _resolve_placements(rounds).toDF(item_col, "sequence_id", "offset"), item_col
    ).drop(item_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with its ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
