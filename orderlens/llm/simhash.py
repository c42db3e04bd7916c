"""Near-duplicate detection: connected components of SimHash fingerprints linked by small Hamming distances.

Fingerprints are deduplicated first, so exact copies add no further work. Distinct fingerprints are paired on Golay-code
join keys (see ``golay``), then their distance is verified. Skewed keys are split into tiles across tasks, and each task
reduces its edges to a spanning forest, so neither per-task work nor the output is quadratic in a group's size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderlens.llm import golay
from orderlens.llm.arrays import concat_ranges, slice_bounds, slice_text_batches
from orderlens.llm.components import connected_components, build_spanning_stars
from orderlens.llm.corpus import (
    KEY_TYPE,
    document_key,
    filter_selected_documents,
    materialize_summary,
    sanitized_text,
)
from orderlens.operators.joins import join_lookup
from orderlens.sources.scratch import materialize

SHINGLE_WORDS = 4
TILE_SIDE = 1024
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_PAIR_BATCH_SIZE = 2**19


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash: a bit is set if it is set in the XXH64 of over half the text's word shingles.

    ASCII letters are lowercased. A text with too few words is one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``document`` key and ``fingerprint`` of each row."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            fingerprints = [
                compute_simhash(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    keyed_docs = docs.select(document_key().alias("document"), sanitized_text())
    return keyed_docs.mapInArrow(
        fingerprint_batches, f"document {KEY_TYPE}, fingerprint bigint"
    )


def _join_key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_indices, keys, is_home = golay.join_keys(fingerprints)
        yield pa.record_batch(
            {
                "key": keys.astype(np.int32),
                "fingerprint": fingerprints[row_indices],
                "is_home": is_home,
            }
        )


def _assign_tiles(distinct_fingerprints: DataFrame, tile_side: int) -> DataFrame:
    """Assign fingerprints to tiles so that every probe of a key shares a tile with every home fingerprint of that key.

    A skewed key's tiles form a grid. Each probe is replicated across one row, and each home entry across one column.
    """
    entries = distinct_fingerprints.mapInArrow(
        _join_key_batches, "key int, fingerprint bigint, is_home boolean"
    )
    key_counts = entries.groupBy("key").agg(
        F.count("*").alias("probes"), count_if("is_home").alias("homes")
    )
    # The rebalance hint keeps the aggregation spread over all partitions, although its result is written to few files.
    skewed_keys = materialize_summary(
        key_counts.filter(col("probes") > tile_side).hint("rebalance")
    )
    with_counts = join_lookup(entries, skewed_keys, ["key"], "probes", "left")
    num_rows, num_cols = (
        greatest(ceil(col(count_col) / tile_side), lit(1))
        for count_col in ("probes", "homes")
    )
    row_index, col_index = (
        pmod(xxhash64("fingerprint"), count) for count in (num_rows, num_cols)
    )
    # Negative steps enumerate the tiles in the fingerprint's column, and the others enumerate those in its row.
    steps = sequence(when(col("is_home"), -num_rows).otherwise(0), num_cols - 1)
    step = col("step")
    tile_index = when(step < 0, (-step - 1) * num_cols + col_index).otherwise(
        row_index * num_cols + step
    )
    return with_counts.withColumn("step", explode(steps)).select(
        xxhash64("key", tile_index).alias("tile"),
        (step < 0).alias("is_home"),
        "fingerprint",
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by tile so that no tile spans two batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = tiles.searchsorted(tiles[-1])
        yield batch.slice(0, last_tile_start)
        pending = [batch.slice(last_tile_start)]
    yield from pending


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        tiles, is_home, fingerprints = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        home_fingerprints = fingerprints[is_home]
        probe_fingerprints = fingerprints[~is_home]
        home_starts, home_ends = (
            tiles[is_home].searchsorted(tiles[~is_home], side)
            for side in ("left", "right")
        )
        candidate_counts = home_ends - home_starts
        for start, end in slice_bounds(candidate_counts, _PAIR_BATCH_SIZE):
            left = np.repeat(probe_fingerprints[start:end], candidate_counts[start:end])
            right = home_fingerprints[
                concat_ranges(home_starts[start:end], candidate_counts[start:end])
            ]
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            ) & (left != right)
            if is_match.any():
                high, low = build_spanning_stars(
                    np.stack([left[is_match], right[is_match]])
                )
                yield pa.record_batch({"high": high, "low": low})


def fingerprint_components(
    distinct_fingerprints: DataFrame,
    max_distance: int = golay.MAX_DISTANCE,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Label each distinct ``fingerprint`` that has a near match with the lowest fingerprint in its ``component``."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"the keys are certain to find distances up to {golay.MAX_DISTANCE} only"
        )
    tiles = (
        _assign_tiles(distinct_fingerprints.select("fingerprint"), tile_side)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    edges = tiles.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance),
        "high bigint, low bigint",
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and ``leader``, the key of its component's representative."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = struct(col("document.doc_id").isNull().alias("has_no_id"), "document")
    per_fingerprint = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("rows")
    )
    distinct = materialize_summary(per_fingerprint)
    with_components = distinct.join(
        fingerprint_components(distinct, max_distance), "fingerprint", "left"
    )
    duplicates = with_components.filter("component IS NOT NULL OR rows > 1")
    members = materialize_summary(
        duplicates.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = members.groupBy("component").agg(
        F.min("first")["document"].alias("leader"), F.count("*").alias("size")
    )
    lookup = join_lookup(
        members, materialize_summary(representatives), ["component"], "size"
    ).select("fingerprint", "leader", "rows")
    return join_lookup(
        fingerprints, materialize_summary(lookup), ["fingerprint"], "rows", "left"
    ).select("document", "fingerprint", coalesce("leader", "document").alias("leader"))


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Return each input row's ``doc_id``, hex ``fingerprint`` and ``component_id``, the smallest id in its component.

    Texts without words have fingerprint zero and are matched like any other. Duplicate rows get the same result. A row
    with a null id can connect other rows, but represents its component only if no member has an id.
    """
    return _with_representatives(docs, shingle_words, max_distance).select(
        "document.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest ``doc_id``, preserving all its columns."""
    is_representative = (col("document") == col("leader")).alias("stays")
    return filter_selected_documents(
        docs,
        _with_representatives(docs, shingle_words, max_distance).select(
            "document", is_representative
        ),
    )
