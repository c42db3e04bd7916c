"""Exact deduplication using content-defined chunking.

Text is split wherever a rolling hash of the last eight bytes falls below a threshold, so identical passages produce
identical chunks regardless of position. Each task's distinct chunks are shuffled once to verify, byte for byte, that
no chunk ids collide. Each text is then represented by its *manifest* (the ``recipe`` column), the ordered list of its
chunk ids, and equal manifests imply equal texts. Full documents are never shuffled.

Texts are compared after ASCII lowercasing. Null and empty texts are considered equal.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from orderlens.llm.arrays import from_bytes, slice_text_batches, to_bytes
from orderlens.llm.corpus import (
    KEY_TYPE,
    document_key,
    filter_selected_documents,
    sanitized_text,
)
from orderlens.operators.joins import join_lookup
from orderlens.sources.scratch import materialize

CHUNK_BYTES = 2048
_WINDOW_BYTES = 8
_ID_BYTES = 16
_SEEDS = 8
# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_FACTOR = 0x9E3779B97F4A7C15


def chunk_id(chunk: bytes, seed: int) -> bytes:
    """Hash a chunk to a candidate id, without checking for collisions."""
    return xxhash.xxh3_128_digest(chunk, seed)


def _chunk_offsets(
    data: np.ndarray, text_offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return boundaries for chunks of 1/8 to 8 times ``chunk_bytes``. A text's last chunk may be shorter."""
    windows = np.ndarray(max(len(data) - _WINDOW_BYTES + 1, 0), "<u8", data, strides=1)
    candidates = (
        np.flatnonzero(windows * np.uint64(_HASH_FACTOR) < 2**64 // chunk_bytes)
        + _WINDOW_BYTES
    )
    candidates = np.append(candidates, np.iinfo(np.int64).max)
    min_size = max(chunk_bytes // 8, _WINDOW_BYTES)
    max_size = chunk_bytes * 8
    offsets = [0]
    for end in text_offsets[1:].tolist():
        while offsets[-1] < end:
            offsets.append(
                min(
                    candidates[candidates.searchsorted(offsets[-1] + min_size)],
                    offsets[-1] + max_size,
                    end,
                )
            )
    return np.array(offsets, np.int64)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        data, offsets = to_bytes(pc.ascii_lower(batch["text"]))
        chunks = from_bytes(
            data, _chunk_offsets(data, offsets, chunk_bytes), pa.large_binary()
        ).unique()
        ids = pa.array(
            [chunk_id(chunk, seed) for chunk in chunks.to_pylist()], pa.binary()
        )
        yield pa.record_batch({"chunk_id": ids, "chunk": chunks.cast(pa.binary())})


def _manifest_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        data, offsets = to_bytes(pc.ascii_lower(batch["text"]))
        boundaries = _chunk_offsets(data, offsets, chunk_bytes)
        ids = b"".join(
            chunk_id(chunk, seed)
            for chunk in from_bytes(data, boundaries, pa.large_binary()).to_pylist()
        )
        manifests = from_bytes(
            np.frombuffer(ids, np.uint8),
            boundaries.searchsorted(offsets) * _ID_BYTES,
            pa.large_binary(),
        )
        digests = [
            hashlib.sha256(text).hexdigest() for text in np.split(data, offsets[1:-1])
        ]
        yield pa.record_batch(
            {
                "document": batch["document"],
                "recipe": manifests.cast("binary"),
                "text_sha256": digests,
            }
        )


def distinct_chunks(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, seed: int = 0
) -> DataFrame:
    """Return each distinct ``chunk`` of the lowercased texts with its 16-byte ``chunk_id``."""
    chunk_fn = partial(_chunk_batches, chunk_bytes=chunk_bytes, seed=seed)
    return (
        docs.select(sanitized_text())
        .mapInArrow(chunk_fn, "chunk_id binary, chunk binary")
        .distinct()
    )


def build_chunk_manifests(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, seed: int = 0
) -> DataFrame:
    """Return each row's ``document`` key, ``recipe`` (concatenated chunk ids) and lowercased text's ``text_sha256``."""
    manifest_fn = partial(_manifest_batches, chunk_bytes=chunk_bytes, seed=seed)
    keyed_docs = docs.select(document_key().alias("document"), sanitized_text())
    return keyed_docs.mapInArrow(
        manifest_fn, f"document {KEY_TYPE}, recipe binary, text_sha256 string"
    )


def find_collision_free_seed(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> int:
    """Return the first hash seed that produces no chunk id collisions for these documents."""
    for seed in range(_SEEDS):
        if (
            not distinct_chunks(docs, chunk_bytes, seed)
            .groupBy("chunk_id")
            .count()
            .filter("count > 1")
            .count()
        ):
            return seed
    raise RuntimeError(f"chunk identifiers collide under {_SEEDS} different seeds")


def _with_duplicate_groups(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    manifests = materialize(
        build_chunk_manifests(
            docs, chunk_bytes, find_collision_free_seed(docs, chunk_bytes)
        )
    )
    groups = manifests.groupBy("recipe").agg(
        F.max("document").alias("keeper"), count("*").alias("group_size")
    )
    return join_lookup(
        manifests,
        materialize(groups.filter("group_size > 1")),
        ["recipe"],
        "group_size",
        "left",
    ).select(
        "document",
        coalesce("keeper", "document").alias("keeper"),
        coalesce("group_size", lit(1)).alias("group_size"),
        "text_sha256",
    )


def find_duplicate_groups(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Each duplicate group keeps its largest ``doc_id``; null ids sort lowest. Duplicate rows each count toward
    ``group_size`` and produce identical output rows.
    """
    return _with_duplicate_groups(docs, chunk_bytes).select(
        "document.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        col("document.doc_id").eqNullSafe(col("keeper.doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Deduplicate by text, keeping exactly one row per group (the largest ``doc_id``) with all its columns."""
    is_canonical = (col("document") == col("keeper")).alias("stays")
    return filter_selected_documents(
        docs, _with_duplicate_groups(docs, chunk_bytes).select("document", is_canonical)
    )
