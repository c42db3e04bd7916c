"""Executor-side helpers for representing text and ragged lists as flat arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**21


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def slice_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ``(start, stop)`` slices that exceed ``target_size`` by less than their last item."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` bytes of ``column`` to bound a task's memory usage."""
    for batch in batches:
        for start, stop in slice_bounds(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, stop - start)
        # Arrow would otherwise retain its peak allocation for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a zero-copy ``large_string`` or ``large_binary`` array from a data buffer and offsets."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return the distinct words, and the word index and text index of each occurrence."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    text_indices = pc.list_parent_indices(word_lists)
    is_word = pc.greater(pc.binary_length(words), 0)
    if is_word.false_count:
        words = words.filter(is_word)
        text_indices = text_indices.filter(is_word)
    encoded = words.dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.intp),
        text_indices.to_numpy(),
    )


def lookup_indices(values: pa.Array, dictionary: pa.Array) -> np.ndarray:
    """Return each value's index in ``dictionary``, or -1. The hash table holds only ``values``, which must be unique."""
    value_indices = (
        pc.index_in(dictionary, value_set=values.cast(dictionary.type))
        .fill_null(-1)
        .to_numpy()
    )
    matched_positions = np.flatnonzero(value_indices >= 0)
    positions = np.full(len(values), -1)
    positions[value_indices[matched_positions]] = matched_positions
    return positions
