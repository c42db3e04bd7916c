"""Subword encoding with a byte-level BPE tokenizer, caching token ids to avoid re-encoding repeated words."""

import base64
import os
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from orderlens.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    to_bytes,
)

# Byte-level BPE pre-tokenization pattern, which a ranks file does not include. Whitespace is matched 65,536 characters
# at a time, because the lookahead would overflow the regex engine's stack on a run of a million.
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"""
_REMEMBERED_BYTES = 12 * 2**20
_WORDS_PER_CALL = 128
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_MARKS = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where a space or newline follows non-whitespace. No byte-level token spans one."""
    space_offsets = np.flatnonzero((data[2:] == 0x20) | (data[2:] == 0x0A)) + 2
    prev_bytes = data[space_offsets - 1]
    may_be_space = (prev_bytes <= 0x20) | (prev_bytes >= 0x80) & np.isin(
        data[space_offsets - 2], _WIDE_SPACE_MARKS
    )
    mask = np.zeros(len(data) + 1, bool)
    mask[space_offsets[~may_be_space]] = True
    return mask


class SubwordEncoder:
    """Encoder that produces the same token ids as ``encode_fn``, backed by a size-limited per-word cache."""

    def __init__(
        self,
        encode_fn: Callable[[str], list[int]],
        vocabulary: dict[str, int] | dict[bytes, int],
    ):
        self._ids_of = encode_fn
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, "<u4")
        self._offsets = np.zeros(1, np.int64)

    @classmethod
    def from_definition(cls, definition: str) -> "SubwordEncoder":
        """Build an encoder from the contents of a ``tokenizers`` file."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_supported = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if not is_supported or tokenizer.normalizer is not None:
            raise ValueError(
                "the tokenizer must be a byte-level BPE that neither normalises text nor adds a space"
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        return cls(lambda text: encode([text])[0].ids, tokenizer.get_vocab())

    @classmethod
    def from_ranks(cls, content: str) -> "SubwordEncoder":
        """Build an encoder from the contents of a ``tiktoken`` file."""
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, content.splitlines())
        }
        encoding = tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return cls(encoding.encode_ordinary, ranks)

    @property
    def size(self) -> int:
        """The vocabulary size, defined as the highest token id plus one."""
        return len(self._token_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and each text's offset into it."""
        data, text_offsets = to_bytes(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries, pa.large_string()).dictionary_encode()
        ids, offsets = self.encode_words(words.dictionary, words.indices.to_numpy())
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def encode_words(
        self, words: pa.Array, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and word offsets for a sequence of the distinct ``words``, each encoded independently."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget_later_half()
        cache_indices = lookup_indices(words, self._words)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        if len(cache_misses):
            self._learn(words.take(cache_misses).cast(pa.large_string()))
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts).take(word_indices)
        return self._ids.take(
            concat_ranges(starts.take(word_indices), lengths)
        ), lengths_to_offsets(lengths)

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache ``words``, batching those that cannot merge and splitting their ids by byte length."""
        data, offsets = to_bytes(words)
        can_concat = _word_end_mask(data)[offsets]
        can_concat[::_WORDS_PER_CALL] = False
        chunks = from_bytes(data, offsets[~can_concat], pa.large_string()).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self._ids_of, chunks)), "<u4")
        ends = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        self._words = pa.concat_arrays([self._words, words])

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since frequent words tend to be cached first."""
        num_retained = len(self._words) // 2
        self._words, self._offsets = (
            self._words[:num_retained],
            self._offsets[: num_retained + 1],
        )
        self._ids = self._ids[: self._offsets[-1]]


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A ``.json`` or ``.tiktoken`` tokenizer, read on the driver and broadcast so executors need no local file."""

    def __init__(self, spark: SparkSession, path: str):
        content = Path(path).read_text("utf-8")
        self._load = (
            SubwordEncoder.from_ranks
            if Path(path).suffix == ".tiktoken"
            else SubwordEncoder.from_definition
        )
        self.size = self._load(content).size
        self._shared = spark.sparkContext.broadcast({"content": content})

    def encoder(self) -> SubwordEncoder:
        """Return this Python worker's encoder. It is stored in the broadcast value so later tasks reuse its cache."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = self._load(worker_state["content"])
        return worker_state["encoder"]
