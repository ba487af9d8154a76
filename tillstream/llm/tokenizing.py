"""Encode batches of texts as token ids using a ``tokenizers`` definition file."""

import json
import os
import re
import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillstream.llm.arrays import (
    hash_multipliers,
    lengths_to_offsets,
    pack,
    splitmix64,
    unpack,
)

TOKEN_ID = np.dtype("<u4")

_WORDS_PER_CALL = 1000

# The cache takes 48 MiB, or 72 MiB for a vocabulary of over 65,535 tokens.
_CACHE_BITS = 20
_KEY_BYTES = 24
_MAX_CACHED_IDS = 11


class Encoder:
    """Produces the same ids as the tokenizer in ``definition``, without adding special tokens.

    A byte-level tokenizer never merges whitespace with the preceding word, or punctuation with a
    preceding letter. Texts are split into words at those boundaries and only cache misses are
    encoded, which is several times faster. Other tokenizer types encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        if self._by_word:
            self._token_bytes = _token_bytes(tokenizer)
            self._cache = _WordCache(len(self._token_bytes))
            self._may_end_space = _build_whitespace_end_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the texts' offsets into it."""
        if not self._by_word:
            ids = [self._ids([text]) for text in texts.to_pylist()]
            return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

        content, offsets = unpack(texts)
        boundaries = self._word_offsets(content, offsets)
        words = pack(content, boundaries).dictionary_encode()
        keys = _keys(words.dictionary)
        is_hit, cached_ids = self._cache.find(keys)
        new_ids = self._encode_words(words.dictionary.filter(~is_hit))
        self._cache.remember(keys[~is_hit], *new_ids)

        encoded = pa.concat_arrays([pack(*cached_ids), pack(*new_ids)])
        encoded_idx = (
            np.where(is_hit, np.cumsum(is_hit), is_hit.sum() + np.cumsum(~is_hit)) - 1
        )
        ids, word_offsets = unpack(
            encoded.take(encoded_idx).take(words.indices), TOKEN_ID
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _word_offsets(
        self, content: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        # Bytes below "A" cover ASCII whitespace, digits and most punctuation.
        idx = np.flatnonzero(content[2:] < ord("A")) + 2
        byte, prev = content[idx], content[idx - 1]
        after_letter = (prev | 32) - ord("a") < 26
        is_space = (byte == ord(" ")) | (byte == ord("\n"))
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[idx] = (
            after_letter | is_space & ~self._may_end_space[content[idx - 2], prev]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        starts = range(0, len(texts) + 1, _WORDS_PER_CALL)
        ids = np.concatenate(
            [self._ids(texts[i : i + _WORDS_PER_CALL]) for i in starts]
        )
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), unpack(words)[1]
        )

    def _ids(self, texts: list[str]) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoded.ids, TOKEN_ID)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return one encoder per Python worker, so that its tasks share the word cache."""
    # Spark already runs a worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class _WordCache:
    """Fixed-size, direct-mapped cache of short words' token ids. Collisions evict the old entry."""

    def __init__(self, vocabulary_size: int):
        ids = "ids", np.min_scalar_type(vocabulary_size), _MAX_CACHED_IDS
        entry = np.dtype(
            [("key", np.uint64, _KEY_BYTES // 8), ids, ("count", np.uint16)], True
        )
        self._entries = np.zeros(1 << _CACHE_BITS, entry)

    def find(
        self, keys: np.ndarray
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Return a mask of cache hits, and the token ids and offsets for those hits."""
        entries = self._entries.take(self._slots(keys))
        is_hit = (entries["key"] == keys).all(axis=1) & (entries["count"] > 0)
        counts = entries["count"] * is_hit
        ids = entries["ids"][np.arange(_MAX_CACHED_IDS) < counts[:, None]]
        return is_hit, (ids.astype(TOKEN_ID), lengths_to_offsets(counts[is_hit]))

    def remember(self, keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        counts = np.diff(offsets)
        is_cacheable = (counts <= _MAX_CACHED_IDS) & (
            keys[:, -1] >> np.uint64(56) == 0xFF
        )
        entries = np.zeros(is_cacheable.sum(), self._entries.dtype)
        entries["key"], entries["count"] = keys[is_cacheable], counts[is_cacheable]
        entries["ids"] = _sliding_windows(ids, _MAX_CACHED_IDS)[
            offsets[:-1][is_cacheable]
        ]
        self._entries.put(self._slots(keys[is_cacheable]), entries)

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        hashes = splitmix64(keys @ hash_multipliers(keys.shape[1]))
        return (hashes >> np.uint64(64 - _CACHE_BITS)).view(np.int64)


def _keys(words: pa.Array) -> np.ndarray:
    """Build cache keys from each word's leading bytes, padded with 0xFF (never valid in UTF-8)."""
    content, offsets = unpack(words)
    keys = _sliding_windows(content, _KEY_BYTES)[offsets[:-1]]
    keys[np.arange(_KEY_BYTES) >= np.diff(offsets)[:, None]] = 0xFF
    return keys.view("<u8")


def _sliding_windows(values: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(np.pad(values, (0, width)), width)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(_is_split_safe_token(**token) for token in config["added_tokens"])
    )


def _is_split_safe_token(
    content: str, lstrip: bool, rstrip: bool, single_word: bool, **_
) -> bool:
    """Return whether an added token lies within one word and matches regardless of context."""
    return not (
        lstrip or rstrip or single_word or re.search(r"\s|[A-Za-z][\0-@]", content)
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, by id. Byte-level tokens have one character per byte."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes


def _build_whitespace_end_table() -> np.ndarray:
    """Build a lookup table of the UTF-8 byte pairs that may end a whitespace character."""
    endings = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        *leading, last = space.encode()
        endings[leading[-1] if leading else slice(None), last] = True
    return endings
