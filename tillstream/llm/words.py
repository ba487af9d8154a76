"""Word tokens and n-grams as 64-bit hashes. Values whose hashes collide are treated as equal."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillstream.llm.arrays import (
    hash_multipliers,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)


class TokenizedTexts(NamedTuple):
    """The concatenated tokens of a batch of texts, as ``codes`` into a ``vocabulary`` of hashes."""

    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        return self.vocabulary[self.codes]


def split_words(
    texts: pa.Array, normalise: Callable[[pa.Array], pa.Array] | None = None
) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace.

    If given, ``normalise`` is applied to the distinct tokens. Tokens that become empty are dropped.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    terms = normalise(encoded.dictionary) if normalise else encoded.dictionary
    term_bytes = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocabulary = np.fromiter(
        map(xxh3_64_intdigest, term_bytes), np.uint64, len(term_bytes)
    )

    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(terms).to_numpy() > 0)[codes]
    lengths = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])
    return TokenizedTexts(vocabulary, codes[is_word], lengths)


class Ngrams(NamedTuple):
    """Word n-grams: their hashes, the index of each one's first token, and the count per text."""

    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def word_ngrams(hashes: np.ndarray, lengths: np.ndarray, width: int) -> Ngrams:
    """Return all n-grams of ``width`` words that do not cross a text boundary."""
    counts = np.maximum(lengths - width + 1, 0)
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    sums = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset, multiplier in enumerate(hash_multipliers(width)):
        sums += hashes[offset : offset + len(sums)] * multiplier
    return Ngrams(splitmix64(sums[starts]), starts, counts)
