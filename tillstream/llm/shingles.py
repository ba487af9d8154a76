"""Word shingle sets, their MinHash signatures, and exact Jaccard comparison."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from tillstream.llm.arrays import (
    hash_multipliers,
    lengths_to_offsets,
    row_indices,
    splitmix64,
)
from tillstream.llm.words import split_words, word_ngrams

SKETCH_WORDS = 4
SKETCH_BITS = 64 * SKETCH_WORDS

# Shingles per batch in the matrix product that counts intersections.
_COLUMN_BATCH_SIZE = 2048


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles in one flat array, and the size of each set.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = split_words(texts)
    padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(np.cumsum(words.lengths), padding), 0)
    shingles, _, counts = word_ngrams(padded, words.lengths + padding, width)

    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], np.diff(lengths_to_offsets(is_new)[offsets])


def compute_fingerprints(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return a 128-bit hash of each set, or null for an empty set."""
    bounds = pairwise(lengths_to_offsets(sizes).tolist())
    digests = [xxh3_128_digest(shingles[start:stop]) for start, stop in bounds]
    return pa.array(digests, pa.binary(), mask=sizes == 0)


def compute_minhashes(
    shingles: np.ndarray, sizes: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a MinHash signature of ``num_hashes`` values per set, in the dtype of ``shingles``.

    Two sets agree on a MinHash value with probability equal to their Jaccard similarity.
    """
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    signatures = np.zeros((len(sizes), num_hashes), shingles.dtype)
    hashed = np.empty_like(shingles)
    for hash_idx, multiplier in enumerate(
        hash_multipliers(num_hashes).astype(shingles.dtype)
    ):
        np.multiply(shingles, multiplier, out=hashed)
        signatures[sizes > 0, hash_idx] = np.minimum.reduceat(hashed, starts)
    return signatures


def compute_sketches(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return 1-bit MinHash sketches. At similarity s, bits differ with probability (1 - s) / 2."""
    minhashes = compute_minhashes(
        (shingles >> np.uint64(32)).astype(np.uint32), sizes, SKETCH_BITS
    )
    bits = splitmix64(minhashes.astype(np.uint64)) >> np.uint64(63)
    return np.packbits(bits.astype(bool), axis=1).view(np.int64)


def find_similar_pairs(
    shingles: np.ndarray, sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a boolean matrix of the pairs whose Jaccard similarity is at least ``threshold``.

    The caller must bound the number of sets.
    """
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_idx = row_indices(sizes)[order]
    equals_previous = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = equals_previous | np.roll(equals_previous, -1)
    set_idx = set_idx[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros((len(sizes), columns[batch][-1] - start + 1), np.float32)
        incidence[set_idx[batch], columns[batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    # A ratio that equals the threshold rounds to the same double, so the comparison is exact.
    return np.array(
        [inter / (n + sizes - inter) >= threshold for n, inter in zip(sizes, overlaps)]
    )
