"""Sparse suffix sampling with minimizers, for exact detection of all long repeated substrings.

Every window of ``min_bytes`` has an *anchor* (minimizer): the position whose following bytes, its
*key*, have the lowest hash. This depends only on the window's content, so equal windows have their
anchors at the same offset. Adjacent windows usually share an anchor. It is therefore enough to sort
the suffixes that start at anchors (about 1% of positions), each truncated to the windows it anchors.
"""

from bisect import bisect
from collections.abc import Iterator, Sequence
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import (
    sliding_uint64,
    hash_multipliers,
    concat_ranges,
    run_offsets,
    unpack,
)
from tillstream.llm.suffix_runs import Run, Suffix, common_prefix

_WINDOW_BATCH_SIZE = 1 << 15
_FILTER_INDEX_BITS = 20
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)

# A half-open byte range in a document: (doc_id, version, start, end).
Span = tuple[int, int, int, int]


def choose_key_length(min_bytes: int) -> int:
    """Return a key length that makes keys rare but still leaves many candidates per window."""
    return 8 * min(max(min_bytes // 48, 1), 4)


class AnchorSelector:
    """Selects an anchor for each window of ``min_bytes``, avoiding ``common_keys`` if possible.

    Suffixes with the same key must be processed in the same task. A line shared by a third of all
    documents would cause severe skew if it anchored the windows that overlap its varying context.
    """

    def __init__(self, min_bytes: int, common_keys: Sequence[bytes] = ()):
        if min_bytes < 8:
            raise ValueError("min_bytes must be at least 8")
        self._min_bytes = min_bytes
        self._key_bytes = choose_key_length(min_bytes)
        self._is_common = np.zeros(1 << _FILTER_INDEX_BITS, bool)
        hashes = self._key_hashes(np.frombuffer(b"".join(common_keys), np.uint8))
        self._is_common[_filter_index(hashes[:: self._key_bytes])] = True

    def suffixes(self, docs: pa.RecordBatch) -> Iterator[Suffix]:
        """Yield a suffix for each anchor in the ``text`` column of ``docs``."""
        content, offsets = unpack(docs["text"])
        doc_ids = docs["doc_id"].to_numpy()
        versions = docs["version"].to_numpy()
        for chunk_start in range(0, len(content), _WINDOW_BATCH_SIZE):
            chunk = content[
                chunk_start : chunk_start + _WINDOW_BATCH_SIZE + self._min_bytes - 1
            ]
            doc_starts = offsets[
                slice(
                    *np.searchsorted(
                        offsets, [chunk_start + 1, chunk_start + len(chunk)]
                    )
                )
            ]
            starts, anchors, stops = self._anchored(
                chunk, np.r_[0, doc_starts - chunk_start, len(chunk)]
            )

            doc_idx = np.searchsorted(offsets, chunk_start + anchors, "right") - 1
            locations = (
                doc_ids[doc_idx],
                versions[doc_idx],
                chunk_start + anchors - offsets[doc_idx],
            )
            text = chunk.tobytes()
            columns = np.array([starts, anchors, stops, *locations])
            for start, anchor, stop, *location in columns.T.tolist():
                yield Suffix(text[anchor:stop], text[start:anchor][::-1], *location)

    def repeats(self, sorted_run: Run) -> Iterator[Span]:
        """Yield spans that cover exactly the windows shared by two or more sorted suffixes.

        Two suffixes share a window if their forward and backward match lengths total at least
        ``min_bytes``. Adjacent suffixes are merged in order of decreasing LCP, so each group has a
        known forward match length. Groups are sorted by preceding context, so the best backward
        match is also an adjacent entry.
        """
        groups: list[tuple[int, list[Suffix]]] = []
        for lcp, suffix in chain(sorted_run, [(0, None)]):
            while len(groups) > 1 and groups[-1][0] >= lcp:
                (forward_len, top_group), (prev_lcp, prev_group) = (
                    groups.pop(),
                    groups.pop(),
                )
                smaller, larger = sorted((top_group, prev_group), key=len)
                yield from self._unite(smaller, larger, forward_len)
                groups.append((prev_lcp, larger))
            if lcp < self._key_bytes:
                groups.clear()
            groups.append((lcp, [suffix]))

    def _unite(
        self, smaller: list[Suffix], larger: list[Suffix], forward_len: int
    ) -> Iterator[Span]:
        for suffix in smaller:
            insert_idx = bisect(larger, suffix.before, key=attrgetter("before"))
            for neighbour in larger[max(insert_idx - 1, 0) : insert_idx + 1]:
                backward_len = common_prefix(suffix.before, neighbour.before)
                if backward_len + forward_len >= self._min_bytes:
                    yield span_around(suffix, backward_len, forward_len)
                    yield span_around(neighbour, backward_len, forward_len)
            larger.insert(insert_idx, suffix)

    def _anchored(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each anchor's first window start, its position, and its last window end."""
        hashes = self._key_hashes(content)
        common_key_penalty = self._is_common[_filter_index(hashes)].astype(
            np.uint64
        ) << np.uint64(63)
        # Pack the position into the low 32 bits so that the minimum also gives the argmin.
        minima = common_key_penalty | hashes >> np.uint64(1) & ~_LOW_32_BITS_MASK
        minima |= np.arange(len(minima), dtype=np.uint64)
        width = 1
        keys_per_window = self._min_bytes - self._key_bytes + 1
        while step := min(width, keys_per_window - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step

        windows = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self._min_bytes + 1, 0)
        )
        anchors = (minima[windows] & _LOW_32_BITS_MASK).view(np.int64)
        runs = run_offsets(anchors)
        return (
            windows[runs[:-1]],
            anchors[runs[:-1]],
            windows[runs[1:] - 1] + self._min_bytes,
        )

    def _key_hashes(self, content: np.ndarray) -> np.ndarray:
        words = sliding_uint64(content)
        hashes = np.zeros(max(len(content) - self._key_bytes + 1, 0), np.uint64)
        for i, multiplier in enumerate(hash_multipliers(self._key_bytes // 8)):
            hashes += words[8 * i : 8 * i + len(hashes)] * multiplier
        return hashes


def span_around(suffix: Suffix, backward_len: int, forward_len: int) -> Span:
    return (
        suffix.doc_id,
        suffix.version,
        suffix.position - backward_len,
        suffix.position + forward_len,
    )


def _filter_index(hashes: np.ndarray) -> np.ndarray:
    # The top bits determine anchor selection, so the filter must be indexed by different bits.
    return (hashes >> np.uint64(32)).view(np.int64) & (1 << _FILTER_INDEX_BITS) - 1
