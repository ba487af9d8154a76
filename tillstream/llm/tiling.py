"""Greedy string tiling with running Karp-Rabin matching.

Based on Wise, "String similarity via greedy string tiling and running Karp-Rabin matching" (1993).
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

_MODULUS = 2**61 - 1
_BASE = 1_000_003


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


class _TokenSequence:
    """One side of a comparison: its tokens, a mask of tiled positions, and prefix hashes."""

    def __init__(self, tokens: Sequence[int]):
        self.tokens = tokens
        # A marked sentinel keeps matches from running past the end.
        self.marked = bytearray(len(tokens)) + b"\1"
        self._prefixes = list(
            accumulate(
                tokens, lambda acc, token: (acc * _BASE + token) % _MODULUS, initial=0
            )
        )

    def unmarked_windows(self, width: int) -> Iterator[tuple[int, int]]:
        """Yield the start and Karp-Rabin hash of each window of ``width`` unmarked tokens."""
        shift = pow(_BASE, width, _MODULUS)
        prefixes = self._prefixes
        for start in range(len(self.tokens) - width + 1):
            if self.marked.find(1, start, start + width) < 0:
                yield start, (
                    prefixes[start + width] - prefixes[start] * shift
                ) % _MODULUS

    def mark(self, start: int, length: int) -> None:
        self.marked[start : start + length] = b"\1" * length


def greedy_tiles(
    item: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Return non-overlapping matches of at least ``min_match`` tokens, longest first.

    Ties are broken by earliest position in ``item``, then in ``text``.
    """
    sequences = _TokenSequence(item), _TokenSequence(text)
    tiles = []
    width = 2 * max(min(len(item), len(text)), min_match)
    while width > min_match:
        width = max(width // 2, min_match)
        tiles.extend(
            _mark_tiles(
                *sequences, list(_find_maximal_matches(*sequences, width)), width
            )
        )
    return tiles


def _find_maximal_matches(
    item: _TokenSequence, text: _TokenSequence, width: int
) -> Iterator[Tile]:
    def is_unmarked_match(item_idx: int, text_idx: int) -> bool:
        is_unmarked = not item.marked[item_idx] and not text.marked[text_idx]
        return is_unmarked and item.tokens[item_idx] == text.tokens[text_idx]

    starts_by_hash = defaultdict(list)
    for text_start, window_hash in text.unmarked_windows(width):
        starts_by_hash[window_hash].append(text_start)
    for item_start, window_hash in item.unmarked_windows(width):
        for text_start in starts_by_hash.get(window_hash, ()):
            if is_unmarked_match(item_start - 1, text_start - 1):
                continue
            length = 0
            while is_unmarked_match(item_start + length, text_start + length):
                length += 1
            if length >= width:
                yield Tile(item_start, text_start, length)


def _mark_tiles(
    item: _TokenSequence, text: _TokenSequence, matches: list[Tile], width: int
) -> Iterator[Tile]:
    """Mark matches as tiles, requeuing the unmarked parts of partially covered matches."""
    queue = sorted(
        (-length, item_start, text_start) for item_start, text_start, length in matches
    )
    while queue:
        neg_length, item_start, text_start = heapq.heappop(queue)
        length, offset = -neg_length, 0
        covered = [
            item.marked[item_start + i] | text.marked[text_start + i]
            for i in range(length)
        ]
        if not any(covered):
            item.mark(item_start, length)
            text.mark(text_start, length)
            yield Tile(item_start, text_start, length)
            continue
        for is_covered, run in groupby(covered):
            size = len(list(run))
            if size >= width and not is_covered:
                heapq.heappush(queue, (-size, item_start + offset, text_start + offset))
            offset += size
