"""Front coding and loser-tree merging for sorted runs of suffixes.

Based on Bingmann, Sanders and Schimek, "Communication-efficient string sorting" (IPDPS 2020). Each
suffix is stored with its *LCP*, the length of its longest common prefix with the previous suffix.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard

_COMPRESSION_LEVEL = 3
_EXHAUSTED = -1, None


class Suffix(NamedTuple):
    """A document's ``text`` from ``position``, with the preceding bytes reversed in ``before``."""

    text: bytes
    before: bytes
    doc_id: int
    version: int
    position: int


Run = Iterable[tuple[int, Suffix]]


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the common prefix length, assuming that the first ``known`` bytes match."""
    end = min(len(one), len(other))
    difference = int.from_bytes(one[known:end]) ^ int.from_bytes(other[known:end])
    return end - (difference.bit_length() + 7) // 8


def front_code(suffixes: Sequence[Suffix]) -> tuple[bytes, bytes]:
    """Encode sorted ``suffixes`` as compressed metadata and content, omitting shared prefixes."""
    texts, contexts, *locations = zip(*suffixes)
    lcps = [0, *(common_prefix(*pair) for pair in pairwise(texts))]
    contents = [
        context[::-1] + text[lcp:] for context, text, lcp in zip(contexts, texts, lcps)
    ]
    sizes = [list(map(len, contexts)), list(map(len, contents))]
    # Grouping the integers' bytes by significance creates long runs of zeros that compress well.
    planes = np.array([lcps, *sizes, *locations], "<i8").view(np.uint8).reshape(-1, 8).T
    compress = zstandard.ZstdCompressor(_COMPRESSION_LEVEL).compress
    return compress(planes.tobytes()), compress(b"".join(contents))


def decode(numbers: bytes, content: bytes) -> Run:
    """Decode the output of :func:`front_code` into ``(lcp, suffix)`` pairs."""
    planes = np.frombuffer(zstandard.decompress(numbers), np.uint8).reshape(8, -1)
    columns = planes.T.copy().view("<i8").reshape(6, -1).tolist()
    content = zstandard.decompress(content)
    start = 0
    text = b""
    for lcp, before_len, size, doc_id, version, position in zip(*columns):
        text = text[:lcp] + content[start + before_len : start + size]
        yield lcp, Suffix(
            text, content[start : start + before_len][::-1], doc_id, version, position
        )
        start += size


def merge_runs(runs: Sequence[Run]) -> Iterator[tuple[int, Suffix]]:
    """Merge sorted runs into one run with LCPs, without comparing known prefixes again.

    Each tree node stores the run that lost there, and ``lcps`` stores the LCP of that run's head
    with the winner. A new head is only compared with heads that lost to the last emitted suffix.
    The head with the longer LCP with that suffix sorts first, so only ties need a byte comparison.
    """
    runs = [iter(run) for run in runs]
    lcps, heads = map(list, zip(*(next(run, _EXHAUSTED) for run in runs)))

    def compare_heads(one: int, other: int) -> tuple[int, int]:
        """Return the ``(winner, loser)`` run indices, updating the loser's LCP."""
        lcp = lcps[one]
        if lcp != lcps[other] or lcp < 0:
            return (one, other) if lcp > lcps[other] else (other, one)
        first, second = heads[one].text, heads[other].text
        first_byte = first[lcp : lcp + 1]
        second_byte = second[lcp : lcp + 1]
        if first_byte == second_byte:
            lcp = common_prefix(first, second, lcp)
            first_byte = first[lcp : lcp + 1]
            second_byte = second[lcp : lcp + 1]
        if first_byte > second_byte:
            one, other = other, one
        lcps[other] = lcp
        return one, other

    num_runs = len(runs)
    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1]
    while heads[winner]:
        yield lcps[winner], heads[winner]
        lcps[winner], heads[winner] = next(runs[winner], _EXHAUSTED)
        node = (num_runs + winner) // 2
        while node:
            if lcps[winner] <= lcps[losers[node]]:
                winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2
