import os
import random
import re
from collections import Counter
from itertools import chain, pairwise

import pyarrow as pa
import pytest

from tests.llm.building import documents, normalise_rows, make_edge_case_rows, make_text
from tillstream.llm import suffix_runs
from tillstream.llm.anchors import AnchorSelector
from tillstream.llm.substring_dedup import remove_duplicate_substrings
from tillstream.llm.suffix_runs import Suffix, decode, front_code, merge_runs


def brute_force_substring_dedup(rows: list[tuple], min_bytes: int) -> list[tuple]:
    texts = [(doc_id, text.encode()) for doc_id, text in normalise_rows(rows)]
    window_counts = Counter(
        text[i : i + min_bytes]
        for _, text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    result = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if window_counts[text[i : i + min_bytes]] > 1:
                duplicate_mask[i : i + min_bytes] = b"\1" * min_bytes
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                deduped,
            )
        )
    return sorted(result)


def random_runs(num_runs: int, prefix: bytes = b"") -> list[list[Suffix]]:
    rng = random.Random(num_runs)

    def make_suffix() -> Suffix:
        text, left_context = (
            bytes(rng.choices(b"\0a\xff", k=rng.randrange(7))) for _ in range(2)
        )
        return Suffix(
            prefix + text,
            left_context,
            rng.randint(-(2**63), 2**63 - 1),
            1,
            rng.randrange(99),
        )

    return [
        sorted(make_suffix() for _ in range(rng.randint(1, 60)))
        for _ in range(num_runs)
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 8, 13])
def test_merged_runs_are_sorted_with_correct_lcp_lengths(count):
    runs = random_runs(count)
    lcps, merged = zip(*merge_runs([decode(*front_code(run)) for run in runs]))
    texts = [suffix.text for suffix in merged]
    assert texts == sorted(texts) and sorted(merged) == sorted(chain(*runs))
    assert list(lcps) == [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *texts])
    ]


def test_merge_scans_shared_prefix_only_once_per_run(monkeypatch):
    runs = [list(decode(*front_code(run))) for run in random_runs(9, prefix=b"x" * 100)]
    original_common_prefix = suffix_runs.common_prefix
    start_offsets = []

    def spy_common_prefix(left, right, start):
        start_offsets.append(start)
        return original_common_prefix(left, right, start)

    monkeypatch.setattr(suffix_runs, "common_prefix", spy_common_prefix)
    assert len(list(merge_runs(runs))) > 100
    assert sum(start < 100 for start in start_offsets) == len(runs) - 1


def test_frequent_line_does_not_anchor_windows_extending_beyond_it():
    line = make_text("line", 20).encode()
    texts = [
        f"{make_text(n, 40)} {line.decode()} {make_text(-n, 40)}" for n in range(1, 300)
    ]
    docs = pa.record_batch({"doc_id": range(299), "version": [0] * 299, "text": texts})

    def get_max_cluster_size(common_keys: list[bytes]) -> int:
        key_counts = Counter(
            suffix.text[:32]
            for suffix in AnchorSelector(200, common_keys).suffixes(docs)
        )
        return max(key_counts.values())

    padded = b" " + line + b" "
    assert get_max_cluster_size([]) > 100
    assert (
        get_max_cluster_size([padded[i : i + 32] for i in range(len(padded) - 31)]) < 40
    )


def test_duplicate_substrings_match_brute_force(spark):
    at_threshold = "x" + "y" * 198 + "z"
    too_short = "p" + "q" * 197 + "r"
    passage = make_text("passage", 70)
    text_to_split = make_text("halves", 60).replace("é", "e")[:300]
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{too_short}2",
        f"3{too_short}4",
        # Duplicate windows overlap in the next two texts; the rest check that no window spans documents.
        "a" * 201,
        "abc" * 30_000,
        "b" * 200,
        text_to_split,
        text_to_split[:150],
        text_to_split[150:],
        f"{make_text('twice', 50)} between {make_text('twice', 50)}",
        # The duplicate span ends inside a multi-byte UTF-8 character.
        f"{make_text('split', 50)}é",
        f"{make_text('split', 50)}è",
        *(
            f"{make_text(n, 30)} {passage[n % 50 :]} {make_text(-n, 30)}"
            for n in range(1, 200)
        ),
    ]
    rows = [
        *enumerate(texts),
        (0, "another text under the first id"),
        *make_edge_case_rows(),
    ]
    actual = remove_duplicate_substrings(documents(spark, rows), run_size=500).collect()
    assert sorted(map(tuple, actual)) == brute_force_substring_dedup(rows, 200)


@pytest.mark.parametrize(("min_bytes", "atom_bytes"), [(8, 1), (21, 3), (200, 28)])
def test_highly_repetitive_texts_match_brute_force(spark, min_bytes, atom_bytes):
    rng = random.Random(min_bytes)
    atoms = [letter + make_text(letter, 9)[: atom_bytes - 1] for letter in "ABCD"]
    rows = [
        (doc_id, "".join(rng.choices(atoms, k=rng.randrange(40))))
        for doc_id in range(200)
    ]
    actual = remove_duplicate_substrings(
        documents(spark, rows), min_bytes, run_size=100
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_substring_dedup(rows, min_bytes)
    assert 0 < sum(len(row.kept) for row in actual) < sum(row.n_bytes for row in actual)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    actual = remove_duplicate_substrings(documents(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == brute_force_substring_dedup(rows, 200)
