import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.building import (
    documents,
    normalise_rows,
    make_edge_case_rows,
    make_text,
    with_clashing_columns,
)
from tillstream.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tillstream.llm.packing_plan import (
    best_fit_decreasing,
    fit_repeats,
    enumerate_full_patterns,
    plan_layouts,
)
from tillstream.llm.tokenizing import TOKEN_ID, Encoder


def read_tokenizer_definition(name: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def count_sequences(layouts) -> int:
    return sum(layout.repeats for layout in layouts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x1c\x85\xa0  　aé中😀1.'\0",
        " ",
        " ",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)]
    texts += [f"{'a' * length}{suffix}" for length in range(20, 28) for suffix in "bc"]
    expected = Tokenizer.from_str(read_tokenizer_definition(name)).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = Encoder(read_tokenizer_definition(name))
    # The second pass exercises the word cache.
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[slice(*span)].tolist() for span in pairwise(offsets)] == [
            e.ids for e in expected
        ]
    assert encoder.encode(pa.array([""]))[1].tolist() == [0, 0]


def test_enumerates_all_patterns_that_fill_a_sequence():
    candidates = combinations_with_replacement(range(17, -1, -1), 4)
    assert list(enumerate_full_patterns(17, 4, 17)) == [
        sizes for sizes in candidates if sum(sizes) == 17
    ]


@pytest.mark.parametrize("seed", range(5))
def test_fit_repeats_satisfies_nnls_optimality_conditions(seed):
    patterns = np.array(list(enumerate_full_patterns(40, 3, 40)))
    target_counts = np.append(
        0, np.random.default_rng(seed).integers(0, 1000, 40)
    ).astype(float)
    matrix = np.array([np.bincount(pattern, minlength=41) for pattern in patterns]).T[
        1:
    ]
    repeats = fit_repeats(patterns, target_counts)
    gradient = matrix.T @ (matrix @ repeats - target_counts[1:])
    assert repeats.min() >= 0 and gradient.min() > -1e-3
    assert np.abs(gradient[repeats > 0]).max() < 1e-3


@pytest.mark.parametrize(
    ("capacity", "classes"), [(1, 512), (37, 512), (100, 32), (2048, 64)]
)
@pytest.mark.parametrize("scale", [3, 10**11])
def test_layouts_pack_each_piece_once_within_capacity(capacity, classes, scale):
    rng = random.Random(capacity)
    histogram = {
        rng.randint(1, capacity): rng.randint(1, scale) for _ in range(capacity)
    }
    packed = Counter()
    for padding, repeats, lengths in plan_layouts(histogram, capacity, classes=classes):
        assert 0 <= padding == capacity - sum(lengths) and repeats > 0
        packed.update(
            {length: count * repeats for length, count in Counter(lengths).items()}
        )
    assert packed == histogram


def test_pattern_packing_beats_best_fit_with_three_pieces_per_sequence():
    histogram = dict.fromkeys(range(26, 42), 1000)
    lower_bound = sum(length * count for length, count in histogram.items()) / 100
    assert count_sequences(plan_layouts(histogram, 100)) < 1.01 * lower_bound
    assert count_sequences(best_fit_decreasing([], histogram, 100)) > 1.08 * lower_bound


def test_packed_sequences_preserve_document_tokens(spark):
    capacity = 64
    rows = [(i, make_text(i, i % 23)) for i in range(300)]
    rows += [(500 + extra, " a" * (capacity - 1 + extra)) for extra in (0, 1, capacity)]
    rows += make_edge_case_rows()
    pieces_df = tokenize_and_split(documents(spark, rows), capacity=capacity, end_id=7)
    packed_df = pack_pieces(with_clashing_columns(pieces_df), capacity)
    actual = packed_df.collect()

    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    expected = []
    for doc_id, text in normalise_rows(rows):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7], TOKEN_ID
        )
        boundaries = sorted({0, *range(len(ids), 0, -capacity)})
        for piece, (start, stop) in enumerate(pairwise(boundaries)):
            expected.append(
                (doc_id, piece, start, stop - start, ids[start:stop].tobytes())
            )
    assert sorted(row[:5] for row in actual) == sorted(expected)

    by_sequence = defaultdict(list)
    for row in sorted(actual, key=lambda row: row.offset):
        by_sequence[row.sequence_id].append(row)
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert len(by_sequence) <= sum(row.length for row in actual) / capacity + 8
    for sequence in assemble_sequences(packed_df).collect():
        piece_rows = by_sequence.pop(sequence.sequence_id)
        *offsets, total = accumulate(sequence.lengths, initial=0)
        assert offsets == [row.offset for row in piece_rows] and total <= capacity
        assert sequence.ids == b"".join(row.ids for row in piece_rows)
    assert not by_sequence


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(tokenize_and_split(documents(spark, []))).isEmpty()


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )
