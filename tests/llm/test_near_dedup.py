import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    documents,
    normalise_rows,
    make_edge_case_rows,
    make_text,
    words,
)
from tillstream.llm import shingles
from tillstream.llm.chosen_path import ChosenPathForest
from tillstream.llm.near_dedup import drop_near_duplicates, find_near_duplicates


def shingle_set(text: str) -> set[tuple]:
    tokens = text.encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_near_duplicates(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingle_sets = [
        (doc_id, shingle_set(text)) for doc_id, text in normalise_rows(rows)
    ]
    components = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
            merged = components[id_a] | components[id_b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (i, len(s), min(components[i]), i == min(components[i]))
        for i, s in shingle_sets
    ]


def apply_random_edits(
    base_words: list[str], num_edits: int, rng: random.Random
) -> str:
    edited = list(base_words)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = rng.choice(["this", "that"])
    return " ".join(edited)


def test_connected_components_match_brute_force(spark):
    base_words = words("base", 104)
    chain_words = words("drifting", 400)
    texts = [
        # Sharing 85 of 100 shingles meets the threshold exactly; 84 falls below it.
        " ".join(base_words),
        " ".join(base_words[:89]),
        make_text("other", 104),
        make_text("other", 88),
        # Only adjacent documents in this chain meet the similarity threshold.
        *(" ".join(chain_words[start : start + 100]) for start in range(300, 0, -6)),
        "Two Words",
        "two\t\nwords ",
        "words two",
        "two words ",
        "ÉCOLE",
        "école",
        "a a a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = find_near_duplicates(documents(spark, rows), threshold=0.85)
    assert_same_rows(result_df, brute_force_near_duplicates(rows, 85))


def test_clusters_and_shared_passages_exceeding_leaf_size_match_brute_force(spark):
    rng = random.Random(0)
    base_words = words("base", 120)
    passage = make_text("passage", 40)
    texts_with_passage = [f"{passage} {make_text(i, 60)}" for i in range(150)]
    texts = [
        *(apply_random_edits(base_words, rng.randint(1, 4), rng) for _ in range(300)),
        *(
            apply_random_edits(base_words[::-1], rng.randint(1, 4), rng)
            for _ in range(100)
        ),
        *[make_text("copy", 50)] * 200,
        *texts_with_passage,
        *(apply_random_edits(text.split(), 2, rng) for text in texts_with_passage[:60]),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(documents(spark, rows), leaf_size=32)
    assert_same_rows(result_df, brute_force_near_duplicates(rows, 80))


def test_keeps_one_unmodified_document_per_cluster(spark):
    text = make_text("text", 100)
    docs = documents(
        spark, [(5, text), (2, f"{text} more"), (9, text), (7, None), (8, None)]
    )
    assert_same_rows(
        drop_near_duplicates(docs), collect_rows(docs.filter("doc_id IN (2, 7, 8)"))
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_minhashes_and_sketches_estimate_jaccard_similarity():
    texts = [make_text(i, num_words) for i in range(500) for num_words in (104, 84)]
    sets = shingles.compute_shingle_sets(pa.array(texts), 5)
    minhashes = shingles.compute_minhashes(*sets, 40)
    sketches = shingles.compute_sketches(*sets)
    match_counts = (minhashes[::2] == minhashes[1::2]).sum(axis=1)
    hamming_dists = np.bitwise_count(
        (sketches[::2] ^ sketches[1::2]).view(np.uint64)
    ).sum(axis=1)
    # Binomial variances show that the hash functions are independent.
    assert match_counts.mean() == pytest.approx(40 * 0.8, rel=0.02)
    assert match_counts.var() == pytest.approx(40 * 0.8 * 0.2, rel=0.2)
    assert hamming_dists.mean() == pytest.approx(256 * 0.1, rel=0.03)
    assert hamming_dists.var() == pytest.approx(256 * 0.1 * 0.9, rel=0.2)


def test_higher_recall_and_lower_thresholds_require_more_trees():
    assert ChosenPathForest(1, 0.99, 8).trees == 1
    assert (
        ChosenPathForest(0.85, 0.9, 8).trees
        < ChosenPathForest(0.85, 0.999, 8).trees
        < ChosenPathForest(0.5, 0.999, 8).trees
    )
    with pytest.raises(ValueError, match="recall"):
        ChosenPathForest(0.85, 1, 8)
