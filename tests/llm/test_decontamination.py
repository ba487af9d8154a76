import random

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    documents,
    normalise_rows,
    make_edge_case_rows,
    make_text,
    with_clashing_columns,
    words,
)
from tillstream.llm.decontamination import drop_contaminated, find_contamination
from tillstream.llm.tiling import greedy_tiles

ITEM = words("item", 30)
TEMPLATE = words("template", 9)
BENCHMARK = [
    *[(2, " ".join(ITEM))] * 2,
    (1, " ".join(ITEM)),
    *((10 + i, " ".join(TEMPLATE + words(i, 19))) for i in range(30)),
    (None, make_text("unnamed item", 8)),
    (3, "too short to count"),
    (4, None),
]


def benchmark(spark, rows=BENCHMARK):
    return with_clashing_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


def brute_force_tiles(item: list, text: list, min_match: int) -> list[tuple]:
    """Compute greedy string tiling by checking every pair of start positions for each tile."""
    item, text, tiles = [*item, "end of item"], [*text, "end of text"], []
    while True:
        longest = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                length = next(
                    n for n, (a, b) in enumerate(zip(item[i:], text[j:])) if a != b
                )
                longest = max(longest, (i, j, length), key=lambda tile: tile[2])
        i, j, length = longest
        if length < min_match:
            return tiles
        tiles.append(longest)
        item[i : i + length] = ["tiled item"] * length
        text[j : j + length] = ["tiled text"] * length


@pytest.mark.parametrize("min_match", [1, 2, 3, 5])
def test_greedy_tiles_match_brute_force(min_match):
    rng = random.Random(min_match)
    for _ in range(150):
        vocab_size = rng.randint(1, 3)
        item, text = (
            rng.choices(range(vocab_size), k=rng.randrange(30)) for _ in range(2)
        )
        assert greedy_tiles(item, text, min_match) == brute_force_tiles(
            item, text, min_match
        )


def test_detects_verbatim_reordered_and_reformatted_items(spark):
    filler = words("filler", 50)
    texts = {
        1: filler + ITEM + filler,
        2: ITEM[20:] + filler + ITEM[10:20] + ITEM[:10],
        3: [f"«{word.upper()}», -" for word in ITEM],
        4: ITEM[:15],
        5: ITEM[:14] * 5,
        6: [
            word
            for start in range(0, 30, 4)
            for word in (*ITEM[start : start + 4], "and")
        ],
        7: TEMPLATE + filler,
        8: TEMPLATE + filler + words(4, 5),
        9: words("long", 30_000) + words("unnamed item", 8),
        10: "too short to count".split(),
        **dict.fromkeys(range(100, 300), ITEM),
    }
    rows = [
        (doc_id, " ".join(text)) for doc_id, text in texts.items()
    ] + make_edge_case_rows()
    expected_matches = {
        1: (2, 1, 1.0, [(0, 50, 30)]),
        2: (2, 1, 1.0, [(0, 70, 10), (10, 60, 10), (20, 0, 10)]),
        4: (2, 1, 0.5, [(0, 0, 15)]),
        8: (1, 14, 0.5, [(0, 0, 9), (9, 59, 5)]),
        9: (1, None, 1.0, [(0, 30_000, 8)]),
        **dict.fromkeys([3, *range(100, 300)], (2, 1, 1.0, [(0, 0, 30)])),
    }
    actual = find_contamination(documents(spark, rows), benchmark(spark)).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (
            doc_id,
            doc_id in expected_matches,
            *expected_matches.get(doc_id, (0, None, 0.0, None)),
        )
        for doc_id, _ in normalise_rows(rows)
    )


def test_preserves_uncontaminated_rows(spark):
    docs = documents(
        spark, [(1, " ".join(ITEM)), (2, "clean"), (2, "clean"), (3, None)]
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark(spark)),
        collect_rows(docs.filter("doc_id > 1")),
    )


def test_empty_inputs_report_no_contamination(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    result_df = find_contamination(
        documents(spark, [(1, " ".join(ITEM))]), benchmark(spark, [])
    )
    assert_same_rows(result_df, [(1, False, 0, None, 0.0, None)])
