import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.building import documents, normalise_rows, make_edge_case_rows, make_text
from tillstream.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

SHARED_PREFIX = make_text("shared", 100)
ROWS = [
    (7, "a b"),
    (3, "a \t\n b"),
    (5, "a\x0bb"),
    (8, " a b"),
    (9, "A b"),
    (10, "a b"),
    # Same length and prefix; only the last character differs.
    (20, SHARED_PREFIX + "x"),
    (21, SHARED_PREFIX + "y"),
    *((doc_id, SHARED_PREFIX + "y") for doc_id in range(100, 400)),
    (30, "two texts"),
    (30, "under one id"),
    *make_edge_case_rows(),
]


def groups() -> list[list[tuple]]:
    by_text = defaultdict(list)
    for doc_id, text in normalise_rows(ROWS):
        by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append((doc_id, len(text)))
    return list(by_text.values())


def test_duplicates_match_grouping_by_full_text(spark, strained):
    length = F.length(F.coalesce("text", F.lit("")))
    expected = [
        (doc_id, min(group)[0], len(group), doc_id == min(group)[0], char_count)
        for group in groups()
        for doc_id, char_count in group
    ]
    assert_same_rows(
        find_exact_duplicates(documents(spark, ROWS), digest=length), expected
    )


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert deduplicated_df.exceptAll(docs).isEmpty()
    assert_same_rows(
        deduplicated_df.select("doc_id"), [min(group)[:1] for group in groups()]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
