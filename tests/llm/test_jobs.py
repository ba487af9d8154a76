"""Test the jobs on the sample tables against SQL or Python reference implementations."""

import hashlib
import math
import zlib
from collections import Counter

import duckdb
import pytest

from tests.comparing import assert_same_rows
from tests.llm.test_substring_dedup import brute_force_substring_dedup
from tillstream.llm import jobs
from tillstream.plans.expected import read_job_sql


@pytest.fixture(scope="module")
def database(sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="module")
def texts(database) -> dict[int, str]:
    return dict(
        database.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )


@pytest.mark.parametrize(
    "job", [jobs.exact_copies, jobs.near_copies, jobs.archived_pages]
)
def test_job_matches_reference_sql(spark, sample_dir, database, job):
    result_df = job(spark, sample_dir)
    expected = database.sql(read_job_sql(job))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_substring_dedup_matches_brute_force(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_substring_dedup(
            list(texts.items()), 200
        )
    ]
    assert_same_rows(jobs.repeated_passages(spark, sample_dir), expected)


def test_flags_documents_overlapping_benchmark_items(
    spark, sample_dir, database, texts
):
    def extract_ngrams(text: str) -> set[tuple]:
        tokens = text.lower().split()
        return set(zip(*(tokens[shift:] for shift in range(8))))

    items = [text for (text,) in database.sql("SELECT text FROM benchmark").fetchall()]
    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    contaminated_df = jobs.benchmark_leaks(spark, sample_dir).filter("contaminated")
    flagged_ids = {row.doc_id for row in contaminated_df.collect()}
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert all(
        extract_ngrams(texts[doc_id]) & benchmark_ngrams for doc_id in flagged_ids
    )


def test_packing_wastes_under_half_a_percent(spark, sample_dir, texts):
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    assert {piece.doc_id for piece in pieces} == texts.keys()
    sequence_count = len({piece.sequence_id for piece in pieces})
    assert 0.995 < sum(piece.length for piece in pieces) / (2048 * sequence_count) <= 1


def test_adding_shard_moves_documents_only_to_new_shard(spark, sample_dir, texts):
    rows = jobs.document_shards(spark, sample_dir).collect()
    encoded_texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (doc_id, len(text) + 16, zlib.crc32(text))
            for doc_id, text in encoded_texts.items()
        ],
    )
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}


def test_model_outperforms_add_one_unigram_baseline_on_held_out_documents(
    spark, sample_dir, texts
):
    rows = jobs.document_scores(spark, sample_dir).collect()
    tokens = {
        doc_id: [*text.encode().lower().split(), "end"]
        for doc_id, text in texts.items()
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens[doc_id]
    )
    divisor = counts.total() + len(counts) + 1

    assert {row.doc_id for row in rows if row.held_out} == held_out
    assert {row.doc_id: row.base_score for row in rows} == pytest.approx(
        {
            i: sum(math.log10((counts[t] + 1) / divisor) for t in doc)
            for i, doc in tokens.items()
        }
    )
    assert sum(row.score > row.base_score for row in rows if row.held_out) > 0.9 * len(
        held_out
    )
