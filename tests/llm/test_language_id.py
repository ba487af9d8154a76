import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    documents,
    make_edge_case_rows,
    make_text,
    with_clashing_columns,
)
from tillstream.llm.documents import read_table
from tillstream.llm.jobs import document_languages
from tillstream.llm.language_id import (
    LanguageFilters,
    drop_unidentified,
    identify_languages,
    train_language_filters,
)


def grams(text: str) -> list[int]:
    padded_bytes = f" {text} ".encode()
    return [
        int.from_bytes(padded_bytes[start : start + size], "little")
        for size in (3, 4, 5)
        for start in range(len(padded_bytes) - size + 1)
    ]


@pytest.fixture(scope="module")
def filters(spark):
    labelled_rows = [
        (1, "The quick brown fox jumps over the lazy dog.", "en"),
        (2, "The dog sleeps in the house.", "en"),
        (3, "Der Hund schläft über dem Fuchs.", "de"),
        (4, "狗在房子里睡觉", "zh"),
        (5, "ohne Etikett", None),
        (6, None, "en"),
        (None, "nameless", "xx"),
    ]
    docs = spark.createDataFrame(labelled_rows, "doc_id long, text string, lang string")
    return train_language_filters(with_clashing_columns(docs))


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = (
        document_languages(spark, sample_dir)
        .join(labels, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 200
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.99
    assert all(0 <= row.score <= 1 for row in rows)


def test_hit_rates_approximate_exact_sets_with_overloaded_filter():
    ngrams_by_lang = {f"language {i}": grams(make_text(i, 300)) for i in range(11)}
    noise = np.random.default_rng(0).integers(2**41, 2**62, 600_000).tolist()
    ngrams_by_lang["language 9"] += noise
    model = LanguageFilters.of(
        {lang: np.array(ngrams, np.uint64) for lang, ngrams in ngrams_by_lang.items()}
    )
    assert model.false_positive_rates[9] > 0.4

    text = f"{make_text(10, 300)} {make_text('unknown', 700)}"
    exact_rates = [
        np.isin(grams(text), ngrams).mean() for ngrams in ngrams_by_lang.values()
    ]
    assert model.shares(pa.array(["x", text]))[1] == pytest.approx(
        exact_rates, abs=0.03
    )
    assert model.predict(pa.array([text])).field("lang_pred").to_pylist() == [
        "language 10"
    ]


def test_texts_without_letters_are_undetermined_and_ties_use_most_common_language(
    spark, filters
):
    texts = [None, "", "12 %% 34", "ÜBER DEM HUND!", "the lazy fox", "房子里", "ʘ"]
    predictions_df = identify_languages(
        documents(spark, list(enumerate(texts))), filters
    )
    rows = predictions_df.orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "de",
        "en",
        "zh",
        "en",
    ]
    assert [row.score > 0 for row in rows] == [
        False,
        False,
        False,
        True,
        True,
        True,
        False,
    ]


def test_prediction_uses_full_text(filters):
    text = "Der Hund schläft. " * 20_000 + "The dog sleeps in the house. " * 20_000
    assert filters.predict(pa.array([text])).field("lang_pred").to_pylist() == ["en"]


def test_edge_case_rows_pass_through_and_unidentified_rows_can_be_dropped(
    spark, filters
):
    docs = documents(
        spark, [*[(1, "the lazy dog")] * 2, (None, "the dog"), *make_edge_case_rows()]
    )
    predictions_df = identify_languages(docs, filters)
    assert_same_rows(
        predictions_df.drop("lang_pred", "score"), collect_rows(docs.drop("score"))
    )
    assert_same_rows(
        drop_unidentified(docs, filters), collect_rows(docs.filter("doc_id = 1"))
    )


def test_untrained_filters_identify_nothing_and_keep_texts_with_letters(spark, filters):
    empty_df = documents(spark, []).withColumn("lang", F.lit("en"))
    docs = documents(spark, [(1, "text"), (2, "42")])
    untrained = train_language_filters(empty_df)
    predictions_df = identify_languages(docs, untrained)
    assert_same_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)] * 2)
    assert_same_rows(drop_unidentified(docs, untrained).select("doc_id"), [(1,)])
    assert identify_languages(empty_df, filters).isEmpty()


def test_invalid_utf8_bytes_are_treated_as_non_letters(spark, filters):
    invalid_df = spark.sql("SELECT concat('the lazy', string(x'FFC3'), 'dog') AS text")
    assert identify_languages(invalid_df, filters).select(
        "lang_pred", "score"
    ).first() == ("en", 1)
