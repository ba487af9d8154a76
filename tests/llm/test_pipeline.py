import pytest

import corpus_pipeline
from tests.llm.building import make_text, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_inputs(spark, folder, rows: list[tuple]) -> list[tuple]:
    docs = spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    docs = with_clashing_columns(docs)
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, make_text("item", 30))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return docs.dtypes


def test_stages_drop_expected_documents_and_are_skipped_on_rerun(
    spark, tmp_path, monkeypatch
):
    rows = [
        (1, make_text("first", 200), "en"),
        (2, make_text("first", 200).replace(" ", "\n"), "en"),
        (3, make_text("first", 195), "en"),
        (4, f"{make_text('leaky', 100)} {make_text('item', 30)}", "en"),
        (5, "1234 ####", "en"),
        (6, None, None),
        (7, "", "en"),
        (8, "совсем другой язык", None),
        (9, make_text("repeated", 50), "en"),
        (9, make_text("repeated", 50), "en"),
        (10, make_text("long", 5000), "en"),
        (None, make_text("nameless", 50), "en"),
    ]
    input_dtypes = write_inputs(spark, tmp_path, rows)
    packed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    expected_ids_by_stage = {
        "language_id": [1, 2, 3, 4, 9, 9, 10],
        "exact_dedup": [1, 3, 4, 9, 10],
        "near_dedup": [1, 4, 9, 10],
        "decontamination": [1, 9, 10],
    }
    for stage, expected_ids in expected_ids_by_stage.items():
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage}")
        assert stage_df.dtypes == input_dtypes
        assert sorted(row.doc_id for row in stage_df.collect()) == expected_ids
    assert sorted(piece.doc_id for piece in packed if piece.piece == 0) == [1, 9, 10]

    failing_stages = [
        (name, lambda *_: pytest.fail("ran again"))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == len(
        packed
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
