"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains the ``documents.parquet`` and ``benchmark.parquet`` tables. Each stage writes
a Parquet table named after it to ``OUTPUT_DIR``, which the next stage reads. Rerunning with the
same ``OUTPUT_DIR`` resumes the pipeline after the last completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.documents import read_table
from tillstream.llm.exact_dedup import drop_exact_duplicates
from tillstream.llm.language_id import drop_unidentified, train_language_filters
from tillstream.llm.near_dedup import drop_near_duplicates
from tillstream.llm.packing import tokenize_and_split, pack_pieces
from tillstream.session import build_session
from tillstream.storage import Folder, new_run_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language learned from ``lang``."""
    return drop_unidentified(docs, train_language_filters(docs))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping one row with the lowest ``doc_id``."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts at 0.8 similarity on five-word shingles; keep the lowest ``doc_id`` of each."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces of token ``ids`` and pack them into 2048-token sequences."""
    return pack_pieces(tokenize_and_split(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_first_copies),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all ``STAGES`` to the documents in ``sf_dir`` and return the packed pieces.

    Every stage drops rows with a null ``doc_id`` and processes texts without truncation. All but
    the last preserve their input columns, including any extra ones. Empty input gives empty output.
    """
    output = Folder(spark, output_dir or new_run_dir(spark))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output.holds(name):
            output.publish(name, stage(spark, docs, sf_dir).write.format("parquet"))
        docs = spark.read.parquet(output.child(name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
