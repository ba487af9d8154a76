"""Exact deduplication by progressive refinement, using only built-in Spark expressions.

Texts are grouped by length and then by prefix hash. Only those that collide on both are hashed
in full. No text is ever shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.documents import sanitise_text, select_texts, exclude_docs
from tillstream.operators.lookup import salted_join
from tillstream.storage import ScratchSpace, materialize_as_table

# Equivalent to ``[\x20\x09-\x0D]+``, but skips single spaces, which need no replacement.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# Duplicate candidates are broadcast as a bitmap of at most this many 64-bit words.
_BITMAP_WORDS = 1 << 20


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return F.regexp_replace(text, _WHITESPACE_PATTERN, " ")


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = 128, **extra_columns: Column
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``extra_columns`` per document.

    Documents are duplicates if their texts are equal after :func:`normalise_whitespace`. The lowest
    ``doc_id`` in each group is kept. ``extra_columns`` are evaluated against ``docs``.

    Null texts are treated as empty, and texts of any length are compared in full. Rows with a null
    ``doc_id`` are dropped. Each occurrence of a repeated row is reported and counts towards
    ``group_size``. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_texts(
        docs, F.struct("doc_id", *_alias_by_position(extra_columns)).alias("carried")
    )
    text = normalise_whitespace(F.col("text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        candidates = scratch.table(
            texts.select(
                "doc_id",
                F.octet_length(text).alias("length"),
                F.xxhash64(F.substring(text, 1, prefix_chars)).alias("prefix"),
            )
        )
        for keys in (["length"], ["length", "prefix"]):
            duplicate_keys = scratch.table(
                candidates.groupBy(keys).count().filter(F.col("count") > 1)
            )
            candidates = candidates.join(duplicate_keys, keys, "left_semi")
        digest = F.when(F.col("survives"), F.unhex(F.sha2(text, 256))).alias("digest")
        hashed = materialize_as_table(
            _flag_survivors(texts, candidates).select("doc_id", digest, "carried")
        )

    groups = hashed.dropna(subset="digest").groupBy("digest")
    group_stats = groups.agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return salted_join(
        hashed, group_stats.filter(F.col("group_size") > 1), ["digest"]
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        *(
            F.col(f"carried.value{i}").alias(name)
            for i, name in enumerate(extra_columns)
        ),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, unchanged and without repeats.

    Distinct texts that share a ``doc_id`` are all retained if any of them is kept.
    """
    grouped_by_id = find_exact_duplicates(docs).groupBy("doc_id")
    id_stats = grouped_by_id.agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_ids = materialize_as_table(
        id_stats.filter(~F.col("kept") | (F.col("rows") > 1))
    )
    retained_docs = exclude_docs(docs, affected_ids.filter(~F.col("kept")))
    if affected_ids.filter("kept").isEmpty():
        return retained_docs
    digest = F.sha2(normalise_whitespace(sanitise_text("text")), 256).alias("digest")
    keyed_docs = retained_docs.select(F.struct("*").alias("row"), "doc_id", digest)
    return keyed_docs.dropDuplicates(["doc_id", "digest"]).select("row.*")


def _alias_by_position(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(f"value{i}") for i, column in enumerate(columns.values())]


def _flag_survivors(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add a ``survives`` flag, true for all ``candidates`` and any ids that collide in the bitmap.

    Joining directly on the ids would shuffle the texts. A false positive only costs an extra hash.
    """
    word_idx = F.pmod(F.xxhash64(F.shiftright("doc_id", 6)), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(doc_id & 63))")
    bitmap = candidates.groupBy(word_idx.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    joined = texts.withColumn("word", word_idx).join(
        F.broadcast(bitmap), "word", "left"
    )
    return joined.withColumn("survives", F.col("bits").bitwiseAND(bit_mask) != 0)
