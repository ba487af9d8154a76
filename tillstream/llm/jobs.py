"""Jobs that run each operator on its full table in ``data_dir`` and report metrics and hashes.

The reports contain no document text, so they are cheap to store and to compare between runs.
Where a report can be expressed in SQL, the query is in ``<job>.sql`` next to this file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm import chat, warc
from tillstream.llm.decontamination import find_contamination
from tillstream.llm.documents import sanitise_text, read_table
from tillstream.llm.exact_dedup import find_exact_duplicates, normalise_whitespace
from tillstream.llm.language_id import identify_languages, train_language_filters
from tillstream.llm.language_model import InterpolatedModel
from tillstream.llm.near_dedup import find_near_duplicates
from tillstream.llm.packing import tokenize_and_split, pack_pieces
from tillstream.llm.sharding import assign_shards, shard_for_key
from tillstream.llm.substring_dedup import remove_duplicate_substrings
from tillstream.storage import materialize_as_table, new_run_dir


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2048-token training sequences."""
    pieces = tokenize_and_split(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).drop("tiles")


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        # A stored record has 16 bytes of framing.
        (F.octet_length(sanitise_text("text")).cast("long") + 16).alias("size"),
        F.crc32(sanitise_text("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(F.col("doc_id"), [1] * (num_shards + 1))
    return assign_shards(docs, [1] * num_shards).withColumn(
        "grown_shard", shard_after_resize
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages in ``output_dir/archives`` and list the records that can be read back.

    Corrupt segments are logged in the table ``output_dir/quarantine``.
    """
    output_dir = output_dir or new_run_dir(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), f"{output_dir}/archives")
    scan = warc.scan_archives(spark, f"{output_dir}/archives")
    index = materialize_as_table(scan.drop("fields", "http_head", "payload"))
    warc.get_corrupt_segments(index).write.parquet(f"{output_dir}/quarantine")
    pages = warc.get_valid_records(index).filter(F.col("record_type") != "warcinfo")
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of them ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    filters = train_language_filters(docs.filter(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(texts, filters).drop("text")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after normalising whitespace, and mark the document to keep."""
    digest = F.sha2(normalise_whitespace(sanitise_text("text")), 256)
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), text_sha256=digest
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all duplicated 200-byte substrings."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents under a trigram model, with a seventh of them ``held_out`` from training."""
    model = InterpolatedModel(
        read_table(spark, data_dir, "documents"), ~_is_held_out(folds=7)
    )
    scores = model.scores().withColumn("trained", ~F.col("trained"))
    return scores.withColumnRenamed("trained", "held_out")


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and report on the parsed turns and masked text.

    Each part is formatted and parsed independently, then grouped by conversation only for hashing.
    Single-part conversations are hashed before grouping, so their text is not shuffled again.
    """

    def hash_if(condition: Column, text: Column) -> Column:
        return F.when(condition, F.sha2(text, 256)).otherwise(text)

    overflow_turns = turns.filter(
        ~F.col("turn").cast("long").between(0, chat.TURNS_PER_PART - 1)
    )
    multipart_ids = materialize_as_table(
        overflow_turns.select("conv_id", F.lit(True).alias("long")).distinct()
    )
    is_single_part = F.col("single")
    parts = (
        _parse_parts(chat.format_conversations(turns))
        .join(multipart_ids, "conv_id", "left")
        .withColumn("single", F.col("long").isNull() & F.col("conv_id").isNotNull())
        .withColumns(
            {name: hash_if(is_single_part, F.col(name)) for name in ("lines", "masked")}
        )
    )

    conversation_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    resumed_lines = F.transform(
        "resumed", lambda text: _format_turn(F.col("open_role"), text)
    )
    part = F.struct(
        "part", F.concat_ws("", resumed_lines, "lines").alias("lines"), "masked"
    )
    return (
        parts.withColumn(
            "open_role", F.last("last_role", ignorenulls=True).over(preceding_window)
        )
        .groupBy("conv_id", "single")
        .agg(
            F.sort_array(F.collect_list(part)).alias("parts"),
            *(
                F.sum(name).alias(name)
                for name in ("n_turns", "loss_chars", "formatted_chars")
            ),
        )
        .select(
            "conv_id",
            "n_turns",
            hash_if(~is_single_part, F.array_join("parts.lines", "")).alias(
                "turns_sha256"
            ),
            "loss_chars",
            hash_if(~is_single_part, F.array_join("parts.masked", "")).alias(
                "loss_sha256"
            ),
            "formatted_chars",
        )
    )


def _parse_parts(parts: DataFrame) -> DataFrame:
    """Parse each part into ``resumed`` texts, other turns as ``lines``, and ``masked`` text."""
    formatted = F.col("formatted")
    resumed, turns = chat.parse_part(formatted)
    masked = chat.extract_masked_text(formatted, F.col("loss_spans"))
    lines = F.transform("turns", lambda turn: _format_turn(turn.role, turn.text))
    return parts.withColumns(
        {"resumed": resumed, "turns": turns, "masked": masked}
    ).select(
        "conv_id",
        "part",
        "resumed",
        F.array_join(lines, "").alias("lines"),
        F.try_element_at("turns.role", F.lit(-1)).alias("last_role"),
        "masked",
        (F.size("resumed") + F.size("turns")).alias("n_turns"),
        F.length("masked").alias("loss_chars"),
        F.length(formatted).alias("formatted_chars"),
    )


def _format_turn(role: Column, text: Column) -> Column:
    return F.concat(role, F.lit("\n"), text, F.lit("\n"))


def _is_held_out(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2
