"""Detection of benchmark contamination in documents, including reordered passages.

1. A *seed* is an n-gram of ``min_match`` words. One pass reduces each document to its *excerpt*:
   the words covered by seeds that pass a size-capped Bloom filter built from the benchmark.
2. Distinct excerpts are joined with benchmark items on their seeds. Pairs whose shared seeds
   cannot reach the coverage threshold are pruned.
3. The remaining pairs are verified by greedy string tiling (:mod:`.tiling`), based on the
   fraction of the item covered by tiles.

No text is shuffled, and neither the benchmark nor its seeds are broadcast.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import to_list_array, lengths_to_offsets, pack
from tillstream.llm.documents import sanitise_text, select_texts, exclude_docs
from tillstream.llm.tasks import Batches, map_batches, map_slices
from tillstream.llm.tiling import Tile, greedy_tiles
from tillstream.llm.words import split_words, word_ngrams
from tillstream.operators.lookup import salted_join
from tillstream.storage import ScratchSpace, materialize_as_table

# The Bloom filter has one 64-bit block per seed, up to this limit (32 MiB). Exceeding the limit
# only sends more false positives to the join.
_MAX_BLOOM_WORDS = 1 << 22

# A seed's low bits select its block. The six bits at each of these shifts select a bit within it.
_BLOOM_HASH_SHIFTS = (32, 38, 44, 50, 56)

# Placeholder for the words omitted from an excerpt, so that no tile can span the gap.
_GAP_MARKER = 0

_TILES_TYPE = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int32())))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, min_match: int = 5
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the match count ``n_items`` per document.

    An item of ``benchmark`` (``item_id``, ``text``) matches if tiles of at least ``min_match``
    words cover ``min_coverage`` of its words, in any order. Case, punctuation and Unicode form
    are ignored. ``item_id``, ``coverage`` and ``tiles`` (zero-based word offsets) describe the item
    with the highest coverage, with ties broken by lowest id. Clean documents get null, 0 and null.

    Null texts are treated as empty, and long texts are searched in full. Items shorter than
    ``min_match`` words are insufficient evidence and never match. Documents with a null ``doc_id``
    are dropped, but items with a null id still count. Duplicate documents are each reported, while
    duplicate items count once. Other columns are ignored. If the benchmark is empty, every
    document is clean.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch:
        items = scratch.table(_prepare_benchmark_items(benchmark, min_match))
        seeds = items.select(
            "item", "n_words", F.posexplode("seeds").alias("place", "seed")
        )
        seed_counts = scratch.table(seeds.groupBy("seed").count())

        bloom_filter = spark.sparkContext.broadcast(
            _build_seed_bloom_filter(seed_counts)
        )
        excerpts = map_slices(
            select_texts(docs),
            partial(_extract_excerpts, known=bloom_filter, width=min_match),
            "doc_id long, words binary, places array<int>, seeds array<long>",
        )
        excerpt_hash = F.when(F.size("seeds") > 0, F.unhex(F.sha2("words", 256)))
        excerpts = materialize_as_table(excerpts.withColumn("excerpt", excerpt_hash))
        distinct_excerpts = scratch.table(
            excerpts.select("excerpt", "words", "seeds").dropna().distinct()
        )

        pairs = (
            _find_candidate_pairs(
                distinct_excerpts,
                seeds.join(seed_counts, "seed"),
                min_coverage,
                min_match,
            )
            .join(distinct_excerpts.select("excerpt", "words"), "excerpt")
            .join(items.select("item", "item_id", "item_words"), "item")
        )
        matches = materialize_as_table(
            _verify_candidate_pairs(pairs, min_coverage, min_match)
        )

    tiles = F.transform(
        "tiles",
        lambda tile: tile.withField("text_start", F.col("places")[tile.text_start]),
    )
    return salted_join(
        excerpts.select("doc_id", "excerpt", "places"), matches, ["excerpt"]
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        tiles.alias("tiles"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, min_match: int = 5
) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or flagged by :func:`find_contamination`."""
    return exclude_docs(
        docs,
        find_contamination(docs, benchmark, min_coverage, min_match).filter(
            "contaminated"
        ),
    )


def _normalise_words(words: pa.Array) -> pa.Array:
    lowercased = pc.utf8_lower(pc.utf8_normalize(words, "NFKC"))
    return pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", "")


def _prepare_benchmark_items(benchmark: DataFrame, width: int) -> DataFrame:
    def hash_items(slab: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(slab["text"], _normalise_words)
        seeds = word_ngrams(words.hashes(), words.lengths, width)
        return pa.record_batch(
            {
                "item_id": slab["item_id"],
                "n_words": words.lengths,
                "item_words": pack(words.hashes(), lengths_to_offsets(words.lengths)),
                "seeds": to_list_array(
                    seeds.hashes.view(np.int64), lengths_to_offsets(seeds.counts)
                ),
            }
        )

    texts = benchmark.select(
        F.col("item_id").cast("long"), sanitise_text("text").alias("text")
    )
    schema = "item_id long, n_words long, item_words binary, seeds array<long>"
    items = map_slices(texts.distinct(), hash_items, schema)
    return items.withColumn("item", F.monotonically_increasing_id())


def _build_seed_bloom_filter(seed_counts: DataFrame) -> np.ndarray:
    blocks = np.zeros(
        min(1 << seed_counts.count().bit_length(), _MAX_BLOOM_WORDS), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    block_idx = F.col("seed").bitwiseAND(len(blocks) - 1)
    indices, masks = (
        seed_counts.groupBy(block_idx).agg(F.bit_or(F.expr(mask_sql))).toArrow().columns
    )
    blocks[indices.to_numpy()] = masks.to_numpy()
    return blocks


def _extract_excerpts(
    slab: pa.RecordBatch, known: Broadcast, width: int
) -> pa.RecordBatch:
    """Extract each document's excerpt using the broadcast Bloom filter ``known``.

    Return the ``seeds`` that pass, the ``words`` they cover and the word positions (``places``).
    """
    words = split_words(slab["text"], _normalise_words)
    hashes = words.hashes()
    word_offsets = lengths_to_offsets(words.lengths)
    ngrams = word_ngrams(hashes, words.lengths, width)
    seeds = ngrams.hashes.view(np.int64)
    masks = np.bitwise_or.reduce(
        [1 << (seeds >> shift & 63) for shift in _BLOOM_HASH_SHIFTS]
    )
    passes_filter = known.value[seeds & (len(known.value) - 1)] & masks == masks

    starts = ngrams.starts[passes_filter]
    is_covered = np.zeros(len(hashes), bool)
    is_covered[starts[:, None] + np.arange(width)] = True
    # Keep the word before each covered run as its gap marker, unless it ends the previous text.
    keep_idx = np.flatnonzero(is_covered | np.roll(is_covered, -1))
    keep_idx = keep_idx[is_covered[keep_idx] | ~np.isin(keep_idx + 1, word_offsets)]
    excerpt_offsets = np.searchsorted(keep_idx, word_offsets)
    positions = keep_idx - np.repeat(word_offsets[:-1], np.diff(excerpt_offsets))
    return pa.record_batch(
        {
            "doc_id": slab["doc_id"],
            "words": pack(
                np.where(is_covered[keep_idx], hashes[keep_idx], _GAP_MARKER),
                excerpt_offsets,
            ),
            "places": to_list_array(positions.astype(np.int32), excerpt_offsets),
            "seeds": to_list_array(
                seeds[passes_filter], np.searchsorted(starts, word_offsets)
            ),
        }
    )


def _find_candidate_pairs(
    excerpts: DataFrame, seeds: DataFrame, min_coverage: float, width: int
) -> DataFrame:
    """Return the ``excerpt``, ``item`` pairs whose shared seeds could reach ``min_coverage``.

    Seeds that repeat in the benchmark, such as those from a question template, would cause a
    many-to-many join explosion. If they cannot reach the threshold for an item on their own, they
    are excluded from the join and assumed to match, which introduces no false negatives.
    """
    is_repeated = F.col("count") > 1
    repeated_positions = F.when(
        is_repeated, F.sequence("place", F.col("place") + width - 1)
    )
    n_repeated_words = F.size(
        F.array_distinct(F.flatten(F.collect_list(repeated_positions)))
    )
    n_assumed_words = F.when(
        n_repeated_words / F.col("n_words") < min_coverage, n_repeated_words
    ).otherwise(0)
    unique_seeds = F.collect_list(F.when(~is_repeated, F.col("seed")))
    join_seeds = F.when(n_assumed_words > 0, unique_seeds).otherwise(
        F.collect_list("seed")
    )
    item_seeds = seeds.groupBy("item", "n_words").agg(
        n_assumed_words.alias("granted"), join_seeds.alias("seed")
    )

    excerpt_seeds = excerpts.select(
        "excerpt", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    shared_seeds = excerpt_seeds.join(
        item_seeds.withColumn("seed", F.explode("seed")), "seed"
    )
    pairs = shared_seeds.groupBy("excerpt", "item", "n_words", "granted").count()
    coverage_upper_bound = (F.col("granted") + width * F.col("count")) / F.col(
        "n_words"
    )
    return pairs.filter(coverage_upper_bound >= min_coverage).select("excerpt", "item")


def _verify_candidate_pairs(
    pairs: DataFrame, min_coverage: float, min_match: int
) -> DataFrame:
    """Return the match count and highest-coverage item for each excerpt with verified matches."""

    def compute_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coverage, tiles = [], []
            for packed_pair in zip(batch["item_words"], batch["words"]):
                item, text = (
                    np.frombuffer(packed.as_py(), np.uint64).tolist()
                    for packed in packed_pair
                )
                tiles.append(greedy_tiles(item, text, min_match))
                coverage.append(sum(tile.length for tile in tiles[-1]) / len(item))
            result = batch.select(["excerpt", "item_id"])
            result = result.append_column("coverage", pa.array(coverage, pa.float64()))
            yield result.append_column("tiles", pa.array(tiles, _TILES_TYPE))

    schema = (
        "excerpt binary, item_id long, coverage double, "
        "tiles array<struct<item_start: int, text_start: int, length: int>>"
    )
    matches = map_batches(pairs, compute_tiles, schema).filter(
        F.col("coverage") >= min_coverage
    )
    sort_key = F.struct(-F.col("coverage"), "item_id")
    best_match = F.min_by(F.struct("item_id", "coverage", "tiles"), sort_key)
    per_excerpt = matches.groupBy("excerpt").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    return per_excerpt.select("excerpt", "n_items", "best.*")
