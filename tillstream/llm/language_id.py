"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions
and are interleaved, one bit per language at every index, so a few probes return the bitmask of
all languages that contain an n-gram. The predicted language is the one with the most hits, after
correcting for its filter's false positive rate.

The n-grams are over UTF-8 bytes, which makes them about equally informative in every script.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.arrays import sliding_uint64, hash_multipliers, row_indices, unpack
from tillstream.llm.documents import drop_null_ids, sanitise_text, select_texts
from tillstream.llm.tasks import map_slices, prepare_workers, slice_batches
from tillstream.operators.keyed import top_n_per_key
from tillstream.storage import ScratchSpace

UNDETERMINED = "und"

# With this many languages the filters take 32 MiB, which bounds the broadcast size.
MAX_LANGUAGES = 256

_BLOOM_INDEX_BITS = 20
_BLOOM_HASH_MULTIPLIERS = hash_multipliers(2)
_NGRAM_SIZES = (3, 4, 5)
_CHUNK_BYTES = 1 << 16

# No n-gram contains a zero byte, so 0 can safely mark positions where no n-gram starts.
_SENTINEL_NGRAM = 0

# Keep each language's top n-grams by document frequency, excluding those that are far more
# frequent in another language: these come from quotations and mislabelled documents.
_NGRAMS_PER_LANGUAGE = 60_000
_MAX_OTHER_LANGUAGE_RATIO = 5

_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``. Filter i is stored in bit ``i % 8`` of ``planes[i // 8]``."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, ngrams_by_lang: Mapping[str, np.ndarray]) -> "LanguageFilters":
        planes = np.zeros(
            (-(-len(ngrams_by_lang) // 8), 1 << _BLOOM_INDEX_BITS), np.uint8
        )
        fill_ratios = np.zeros(len(ngrams_by_lang))
        for lang_index, ngrams in enumerate(ngrams_by_lang.values()):
            plane = planes[lang_index // 8]
            bit = np.uint8(1 << lang_index % 8)
            for indices in _bloom_indices(ngrams):
                plane[indices] |= bit
            fill_ratios[lang_index] = np.count_nonzero(plane & bit) / len(plane)
        return cls(
            tuple(ngrams_by_lang), planes, fill_ratios ** len(_BLOOM_HASH_MULTIPLIERS)
        )

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that are in each language's filter."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros(len(texts))
        for rows, ngrams in _extract_ngrams(texts):
            is_ngram, probes, bin_offsets = (
                ngrams != _SENTINEL_NGRAM,
                _bloom_indices(ngrams),
                256 * rows,
            )
            totals += np.bincount(rows[is_ngram], minlength=len(texts))
            for plane_index, plane in enumerate(self.planes):
                masks = (
                    np.bitwise_and.reduce([plane[probe] for probe in probes]) * is_ngram
                )
                # A per-text histogram of masks turns eight popcounts into one small matrix product.
                mask_counts = np.bincount(
                    bin_offsets + masks, minlength=256 * len(texts)
                )
                hits[:, plane_index] += mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE

        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        hit_rates /= np.maximum(totals, 1)[:, None]
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            hit_rates = self.shares(texts)[has_letter]
            labels[has_letter] = np.array(self.languages, object)[
                hit_rates.argmax(axis=1)
            ]
            scores[has_letter] = hit_rates.max(axis=1)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train_language_filters(
    labelled_docs: DataFrame, docs_per_language: int = 4000
) -> LanguageFilters:
    """Build filters from the ``text`` and ``lang`` columns, ignoring rows with a null label.

    Languages with more than ``docs_per_language`` documents are downsampled by hash to about
    that many. Duplicate texts within a language count once.
    """
    texts = select_texts(
        labelled_docs, F.col("lang").cast("string").alias("lang")
    ).dropna(subset="lang")
    ranked_languages = texts.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    doc_counts = dict(ranked_languages.take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the filters hold at most {MAX_LANGUAGES} languages")
    if not doc_counts:
        return LanguageFilters.of({})

    lang_index = (F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1).cast(
        "int"
    )
    sample_bucket = F.pmod(
        F.xxhash64("doc_id"), F.lit(list(doc_counts.values()))[lang_index]
    )
    sample = texts.filter(sample_bucket < docs_per_language).select(
        lang_index.alias("language"), "text"
    )
    with ScratchSpace(labelled_docs.sparkSession) as scratch:
        partial_counts = map_slices(
            sample.distinct(), _count_ngrams, "language int, gram long, docs long"
        )
        counts = scratch.table(
            partial_counts.groupBy("language", "gram").agg(F.sum("docs").alias("docs"))
        )
        top_ngrams = _select_top_ngrams(counts).toArrow()

    lang_indices = top_ngrams["language"].to_numpy()
    ngrams = top_ngrams["gram"].to_numpy().view(np.uint64)
    return LanguageFilters.of(
        {lang: ngrams[lang_indices == index] for index, lang in enumerate(doc_counts)}
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams found in that language.

    Only ``text`` is read, without truncation, and there is no shuffle. Texts that are null or have
    no letters get ``und`` with score 0, as do all texts if ``filters`` has no languages. Ties go
    to the language with the most labelled documents. All rows are kept, including duplicates, and
    empty input gives empty output. Other columns pass through; existing ``lang_pred`` and
    ``score`` columns are replaced.
    """
    prediction = _predict_language(docs.sparkSession, filters).alias("prediction")
    predicted = docs.drop("lang_pred", "score").select(
        F.struct("*").alias("row"), prediction
    )
    return predicted.select("row.*", "prediction.*")


def drop_unidentified(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.25
) -> DataFrame:
    """Filter to rows with a non-null ``doc_id`` and a language score above ``min_score``.

    If ``filters`` has no languages, any text that contains a letter passes the language check.
    """
    if not filters.languages:
        return drop_null_ids(docs).filter(sanitise_text("text").rlike(r"\p{L}"))
    return drop_null_ids(docs).filter(
        _predict_language(docs.sparkSession, filters)["score"] > min_score
    )


def _predict_language(spark: SparkSession, filters: LanguageFilters) -> Column:
    prepare_workers(spark)
    broadcast_filters = spark.sparkContext.broadcast(filters)

    @F.arrow_udf("lang_pred string, score double")
    def predict(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        return (
            broadcast_filters.value.predict(batch["text"])
            for batch in slice_batches(batches, _CHUNK_BYTES)
        )

    return predict(sanitise_text("text"))


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and n-gram at each byte of normalised text, per chunk and n-gram size."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    words = pc.replace_substring_regex(padded, r"[^\pL\pM]{2,}|[^\pL\pM ]", " ")
    content, offsets = unpack(words)
    for start in range(0, len(content), _CHUNK_BYTES):
        windows = sliding_uint64(content[start : start + _CHUNK_BYTES + 7])[
            :_CHUNK_BYTES
        ]
        rows = row_indices(np.diff(np.clip(offsets - start, 0, len(windows))))
        for size in _NGRAM_SIZES:
            ngrams = windows & np.uint64(256**size - 1)
            invalid_starts = offsets[1:, None] - start - np.arange(1, size)
            ngrams[
                invalid_starts[(invalid_starts >= 0) & (invalid_starts < len(ngrams))]
            ] = _SENTINEL_NGRAM
            yield rows, ngrams


def _bloom_indices(ngrams: np.ndarray) -> list[np.ndarray]:
    return [
        (ngrams * factor >> np.uint64(64 - _BLOOM_INDEX_BITS)).view(np.int64)
        for factor in _BLOOM_HASH_MULTIPLIERS
    ]


def _count_ngrams(slab: pa.RecordBatch) -> pa.RecordBatch:
    """Count documents per language and n-gram.

    Every text contains ``_SENTINEL_NGRAM``, so its count is the language's document total.
    """

    def deduplicate(table: pa.Table) -> pa.Table:
        return table.group_by(table.column_names, use_threads=False).aggregate([])

    ngram_tables = (
        pa.table({"row": rows, "gram": ngrams})
        for rows, ngrams in _extract_ngrams(slab["text"])
    )
    rows, ngrams = deduplicate(pa.concat_tables(map(deduplicate, ngram_tables))).columns
    lang_ngrams = pa.table(
        {"language": slab["language"].take(rows), "gram": ngrams.cast(pa.int64())}
    )
    counts = lang_ngrams.group_by(
        lang_ngrams.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return counts.rename_columns({"count_all": "docs"}).combine_chunks().to_batches()[0]


def _select_top_ngrams(counts: DataFrame) -> DataFrame:
    is_ngram = F.col("gram") != _SENTINEL_NGRAM
    sample_sizes = counts.filter(~is_ngram).select(
        "language", F.col("docs").alias("sampled")
    )
    ngram_counts = counts.filter(is_ngram).join(F.broadcast(sample_sizes), "language")
    doc_frequency = F.col("docs") / F.col("sampled")
    candidates = ngram_counts.withColumn(
        "best", F.max(doc_frequency).over(Window.partitionBy("gram"))
    ).filter(_MAX_OTHER_LANGUAGE_RATIO * doc_frequency >= F.col("best"))
    order_by = [F.desc("docs"), "gram"]
    return top_n_per_key(
        candidates, ["language"], order_by, _NGRAMS_PER_LANGUAGE, "rank"
    )["language", "gram"]
