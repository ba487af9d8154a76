"""Lookup of training corpus counts for every n-gram of every document.

Documents are tokenized once into *shards* of a few megabytes. Each shard's distinct n-grams and
their local counts are hash-partitioned into *bins*. A bin sums the counts and responds to each
shard in request order, so the n-gram keys are not shuffled back. Requests and responses are packed
arrays of a few bytes per n-gram, and a frequent n-gram costs one entry per shard.
Nothing is pruned or broadcast.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from enum import IntEnum
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillstream.llm.arrays import (
    lengths_to_offsets,
    pack,
    run_offsets,
    splitmix64,
    unpack,
)
from tillstream.llm.tasks import Batches, map_batches, slice_batches
from tillstream.llm.words import split_words
from tillstream.settings import get_shuffle_partitions
from tillstream.storage import materialize_as_table

# The low bits of an n-gram's hash hold its order.
MAX_ORDER = 7

# Words never contain whitespace, so they cannot be confused with the start and end tokens.
_START, _END = (np.uint64(xxh3_64_intdigest(name)) for name in (b" start", b" end"))

_NGRAMS_PER_BIN = 1 << 20

# Bins are processed in several passes, so only one pass's requests are on disk at a time.
_NUM_PASSES = 4

# Counts are encoded as one byte each. This sentinel means the count is in a second, int64 array.
_OVERFLOW = 255


class DocumentRole(IntEnum):
    """How a document is used. ``RETAINED`` and ``TUNING`` documents form the training set."""

    UNCOUNTED = 0
    RETAINED = 1
    TUNING = 2


class CorpusStats(NamedTuple):
    """The number of documents and tokens in a corpus."""

    docs: int
    tokens: int


class CountedDocuments(NamedTuple):
    """Documents with n-gram counts. ``counts[k, i]`` is for the (k + 1)-gram ending at token i."""

    role: DocumentRole
    doc_ids: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def context_counts(self, corpus: CorpusStats) -> np.ndarray:
        """Return each token's k-token context count in row k, padding texts with start tokens."""
        contexts = np.roll(self.counts, (1, 1), axis=(0, 1))
        contexts[:, lengths_to_offsets(self.lengths)[:-1]] = corpus.docs
        contexts[0] = corpus.tokens
        return contexts


class NgramCounts:
    """N-gram counts up to ``order`` for ``texts``, which has ``doc_id``, ``text`` and ``role``.

    A text's tokens are its words, with A to Z lower-cased, plus one end token. A task needs
    about 50 times ``shard_bytes`` of memory.
    """

    def __init__(self, texts: DataFrame, order: int, shard_bytes: int):
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 1 to {MAX_ORDER}")
        self.order = order
        schema = "role int, doc_ids array<long>, lengths array<long>, words binary, codes binary"
        shards = map_batches(texts, partial(_shards, shard_bytes=shard_bytes), schema)
        self._shards = materialize_as_table(
            shards.withColumn("shard", F.monotonically_increasing_id())
        )
        lengths = self._shards.select("role", F.explode("lengths").alias("length"))
        role_stats = (
            lengths.groupBy("role").agg(F.count("*"), F.sum("length")).collect()
        )

        def get_corpus_stats(*roles: DocumentRole) -> CorpusStats:
            return CorpusStats(
                *(
                    sum(row[i] for row in role_stats if row.role in roles)
                    for i in (1, 2)
                )
            )

        self.training = get_corpus_stats(DocumentRole.RETAINED, DocumentRole.TUNING)
        self.retained = get_corpus_stats(DocumentRole.RETAINED)
        bins = max(
            order * get_corpus_stats(*DocumentRole).tokens // _NGRAMS_PER_BIN,
            _NUM_PASSES * get_shuffle_partitions(texts.sparkSession),
        )
        self._answers = reduce(
            DataFrame.union,
            [self._serve(pass_index, bins) for pass_index in range(_NUM_PASSES)],
        )
        self.distinct_tokens = (
            self._answers.agg(F.sum("distinct_tokens")).first()[0] or 0
        )

    def map_all(
        self, step: Callable[[CountedDocuments], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``step`` to all documents, using counts from the full training set."""
        return self._map(
            self._shards, self._answers.filter("NOT retained_only"), step, schema
        )

    def map_tuning(
        self, step: Callable[[CountedDocuments], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``step`` to the tuning documents, using counts from the retained documents."""
        shards = self._shards.filter(F.col("role") == DocumentRole.TUNING.value)
        return self._map(shards, self._answers.filter("retained_only"), step, schema)

    def _serve(self, turn: int, bins: int) -> DataFrame:
        build_requests = partial(
            _build_count_requests, order=self.order, turn=turn, bins=bins
        )
        schema = "bin long, shard long, role int, keys binary, few binary, many binary"
        requests = map_batches(self._shards, build_requests, schema)
        responses = requests.groupBy("bin").applyInArrow(
            _answers,
            "bin long, shard long, retained_only boolean, few binary, many binary, "
            "distinct_tokens long",
        )
        return materialize_as_table(responses)

    def _map(
        self, shards: DataFrame, responses: DataFrame, step: Callable, schema: str
    ) -> DataFrame:
        order = self.order

        def process_shard(shard_table: pa.Table, shard_responses: pa.Table) -> pa.Table:
            (shard,) = shard_table.to_pylist()
            keys = _keys(shard, order)
            _, key_indices = np.unique(keys, return_inverse=True)
            counts = _decode_counts(shard_responses.sort_by("bin"))[
                key_indices
            ].reshape(keys.shape)
            ids = np.array(shard["doc_ids"])
            lengths = np.array(shard["lengths"])
            return step(
                CountedDocuments(DocumentRole(shard["role"]), ids, lengths, counts)
            )

        cogrouped = shards.groupBy("shard").cogroup(responses.groupBy("shard"))
        return cogrouped.applyInArrow(process_shard, schema)


def _batch_by_role(batches: Batches, shard_bytes: int) -> Batches:
    buffers = defaultdict(list)
    for batch in slice_batches(batches, shard_bytes // 4 + 1):
        for role in batch["role"].unique():
            buffers[role].append(batch.filter(pc.equal(batch["role"], role)))
            if sum(part.nbytes for part in buffers[role]) >= shard_bytes:
                yield pa.concat_batches(buffers.pop(role))
    yield from map(pa.concat_batches, buffers.values())


def _shards(batches: Batches, shard_bytes: int) -> Batches:
    for batch in _batch_by_role(batches, shard_bytes):
        words = split_words(batch["text"])
        codes = np.insert(words.codes, np.cumsum(words.lengths), len(words.vocabulary))
        # Split into byte planes: high bytes compress far better when stored apart from low bytes.
        byte_planes = codes.astype("<i4").view(np.uint8).reshape(-1, 4).T
        yield pa.record_batch(
            {
                "role": batch["role"][:1],
                "doc_ids": [batch["doc_id"].to_numpy()],
                "lengths": [words.lengths + 1],
                "words": [np.append(words.vocabulary, _END).tobytes()],
                "codes": [zstandard.compress(byte_planes.tobytes(), 1)],
            }
        )


def _keys(shard: dict, order: int) -> np.ndarray:
    """Return n-gram hashes, where entry ``[k, i]`` is for the (k + 1)-gram ending at token i."""
    byte_planes = np.frombuffer(zstandard.decompress(shard["codes"]), np.uint8).reshape(
        4, -1
    )
    tokens = np.frombuffer(shard["words"], np.uint64)[
        byte_planes.T.copy().view("<i4").ravel()
    ]
    doc_starts = lengths_to_offsets(shard["lengths"])[:-1]
    keys = np.empty((order, len(tokens)), np.uint64)
    ngram_hashes = tokens
    for row in range(order):
        if row:
            contexts = np.roll(ngram_hashes, 1)
            contexts[doc_starts] = _START
            ngram_hashes = splitmix64(contexts) + tokens
        keys[row] = ngram_hashes & ~np.uint64(MAX_ORDER) | np.uint64(row + 1)
    return keys


def _build_count_requests(
    batches: Batches, order: int, turn: int, bins: int
) -> Iterator[pa.RecordBatch]:
    bin_width = np.uint64(-(-(2**64) // bins))
    for batch in batches:
        for row in range(len(batch)):
            (shard,) = batch.slice(row, 1).to_pylist()
            keys = _keys(shard, order).ravel()
            keys, counts = np.unique(
                keys[keys // bin_width % _NUM_PASSES == turn], return_counts=True
            )
            bin_ids = (keys // bin_width).view(np.int64)
            offsets = run_offsets(bin_ids)
            row_indices = np.full(len(offsets) - 1, row)
            yield pa.record_batch(
                {
                    "bin": bin_ids[offsets[:-1]],
                    "shard": batch["shard"].take(row_indices),
                    "role": batch["role"].take(row_indices),
                    "keys": pack(keys, offsets),
                    **_encode_counts(
                        counts * (shard["role"] != DocumentRole.UNCOUNTED), offsets
                    ),
                }
            )


def _answers(questions: pa.Table) -> pa.Table:
    """Return a bin's training counts for every shard, plus retained counts for tuning shards."""
    keys, offsets = unpack(questions["keys"], np.uint64)
    distinct_keys, key_indices = np.unique(keys, return_inverse=True)
    counts = _decode_counts(questions)
    sizes = np.diff(offsets)
    totals = np.bincount(key_indices, counts)
    is_tuning_request = questions["role"].to_numpy() == DocumentRole.TUNING
    is_tuning_key = np.repeat(is_tuning_request, sizes)
    retained_totals = totals - np.bincount(
        key_indices[is_tuning_key], counts[is_tuning_key], len(totals)
    )

    request_indices = np.r_[
        np.arange(len(questions)), np.flatnonzero(is_tuning_request)
    ]
    response_counts = np.r_[
        totals[key_indices], retained_totals[key_indices[is_tuning_key]]
    ].astype(np.int64)
    rows = np.arange(len(request_indices))
    distinct_tokens = np.count_nonzero(
        totals[distinct_keys & np.uint64(MAX_ORDER) == 1]
    )
    return pa.table(
        {
            "bin": questions["bin"].take(request_indices),
            "shard": questions["shard"].take(request_indices),
            "retained_only": rows >= len(questions),
            **_encode_counts(
                response_counts, lengths_to_offsets(sizes[request_indices])
            ),
            "distinct_tokens": np.where(rows == 0, distinct_tokens, 0),
        }
    )


def _encode_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    overflow_indices = np.flatnonzero(counts >= _OVERFLOW)
    return {
        "few": pack(np.minimum(counts, _OVERFLOW).astype(np.uint8), offsets),
        "many": pack(
            counts[overflow_indices], np.searchsorted(overflow_indices, offsets)
        ),
    }


def _decode_counts(table: pa.Table) -> np.ndarray:
    counts = unpack(table["few"])[0].astype(np.int64)
    counts[counts == _OVERFLOW] = unpack(table["many"], np.int64)[0]
    return counts
