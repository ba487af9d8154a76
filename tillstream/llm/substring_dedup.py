"""Remove long duplicate substrings using a sparse suffix array built by a distributed merge sort.

1. Sample keys to choose the sort's range splitters and find keys too frequent to be anchors.
2. Each task sorts bounded runs of anchored suffixes (:mod:`.anchors`), partitions them at the
   splitters and front-codes each piece for the shuffle (:mod:`.suffix_runs`). Identical suffixes
   within a run are sent only once.
3. Merge each range with a loser tree. The resulting longest common prefix (LCP) lengths identify
   the duplicates.
4. Join the duplicate spans to their documents and remove them.

Sampling only affects load balancing; the result is exact and independent of the sample.
"""

from bisect import bisect
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillstream.llm.anchors import AnchorSelector, Span, choose_key_length, span_around
from tillstream.llm.arrays import to_list_array, lengths_to_offsets, pack, unpack
from tillstream.llm.documents import select_texts
from tillstream.llm.suffix_runs import Suffix, decode, front_code, merge_runs
from tillstream.llm.tasks import Batches, map_batches, map_slices, slice_batches
from tillstream.settings import get_shuffle_partitions
from tillstream.storage import ScratchSpace, materialize_as_table

_BYTES_PER_SAMPLE = 1024
_SAMPLES_PER_RANGE = 4096
_COMMON_KEY_THRESHOLD = 3

# These limits cap collected and broadcast data at about 35 MB. Larger inputs get larger ranges.
_MAX_RANGES = 1 << 20
_MAX_COMMON_KEYS = 1 << 16

_SPAN_BATCH_SIZE = 1 << 16
_SPAN_COLUMNS = ("doc_id", "version", "start", "stop")
_PIECE_SCHEMA = pa.schema(
    {"range": pa.int32(), "numbers": pa.binary(), "content": pa.binary()}
)


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, run_size: int = 1 << 16
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes per document.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs at
    another position in any document, including overlapping matches. All occurrences are removed.
    ``removed`` lists the maximal spans as ``start`` and ``stop``. ``kept`` is binary because a span
    boundary may split a character. ``run_size`` is the number of suffixes a task sorts at once.

    Null texts are treated as empty, and long texts are read in full. Rows with a null ``doc_id``
    are dropped. Duplicate rows count as duplicate text, and each appears in the output. Other
    columns are ignored. Empty input produces empty output.
    """
    spark = docs.sparkSession
    # The version checksum distinguishes different texts that share a doc_id.
    texts = select_texts(docs).withColumn("version", F.crc32("text"))
    common_keys, splitters = _sample_keys(texts, choose_key_length(min_bytes))
    anchors = spark.sparkContext.broadcast(AnchorSelector(min_bytes, common_keys))

    sort_runs = partial(
        _partition_sorted_runs,
        anchors=anchors,
        splitters=spark.sparkContext.broadcast(splitters),
        run_size=run_size,
    )

    def merge_range(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans in _batched(
            _find_duplicate_spans(pieces, anchors.value), _SPAN_BATCH_SIZE
        ):
            yield pa.record_batch(
                dict(zip(_SPAN_COLUMNS, np.array(_merge_spans(spans)).T))
            )

    # A deterministic order ensures that a retried task produces the same runs and pieces.
    sorted_texts = texts.sortWithinPartitions("doc_id", "version")
    pieces = map_batches(
        sorted_texts, sort_runs, "range int, numbers binary, content binary"
    )
    spans = pieces.groupBy("range").applyInArrow(
        merge_range, "doc_id long, version long, start long, stop long"
    )
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")
    spans_by_doc = materialize_as_table(
        spans.groupBy("doc_id", "version").agg(sorted_spans)
    )
    return map_slices(
        texts.join(spans_by_doc, ["doc_id", "version"], "left"),
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary",
    )


def _sample_keys(texts: DataFrame, width: int) -> tuple[list[bytes], list[bytes]]:
    """Return the most frequent sampled keys, and splitters that give roughly equal key ranges."""

    def sample_batch(slab: pa.RecordBatch) -> pa.RecordBatch:
        content, _ = unpack(slab["text"])
        num_starts = max(len(content) - width + 1, 0)
        rng = np.random.default_rng(xxh3_64_intdigest(content))
        starts = (rng.random(-(-num_starts // _BYTES_PER_SAMPLE)) * num_starts).astype(
            np.int64
        )
        keys = content[starts[:, None] + np.arange(width)]
        return pa.record_batch(
            {"key": pack(keys.ravel(), np.arange(len(keys) + 1) * width)}
        )

    with ScratchSpace(texts.sparkSession) as scratch:
        samples = map_slices(texts.select("text"), sample_batch, "key binary")
        keys = scratch.table(samples.groupBy("key").count())
        common_keys = keys.filter(F.col("count") >= _COMMON_KEY_THRESHOLD).orderBy(
            F.desc("count")
        )
        num_ranges = max(
            keys.count() // _SAMPLES_PER_RANGE,
            4 * get_shuffle_partitions(texts.sparkSession),
        )
        partitioned = keys.repartitionByRange(min(num_ranges, _MAX_RANGES), "key")
        lower_bounds = partitioned.groupBy(F.spark_partition_id()).agg(
            F.min("key").alias("key")
        )
        return (
            [bytes(row.key) for row in common_keys.take(_MAX_COMMON_KEYS)],
            sorted(bytes(row.key) for row in lower_bounds.collect()),
        )


def _partition_sorted_runs(
    batches: Batches, anchors: Broadcast, splitters: Broadcast, run_size: int
) -> Batches:
    """Sort suffixes in runs and split each run into one front-coded piece per range.

    A piece with null ``content`` holds duplicate spans already found within the run.
    """

    def get_range_id(suffix: Suffix) -> int:
        return bisect(bounds, suffix.text)

    bounds = splitters.value
    suffixes = chain.from_iterable(map(anchors.value.suffixes, slice_batches(batches)))
    for run in _batched(suffixes, run_size):
        distinct, spans = _deduplicate_suffixes(sorted(run))
        pieces = [
            (idx, *front_code(list(group)))
            for idx, group in groupby(distinct, get_range_id)
        ]
        # These spans skip the suffix merge, so spread them over arbitrary ranges in small chunks.
        for chunk in _batched(_merge_spans(spans), 256):
            pieces.append(
                (hash(chunk[0]) % (len(bounds) + 1), np.array(chunk).tobytes(), None)
            )
        yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)


def _deduplicate_suffixes(run: list[Suffix]) -> tuple[list[Suffix], list[Span]]:
    """Return the distinct suffixes of a sorted run and the spans covered by its duplicates."""
    distinct, spans = [], []
    for (text, before), group in groupby(run, attrgetter("text", "before")):
        occurrences = list(group)
        distinct.append(occurrences[0])
        if len(occurrences) > 1:
            spans.extend(
                span_around(suffix, len(before), len(text)) for suffix in occurrences
            )
    return distinct, spans


def _find_duplicate_spans(pieces: Batches, anchors: AnchorSelector) -> Iterator[Span]:
    runs = []
    for batch in pieces:
        for numbers, content in zip(
            batch["numbers"].to_pylist(), batch["content"].to_pylist()
        ):
            if content is None:
                yield from np.frombuffer(numbers, np.int64).reshape(
                    -1, len(_SPAN_COLUMNS)
                ).tolist()
            else:
                runs.append(decode(numbers, content))
    if runs:
        yield from anchors.repeats(merge_runs(runs))


def _merge_spans(spans: list[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans within each document version."""
    merged = []
    for doc_id, version, start, stop in sorted(map(tuple, spans)):
        if merged and merged[-1][:2] == (doc_id, version) and start <= merged[-1][3]:
            *_, start, previous_stop = merged.pop()
            stop = max(stop, previous_stop)
        merged.append((doc_id, version, start, stop))
    return merged


def _remove_spans(slab: pa.RecordBatch) -> pa.RecordBatch:
    content, offsets = unpack(slab["text"])
    spans = slab["spans"].flatten()
    doc_idx = np.repeat(
        np.arange(len(slab)), slab["spans"].value_lengths().fill_null(0).to_numpy()
    )
    starts, stops = (
        spans.field(name).to_numpy() + offsets[doc_idx] for name in ("start", "stop")
    )

    max_stops = np.maximum.accumulate(stops)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = (starts[1:] > max_stops[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx, starts, stops = (
        doc_idx[is_start],
        starts[is_start],
        max_stops[np.roll(is_start, -1)],
    )
    bounds = np.searchsorted(doc_idx, np.arange(len(slab) + 1))
    removed = [starts - offsets[doc_idx], stops - offsets[doc_idx]]

    segment_lengths = np.diff(
        np.r_[0, np.column_stack([starts, stops]).ravel(), len(content)]
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return pa.record_batch(
        {
            "doc_id": slab["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": to_list_array(
                pa.StructArray.from_arrays(removed, ["start", "stop"]), bounds
            ),
            "kept": pack(
                content[keep_mask], offsets - lengths_to_offsets(stops - starts)[bounds]
            ),
        }
    )


def _batched(values: Iterable, size: int) -> Iterator[list]:
    values = iter(values)
    while batch := list(islice(values, size)):
        yield batch
