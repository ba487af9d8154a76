"""Pack tokenized documents into fixed-capacity training sequences.

Spark tokenizes the documents, splits them into pieces and counts the pieces by length. Only that
histogram is collected to the driver for planning (:mod:`.packing_plan`). Spark then assigns row
numbers within each length and joins to the plan to find each piece's slot.
"""

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import lengths_to_offsets, pack, concat_ranges, row_indices
from tillstream.llm.documents import select_texts
from tillstream.llm.numbering import add_row_number
from tillstream.llm.packing_plan import Layout, plan_layouts
from tillstream.llm.tasks import map_slices
from tillstream.llm.tokenizing import worker_encoder
from tillstream.storage import materialize_as_table

_SLICE_BYTES = 2 << 20
_SLOT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "first_sequence",
    "first_offset",
    "copies",
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into pieces.

    Returns the columns ``doc_id, piece, start, length, ids``. Only documents longer than
    ``capacity`` tokens are split, and only their first piece can be shorter than ``capacity``.
    ``ids`` holds little-endian uint32 values. ``tokenizer_file`` is read on the driver and
    defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    A null or empty text yields one piece containing only ``end_id``. Rows with a null ``doc_id``
    are dropped, and duplicate rows are each processed. Other columns are ignored. Empty input
    produces empty output.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = worker_encoder(definition.value).encode(batch["text"])
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = row_indices(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        stop = doc_lengths[doc_idx] - capacity * (piece_counts[doc_idx] - 1 - piece_idx)
        start = np.maximum(stop - capacity, 0)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": stop - start,
                "ids": pack(
                    np.insert(ids, offsets[1:], end_id),
                    lengths_to_offsets(stop - start),
                ),
            }
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(select_texts(docs), tokenize_batch, schema, _SLICE_BYTES)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Pieces of
    equal length are ordered deterministically by a hash of ``doc_id`` and ``piece``, and duplicate
    rows each get their own slot. Other columns pass through; existing ``sequence_id`` and
    ``offset`` columns are overwritten.
    """
    row_struct = F.struct("*").alias("row")
    materialized = materialize_as_table(
        pieces.drop("sequence_id", "offset").select(
            "doc_id", "piece", "length", row_struct
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    # Safe to broadcast: the plan has a few layouts per possible length, regardless of piece count.
    rows = np.array(list(_slots(plan_layouts(histogram, capacity))), np.int64)
    columns = dict(zip(_SLOT_COLUMNS, rows.reshape(-1, len(_SLOT_COLUMNS)).T))
    slots = F.broadcast(pieces.sparkSession.createDataFrame(pa.table(columns)))

    row_number = F.col("number")
    copies = F.col("copies")
    numbered = add_row_number(materialized, "length", ["doc_id", "piece"], "number")
    in_slot_range = (row_number >= F.col("first_number")) & (
        row_number < F.col("end_number")
    )
    rank = row_number - F.col("first_number")
    return (
        numbered.join(slots, "length")
        .filter(in_slot_range)
        .select(
            "row.*",
            (F.col("first_sequence") + F.call_function("div", rank, copies)).alias(
                "sequence_id"
            ),
            (F.col("first_offset") + rank % copies * F.col("length")).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _slots(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_COLUMNS`` row per layout and length, with its range of piece row numbers."""
    assigned_counts, first_sequence = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, copies in Counter(layout.lengths).items():
            first_number = assigned_counts[length]
            assigned_counts[length] += layout.repeats * copies
            yield length, first_number, assigned_counts[
                length
            ], first_sequence, offset, copies
            offset += length * copies
        first_sequence += layout.repeats
