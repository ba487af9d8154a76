"""Near-duplicate detection: the connected components of a set similarity join on shingles.

1. Documents with identical shingle sets are deduplicated.
2. Chosen-path trees (:mod:`.chosen_path`) generate candidate groups. Overlapping groups are merged
   into *clusters* (the ``family`` column), so a text is shuffled about once regardless of how many
   trees found it.
3. Each cluster is compared exactly, on full sets, and yields a spanning forest of its edges.

A cluster too large for one task is split into blocks that are compared pairwise. An *oversized*
cluster is first compared in random chunks, which connects most of it at linear cost. Only the
members outside its largest component are then compared with all the others. No edge is lost, and
no step enumerates all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm import shingles
from tillstream.llm.arrays import to_list_array, lengths_to_offsets, run_offsets
from tillstream.llm.chosen_path import ChosenPathForest, find_candidate_groups
from tillstream.llm.documents import select_texts, exclude_docs
from tillstream.llm.tasks import map_slices, map_small_groups, slice_batches
from tillstream.operators.components import connected_components, union_trees
from tillstream.operators.lookup import salted_join
from tillstream.storage import ScratchSpace, materialize_as_table

# When sizing a cluster's blocks, a document takes one slot per this many bytes of text.
_BYTES_PER_BLOCK_SLOT = 6 << 10

# Up to this many blocks, comparing all block pairs shuffles a text no more than two passes would.
_SMALL_CLUSTER_BLOCKS = 5


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.99999,
    leaf_size: int = 1024,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``. Words are split on ASCII whitespace, with A to Z lower-cased. A pair exactly at
    the threshold is found with probability ``recall``, more similar pairs with higher probability,
    and there are no false positives. A component's ID is its minimum ``doc_id``, which is the
    document that is kept. ``leaf_size`` is the number of documents compared exhaustively at once.

    Texts that are null or have no words never match. A text with fewer than ``width`` words is a
    single shingle, and long texts are not truncated. Rows with a null ``doc_id`` are dropped.
    Rows with the same ``doc_id`` are each reported but form one node of the graph. Other columns
    are ignored, and empty input gives empty output.
    """
    forest = ChosenPathForest(threshold, recall, leaf_size)
    compute_signatures = partial(_compute_signatures, width=width, tokens=forest.tokens)
    schema = "doc_id long, n_shingles long, set binary, tokens array<long>, sketch array<long>"
    with ScratchSpace(docs.sparkSession) as scratch:
        signatures = scratch.table(
            map_slices(select_texts(docs), compute_signatures, schema)
        )
        representative = F.min(
            F.struct("doc_id", "n_shingles", "tokens", "sketch")
        ).alias("first")
        distinct_sets = (
            signatures.dropna(subset="set")
            .groupBy("set")
            .agg(representative)
            .select("set", "first.*")
        )
        distinct_sets = scratch.table(distinct_sets)

        clusters = _build_candidate_clusters(
            find_candidate_groups(distinct_sets, forest, scratch), scratch
        )
        num_slots = F.ceil(F.octet_length("text") / _BYTES_PER_BLOCK_SLOT)
        sized_docs = select_texts(docs).withColumn(
            "seats", F.least(num_slots, F.lit(leaf_size // 4 + 1))
        )
        members = scratch.table(sized_docs.join(scratch.table(clusters), "doc_id"))
        components = _find_connected_components(members, forest, width, scratch)

        component_id = F.coalesce("component_id", "doc_id").alias("component_id")
        set_components = distinct_sets.join(components, "doc_id", "left").select(
            "set", component_id
        )
        doc_components = salted_join(
            signatures.select("doc_id", "n_shingles", "set"), set_components, ["set"]
        )
        result = materialize_as_table(
            doc_components.select("doc_id", "n_shingles", component_id)
        )
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Filter to the rows that :func:`find_near_duplicates` keeps: one ``doc_id`` per component."""
    return exclude_docs(
        docs, find_near_duplicates(docs, threshold, width).filter(~F.col("kept"))
    )


def _compute_signatures(
    slab: pa.RecordBatch, width: int, tokens: int
) -> pa.RecordBatch:
    def to_list_column(matrix: np.ndarray) -> pa.Array:
        return to_list_array(
            matrix.view(np.int64).ravel(), np.arange(len(slab) + 1) * matrix.shape[1]
        )

    hashes, sizes = shingles.compute_shingle_sets(slab["text"], width)
    return pa.record_batch(
        {
            "doc_id": slab["doc_id"],
            "n_shingles": sizes,
            "set": shingles.compute_fingerprints(hashes, sizes),
            "tokens": to_list_column(shingles.compute_minhashes(hashes, sizes, tokens)),
            "sketch": to_list_column(shingles.compute_sketches(hashes, sizes)),
        }
    )


def _build_candidate_clusters(groups: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``family, doc_id`` rows, merging each group into the lowest-ID group it overlaps."""
    groups_by_doc = groups.groupBy("doc_id").agg(F.collect_set("group").alias("groups"))
    members = scratch.table(groups_by_doc).select(
        "doc_id",
        F.array_min("groups").alias("home"),
        F.explode("groups").alias("group"),
    )
    clusters = scratch.table(
        members.groupBy("group").agg(F.min("home").alias("family"))
    )
    return members.join(clusters, "group").select("family", "doc_id").distinct()


def _find_connected_components(
    members: DataFrame, forest: ChosenPathForest, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``component_id`` of each ``doc_id`` that has a verified match within a cluster."""
    find_edges = partial(
        map_small_groups,
        key="chunk",
        step=partial(_find_spanning_edges, threshold=forest.threshold, width=width),
        schema="node long, other long",
    )
    num_blocks = F.col("blocks")
    cluster_sizes = members.groupBy("family").agg(
        F.ceil(F.sum("seats") / forest.leaf_size).alias("blocks")
    )
    large_clusters = scratch.table(cluster_sizes.filter(num_blocks > 1))
    oversized_clusters = large_clusters.filter(num_blocks > _SMALL_CLUSTER_BLOCKS)

    # Partition an oversized cluster with two independent hashes so its chunks overlap and connect.
    random_chunks = [
        F.xxhash64("family", F.lit(seed), _hash_bucket(num_blocks, seed))
        for seed in range(2)
    ]
    chunks = (
        F.when(num_blocks.isNull(), F.array("family"))
        .when(
            num_blocks <= _SMALL_CLUSTER_BLOCKS,
            _block_pair_chunks(_hash_bucket(num_blocks), num_blocks),
        )
        .otherwise(F.array(random_chunks))
    )
    components = connected_components(
        find_edges(
            _replicate_to_chunks(members.join(large_clusters, "family", "left"), chunks)
        )
    )

    if not oversized_clusters.isEmpty():
        labelled_members = members.join(oversized_clusters, "family").join(
            components, members.doc_id == components.node, "left"
        )
        labelled_members = scratch.table(
            labelled_members.withColumn("component", F.coalesce("component", "doc_id"))
        )
        outlier_edges = find_edges(
            _build_outlier_chunks(labelled_members, forest.leaf_size, scratch)
        )
        components = connected_components(outlier_edges.union(components))

    component_ids = scratch.table(
        components.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    return components.join(component_ids, "component").select(
        F.col("node").alias("doc_id"), "component_id"
    )


def _build_outlier_chunks(
    members: DataFrame, slots_per_block: int, scratch: ScratchSpace
) -> DataFrame:
    """Build chunks that compare members outside a cluster's largest component with all others.

    These outliers fill the cluster's first blocks. A chunk pairs an outlier block with one other.
    """
    component_sizes = members.groupBy("family", "component").agg(
        F.sum("seats").alias("seats")
    )
    layouts = component_sizes.groupBy("family").agg(
        F.max(F.struct("seats", "component"))["component"].alias("core"),
        F.ceil(F.max("seats") / slots_per_block).alias("core_blocks"),
        F.ceil((F.sum("seats") - F.max("seats")) / slots_per_block).alias(
            "stray_blocks"
        ),
    )
    outlier_blocks = F.col("stray_blocks")
    core_blocks = F.col("core_blocks")
    chunks = F.when(
        F.col("component") != F.col("core"),
        _block_pair_chunks(_hash_bucket(outlier_blocks), outlier_blocks + core_blocks),
    ).otherwise(
        _block_pair_chunks(outlier_blocks + _hash_bucket(core_blocks), outlier_blocks)
    )
    return _replicate_to_chunks(
        members.join(scratch.table(layouts.filter(outlier_blocks > 0)), "family"),
        chunks,
    )


def _block_pair_chunks(block: Column, num_blocks: Column) -> Column:
    """Return chunk IDs pairing ``block`` with its cluster's other blocks below ``num_blocks``."""
    other_blocks = F.array_remove(F.sequence(F.lit(0), num_blocks - 1), block)
    pairs = F.transform(other_blocks, lambda other: F.sort_array(F.array(block, other)))
    return F.transform(pairs, lambda pair: F.xxhash64("family", pair))


def _hash_bucket(num_buckets: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), num_buckets)


def _replicate_to_chunks(members: DataFrame, chunks: Column) -> DataFrame:
    return members.select(F.explode(chunks).alias("chunk"), "doc_id", "text")


def _find_spanning_edges(
    chunks: pa.RecordBatch, threshold: float, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from each document to the first document of its component within a chunk."""
    shingle_sets = [
        shingles.compute_shingle_sets(batch["text"], width)
        for batch in slice_batches([chunks])
    ]
    hashes, sizes = map(np.concatenate, zip(*shingle_sets))
    del shingle_sets
    ids = chunks["doc_id"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    root_ids = np.empty_like(ids)
    for start, stop in pairwise(run_offsets(chunks["chunk"].to_numpy())):
        chunk_hashes = hashes[offsets[start] : offsets[stop]]
        adjacency = shingles.find_similar_pairs(
            chunk_hashes, sizes[start:stop], threshold
        )
        roots = np.arange(stop - start)
        # One edge per document per iteration is enough to merge the trees without listing them all.
        while (adjacency := adjacency & (roots[:, None] != roots)).any():
            sources = np.flatnonzero(adjacency.any(axis=1))
            roots = union_trees(
                roots, np.array([sources, adjacency[sources].argmax(axis=1)])
            )
        root_ids[start:stop] = ids[start + roots]
    yield pa.record_batch(
        {"node": ids[ids != root_ids], "other": root_ids[ids != root_ids]}
    )
