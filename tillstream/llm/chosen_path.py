"""Candidate generation for a set similarity join, using chosen-path trees.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018).

Each tree's root partitions the sets by one of their MinHash tokens. A node that is still too
large picks a few more token positions by hashing its own path, and splits once on each. Similar
sets tend to share a node along some path, while dissimilar sets separate quickly. Small nodes
are compared exhaustively. All trees are built together, level by level.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import run_offsets
from tillstream.llm.shingles import SKETCH_BITS, SKETCH_WORDS
from tillstream.llm.tasks import map_small_groups
from tillstream.operators.components import union_trees
from tillstream.storage import ScratchSpace

# Number of token positions available to non-root nodes. Each root has one extra, dedicated position.
_INNER_POSITIONS = 32

_PASSTHROUGH_COLUMNS = ("doc_id", "sketch", "tokens")


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized to find a pair with similarity ``threshold`` with probability ``recall``.

    The false negative budget is split evenly between the trees and the leaf sketch comparisons.
    """

    threshold: float
    recall: float
    leaf_size: int

    def __post_init__(self):
        if not (0.1 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be from 0.1 to 1, and recall between 0 and 1"
            )

    @property
    def fan_out(self) -> int:
        """Splits per node, chosen so a similar pair's expected number of shared paths grows."""
        return math.ceil(1.5 / self.threshold)

    @property
    def trees(self) -> int:
        # This fixed point is the probability that a tree of unbounded depth misses a pair.
        miss_prob = 0.0
        for _ in range(_INNER_POSITIONS):
            miss_prob = 1 - self.threshold * (1 - miss_prob**self.fan_out)
        return math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if miss_prob else 1

    @property
    def tokens(self) -> int:
        return _INNER_POSITIONS + self.trees

    @property
    def max_differing_bits(self) -> int:
        mismatch_prob = (1 - self.threshold) / 2
        cdf = accumulate(
            math.comb(SKETCH_BITS, bits)
            * mismatch_prob**bits
            * (1 - mismatch_prob) ** (SKETCH_BITS - bits)
            for bits in range(SKETCH_BITS)
        )
        return sum(prob < (1 + self.recall) / 2 for prob in cdf)


def find_candidate_groups(
    sets: DataFrame, forest: ChosenPathForest, scratch: ScratchSpace
) -> DataFrame:
    """Group similar ``sets`` into ``group, doc_id`` rows, where ``group`` is the minimum member id.

    ``sets`` has ``doc_id``, ``tokens`` and ``sketch``. A group is either a connected component of
    similar sketches within a leaf, or an entire *dense* node: one whose members are so similar
    that splitting it would increase the number of pairs. Pairs are never materialised.
    """
    root_tokens = F.slice("tokens", _INNER_POSITIONS + 1, forest.trees)
    members = sets.select("*", F.posexplode(root_tokens)).select(
        *_PASSTHROUGH_COLUMNS,
        F.xxhash64("pos", "col").alias("node"),
        F.array().cast("array<int>").alias("path"),
    )
    # Nearly all children of the roots are tiny. Filter by count first to skip their density estimates.
    large_nodes = (
        members.groupBy("node").count().filter(F.col("count") > forest.leaf_size)
    )
    frontier = members.join(scratch.table(large_nodes), "node", "left_semi")

    leaves, groups = [], []
    while True:
        node_splits = scratch.table(_find_large_nodes(frontier, forest))
        leaves.append(
            members.join(node_splits, "node", "left_anti").select(
                "node", "doc_id", "sketch"
            )
        )
        if node_splits.isEmpty():
            break
        large_node_members = scratch.table(members.join(node_splits, "node"))
        groups.append(
            large_node_members.filter(F.col("positions").isNull()).select(
                "group", "doc_id"
            )
        )
        members = frontier = _split_nodes(large_node_members)

    compare_sketches = partial(
        _group_similar_in_leaves, max_differing_bits=forest.max_differing_bits
    )
    leaves = reduce(DataFrame.union, leaves)
    groups.append(
        map_small_groups(leaves, "node", compare_sketches, "group long, doc_id long")
    )
    return reduce(DataFrame.union, groups)


def _find_large_nodes(members: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return each large node's minimum ``doc_id`` and split ``positions`` (null if it is dense)."""
    fan_out = forest.fan_out
    bit_counts = F.array(
        [F.expr(f"sum(getbit(sketch[0], {bit}))") for bit in range(64)]
    )
    nodes = (
        members.groupBy("node", "path")
        .agg(
            F.count("*").alias("count"),
            F.min("doc_id").alias("group"),
            bit_counts.alias("ones"),
        )
        .filter(F.col("count") > forest.leaf_size)
    )
    # If a fraction p of the members has a sketch bit set, (2p - 1)^2 estimates their mean similarity.
    similarity = F.aggregate(
        "ones",
        F.lit(0.0),
        lambda acc, bit_count: acc + (2 * bit_count / F.col("count") - 1) ** 2 / 64,
    )
    unused_positions = F.array_except(F.lit(list(range(_INNER_POSITIONS))), "path")
    hashed_positions = F.transform(
        unused_positions,
        lambda pos: F.struct(F.xxhash64("node", pos), pos.alias("position")),
    )
    split_positions = F.slice(F.sort_array(hashed_positions)["position"], 1, fan_out)
    should_split = (fan_out * similarity < 1) & (F.size(unused_positions) >= fan_out)
    return nodes.select(
        "node", "group", F.when(should_split, split_positions).alias("positions")
    )


def _split_nodes(members: DataFrame) -> DataFrame:
    position = F.col("position")
    return members.withColumn("position", F.explode("positions")).select(
        *_PASSTHROUGH_COLUMNS,
        F.xxhash64("node", position, F.col("tokens")[position]).alias("node"),
        F.array_append("path", position).alias("path"),
    )


def _group_similar_in_leaves(
    leaves: pa.RecordBatch, max_differing_bits: int
) -> Iterator[pa.RecordBatch]:
    """Group similar sketches by comparing all pairs in each leaf, at row offset 1, 2, and so on."""
    doc_ids = leaves["doc_id"].to_numpy()
    sketch_words = (
        leaves["sketch"]
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, SKETCH_WORDS)
        .T.copy()
    )
    leaf_offsets = run_offsets(leaves["node"].to_numpy())
    leaf_end = np.repeat(leaf_offsets[1:], np.diff(leaf_offsets))

    roots = np.arange(len(doc_ids))
    rows = np.arange(len(doc_ids))
    for offset in range(1, np.diff(leaf_offsets).max()):
        rows = rows[rows + offset < leaf_end[rows]]
        unmerged = rows[roots[rows] != roots[rows + offset]]
        hamming_distance = np.zeros(len(unmerged), np.uint16)
        for word in sketch_words:
            hamming_distance += np.bitwise_count(
                word[unmerged] ^ word[offset:][unmerged]
            )
        matches = unmerged[hamming_distance <= max_differing_bits]
        roots = union_trees(roots, np.array([matches, matches + offset]))

    is_grouped = np.bincount(roots)[roots] > 1
    yield pa.record_batch(
        {"group": doc_ids[roots[is_grouped]], "doc_id": doc_ids[is_grouped]}
    )
