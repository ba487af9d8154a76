"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.schemas import record
from tillstream.shipping import ship_library
from tillstream.storage import ScratchSpace, materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in ``edges`` (``node``, ``other``) with its ``component``.

    A component is identified by one of its members. Each iteration ranks the nodes in a new
    random order and merges every node into the lowest-ranked of itself, its neighbours and any
    other node reachable within the same batch of edges. This removes a constant fraction of the
    nodes regardless of topology: a chain of n nodes takes at most about log n iterations, each
    on a smaller graph than the last. Edges are shuffled by both endpoints and the joins split
    hot keys, so the edges of a high-degree node are spread across all tasks.
    Only the result remains in shared storage.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.table(
            edges.filter(F.col("node") != F.col("other")).select("node", "other")
        )
        mappings: list[DataFrame] = []
        while not edges.isEmpty():
            mappings.append(
                scratch.table(_find_min_reachable_nodes(edges, order=len(mappings)))
            )
            previous_edges, edges = edges, scratch.table(
                _contract_edges(edges, mappings[-1])
            )
            scratch.discard(previous_edges)

        components = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping in reversed(mappings):
            components = mapping.join(
                components.toDF("component", "final"), "component", "left"
            )
            components = components.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return materialize_as_table(components)


def union_trees(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of ``edges[0]`` and ``edges[1]``, and return each node's root.

    Node ids start at 0, and the root of a tree is its smallest id.
    """
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints using ``mapping``, then drop self-loops and duplicate edges."""
    for _ in range(2):
        # Swap the endpoints so that the second iteration relabels the other one.
        edges = edges.join(mapping, "node").select(
            F.col("other").alias("node"), F.col("component").alias("other")
        )
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _find_min_reachable_nodes(edges: DataFrame, order: int) -> DataFrame:
    """Map each node to the lowest-ranked node reachable within any one Arrow batch of ``edges``."""
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(order), column).alias("rank"), F.col(column).alias("name")
        ).alias(column)
        for column in ("node", "other")
    ]
    ranked = edges.select(ranked_endpoints)
    schema = record(
        node=edges.schema["node"].dataType, first=ranked.schema["node"].dataType
    )
    ship_library(edges.sparkSession)
    candidates = ranked.mapInArrow(_emit_candidate_roots, schema)
    return candidates.groupBy("node").agg(F.min("first")["name"].alias("component"))


def _emit_candidate_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = pa.concat_arrays(batch.columns)
        sort_indices = np.argsort(endpoints.field("rank").to_numpy())
        endpoints = endpoints.take(sort_indices)
        # Node ids are assigned in rank order, so the root of a tree is its lowest-ranked node.
        names = endpoints.field("name").dictionary_encode()
        node_ids = names.indices.to_numpy()
        edges = node_ids[np.argsort(sort_indices)].reshape(2, -1)
        roots = union_trees(np.arange(len(names.dictionary)), edges)

        _, first_indices = np.unique(node_ids, return_index=True)
        yield pa.record_batch(
            {"node": names.dictionary, "first": endpoints.take(first_indices[roots])}
        )
