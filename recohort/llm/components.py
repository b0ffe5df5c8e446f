"""Find connected components of a document graph, contracting each partition locally first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recohort.llm.tasks import stage_and_clean_shuffle
from recohort.operators.graph import connected_components
from recohort.operators.joins import splittable_join
from recohort.sources.scratch import release


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition's edges to the smallest node in its local component."""
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *[np.stack(batch.columns) for batch in batches]]
    )
    nodes, endpoints = np.unique_inverse(endpoints)
    roots = np.arange(len(nodes))
    while ((edge_roots := roots[endpoints])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def assign_components(
    df: DataFrame, components: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``. An isolated node is its own component."""
    joined = splittable_join(df, components.toDF(node_col, "found"), [node_col], "left")
    return joined.withColumn("component", F.coalesce("found", node_col)).drop("found")


def link_components(edges: DataFrame, links_per_task: int = 1_000_000) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with a representative node as ``component``.

    Each task reduces its partition of the edges to local roots. A node that appears in several
    partitions connects their roots, and only those edges go through the iterative distributed
    connected components algorithm.
    """
    edges = stage_and_clean_shuffle(edges, "links")
    partitioned = edges.repartition(edges.count() // links_per_task + 1)
    by_node = partitioned.mapInArrow(
        _find_local_components, "node long, root long"
    ).groupBy("node")
    roots = stage_and_clean_shuffle(
        by_node.agg(F.collect_set("root").alias("roots")), "roots"
    )
    release(edges)
    min_root = F.array_min("roots").alias("root")
    root_edges = roots.select(min_root, F.explode("roots")).toDF("node", "other")
    labelled = assign_components(
        roots.select("node", min_root), connected_components(root_edges), "root"
    )
    return labelled.select("node", "component")
