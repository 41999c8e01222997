"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.operators.joins import lookup_join
from tablework.workspace import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `node` and `component` for every node in the edges (`a`, `b`). A component's label is one of its nodes.

    Uses iterative graph contraction, following Łącki, Mirrokni and Włodarczyk (2018): each node is labelled with
    its first neighbour in a random ordering, and nodes with the same label are merged. The remaining edges are
    resolved in a single task only once a count confirms that they fit in its memory.
    """
    edges = materialize(edges.select("a", "b"), "links")
    label_mappings = []
    while edges.count() > edges_per_task:
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        neighbours = endpoints.select(
            "node", F.explode(F.array("a", "b")).alias("other")
        )
        min_neighbour = F.min_by(
            "other", F.xxhash64("other", F.lit(len(label_mappings)))
        )
        labels = materialize(
            neighbours.groupBy("node").agg(min_neighbour.alias("name")), "names"
        )
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges, labels.toDF(endpoint, "name"), [endpoint]
            ).withColumn(endpoint, F.col("name"))
            edges = materialize(edges.select("a", "b").distinct(), "links")
        edges = edges.filter("a != b")
        label_mappings = [labels, *label_mappings]

    components = materialize(
        edges.coalesce(1).mapInArrow(
            _resolve_local_components, "node long, component long"
        ),
        "components",
    )
    for labels in label_mappings:
        joined = lookup_join(
            labels, components.toDF("name", "component"), ["name"], "left"
        )
        components = materialize(
            joined.selectExpr("node", "coalesce(component, name) AS component"),
            "components",
        )
    return components


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [np.zeros((2, 0), np.int64), *(np.vstack(batch.columns) for batch in batches)]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    yield pa.record_batch(
        {
            "node": nodes,
            "component": nodes[
                min_component_labels(len(nodes), *indices.reshape(2, -1))
            ],
        }
    )


def min_component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node 0, 1, ... of an in-memory graph with the smallest node id in its component."""
    roots = np.arange(n_nodes)
    while len(unmerged_edges := np.flatnonzero(roots[src] != roots[dst])):
        src = roots[src[unmerged_edges]]
        dst = roots[dst[unmerged_edges]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
