"""Connected components by randomised contraction.

Each iteration merges every node into the lowest-ranked node it is connected to within any one task,
and the edges between the resulting groups form the next, smaller graph. Ranks are rehashed in each
iteration, so the graph shrinks by a constant factor regardless of its topology or partitioning
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). No task needs to hold
a whole component, or even all edges of one node.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from palmares.operators.frames import empty_frame
from palmares.operators.joins import lookup_join, lookup_join_all
from palmares.sources.scratch import stage, stage_result

_LABELS = "node bigint, component bigint"
_BATCHES_IN_MEMORY = 200


def add_component_labels(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Add a ``component`` label to rows that map a ``member`` to a ``group`` (a bigint).

    Rows get the same label if they are transitively connected through shared members or groups.
    No member pairs are generated: each member only links its smallest group id to its other groups.
    """
    group_ranges = memberships.groupBy(member).agg(
        F.min(group).alias("a"), F.max(group).alias("_last")
    )
    shared_members = group_ranges.filter("a != _last").select(member, "a")
    edges = lookup_join(
        memberships.select(member, col(group).alias("b")),
        shared_members,
        member,
        "inner",
    )
    labels = connected_components(edges).withColumnRenamed("node", group)
    return lookup_join(memberships, labels, group).withColumn(
        "component", coalesce("component", group)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge (``a``, ``b``) to another node.

    The label is the id of an arbitrary node in the component.
    """
    return stage_result(edges.sparkSession, lambda: _contract_graph(edges))


def merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Add ``edges`` to an in-memory union-find and return each node's smallest reachable node.

    Nodes are numbered from 0. ``roots`` holds their current roots; ``edges`` has a column per edge.
    """
    roots = roots.copy()
    while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_graph(edges: DataFrame) -> DataFrame:
    label_stack = []
    while not (edges := _stage_distinct_edges(edges)).isEmpty():
        local_labels = stage(_label_local_components(edges, seed=len(label_stack)))
        label_stack.append(local_labels)
        edges = _relabel(edges, local_labels, "a", "b")
    if not label_stack:
        return empty_frame(edges.sparkSession, _LABELS)
    labels = label_stack.pop()
    while label_stack:
        labels = _relabel(label_stack.pop(), labels, "component")
        labels = stage(labels) if label_stack else labels
    return labels


def _stage_distinct_edges(edges: DataFrame) -> DataFrame:
    """Stage deduplicated edges, sorted to co-locate nearby ids, which tend to be connected."""
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return stage(canonical_edges.distinct().orderBy("a", "b"))


def _relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace node ids in ``columns`` with their labels, leaving unlabelled nodes unchanged."""
    joined = lookup_join_all(
        df, [(labels.toDF(name, f"_new_{name}"), name) for name in columns]
    )
    relabelled = joined.withColumns(
        {name: coalesce(f"_new_{name}", name) for name in columns}
    )
    return relabelled.select(*df.columns)


def _label_local_components(edges: DataFrame, seed: int) -> DataFrame:
    rank = {name: xxhash64(name, lit(seed)) for name in ("a", "b", "component")}
    return (
        edges.select("a", "b", rank["a"].alias("rank_a"), rank["b"].alias("rank_b"))
        .mapInArrow(_label_chunks, _LABELS)
        .groupBy("node")
        .agg(min_by("component", rank["component"]).alias("component"))
    )


def _label_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-ranked node reachable within its bounded chunk of edges."""
    for chunk in batched(batches, _BATCHES_IN_MEMORY):
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk)
        )
        nodes, first_indices, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        rank_order = np.argsort(np.r_[rank_a, rank_b][first_indices])
        nodes = nodes[rank_order]
        endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)
        roots = merge_components(np.arange(len(nodes)), endpoints)
        yield pa.record_batch([nodes, nodes[roots]], names=["node", "component"])
