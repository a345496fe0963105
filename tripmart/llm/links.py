"""Aggregate verified pairs into one row per node without materializing the edge list.

A group of near-duplicates has edges between almost all of its pairs, so each verification task
emits only per-node edge counts and local connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.graphs import connected_components
from tripmart.operators.joins import skew_join
from tripmart.sources.scratch import materialize

EDGE_COUNT_SCHEMA = "node long, neighbour long, n_links long"


class EdgeCounter:
    """Counts edges between probe nodes and one block of indexed nodes, weighted by ``copies``."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self._ids, self._copies = ids, copies
        self._counts = np.zeros(len(ids), np.int64)
        self._least = ids.copy()
        self._visitors: list[tuple[int, int, int]] = []

    def add(self, probe_id: int, copies: int, match_indices: np.ndarray) -> None:
        """Add edges from a probe node to the nodes at ``match_indices``, which must be distinct."""
        if not len(match_indices):
            return
        self._counts[match_indices] += copies
        self._visitors.append(
            (probe_id, match_indices[0], int(self._copies[match_indices].sum()))
        )
        labels = self._least[match_indices]
        min_label = min(probe_id, labels.min())
        if (labels != min_label).any():
            self._least[np.isin(self._least, labels[labels != min_label])] = min_label

    def rows(self) -> Iterator[tuple[int, int, int]]:
        """Yield (id, minimum known connected id, local edge count) for each node with edges."""
        for probe_id, match_idx, count in self._visitors:
            yield probe_id, int(self._least[match_idx]), count
        has_edges = self._counts > 0
        columns = self._ids[has_edges], self._least[has_edges], self._counts[has_edges]
        yield from zip(*(column.tolist() for column in columns))


class BlockEdgeCounter:
    """Counts edges one adjacency matrix block at a time, weighted by ``copies``."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self._ids, self._copies = ids, copies
        self._counts = np.zeros(len(ids), np.int64)
        self._parents = np.arange(len(ids))

    def add(self, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray) -> None:
        """Add the edges in ``adjacency``; ``rows`` and ``columns`` each hold distinct node indices."""
        has_edges = adjacency.any(axis=1)
        rows = rows[has_edges]
        adjacency = adjacency[has_edges]
        if not len(rows):
            return
        self._counts[rows] += adjacency @ self._copies[columns]
        self._counts[columns] += np.einsum("i,ij->j", self._copies[rows], adjacency)
        while True:
            row_roots = self._roots(rows)
            col_roots = self._roots(columns)
            unmerged = adjacency & (row_roots[:, None] != col_roots)
            if not unmerged.any():
                return
            # Union each node with one neighbour in another component, so few passes are needed.
            for src, dst, edges in (
                (row_roots, col_roots, unmerged),
                (col_roots, row_roots, unmerged.T),
            ):
                endpoints = np.stack([src, dst[edges.argmax(axis=1)]])[
                    :, edges.any(axis=1)
                ]
                np.minimum.at(
                    self._parents, endpoints.max(axis=0), endpoints.min(axis=0)
                )

    def rows(self) -> Iterator[tuple[int, int, int]]:
        """Yield (id, minimum known connected id, local edge count) for each node with edges."""
        matched = np.flatnonzero(self._counts)
        roots = self._roots(matched)
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, roots, self._ids[matched])
        columns = self._ids[matched], min_ids[roots], self._counts[matched]
        return zip(*(column.tolist() for column in columns))

    def _roots(self, nodes: np.ndarray) -> np.ndarray:
        roots = self._parents[nodes]
        while (roots != (parents := self._parents[roots])).any():
            self._parents[nodes] = roots = parents
        return roots


def assign_components(
    members: DataFrame, representatives: DataFrame, edge_counts: DataFrame
) -> DataFrame:
    """Return ``(id, n_links, component_id)`` for each row of ``members``.

    Members with the same ``content`` are exact duplicates and match each other. ``representatives``
    has one row per ``content``, with its minimum ``id`` and number of ``copies``. ``edge_counts``
    holds the output of ``EdgeCounter`` or ``BlockEdgeCounter`` over the representatives, with each
    pair counted once.
    """
    edge_counts = materialize(edge_counts).rows
    degrees = edge_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = (
        representatives.selectExpr("id AS node", "content", "copies")
        .join(degrees, "node", "left")
        .join(connected_components(edge_counts), "node", "left")
        .selectExpr(
            "content",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(root, node) AS component_id",
        )
    )
    return skew_join(members.select("id", "content"), components, ["content"]).drop(
        "content"
    )
