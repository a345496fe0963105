"""Near-duplicate detection for embeddings using an inverted multi-index.

Based on Babenko and Lempitsky, "The Inverted Multi-Index" (2012). Each half of a vector has its own
codebook, and each pair of codewords defines a cell of the product grid. A vector is indexed in its
nearest (home) cell. As a query, it probes every cell within the search radius and is verified
against the vectors indexed there. The radius bounds a cell's excess distance: its squared distance
minus that of the home cell. The number of probes is not capped, because larger clusters of
near-duplicates span more cells.

The cells a vector probes fall in only a few grid rows. Work is therefore partitioned into strips
of a row, so each vector is shuffled once per strip instead of once per cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.errors import ParameterError
from tripmart.llm.arrays import run_start_mask
from tripmart.llm.links import EDGE_COUNT_SCHEMA, BlockEdgeCounter, assign_components
from tripmart.llm.rows import with_batch_result, workspace
from tripmart.llm.tiles import compare_tiles, split_hot_keys
from tripmart.llm.vectors import (
    Vectors,
    to_matrix,
    rescale_rows,
    normalize_rows,
    filter_valid_vectors,
)
from tripmart.operators.joins import flag_matches, skew_join
from tripmart.sources.scratch import materialize

_KMEANS_ITERATIONS = 12
_SAMPLES_PER_CODE_WORD = 16
_CALIBRATION_PAIRS = 2000
_CALIBRATION_VECTORS = 1000
_ROUNDING_TOLERANCE = 1e-9
_ROWS_PER_BATCH = 1024
_COMPONENTS_PER_STRIP = 1 << 23


class ProductGrid(NamedTuple):
    """Product quantization codebooks for the first and second halves of unit vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_codewords: int) -> ProductGrid:
        """Fit k-means on each half, initialized from the first rows of a shuffled sample."""
        return cls(
            *(
                _fit_kmeans(half, num_codewords)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    def detours(self, points: np.ndarray) -> list[np.ndarray]:
        """Return, per half, each point's squared distance to every codeword minus its minimum."""
        distances = map(
            _shifted_squared_distances, np.array_split(points, 2, axis=1), self
        )
        return [half - half.min(axis=1, keepdims=True) for half in distances]

    def nearest_cells(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return each point's ``k`` nearest cells, nearest first."""
        traversals = (
            islice(self._traverse(batch, np.inf), k)
            for batch in _split_into_batches(points)
        )
        return np.concatenate(
            [np.column_stack([cells for _, cells in steps]) for steps in traversals]
        )

    def homes(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the grid row and column of each point's nearest cell."""
        return np.divmod(self.nearest_cells(points, 1)[:, 0], len(self.second))

    def cells_within(
        self, points: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the point index and cell of every probe within ``radius``, home cells first."""
        return tuple(
            map(
                np.concatenate,
                zip(*self._traverse(points, radius + _ROUNDING_TOLERANCE)),
            )
        )

    def _traverse(
        self, points: np.ndarray, radius: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run the multi-sequence algorithm, yielding active point indices and their next cells.

        With both codebooks sorted by distance, the frontier holds the nearest unvisited cell of
        each grid row. Each step takes the nearest frontier cell until none is within ``radius``.
        """
        (rows, row_costs), (columns, column_costs) = (
            (np.argsort(half, kind="stable"), np.sort(half))
            for half in self.detours(points)
        )
        column_costs = np.pad(column_costs, ((0, 0), (0, 1)), constant_values=np.inf)
        active = np.arange(len(points))
        next_column = np.zeros_like(rows)
        frontier = row_costs[:, : (row_costs <= radius).sum(axis=1).max()].copy()
        row = np.zeros_like(active)
        while len(active):
            column = next_column[active, row]
            yield active, rows[active, row] * len(self.second) + columns[active, column]
            next_column[active, row] = column + 1
            frontier[active, row] = (
                row_costs[active, row] + column_costs[active, column + 1]
            )
            row = frontier[active].argmin(axis=1)
            in_radius = frontier[active, row] <= radius
            active, row = active[in_radius], row[in_radius]

    def reach_at_threshold(
        self, sample: np.ndarray, cosine: float, recall: float, seed: int
    ) -> float:
        """Estimate the search radius that achieves ``recall`` for pairs exactly at the threshold.

        Such pairs are too rare to appear in a sample, so synthetic neighbours are generated by
        rotating sample points in random directions.
        """
        rng = np.random.default_rng(seed)
        points = rng.choice(sample, _CALIBRATION_PAIRS)
        noise = rng.normal(size=points.shape)
        orthogonal = normalize_rows(
            noise - points * (noise * points).sum(axis=1, keepdims=True)
        )
        rows, columns = self.homes(
            cosine * points + math.sqrt(1 - cosine**2) * orthogonal
        )
        point_idx, (row_costs, column_costs) = np.arange(len(points)), self.detours(
            points
        )
        return _quantile(
            row_costs[point_idx, rows] + column_costs[point_idx, columns], recall
        )


def _quantile(values: np.ndarray, q: float, weights: np.ndarray | None = None) -> float:
    return float(np.quantile(values, q, method="inverted_cdf", weights=weights))


def _split_into_batches(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))


def _shifted_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances to the centres, minus each point's squared norm."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centres = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        batch_labels = [
            _shifted_squared_distances(batch, centres).argmin(axis=1)
            for batch in _split_into_batches(points)
        ]
        labels = np.concatenate(batch_labels)
        sizes = np.bincount(labels, minlength=num_clusters)
        for centre_values, values in zip(centres.T, points.T):
            sums = np.bincount(labels, values, num_clusters)
            np.divide(sums, sizes, out=centre_values, where=sizes > 0)
    return centres


def cluster_by_cosine(
    vectors: DataFrame,
    threshold: float = 0.9,
    target_recall: float = 0.98,
    sample_size: int = 32_768,
    cell_size: int = 32,
    tile_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold``, using approximate search.

    Returns one row per ``vec_id`` with ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether that id is
    its own). Every link is verified in double precision, and the threshold is inclusive.

    The codebooks are fitted on at most ``sample_size`` vectors, targeting about ``cell_size``
    vectors per cell, and every vector is indexed. The search radius is calibrated to find
    ``target_recall`` of the pairs at the threshold, and so that the same fraction of sampled
    vectors find all their true neighbours in the table. A pair is found if either vector probes
    the other's home cell, and identical vectors are always found. Even in a skewed cell, at most
    about ``tile_size`` vectors per side are compared at a time.

    Vectors rejected by ``filter_valid_vectors`` have no links, and rows with a null id are dropped.
    Rows that share an id count once, other columns are ignored, and empty input gives an empty
    result.
    """
    if not -1 <= threshold <= 1 or not 0 < target_recall <= 1:
        raise ParameterError(
            "the threshold must be a cosine, and the recall above 0 and up to 1"
        )
    spark = vectors.sparkSession
    with workspace(spark) as materialize_result:
        valid = filter_valid_vectors(vectors)
        if valid.size:
            deduped = _deduplicate_vectors(valid)
            sampled_rows = deduped.sample(sample_size, seed)
            sample = normalize_rows(to_matrix(sampled_rows["vector"]))
            calibration_rows = sampled_rows[:_CALIBRATION_VECTORS]
            target_codewords = math.isqrt(deduped.size // cell_size)
            num_codewords = max(
                1, min(target_codewords, len(sample) // _SAMPLES_PER_CODE_WORD)
            )
            grid = ProductGrid.fit(sample, num_codewords)
            radius = max(
                grid.reach_at_threshold(sample, threshold, target_recall, seed),
                _calibrate_search_radius(
                    grid, deduped.rows, calibration_rows, threshold, target_recall
                ),
            )
            # Size strips for the median probe count; those skewed by large clusters are split later.
            median_probes = int(
                np.median(
                    np.bincount(
                        grid.cells_within(sample[: len(calibration_rows)], radius)[0]
                    )
                )
            )
            strip_size = max(tile_size, _COMPONENTS_PER_STRIP // valid.dimensions)
            cells_per_strip = (
                strip_size * num_codewords**2 // (deduped.size * median_probes)
            )
            cells_per_strip = max(1, min(cells_per_strip, num_codewords))
            assigned = _assign_cells(deduped.rows, grid, radius, cells_per_strip)
            sides = _partition_by_strip(assigned, cells_per_strip, tile_size)
            edge_counts = _verify_candidates(*sides, threshold, tile_size, strip_size)
            components = assign_components(
                _rename_vector_to_content(valid),
                _rename_vector_to_content(deduped),
                edge_counts,
            )
        else:
            components = spark.createDataFrame(
                [], "id long, n_links long, component_id long"
            )
        ids = vectors.selectExpr("bigint(vec_id) AS id").dropna().distinct()
        return materialize_result(
            ids.join(components, "id", "left").selectExpr(
                "id AS vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component_id, id) AS component_id",
                "coalesce(component_id, id) = id AS kept",
            )
        )


def _deduplicate_vectors(vectors: Vectors) -> Vectors:
    deduped = vectors.rows.groupBy("vector").agg(
        F.expr("min(id) id"), F.expr("count(*) copies")
    )
    materialized = materialize(deduped)
    return Vectors(materialized.rows, materialized.row_count, vectors.dimensions)


def _rename_vector_to_content(vectors: Vectors) -> DataFrame:
    return vectors.rows.withColumnRenamed("vector", "content")


def _calibrate_search_radius(
    grid: ProductGrid,
    vectors: DataFrame,
    queries: pa.Table,
    threshold: float,
    recall: float,
) -> float:
    """Return the radius at which a ``recall`` fraction of linked queries find all their neighbours.

    The target must hold both per query and weighted by link count, so that neither large clusters
    nor isolated pairs can mask poor recall on the other.
    """
    ids = queries["id"].to_numpy()
    points = normalize_rows(to_matrix(queries["vector"]))

    def compute_required_radii(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_costs, column_costs = grid.detours(points)
        radii = np.zeros(len(ids))
        link_counts = np.zeros(len(ids), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                candidates = normalize_rows(to_matrix(chunk["vector"]))
                is_linked = (points @ candidates.T >= threshold) & (
                    ids[:, None] != chunk["id"].to_numpy()
                )
                (query_idx, match_idx), (rows, columns) = (
                    is_linked.nonzero(),
                    grid.homes(candidates),
                )
                np.maximum.at(
                    radii,
                    query_idx,
                    row_costs[query_idx, rows[match_idx]]
                    + column_costs[query_idx, columns[match_idx]],
                )
                link_counts += np.bincount(query_idx, minlength=len(ids))
        yield pa.record_batch(
            {"id": ids, "needed": radii, "links": link_counts}
        ).filter(link_counts > 0)

    partition_stats = vectors.mapInArrow(
        compute_required_radii, "id long, needed double, links long"
    )
    query_stats = (
        partition_stats.groupBy("id").agg(F.max("needed"), F.sum("links")).collect()
    )
    if not query_stats:
        return 0.0
    _, radii, link_counts = map(np.array, zip(*query_stats))
    return max(_quantile(radii, recall), _quantile(radii, recall, link_counts))


def _assign_cells(
    df: DataFrame, grid: ProductGrid, radius: float, cells_per_strip: int
) -> DataFrame:
    """Add each vector's ``home`` cell and ``visits``, the cells it probes grouped by strip."""

    def assign_chunk(points: np.ndarray) -> pa.Array:
        point_idx, cells = grid.cells_within(points, radius)
        home_cells = cells[: len(points)]
        order = np.lexsort([cells, point_idx])
        point_idx, cells = point_idx[order], cells[order]
        starts = np.flatnonzero(
            run_start_mask(point_idx) | run_start_mask(cells // cells_per_strip)
        )
        strips = pa.ListArray.from_arrays(np.append(starts, len(cells)), cells)
        point_offsets = point_idx[starts].searchsorted(np.arange(len(points) + 1))
        probes = pa.ListArray.from_arrays(point_offsets, strips)
        return pa.StructArray.from_arrays(
            [pa.array(home_cells), probes], ["home", "visits"]
        )

    def assign_batch(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(
                map(
                    assign_chunk,
                    _split_into_batches(normalize_rows(to_matrix(vectors))),
                )
            )
        )

    assigned = with_batch_result(
        df, assign_batch, "home long, visits array<array<long>>", "vector"
    )
    return materialize(assigned.select("id", "copies", "vector", "result.*")).rows


def _partition_by_strip(
    assigned: DataFrame, cells_per_strip: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the indexed vectors and the queries, both keyed by ``strip``.

    Queries carry the ``cells`` they probe in that strip. Indexed vectors carry ``onward``, the
    cells they probe with a higher id than their home cell. A hot cell, with more than
    ``tile_size`` indexed vectors, gets its own strip with a negative id.
    """
    cell_counts = assigned.groupBy(F.col("home").alias("cell")).count()
    hot_cells = materialize(
        cell_counts.filter(F.col("count") > tile_size).select("cell")
    ).rows
    base_columns = "id", "copies", "vector", "home"
    flagged = flag_matches(
        assigned.withColumn("cell", F.col("home")), hot_cells, ["cell"], "crowded"
    )
    indexed = flagged.selectExpr(
        *base_columns,
        "filter(flatten(visits), visited -> visited > home) AS onward",
        f"if(crowded, ~cell, cell div {cells_per_strip}) AS strip",
    )
    strip_queries = assigned.selectExpr(
        *base_columns, "explode(visits) AS cells"
    ).withColumn("strip", F.expr(f"cells[0] div {cells_per_strip}"))
    cell_queries = assigned.selectExpr(
        *base_columns, "explode(flatten(visits)) AS cell"
    )
    hot_cell_queries = skew_join(cell_queries, hot_cells, ["cell"]).selectExpr(
        *base_columns, "~cell AS strip", "array(cell) AS cells"
    )
    return indexed, strip_queries.unionByName(hot_cell_queries)


def _verify_candidates(
    indexed: DataFrame,
    queries: DataFrame,
    threshold: float,
    tile_size: int,
    strip_size: int,
) -> DataFrame:
    """Count verified links in tasks of ``strip_size`` rows per side (``tile_size`` in hot cells)."""

    def count_links(indexed: pa.Table, queries: pa.Table) -> Iterator[tuple]:
        sides = indexed.sort_by("home"), queries.combine_chunks()
        indexed_matrix, query_matrix = (
            rescale_rows(to_matrix(side["vector"])) for side in sides
        )
        indexed_norms = np.linalg.norm(indexed_matrix, axis=1)
        query_norms = np.linalg.norm(query_matrix, axis=1)
        nodes = pa.concat_tables(
            [side.select(["id", "copies"]) for side in sides], promote_options="default"
        )
        counter = BlockEdgeCounter(nodes["id"].to_numpy(), nodes["copies"].to_numpy())
        for rows, columns, pair_mask in _iter_candidate_pairs(*sides):
            cosines = query_matrix[rows] @ indexed_matrix[columns].T
            cosines /= np.outer(query_norms[rows], indexed_norms[columns])
            counter.add(
                len(indexed_matrix) + rows, columns, pair_mask & (cosines >= threshold)
            )
        return counter.rows()

    weight = F.when(F.col("strip") < 0, strip_size // tile_size).otherwise(1)
    strip_keys = ["strip"]
    block_keys = ["strip", "block"]
    indexed, queries = split_hot_keys(
        indexed, queries, strip_keys, weight, strip_size, "block"
    )
    queries, indexed = split_hot_keys(
        queries, indexed, block_keys, weight, strip_size, "slice"
    )
    return compare_tiles(
        indexed, queries, [*block_keys, "slice"], count_links, EDGE_COUNT_SCHEMA
    )


def _iter_candidate_pairs(
    indexed: pa.Table, queries: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices of queries and of one cell's indexed vectors, and a mask of pairs to check.

    Each pair is compared only once: in the higher of its two cells, in the lower if only that one
    is probed, or, within a single cell, with the lower id as the query. ``indexed`` must be sorted
    by ``home``.
    """
    cells = pc.list_flatten(queries["cells"]).to_numpy()
    order = np.argsort(cells)
    cells = cells[order]
    rows = pc.list_parent_indices(queries["cells"]).to_numpy()[order]
    query_ids = queries["id"].to_numpy()
    home_cells = queries["home"].to_numpy()
    indexed_ids = indexed["id"].to_numpy()
    cell_groups = np.unique(
        indexed["home"].to_numpy(), return_index=True, return_counts=True
    )
    for cell, start, count in zip(*cell_groups):
        indexed_rows = np.arange(start, start + count)
        query_rows = rows[slice(*cells.searchsorted([cell, cell + 1]))]
        source_cells = np.unique(home_cells[query_rows])
        forward_probes = indexed["onward"].slice(start, count).combine_chunks()
        probed_cells = forward_probes.flatten().to_numpy()
        parent_idx = pc.list_parent_indices(forward_probes).to_numpy()
        is_mutual = np.isin(probed_cells, source_cells)
        is_eligible = np.ones((len(source_cells), count), bool)
        is_eligible[
            source_cells.searchsorted(probed_cells[is_mutual]), parent_idx[is_mutual]
        ] = False
        query_rows = query_rows[
            is_eligible.any(axis=1)[source_cells.searchsorted(home_cells[query_rows])]
        ]
        for batch in filter(len, _split_into_batches(query_rows)):
            in_order = (home_cells[batch] != cell)[:, None] | (
                query_ids[batch, None] < indexed_ids[indexed_rows]
            )
            yield batch, indexed_rows, is_eligible[
                source_cells.searchsorted(home_cells[batch])
            ] & in_order
