from __future__ import annotations

import math
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tests.llm.corpora import collect_by_id, collect_records
from tripmart.llm import embedding_dedup
from tripmart.llm.embedding_dedup import ProductGrid, cluster_by_cosine
from tripmart.llm.hamming_search import MultiIndex, find_nearest_neighbours
from tripmart.llm.queries import embedding_duplicates, nearest_embeddings
from tripmart.llm.vectors import to_matrix, normalize_rows

INVALID_VECTORS = [
    None,
    [],
    [0, 0, 0, 0],
    [1, None, 0, 0],
    [math.nan, 0, 0, 1],
    [-math.inf, 0, 0, 1],
    [1],
]


def create_embeddings_df(spark, rows):
    rows = list(rows)
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = pa.array([vector for _, vector in rows], pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))


def compute_recall(results: list[dict], points: np.ndarray, k: int) -> float:
    """Compute recall@k over every 20th query, asserting that returned scores and order are exact."""
    hits, query_ids = 0, range(0, len(points), 20)
    for query_id in query_ids:
        scores = points @ points[query_id]
        scores[query_id] = -np.inf
        neighbours = sorted(
            (row for row in results if row["query_id"] == query_id),
            key=itemgetter("rank"),
        )
        assert [row["rank"] for row in neighbours] == list(range(1, k + 1))
        ids = [row["vec_id"] for row in neighbours]
        assert [row["score"] for row in neighbours] == pytest.approx(
            sorted(scores[ids])[::-1], abs=1e-9
        )
        hits += len(set(ids) & set(np.argsort(-scores)[:k]))
    return hits / k / len(query_ids)


def test_probing_retrieves_exactly_the_codes_within_hamming_radius():
    rng = np.random.default_rng(0)
    bit_flips = rng.random((3000, 64)) < rng.random((3000, 1))
    query_code = 0x0123456789ABCDEF
    codes = np.packbits(bit_flips, axis=1).view(np.uint64).ravel() ^ np.uint64(
        query_code
    )
    index = MultiIndex(codes)
    for radius in range(65):
        expected = np.flatnonzero(bit_flips.sum(axis=1) <= radius)
        assert index.within(query_code, radius).tolist() == expected.tolist()


def test_recall_on_input_embeddings(spark, large_data):
    table = corpora.read_input_table(large_data, "embeddings").sort_by("vec_id")
    neighbours = collect_records(nearest_embeddings(spark, large_data))
    assert compute_recall(neighbours, to_matrix(table["embedding"]), 20) >= 0.9


def test_recall_with_varying_norms_and_multiple_shards(spark):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(3000, 24)) + 0.5) * rng.lognormal(0, 0.5, (3000, 1))
    vectors = create_embeddings_df(spark, enumerate(points))
    queries = vectors.filter("vec_id % 20 = 0")
    neighbours_df = find_nearest_neighbours(
        vectors, queries, 10, sample_size=500, shard_size=700, block_size=60
    )
    assert compute_recall(collect_records(neighbours_df), points, 10) >= 0.9


def test_search_breaks_ties_by_id_and_skips_invalid_rows(spark):
    rows = [(0, [1, 0, 0, 0]), (0, [1, 0, 0, 0]), (3, [2, 1, 0, 0]), (2, [2, 0, 1, 0])]
    rows += [(1, [-1, 0, 0, 0]), (None, [9, 0, 0, 0]), *enumerate(INVALID_VECTORS, 10)]
    vectors = corpora.with_conflicting_columns(
        create_embeddings_df(spark, rows), "score", "rank"
    )
    neighbours_df = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, 1, -1),
    ]


def test_empty_input_returns_empty_results(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(0, [1, 2])])
    assert find_nearest_neighbours(empty_df, empty_df).collect() == []
    assert find_nearest_neighbours(single_row_df, single_row_df).collect() == []
    assert cluster_by_cosine(empty_df).collect() == []


def test_nearest_cells_are_ordered_by_distance():
    points = normalize_rows(np.random.default_rng(2).normal(size=(300, 9)))
    grid = ProductGrid.fit(points, 6)
    centroids = np.array(
        [[*first, *second] for first in grid.first for second in grid.second]
    )
    by_distance = np.argsort(((points[:, None] - centroids) ** 2).sum(axis=2))
    for count in (1, 4, 36):
        assert (grid.nearest_cells(points, count) == by_distance[:, :count]).all()


def compute_expected_components(points: np.ndarray) -> dict[int, tuple[int, int]]:
    similarities = np.triu(normalize_rows(points) @ normalize_rows(points).T, 1)
    return corpora.reference_connected_components(
        range(len(points)), np.argwhere(similarities >= 0.9).tolist()
    )


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(3)
    originals = normalize_rows(rng.normal(size=(2000, 32)))
    points = np.vstack(
        [originals, 7 * (originals + rng.normal(0, 0.08, originals.shape))]
    )
    rows_by_id = collect_by_id(
        cluster_by_cosine(create_embeddings_df(spark, enumerate(points))), "vec_id"
    )
    expected = compute_expected_components(points)
    assert all(
        rows_by_id[vec_id]["n_links"] <= links
        for vec_id, (_, links) in expected.items()
    )
    true_links = sum(links for _, links in expected.values())
    assert (
        1000 < 0.95 * true_links <= sum(row["n_links"] for row in rows_by_id.values())
    )


def test_skewed_cluster_is_split_with_exact_link_counts(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(900, 32))
    points[100:400] = points[100] + rng.normal(0, 0.03, (300, 32))
    points[400:450] = points[101]
    rows_by_id = collect_by_id(
        cluster_by_cosine(create_embeddings_df(spark, enumerate(points)), tile_size=50),
        "vec_id",
    )
    actual = {
        vec_id: (row["component_id"], row["n_links"])
        for vec_id, row in rows_by_id.items()
    }
    assert actual == compute_expected_components(points)


def test_cluster_spanning_many_cells_keeps_all_links(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(12_000, 64))
    points[:4000] = points[0] + rng.normal(0, 0.1, (4000, 64))
    # A small cell size produces codebooks as large as those of a much larger table.
    rows_by_id = collect_by_id(
        cluster_by_cosine(create_embeddings_df(spark, enumerate(points)), cell_size=2),
        "vec_id",
    )
    actual = {
        vec_id: (row["component_id"], row["n_links"])
        for vec_id, row in rows_by_id.items()
    }
    assert actual == {
        vec_id: (0, 3999) if vec_id < 4000 else (vec_id, 0) for vec_id in range(12_000)
    }


@pytest.mark.parametrize("visits", [([0, 1], [1]), ([0], [0, 1]), ([0, 1], [0, 1])])
def test_pair_is_linked_once_regardless_of_probe_direction(spark, visits):
    rows = [
        (home_cell, 1, [1.0, home_cell / 10], home_cell, [cells])
        for home_cell, cells in enumerate(visits)
    ]
    schema = "id long, copies long, vector array<double>, home long, visits array<array<long>>"
    join_sides = embedding_dedup._partition_by_strip(
        spark.createDataFrame(rows, schema).coalesce(1), 2, 10
    )
    link_counts_df = embedding_dedup._verify_candidates(*join_sides, 0.9, 10, 10)
    assert sorted(map(tuple, link_counts_df.collect())) == [(0, 0, 1), (1, 0, 1)]


def test_links_do_not_depend_on_cell_partitioning(spark, monkeypatch):
    vectors = create_embeddings_df(
        spark, enumerate(np.random.default_rng(5).normal(size=(2000, 8)))
    )
    baseline = collect_by_id(cluster_by_cosine(vectors), "vec_id")
    monkeypatch.setattr(embedding_dedup, "_COMPONENTS_PER_STRIP", 8 * 1000)
    assert collect_by_id(cluster_by_cosine(vectors, tile_size=40), "vec_id") == baseline
    assert sum(row["n_links"] for row in baseline.values()) > 1000


def test_invalid_vectors_are_singletons_and_threshold_is_inclusive(spark):
    rows = [
        (1, [1, 0, 0, 0]),
        (1, [1, 0, 0, 0]),
        (2, [9, 3, 3, 1]),
        (None, [1, 0, 0, 0]),
    ]
    rows += [
        (3, [0, 1e300, 0, 0]),
        (4, [0, 1e-300, 0, 0]),
        *enumerate(INVALID_VECTORS * 2, 10),
    ]
    clusters_df = cluster_by_cosine(
        corpora.with_conflicting_columns(create_embeddings_df(spark, rows), "kept")
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in range(10, 10 + 2 * len(INVALID_VECTORS))
    ]
    linked = [(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 1, 3, False)]
    assert sorted(map(tuple, clusters_df.collect())) == linked + singletons


def test_embedding_duplicates_match_brute_force(spark, medium_data):
    points = to_matrix(
        corpora.read_input_table(medium_data, "embeddings").sort_by("vec_id")[
            "embedding"
        ]
    )
    rows_by_id = collect_by_id(embedding_duplicates(spark, medium_data), "vec_id")
    actual = {
        vec_id: (row["component_id"], row["n_links"])
        for vec_id, row in rows_by_id.items()
    }
    assert actual == compute_expected_components(points)
