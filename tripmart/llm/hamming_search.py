"""Approximate nearest neighbour search using multi-index hashing.

Vectors are encoded as 64-bit codes with a learned rotation (Gong and Lazebnik, "Iterative
Quantization", 2011). Each code is split into substrings, with one hash table per substring. Two
codes within a Hamming radius are close in at least one substring, so probing the tables retrieves
every code within the radius (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with
Multi-Index Hashing", 2012). Candidates are reranked by exact inner product.

The index is split into shards and the queries into blocks; each task handles one shard-block pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.errors import ParameterError
from tripmart.llm.arrays import distinct, concat_ranges
from tripmart.llm.rows import (
    parse_arrow_schema,
    limit_arrow_batch_bytes,
    to_arrow_table,
    workspace,
)
from tripmart.llm.tiles import compare_tiles
from tripmart.llm.vectors import (
    Vectors,
    to_matrix,
    normalize_rows,
    filter_valid_vectors,
)
from tripmart.operators.dedup import top_n_per_key

_CODE_BITS = 64
# Roughly log2 of the shard size, so each table holds about one code per bucket.
_SUBSTRING_BITS = (13, 13, 13, 13, 12)
_ROTATION_ITERATIONS = 30
_CALIBRATION_QUERIES = 256
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


class BinaryEncoder(NamedTuple):
    """Encodes vectors as binary codes for maximum inner product search by Hamming distance.

    Indexed vectors are augmented with one dimension that brings them all to the maximum norm, and
    queries are padded with a zero. The largest inner product then corresponds to the smallest angle.
    """

    longest: float
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float, seed: int) -> BinaryEncoder:
        """Fit the encoder by alternating sign quantization with solving for the best rotation."""
        embeddings = _augment_vectors(sample, max_norm)
        centre = embeddings.mean(axis=0)
        embeddings -= centre
        target = np.random.default_rng(seed).normal(
            size=(embeddings.shape[1], _CODE_BITS)
        )
        for _ in range(_ROTATION_ITERATIONS):
            u, _, vt = np.linalg.svd(target, full_matrices=False)
            rotation = u @ vt
            target = embeddings.T @ np.sign(embeddings @ rotation)
        return cls(max_norm, centre, rotation)

    def codes(self, embeddings: np.ndarray) -> np.ndarray:
        """Encode vectors for indexing."""
        return self._signs(_augment_vectors(embeddings, self.longest))

    def query_codes(self, embeddings: np.ndarray) -> np.ndarray:
        """Encode query vectors."""
        return self._signs(np.pad(normalize_rows(embeddings), ((0, 0), (0, 1))))

    def _signs(self, embeddings: np.ndarray) -> np.ndarray:
        bits = np.packbits((embeddings - self.centre) @ self.rotation > 0, axis=1)
        return np.ascontiguousarray(bits).view(np.uint64).ravel()


def _augment_vectors(embeddings: np.ndarray, max_norm: float) -> np.ndarray:
    embeddings = embeddings / max_norm
    return np.column_stack(
        [embeddings, np.sqrt(np.maximum(0, 1 - (embeddings**2).sum(axis=1)))]
    )


class _SubstringTable:
    """Lookup table over a shard's codes, bucketed by one substring."""

    def __init__(self, codes: np.ndarray, shift: int, bits: int):
        self._shift, self._mask = shift, (1 << bits) - 1
        substrings = (codes >> shift & self._mask).astype(np.int64)
        self._rows = np.argsort(substrings)
        self._counts = np.bincount(substrings, minlength=1 << bits)
        self._starts = np.cumsum(self._counts) - self._counts
        self._flips = np.argsort(np.bitwise_count(np.arange(1 << bits)), kind="stable")
        self._flipped_bits = np.bitwise_count(self._flips).astype(np.int64)

    def within(self, code: int, radius: int) -> np.ndarray:
        flip_masks = self._flips[: self._flipped_bits.searchsorted(radius, "right")]
        buckets = flip_masks ^ (code >> self._shift & self._mask)
        return self._rows[concat_ranges(self._starts[buckets], self._counts[buckets])]


class MultiIndex:
    """Hamming index over a shard's codes, with one lookup table per substring."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        shifts = np.cumsum((0, *_SUBSTRING_BITS)).tolist()
        self._tables = [
            _SubstringTable(codes, *bit_field)
            for bit_field in zip(shifts, _SUBSTRING_BITS)
        ]

    def within(self, code: int, radius: int) -> np.ndarray:
        """Return the indices of exactly those codes within Hamming distance ``radius`` of ``code``.

        The per-table radii, each plus one, sum to ``radius + 1``. A code missed by every table
        therefore differs in more than ``radius`` bits.
        """
        num_tables = len(self._tables)
        candidates = np.concatenate(
            [
                table.within(code, (radius - i) // num_tables)
                for i, table in enumerate(self._tables)
            ]
        )
        return distinct(
            candidates[
                np.bitwise_count(self._codes[candidates] ^ np.uint64(code)) <= radius
            ]
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.96,
    sample_size: int = 10_000,
    shard_size: int = 16_384,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate top ``k`` neighbours by inner product.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    the vector with the same id. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact
    ``score`` in double precision. Ties go to the smaller ``vec_id``, and a query returns fewer than
    ``k`` rows only if there are not enough vectors.

    The rotation is fitted on at most ``sample_size`` vectors, but every vector is indexed. The
    search radius is the smallest that reaches ``target_recall`` on a sample of 256 queries,
    measured against an exact search of all vectors. Rows rejected by ``filter_valid_vectors`` are
    dropped from both inputs, rows are deduplicated by id, and the result is empty if either input is.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ParameterError(
            "k must be positive, and the recall must lie above 0 and up to 1"
        )
    spark = vectors.sparkSession
    limit_arrow_batch_bytes(spark)
    with workspace(spark) as persist_result:
        corpus = filter_valid_vectors(vectors)
        valid_queries = filter_valid_vectors(queries, corpus.dimensions)
        if not corpus.size or not valid_queries.size:
            return spark.createDataFrame([], _RESULT_SCHEMA)
        sample = to_matrix(corpus.sample(sample_size, seed)["vector"])
        encoder = BinaryEncoder.fit(sample, _compute_max_norm(corpus), seed)
        radius = _calibrate_radius(
            encoder,
            corpus,
            valid_queries.sample(_CALIBRATION_QUERIES, seed),
            k,
            target_recall,
        )

        def search_shard(shard: pa.Table, query_block: pa.Table) -> Iterator[tuple]:
            ids = shard["id"].to_numpy()
            embeddings = to_matrix(shard["vector"])
            index = MultiIndex(encoder.codes(embeddings))
            for query_id, query, code in _encode_queries(encoder, query_block):
                # In sparse regions, expand the radius until there are at least k candidates.
                for search_radius in range(radius, _CODE_BITS + 1):
                    indices = index.within(code, search_radius)
                    indices = indices[ids[indices] != query_id]
                    if len(indices) >= k:
                        break
                indices, scores = _rerank_top_k(
                    indices, embeddings[indices] @ query, ids, embeddings, query, k
                )
                yield query_id, list(zip(ids[indices].tolist(), scores.tolist()))

        num_shards = math.ceil(corpus.size / shard_size)
        num_blocks = math.ceil(valid_queries.size / block_size)
        candidates = compare_tiles(
            _assign_tiles(corpus.rows, "shard", num_shards, "block", num_blocks),
            _assign_tiles(valid_queries.rows, "block", num_blocks, "shard", num_shards),
            ["shard", "block"],
            search_shard,
            "query_id long, found array<struct<vec_id: long, score: double>>",
        )
        ranked = _select_top_k_per_query(
            candidates.selectExpr("query_id", "inline(found)"), k
        )
        return persist_result(ranked.select("query_id", "rank", "vec_id", "score"))


def _compute_max_norm(corpus: Vectors) -> float:
    norm = F.expr("aggregate(vector, 0D, (length, x) -> hypot(length, x))")
    return corpus.rows.agg(F.max(norm)).first()[0]


def _assign_tiles(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    return df.selectExpr(
        "*",
        f"pmod(xxhash64(id), {num_buckets}) AS {bucket_col}",
        f"explode(sequence(0L, {num_replicas - 1}L)) AS {replica_col}",
    )


def _encode_queries(
    encoder: BinaryEncoder, query_block: pa.Table
) -> Iterator[tuple[int, np.ndarray, int]]:
    embeddings = to_matrix(query_block["vector"])
    return zip(
        query_block["id"].to_pylist(),
        embeddings,
        encoder.query_codes(embeddings).tolist(),
    )


def _rerank_top_k(
    indices: np.ndarray,
    approx_scores: np.ndarray,
    ids: np.ndarray,
    embeddings: np.ndarray,
    query: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top ``k`` candidates.

    A matrix product may round identical vectors differently, so the top candidates are rescored
    with a sequential sum to keep tie-breaking deterministic.
    """
    if len(indices) > k:
        kth_score = np.partition(approx_scores, -k)[-k]
        indices = indices[
            ~(approx_scores < kth_score - 1e-9 * np.abs(approx_scores).max())
        ]
    scores = np.cumsum(embeddings[indices] * query, axis=1)[:, -1]
    order = np.lexsort((ids[indices], -scores))[:k]
    return indices[order], scores[order]


def _select_top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )


def _calibrate_radius(
    encoder: BinaryEncoder,
    corpus: Vectors,
    query_sample: pa.Table,
    k: int,
    target_recall: float,
) -> int:
    """Return the smallest Hamming radius that reaches ``target_recall`` on the sampled queries."""
    queries = list(_encode_queries(encoder, query_sample))
    schema = "query_id long, vec_id long, score double, distance int"
    arrow_schema = parse_arrow_schema(schema)

    def find_exact_neighbours(batch: pa.RecordBatch) -> Iterator[tuple]:
        ids = batch["id"].to_numpy()
        embeddings = to_matrix(batch["vector"])
        codes = encoder.codes(embeddings).tolist()
        for query_id, query, code in queries:
            indices = np.flatnonzero(ids != query_id)
            indices, scores = _rerank_top_k(
                indices, (embeddings @ query)[indices], ids, embeddings, query, k
            )
            for idx, score in zip(indices.tolist(), scores.tolist()):
                yield query_id, int(ids[idx]), score, (codes[idx] ^ code).bit_count()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from to_arrow_table(
                find_exact_neighbours(batch), arrow_schema
            ).to_batches()

    distance_quantile = F.expr(
        f"percentile_disc({target_recall}) WITHIN GROUP (ORDER BY distance)"
    )
    return int(
        _select_top_k_per_query(corpus.rows.mapInArrow(scan_partition, schema), k)
        .agg(distance_quantile)
        .first()[0]
        or 0
    )
