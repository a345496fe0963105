"""Exact Jaccard self-join on word shingles, using pigeonhole filtering over hashed segments.

1. Shuffle only the segment signatures first. A set with too many unique segments cannot match any
   other set, which prunes most documents.
2. Deduplicate identical sets and pack the rest into blocks, co-locating likely matches.
3. For each set, probe the segments with the shortest posting lists in the corpus, and route the
   set to the blocks that hold entries of those lists.
4. Probe each block's ``SegmentIndex`` and verify the candidates against the actual words.

Pairs exist only inside a task. A large group of near-duplicates spans many blocks. Counting its
edges requires verifying every pair, but finding its connected component does not: members are
first compared with a few seeds, and pairs within a resulting cluster (``crowd``) are then skipped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.errors import ParameterError
from tripmart.llm.links import EDGE_COUNT_SCHEMA, EdgeCounter, assign_components
from tripmart.llm.repeats import find_duplicate_keys
from tripmart.llm.rows import (
    ColumnIsolator,
    flat_map,
    deduplicate_by_doc_id,
    text_bytes,
    iter_tuples,
    workspace,
)
from tripmart.llm.segment_index import PartitionScheme, SegmentIndex
from tripmart.llm.tiles import compare_tiles, split_hot_keys
from tripmart.operators.dedup import top_n_per_key
from tripmart.operators.graphs import connected_components
from tripmart.operators.joins import skew_join
from tripmart.operators.running import before, with_running_aggregates
from tripmart.sources.scratch import materialize

_PROFILE_SCHEMA = """id long, size long, content binary, text binary,
    bands array<struct<band: int, is_home: boolean, probes: int, signatures: array<long>>>"""
_BLOCK_KEYS = ["band", "block"]
_SEEDS_PER_GROUP = 32

_SearchFn = Callable[[SegmentIndex, int, bytes, np.ndarray], np.ndarray]
_VerifyFn = Callable[[DataFrame, DataFrame, _SearchFn], DataFrame]


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 100_000,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Shingles are the distinct n-grams of ``shingle_words`` words, after splitting on ASCII
    whitespace and lowercasing A to Z; a shorter text is one shingle. Returns one row per document:
    ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in its connected component)
    and ``n_links`` (the number of other documents it matches directly). If ``count_links`` is
    false, ``n_links`` is omitted. The components are the same, but near-duplicates that match the
    most representative sets of a large group are not compared with each other.

    The threshold is inclusive. A null or blank text has an empty set and no matches; texts are
    never truncated. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by
    ``doc_id``, keeping the longest text. Other columns are ignored, and an empty input gives an
    empty result. ``block_shingles`` limits the size of each task's index and has no effect on the
    result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ParameterError(
            "shingles need a word, and the threshold must lie above 0 and up to 1"
        )
    docs = docs.select("doc_id", "text")
    partitioning = PartitionScheme(
        shingle_words, Fraction(threshold).limit_denominator()
    )
    with workspace(docs.sparkSession) as persist_result:
        profiles = materialize(_build_profiles(docs, partitioning, threshold)).rows
        candidates = profiles.filter("content IS NOT NULL")
        distinct_sets = candidates.groupBy("content").agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first(F.struct("size", "text", "bands")).alias("any"),
        )
        sets = materialize(
            distinct_sets.select("content", "id", "copies", "any.*")
        ).rows
        verify = partial(_verify_candidates, sets, partitioning, block_shingles)
        find_edges = _count_all_edges if count_links else _find_connecting_edges
        edge_counts = find_edges(_rank_posting_lists(sets), verify, block_shingles)
        clusters = profiles.join(
            assign_components(candidates, sets, edge_counts), "id", "left"
        ).selectExpr(
            "id AS doc_id",
            "size AS n_shingles",
            "coalesce(component_id, id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
        )
        return persist_result(clusters if count_links else clusters.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each ``cluster_by_jaccard`` cluster, preserving all columns."""
    isolator = ColumnIsolator(docs, "doc_id", "text")
    clusters = cluster_by_jaccard(
        isolator.rows, shingle_words, threshold, count_links=False
    )
    representatives = clusters.filter("doc_id = component_id")
    return isolator.restore(
        deduplicate_by_doc_id(isolator.rows).join(
            representatives, "doc_id", "left_semi"
        )
    )


def _build_profiles(
    docs: DataFrame, partitioning: PartitionScheme, threshold: float
) -> DataFrame:
    """Compute each set's size, plus its digest, text and shared signatures if it may have a match."""

    def get_nonempty_signatures(tokens: np.ndarray) -> np.ndarray:
        band_segments = [
            partitioning.segments(tokens, band)
            for band in partitioning.bands(len(tokens))
        ]
        return np.concatenate(
            [signatures[sizes > 0] for signatures, sizes in band_segments]
        )

    def build_profile(
        doc_id: int, text: bytes, shared_indices: np.ndarray, tokens: np.ndarray
    ) -> Iterator:
        if len(tokens) and (
            bands := list(_iter_candidate_bands(partitioning, tokens, shared_indices))
        ):
            yield doc_id, len(tokens), hashlib.sha256(tokens).digest(), text, bands
        else:
            yield doc_id, len(tokens), None, None, None

    # Assume two bands, each with just over one segment per shingle that may differ, and 6-byte words.
    signatures_per_byte = 2.5 * (1 - threshold) / threshold / 6
    duplicate_keys = find_duplicate_keys(
        docs, get_nonempty_signatures, signatures_per_byte, partitioning.token_sets
    )
    annotated_docs = deduplicate_by_doc_id(docs).join(
        materialize(duplicate_keys).rows, "doc_id", "left"
    )
    texts = annotated_docs.select(
        "doc_id", text_bytes(), F.coalesce("repeated", F.array())
    )
    return flat_map(
        texts,
        build_profile,
        _PROFILE_SCHEMA,
        partial(_iter_rows_with_tokens, partitioning),
    )


def _iter_rows_with_tokens(
    partitioning: PartitionScheme, rows: pa.RecordBatch | pa.Table
) -> Iterator[tuple]:
    """Yield each row as a tuple, with the token set of its ``text`` appended."""
    token_sets = partitioning.token_sets(rows["text"].to_pylist())
    return (
        (*row, tokens) for row, tokens in zip(iter_tuples(rows.columns), token_sets)
    )


def _iter_candidate_bands(
    partitioning: PartitionScheme, tokens: np.ndarray, shared_indices: np.ndarray
) -> Iterator[tuple]:
    """Yield the bands where a set may match; unshared segments count as probes without a lookup."""
    size = len(tokens)
    bands = partitioning.bands(len(tokens))
    for band in bands:
        signatures, sizes = partitioning.segments(tokens, band)
        is_shared = sizes == 0
        nonempty = np.flatnonzero(sizes)
        is_shared[nonempty[shared_indices[shared_indices < len(nonempty)]]] = True
        shared_indices = shared_indices[shared_indices >= len(nonempty)] - len(nonempty)
        num_unshared = len(is_shared) - int(is_shared.sum())
        num_probes = max(0, partitioning.distance_down(size, band) + 1 - num_unshared)
        is_index_band = band == bands[-1]
        if (
            num_probes
            or is_index_band
            and num_unshared <= partitioning.distance_up(size)
        ):
            yield band, is_index_band, num_probes, signatures[is_shared].view(np.int64)


def _rank_posting_lists(sets: DataFrame) -> DataFrame:
    """Return the posting ``lists``, shortest first, and ``leader`` sort key for each set and band."""
    postings = sets.selectExpr("id", "size", "inline(bands)").selectExpr(
        "id", "size", "band", "is_home", "probes", "explode(signatures) AS signature"
    )
    posting_stats = (
        postings.filter("is_home")
        .groupBy("signature")
        .agg(F.count("*").alias("members"), F.min("id").alias("head"))
    )
    cost = F.expr("coalesce(members, 0) - int(is_home) AS cost")
    # Near-duplicates tend to share a posting list head, so it is the sort key for block packing.
    # A set's postings are spread across all partitions, so repartition by id before aggregating.
    priced = (
        skew_join(postings, posting_stats, ["signature"], "left")
        .repartition("id")
        .groupBy("id", "size", "band", "is_home", "probes")
        .agg(
            F.sort_array(F.collect_list(F.struct(cost, "signature"))).alias("lists"),
            F.mode("head", deterministic=True).alias("leader"),
        )
    )
    return materialize(priced).rows


def _count_all_edges(
    priced: DataFrame, verify: _VerifyFn, block_shingles: int
) -> DataFrame:
    """Return partial edge counts, with every matching pair counted exactly once."""
    unclustered = priced.withColumn("crowd", F.lit(None).cast("long"))
    return verify(*_assign_blocks(unclustered, block_shingles), SegmentIndex.partners)


def _find_connecting_edges(
    priced: DataFrame, verify: _VerifyFn, block_shingles: int
) -> DataFrame:
    """Return enough edges to preserve the connected components; the counts are not meaningful.

    When the sets sharing a ``leader`` overflow a block, each is compared with a few seeds: the sets
    that share the most segments with others, as an original does with its variants. Seeding is
    only an optimization. Anything it leaves unconnected is searched exhaustively afterwards.
    """
    overlap_expr = "aggregate(lists.cost, 0L, (total, cost) -> total + cost) AS sharing"
    leader_groups = priced.selectExpr(
        "id", "size", "is_home", "band", "leader AS block", overlap_expr
    )
    oversized_keys = _find_oversized_keys(
        leader_groups.filter("is_home"), _BLOCK_KEYS, block_shingles
    )
    members, num_members, _ = materialize(
        skew_join(leader_groups, oversized_keys, _BLOCK_KEYS)
    )
    if not num_members:
        return _count_all_edges(priced, verify, block_shingles)
    indexed_sets = members.filter("is_home")
    seed_candidates = top_n_per_key(
        indexed_sets, _BLOCK_KEYS, [F.desc("sharing"), "id"], _SEEDS_PER_GROUP, "place"
    )
    seeds = seed_candidates.filter(f"(place - 1) * size < {block_shingles}").select(
        "id", *_BLOCK_KEYS
    )
    seed_edges = verify(
        seeds, members.select("id", *_BLOCK_KEYS), SegmentIndex.likely_partners
    )
    roots = connected_components(materialize(seed_edges).rows).withColumnRenamed(
        "node", "id"
    )
    with_roots = members.select("id", "size").distinct().join(roots, "id", "left")
    clustered = with_roots.selectExpr("id", "size", "coalesce(root, id) AS crowd")
    large_clusters = skew_join(
        clustered, _find_oversized_keys(clustered, ["crowd"], block_shingles), ["crowd"]
    )
    large_clusters = materialize(large_clusters.drop("size")).rows
    remaining_edges = verify(
        *_assign_blocks(priced.join(large_clusters, "id", "left"), block_shingles),
        SegmentIndex.partners,
    )
    return remaining_edges.unionByName(
        large_clusters.selectExpr("id AS node", "crowd AS neighbour", "0L AS n_links")
    )


def _find_oversized_keys(
    sets: DataFrame, keys: list[str], block_shingles: int
) -> DataFrame:
    """Return the keys whose total shingle count exceeds one block."""
    totals = sets.groupBy(*keys).agg(F.sum("size").alias("shingles"))
    return totals.filter(F.col("shingles") > block_shingles).select(*keys)


def _assign_blocks(
    priced: DataFrame, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the block that indexes each set and the blocks it probes, as ``(id, band, block)``.

    Sets in the same cluster (``crowd``) fill consecutive blocks. A posting list stores these as a
    single block range, which members of that cluster skip when probing.
    """
    indexed_sets = priced.filter("is_home")
    with_offsets = with_running_aggregates(
        indexed_sets.select("id", "band", "crowd", "leader", "size"),
        ["band"],
        ["crowd", "leader", "id"],
        min_slice_rows=128,
        offset=before(F.sum, "size"),
    )
    index_blocks = materialize(
        with_offsets.selectExpr("id", "band", f"offset div {block_shingles} block")
    ).rows
    block_ranges = (
        indexed_sets.join(index_blocks, ["id", "band"])
        .selectExpr(
            "explode(lists.signature) AS signature", "crowd AS held_by", *_BLOCK_KEYS
        )
        .groupBy(
            "signature", "band", "held_by", F.expr("if(held_by IS NULL, block, NULL)")
        )
        .agg(F.min("block").alias("first"), F.max("block").alias("last"))
    )
    probes = priced.selectExpr("id", "band", "crowd", "inline(slice(lists, 1, probes))")
    probe_blocks = (
        skew_join(probes.filter("cost > 0"), block_ranges, ["signature", "band"])
        .filter("(crowd = held_by) IS NOT TRUE")
        .selectExpr("id", "band", "explode(sequence(first, last)) AS block")
    )
    return index_blocks, materialize(probe_blocks.distinct()).rows


def _verify_candidates(
    sets: DataFrame,
    partitioning: PartitionScheme,
    block_shingles: int,
    homes: DataFrame,
    visits: DataFrame,
    search: _SearchFn,
) -> DataFrame:
    def probe_block(block: pa.Table, probes: pa.Table) -> Iterator[tuple]:
        ids = block["id"].to_numpy()
        index = SegmentIndex(
            partitioning, block["band"][0].as_py(), ids, block["text"].to_pylist()
        )
        counter = EdgeCounter(ids, block["copies"].to_numpy())
        probe_rows = _iter_rows_with_tokens(
            partitioning, probes.select(["id", "copies", "text"])
        )
        for probe_id, copies, text, tokens in probe_rows:
            counter.add(probe_id, copies, search(index, probe_id, text, tokens))
        return counter.rows()

    def with_texts(assignments: DataFrame) -> DataFrame:
        return assignments.join(sets.select("id", "copies", "size", "text"), "id")

    probe_side, build_side = split_hot_keys(
        with_texts(visits),
        with_texts(homes),
        _BLOCK_KEYS,
        F.col("size"),
        2 * block_shingles,
        "slice",
    )
    return compare_tiles(
        build_side, probe_side, [*_BLOCK_KEYS, "slice"], probe_block, EDGE_COUNT_SCHEMA
    )
