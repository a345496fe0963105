from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    generate_random_text,
)
from tests.support import assert_same_rows, run_sql
from tripmart.llm import jaccard_join
from tripmart.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from tripmart.llm.queries import similar_documents
from tripmart.llm.segment_index import PartitionScheme, SegmentIndex
from tripmart.llm.statements import SIMILAR_DOCUMENTS_SQL
from tripmart.llm.tiles import compare_tiles


def collect_components(df) -> dict[int, tuple[int, int]]:
    return {
        doc_id: (row["component_id"], row["n_links"])
        for doc_id, row in collect_by_id(df).items()
    }


def generate_edit_chain_texts(seed: int, count: int) -> dict[int, str]:
    """Generate chains of slightly edited texts to cover the full range of similarities."""
    rng = random.Random(seed)
    texts = [generate_random_text(rng, size) for size in (3, 9, 20, 45, 80)]
    while len(texts) < count:
        texts.append(apply_random_edits(rng, texts[-5], rng.randrange(5)) or "word")
    return dict(enumerate(texts))


EDGE_CASE_FRAGMENTS = [
    *"a A b é É aaaaaaa aaaaaaaa".split(),
    *" \t\r\x0b\x08\x0e\x1c\0",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)),
    st.integers(1, 5),
)
def test_batch_hashing_preserves_shingle_overlap(texts, width):
    texts += ["a" * size + suffix for size in range(20) for suffix in "ab\0"]
    partitioning = PartitionScheme(width, Fraction(4, 5))
    hashed_sets = [
        set(tokens.tolist())
        for tokens in partitioning.token_sets([t.encode() for t in texts])
    ]
    exact_sets = [corpora.build_shingle_set(text, width) for text in texts]
    overlaps = [
        [len(a & b) for a in sets for b in sets] for sets in (hashed_sets, exact_sets)
    ]
    assert overlaps[0] == overlaps[1]


def test_block_self_join_shingles_each_text_once(monkeypatch):
    partitioning = PartitionScheme(4, Fraction(17, 20))
    shingled_texts = []
    base_text = generate_random_text(random.Random(5), 200)
    original_shingles = partitioning.shingles
    texts = [f"{base_text} copy{n}".encode() for n in range(5)]
    monkeypatch.setattr(
        partitioning,
        "shingles",
        lambda text: shingled_texts.append(text) or original_shingles(text),
    )
    band = partitioning.bands(len(partitioning.tokens(texts[0])))[-1]
    index = SegmentIndex(partitioning, band, np.arange(5), texts)
    assert [len(index.partners(n, text)) for n, text in enumerate(texts)] == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert shingled_texts == texts


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1])
def test_segment_index_finds_each_similar_pair_once(threshold):
    texts = generate_edit_chain_texts(0, 300)
    partitioning = PartitionScheme(1, Fraction(str(threshold)))
    bands_by_id = {
        doc_id: partitioning.bands(len(set(text.split())))
        for doc_id, text in texts.items()
    }
    ids_by_band, pairs = defaultdict(list), []
    for doc_id in texts:
        ids_by_band[bands_by_id[doc_id][-1]].append(doc_id)
    for band, ids in ids_by_band.items():
        index = SegmentIndex(
            partitioning, band, np.array(ids), [texts[n].encode() for n in ids]
        )
        for doc_id in (doc_id for doc_id in texts if band in bands_by_id[doc_id]):
            match_indices = index.partners(doc_id, texts[doc_id].encode())
            pairs += [tuple(sorted((doc_id, ids[n]))) for n in match_indices]
    assert sorted(pairs) == corpora.find_similar_pairs(texts, 1, threshold)


@pytest.mark.parametrize(
    "texts, width, threshold, block_shingles",
    [
        (corpora.generate_repetitive_texts(0), 4, 0.85, 600),
        (generate_edit_chain_texts(1, 400), 1, 0.8, 300),
    ],
    ids=["repetitive", "drifting"],
)
def test_clusters_match_brute_force_across_blocks(
    spark, texts, width, threshold, block_shingles
):
    clusters_df = cluster_by_jaccard(
        create_documents_df(spark, texts.items()), width, threshold, block_shingles
    )
    pairs = corpora.find_similar_pairs(texts, width, threshold)
    assert collect_components(clusters_df) == corpora.reference_connected_components(
        texts, pairs
    )
    shingle_counts = {
        doc_id: row["n_shingles"] for doc_id, row in collect_by_id(clusters_df).items()
    }
    assert shingle_counts == {
        doc_id: len(corpora.build_shingle_set(text, width))
        for doc_id, text in texts.items()
    }


def generate_clustered_texts(seed: int) -> dict[int, str]:
    """Generate two similar near-duplicate clusters, plus texts that diverge from or bridge them."""
    rng = random.Random(seed)
    first_base = generate_random_text(rng, 120)
    second_base = apply_random_edits(rng, first_base, 12)
    texts = [
        apply_random_edits(rng, text, rng.randrange(7))
        for text in (first_base, second_base)
        for _ in range(150)
    ]
    for _ in range(150):
        texts.append(
            apply_random_edits(
                rng, rng.choice(texts[-40:] + texts[:20]), rng.randrange(2, 7)
            )
        )
    rng.shuffle(texts)
    return dict(enumerate(texts, -50))


@pytest.mark.parametrize(
    "texts, width, block_shingles",
    [
        (generate_clustered_texts(2), 3, 1000),
        (generate_edit_chain_texts(3, 400), 1, 100),
    ],
    ids=["crowded", "drifting"],
)
def test_clusters_match_brute_force_without_link_counts(
    spark, texts, width, block_shingles
):
    docs = create_documents_df(spark, texts.items())
    rows_by_id = collect_by_id(
        cluster_by_jaccard(docs, width, 0.8, block_shingles, count_links=False)
    )
    expected = corpora.reference_connected_components(
        texts, corpora.find_similar_pairs(texts, width, 0.8)
    )
    components = {doc_id: row["component_id"] for doc_id, row in rows_by_id.items()}
    assert components == {
        doc_id: component for doc_id, (component, _) in expected.items()
    }


def test_large_cluster_requires_few_probes_per_document(spark, monkeypatch):
    rng, probe_counts = random.Random(4), []
    base_text = generate_random_text(rng, 200)
    docs = create_documents_df(
        spark, ((n, f"{base_text} copy{n}") for n in range(1000))
    )

    def compare_tiles_spy(build_df, probe_df, *args):
        probe_counts.append(probe_df.count())
        return compare_tiles(build_df, probe_df, *args)

    monkeypatch.setattr(jaccard_join, "compare_tiles", compare_tiles_spy)
    rows_by_id = collect_by_id(
        cluster_by_jaccard(docs, block_shingles=2000, count_links=False)
    )
    assert [row["component_id"] for row in rows_by_id.values()] == [0] * 1000
    assert sum(probe_counts) <= 2 * 1000


def test_handles_edge_case_rows_and_ties(spark):
    rng = random.Random(1)
    words = generate_random_text(rng, 24).split()
    long_text = generate_random_text(rng, 150_000)
    rows = [(1, " ".join(words)), (1, " ".join(words)), (1, "short"), (None, "short")]
    rows += [
        (2, " ".join(words[:20])),
        (3, " ".join(words[5:])),
        (4, None),
        (5, None),
        (6, " "),
    ]
    rows += [(7, long_text), (8, apply_random_edits(rng, long_text, 50)), (9, "short")]
    rows_by_id = collect_by_id(
        drop_near_duplicates(
            corpora.with_conflicting_columns(create_documents_df(spark, rows))
        )
    )
    assert sorted(rows_by_id) == [1, 3, 4, 5, 6, 7, 9]
    assert corpora.preserves_conflicting_columns(list(rows_by_id.values()))


def test_empty_input_returns_empty_result(spark):
    assert cluster_by_jaccard(create_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_documents_match_reference_sql(spark, medium_data):
    docs = corpora.read_input_table(medium_data, "documents")
    expected = run_sql(SIMILAR_DOCUMENTS_SQL, medium_data, documents=docs)
    assert_same_rows(similar_documents(spark, medium_data), expected)
