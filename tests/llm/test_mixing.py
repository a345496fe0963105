from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tests.llm import corpora
from tests.llm.corpora import collect_by_id, collect_records
from tests.support import create_df, values
from tripmart.llm.mixing import mix_sources, plan_mix, build_cyclic_weights
from tripmart.llm.queries import source_mix
from tripmart.operators.running import MIN_SLICE_ROWS_SETTING


def compute_expected_targets(sizes: dict, volume: float, max_copies: int) -> dict:
    """Compute target sizes for cyclic weights 5, 2, 1, redistributing any excess over a source's cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    capped_targets = {}
    while weights:
        scale = (volume * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source in weights
            if weights[source] * scale > max_copies * sizes[source]
        ]
        if not over_cap:
            break
        for source in over_cap:
            capped_targets[source] = max_copies * sizes[source]
            del weights[source]
    return capped_targets | {
        source: weight * scale for source, weight in weights.items()
    }


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = ["hot"] * 10 + ["a", "B", "B", "B", "é", "￿", "😀", "😀", None, None, ""]
    rows = [(n, "w w " * rng.randrange(60), rng.choice(sources)) for n in range(3000)]
    return create_df(
        spark, "doc_id text source", [*rows, (-1, None, "blank"), (-2, " \n", "blank")]
    )


@pytest.mark.parametrize("volume", [0.3, 1.5, 5])
def test_weighted_targets_are_met_within_one_document(docs, volume):
    by_source = defaultdict(list)
    for row in collect_records(
        plan_mix(docs, build_cyclic_weights(docs, [5, 2, 1]), volume, max_copies=2)
    ):
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes, volume, 2).items():
        rows, rate = by_source[source], target / max(sizes[source], 1)
        assert (rows[0]["source_size"], rows[0]["target"]) == (
            sizes[source],
            pytest.approx(target),
        )
        assert {row["copies"] for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row["copies"] * row["size"] for row in rows) - target) < 60


def test_plan_depends_on_seed_but_not_on_skewed_source_partitioning(docs, configure):
    weights = build_cyclic_weights(docs, [1])
    baseline = values(plan_mix(docs, weights, 0.5))
    assert values(plan_mix(docs, weights, 0.5, seed=1)) != baseline
    configure({MIN_SLICE_ROWS_SETTING: 50})
    assert values(plan_mix(docs.repartition(7), weights, 0.5)) == baseline


def test_mix_handles_edge_case_rows(spark):
    long_text = "w " * 300_000
    rows = [
        (1, long_text, "a"),
        (1, long_text, "a"),
        (1, "w", "b"),
        (None, "w", "a"),
        (2, None, "a"),
    ]
    rows += [(3, "w", None), (4, "w", "unweighted"), (5, "w", "zero")]
    docs = corpora.with_conflicting_columns(
        create_df(spark, "doc_id text source", rows)
    )
    weights = create_df(
        spark, "source weight", [("a", 1), ("a", None), (None, 1), ("zero", 0)]
    )
    mixed = collect_records(mix_sources(docs, weights, volume=9, max_copies=3))
    assert Counter(row["doc_id"] for row in mixed) == {1: 3, 2: 3, 3: 3}
    assert list(mixed[0]) == docs.columns and corpora.preserves_conflicting_columns(
        mixed
    )


def test_empty_input_returns_empty_mix(docs):
    empty_df = docs.limit(0)
    assert mix_sources(empty_df, build_cyclic_weights(empty_df, [1])).collect() == []


def test_source_mix_matches_expected_targets_on_input_documents(spark, medium_data):
    input_docs = corpora.read_input_table(medium_data, "documents").to_pylist()
    sizes = Counter()
    actual = collect_by_id(source_mix(spark, medium_data))
    for doc in input_docs:
        sizes[doc["source"]] += len(doc["text"].encode().split())
    targets = compute_expected_targets(sizes, 1.5, 2)
    for doc in input_docs:
        row = actual[doc["doc_id"]]
        size = len(doc["text"].encode().split())
        assert (row["size"], row["source_size"]) == (size, sizes[doc["source"]])
        assert row["target"] == pytest.approx(targets[doc["source"]])
        assert row["taken"] in (0, size, 2 * size)
