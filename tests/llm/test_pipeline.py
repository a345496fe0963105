from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import collect_by_id, collect_records
from tests.support import create_df, values
from tripmart.llm.bpe import decode
from tripmart.llm.queries import load_production_vocabulary, read_corpus_table
from tripmart.sources.scratch import materialize


def run_stages(spark, docs, data_dir) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, data_dir)).rows)
    return results


def collect_texts(docs) -> dict:
    return {doc_id: row["text"] for doc_id, row in collect_by_id(docs).items()}


def test_each_stage_transforms_previous_stage_output(spark, medium_data):
    docs = read_corpus_table(spark, medium_data, "documents")
    filtered, deduped, trimmed, mixed, tokens = run_stages(spark, docs, medium_data)
    assert all(df.dtypes == docs.dtypes for df in (filtered, deduped, trimmed, mixed))
    assert trimmed.filter("n_chars <> length(text)").isEmpty()
    filtered, deduped, trimmed = (
        collect_texts(filtered),
        collect_texts(deduped),
        collect_texts(trimmed),
    )

    labels = corpora.read_input_table(medium_data, "labels").to_pylist()
    retention = Counter(
        (label["toxic"], label["doc_id"] in filtered) for label in labels
    )
    assert (
        retention[1, False] > retention[1, True]
        and retention[0, True] > 30 * retention[0, False]
    )

    components = corpora.reference_connected_components(
        filtered, corpora.find_similar_pairs(filtered, 5, 0.8)
    )
    assert deduped == {
        doc_id: filtered[doc_id]
        for doc_id, (min_id, _) in components.items()
        if doc_id == min_id
    }

    expected = corpora.reference_word_dedup(deduped, 35)
    words = {doc_id: text.encode().split() for doc_id, text in trimmed.items()}
    assert words == {
        doc_id: kept_words for doc_id, (kept_words, _) in expected.items() if kept_words
    }

    copies = Counter(values(mixed, "doc_id"))
    mixed_word_count = sum(
        len(words[doc_id]) * count for doc_id, count in copies.items()
    )
    assert (
        max(copies.values()) == 2
        and 1.4 < mixed_word_count / sum(map(len, words.values())) < 1.6
    )

    decoded = decode(tokens, load_production_vocabulary())
    assert values(decoded, "doc_id", "decoded") == sorted(
        (doc_id, trimmed[doc_id]) for doc_id in copies.elements()
    )
    rerun = corpus_pipeline.run(spark, medium_data)
    assert values(rerun, "doc_id", "n_tokens") == values(tokens, "doc_id", "n_tokens")


def test_all_stages_handle_edge_case_rows(spark, small_data):
    long_text = corpora.generate_random_text(random.Random(0), 50_000)
    rows = [
        (-1, None, None),
        (-2, "", None),
        (-3, long_text, None),
        (-3, long_text, None),
        (None, "a", "s"),
    ]
    docs = create_df(spark, "doc_id text source", rows).withColumn(
        "n_chars", F.length("text")
    )
    docs = corpora.with_conflicting_columns(docs, "score", "kept")
    *_, tokens = run_stages(spark, docs, small_data)
    actual = collect_records(tokens)
    assert {row["doc_id"]: row["n_tokens"] > 0 for row in actual} == {
        -1: False,
        -2: False,
        -3: True,
    }
    assert corpora.preserves_conflicting_columns(actual)
    assert {(row["score"], row["kept"]) for row in actual} == {("mine", "mine")}


def test_all_stages_handle_empty_input(spark, small_data):
    empty_df = read_corpus_table(spark, small_data, "documents").limit(0)
    assert all(df.isEmpty() for df in run_stages(spark, empty_df, small_data))
