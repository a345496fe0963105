from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import collect_by_id, create_documents_df, generate_random_text
from tests.support import assert_same_rows, run_sql
from tripmart.llm.queries import repeated_passages
from tripmart.llm.statements import REPEATED_PASSAGES_SQL
from tripmart.llm.substring_dedup import remove_repeated_words
from tripmart.llm.suffix_automaton import RepeatAutomaton


@given(
    st.lists(st.text("aabc", max_size=25).map(" ".join), max_size=5), st.integers(1, 6)
)
def test_matching_statistics_cover_exactly_the_repeated_spans(texts, length):
    automaton = RepeatAutomaton.of((text.encode(), 1) for text in texts)
    expected = corpora.reference_word_dedup(dict(enumerate(texts)), length)
    for doc_id, (_, spans) in expected.items():
        actual = automaton.spans(texts[doc_id].encode().split(), length)
        assert actual == [[span["start"], span["end"]] for span in spans]
        assert not spans or automaton.may_match(texts[doc_id].encode().split(), length)


@pytest.mark.parametrize(
    "length, bounds",
    [
        (35, {}),
        (35, {"broadcast_passages": 0}),
        (
            12,
            {"broadcast_passages": 5, "max_anchor_bytes": 500, "passages_per_task": 30},
        ),
    ],
)
def test_removed_words_match_brute_force_regardless_of_size_limits(
    spark, length, bounds
):
    texts = corpora.generate_repetitive_texts(length)
    rows_by_id = collect_by_id(
        remove_repeated_words(
            create_documents_df(spark, texts.items()), length, **bounds
        )
    )
    actual = {
        doc_id: ((row["kept"] or "").encode().split(), row["removed"])
        for doc_id, row in rows_by_id.items()
    }
    assert actual == corpora.reference_word_dedup(texts, length)
    assert all(
        row["kept"] == row["text"]
        for row in rows_by_id.values()
        if not row["n_removed"]
    )


def test_dedup_handles_edge_case_rows(spark):
    rng = random.Random(1)
    text = generate_random_text(rng, 40)
    shared = generate_random_text(rng, 35)
    long_text = generate_random_text(rng, 300_000)
    rows = [(1, text), (1, text), (1, "short"), (None, text), (2, None), (3, "")]
    rows += [
        (4, f"{long_text} {shared}"),
        (5, f"a\tb\n{shared}\n\nc  d"),
        (6, shared.partition(" ")[2]),
    ]
    docs = corpora.with_conflicting_columns(
        create_documents_df(spark, rows), "n_removed"
    )
    rows_by_id = collect_by_id(remove_repeated_words(docs))
    kept_texts = {doc_id: row["kept"] for doc_id, row in rows_by_id.items()}
    assert kept_texts == {
        1: text,
        2: None,
        3: "",
        4: f"{long_text} ",
        5: "a\tb\nc  d",
        6: rows[-1][1],
    }
    assert (rows_by_id[5]["n_words"], rows_by_id[5]["n_removed"]) == (39, 35)
    assert corpora.preserves_conflicting_columns(list(rows_by_id.values()))


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_words(create_documents_df(spark, [])).collect() == []


def test_repeated_passages_match_reference_sql(spark, small_data):
    docs = corpora.read_input_table(small_data, "documents")
    expected = run_sql(REPEATED_PASSAGES_SQL, small_data, documents=docs)
    assert_same_rows(repeated_passages(spark, small_data), expected)
