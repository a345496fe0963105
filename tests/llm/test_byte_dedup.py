from __future__ import annotations

import hashlib
import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import collect_by_id, create_documents_df, generate_random_text
from tripmart.llm import byte_dedup
from tripmart.llm.byte_dedup import remove_repeated_bytes
from tripmart.llm.passages import BYTES, find_candidate_passages
from tripmart.llm.queries import repeated_bytes
from tripmart.llm.suffix_array import compute_lcp_array, build_suffix_array


@given(st.lists(st.sampled_from([1, 1, 1, 2, 3, 256]), max_size=80), st.integers(1, 12))
def test_suffix_array_and_capped_lcp_match_brute_force(symbols, max_lcp):
    symbols = [*symbols, 0]
    text = np.array(symbols, np.uint16)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    expected_lcp = [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairwise(suffix_array)
    ]
    assert compute_lcp_array(text[suffix_array - 1], max_lcp).tolist() == [
        0,
        *np.minimum(expected_lcp, max_lcp),
    ]


@pytest.mark.parametrize(
    "length, max_anchor_bytes", [(100, 1 << 20), (60, 500), (1, 1 << 20)]
)
def test_removed_bytes_match_brute_force(spark, length, max_anchor_bytes):
    texts = corpora.generate_repetitive_texts(length)
    rows_by_id = collect_by_id(
        remove_repeated_bytes(
            create_documents_df(spark, texts.items()), length, max_anchor_bytes
        )
    )
    actual = {
        doc_id: (row["kept"], row["removed"]) for doc_id, row in rows_by_id.items()
    }
    assert actual == corpora.reference_byte_dedup(texts, length)


def test_line_shared_by_all_documents_does_not_skew_anchors(spark):
    rng = random.Random(0)
    line = generate_random_text(rng, 11)
    docs = create_documents_df(
        spark,
        [
            (
                n,
                f"{generate_random_text(rng, 20)} {line} {generate_random_text(rng, 20)}",
            )
            for n in range(300)
        ],
    )
    passages_df, _ = find_candidate_passages(docs, BYTES, 100, max_anchor_bytes=2000)
    grouped_by_anchor = (
        passages_df.select("anchor", "content").distinct().groupBy("anchor")
    )
    assert (
        grouped_by_anchor.agg(F.expr("sum(length(content)) size"))
        .agg(F.max("size"))
        .first()[0]
        <= 2000
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=60).map(str.encode)),
    st.integers(1, 20),
    st.data(),
)
def test_batch_split_assigns_each_window_to_its_anchor_exactly_once(
    texts, window_size, data
):
    splitter = BYTES(window_size, data.draw(st.integers(1, window_size)))
    counts, *passages = splitter.cut(texts)
    actual = [
        (text_idx, start, anchor)
        for text_idx, passage_start, passage_end, anchor in zip(
            np.arange(len(texts)).repeat(counts), *passages
        )
        for start in range(passage_start, passage_end - window_size + 1)
    ]
    assert actual == [
        (text_idx, start, *next(splitter.anchors([text[start : start + window_size]])))
        for text_idx, text in enumerate(texts)
        for start in range(len(text) - window_size + 1)
    ]


def test_skips_indexing_passages_that_share_only_a_short_line(spark, monkeypatch):
    def fail_if_called(text, length):
        raise AssertionError("no index is needed")

    monkeypatch.setattr(byte_dedup, "window_classes", fail_if_called)
    rng = random.Random(2)
    line = generate_random_text(rng, 20)[:70]
    texts = {
        n: f"{generate_random_text(rng, 20)} {line} {generate_random_text(rng, 20)}"
        for n in range(40)
    }
    rows_by_id = collect_by_id(
        remove_repeated_bytes(create_documents_df(spark, texts.items()))
    )
    assert {doc_id: row["kept"].decode() for doc_id, row in rows_by_id.items()} == texts


def test_keeps_first_occurrence_for_int64_boundary_ids(spark):
    rng = random.Random(3)
    low_id_text = generate_random_text(rng, 60) * 3
    high_id_text = generate_random_text(rng, 60) * 3
    texts = {
        -(2**63): low_id_text,
        1 - 2**63: low_id_text,
        2**63 - 2: high_id_text,
        2**63 - 1: high_id_text,
    }
    rows_by_id = collect_by_id(
        remove_repeated_bytes(create_documents_df(spark, reversed(texts.items())))
    )
    actual = {
        doc_id: (row["kept"], row["removed"]) for doc_id, row in rows_by_id.items()
    }
    assert actual == corpora.reference_byte_dedup(texts, 100)


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    text = generate_random_text(rng, 40)
    long_text = generate_random_text(rng, 90_000)
    rows = [(1, text), (1, text), (1, "short"), (None, text), (2, None), (3, "")]
    rows += [
        (4, long_text),
        (5, long_text[250_000:280_000]),
        (6, text[:99]),
        (7, text[:100]),
    ]
    docs = corpora.with_conflicting_columns(create_documents_df(spark, rows), "kept")
    rows_by_id = collect_by_id(remove_repeated_bytes(docs))
    deduped_texts = {doc_id: row["kept"].decode() for doc_id, row in rows_by_id.items()}
    assert deduped_texts == {
        1: text,
        2: "",
        3: "",
        4: long_text,
        5: "",
        6: text[:99],
        7: "",
    }
    assert corpora.preserves_conflicting_columns(list(rows_by_id.values()))


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, small_data):
    texts = corpora.read_input_texts(small_data)
    expected = {
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, (deduped_bytes, spans) in corpora.reference_byte_dedup(
            texts, 100
        ).items()
        for size in [len(texts[doc_id].encode())]
    }
    assert set(map(tuple, repeated_bytes(spark, small_data).collect())) == expected
