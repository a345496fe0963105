from __future__ import annotations

import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpora
from tests.llm.corpora import create_documents_df, collect_records
from tests.support import get_executed_plan
from tripmart.errors import ParameterError
from tripmart.llm.bpe import decode, decode_batch, encode, encode_batch
from tripmart.llm.queries import (
    TOKENIZER_FILE,
    load_production_vocabulary,
    token_round_trip,
)
from tripmart.llm.vocabulary import read_vocabulary

EDGE_CASE_FRAGMENTS = [
    *"' 's 't 're 'll 'S e l aaa 0 !! é 日 😀 <|endoftext|> <| |>".split()
]
EDGE_CASE_FRAGMENTS += [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\0",
    "՘",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_production_vocabulary()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encode_batch_matches_reference_tokenizer_and_round_trips(
    vocabulary, tokenizer, texts
):
    ids = encode_batch(pa.array(["before", *texts])[1:], vocabulary)
    assert ids.to_pylist() == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert decode_batch(ids, vocabulary).to_pylist() == texts


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)), min_size=1)
)
def test_decode_batch_matches_reference_tokenizer(vocabulary, tokenizer, id_sequences):
    decoded = decode_batch(
        pa.array(id_sequences, pa.list_(pa.int32())), vocabulary
    ).to_pylist()
    assert decoded == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]


def test_round_trips_edge_case_rows(spark, vocabulary, tokenizer):
    rows = [
        (1, "twice"),
        (1, "twice"),
        (None, None),
        (2, ""),
        (3, "a" * 200_001 + " b" * 200_000),
    ]
    docs = corpora.with_conflicting_columns(
        create_documents_df(spark, rows), "ids", "decoded"
    )
    records = collect_records(decode(encode(docs, vocabulary), vocabulary))
    assert len(records) == len(rows) and corpora.preserves_conflicting_columns(records)
    for row in records:
        assert row["decoded"] == (row["text"] or "")
        assert (
            row["ids"] == tokenizer.encode(row["decoded"], add_special_tokens=False).ids
        )


def test_handles_invalid_utf8_null_ids_and_empty_input(spark, vocabulary):
    # The 0xFF byte is inserted deliberately to make the string invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT cast(x'61ff' AS string) AS text")
    assert (
        decode(encode(invalid_utf8_df, vocabulary), vocabulary).first().decoded == "a�"
    )
    ids_df = spark.sql("SELECT explode(array(array(64, NULL, -5, 65), NULL)) AS ids")
    assert [row.decoded for row in decode(ids_df, vocabulary).collect()] == ["ab", ""]
    assert (
        decode(encode(create_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_round_trip_uses_single_python_worker_and_encodes_once(
    spark, tokenizer, tmp_path
):
    rows = [
        (1, "it's twice"),
        (1, "it's twice"),
        (2, None),
        (3, ""),
        (4, "日 <|endoftext|>"),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads))
        )
    result_df = token_round_trip(spark, str(tmp_path))
    assert sorted(map(tuple, result_df.collect())) == expected
    plan = get_executed_plan(result_df)
    assert plan.count("ArrowEvalPython") == 1 and plan.count("makeValid") == 1


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ParameterError, match="byte-level"):
        read_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_documents_match_reference_tokenizer_without_shuffle(
    spark, medium_data, tokenizer
):
    expected = set()
    for doc_id, text in corpora.read_input_texts(medium_data).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.add(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads))
        )
    result_df = token_round_trip(spark, medium_data)
    assert set(map(tuple, result_df.collect())) == expected
    assert "Exchange" not in get_executed_plan(result_df)
