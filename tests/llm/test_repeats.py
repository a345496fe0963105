from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import collect_by_id, create_documents_df, generate_random_text
from tripmart.llm import repeats
from tripmart.llm.arrays import hash_words
from tripmart.llm.tiles import split_hot_keys


def test_finds_duplicate_keys_within_and_across_batches(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_KEYS_AT_ONCE", 200)
    rng = random.Random(0)
    texts = {
        doc_id: f"{generate_random_text(rng, 20, 9000)} everywhere"
        for doc_id in range(-200, 200)
    }
    docs = create_documents_df(spark, texts.items())
    actual = collect_by_id(
        repeats.find_duplicate_keys(docs, lambda text: hash_words(text.split()), 1 / 6)
    )
    counts = Counter(word for text in texts.values() for word in text.split())
    for doc_id, text in texts.items():
        expected = [
            position for position, word in enumerate(text.split()) if counts[word] > 1
        ]
        assert sorted(actual[doc_id]["repeated"]) == expected


def test_hot_key_is_distributed_across_all_buckets():
    packed = repeats._pack_by_key([1], [np.full(8000, 7, np.uint64)], buckets=8)
    bucket_sizes = [len(keys) // 4 for keys in packed["keys"].to_pylist()]
    assert sum(bucket_sizes) == 8000 and max(bucket_sizes) < 1200


def test_salting_splits_hot_key_and_preserves_join_row_count(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) AS k")
    lookup_df = spark.range(3000).toDF("k")
    salted_df, replicated_df = split_hot_keys(
        skewed_df, lookup_df, ["k"], F.lit(1), 100, "slice"
    )
    assert salted_df.groupBy("k", "slice").count().agg(F.max("count")).first()[0] < 150
    assert salted_df.join(replicated_df, ["k", "slice"]).count() == 3000
