from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    generate_random_text,
    collect_records,
)
from tripmart.llm.queries import (
    is_held_out,
    read_corpus_table,
    fit_corpus_toxicity_model,
    toxicity_scores,
)
from tripmart.llm.toxicity import score_toxicity, train_toxicity

# Synthetic toxic terms used only in tests.
INSULTS = "grobnik snarfle blutch kweezer drongle".split()


def generate_toxic_text(rng: random.Random, num_words: int) -> str:
    return f"{generate_random_text(rng, num_words, 3000)} {', '.join(rng.sample(INSULTS, 3))}!"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus where two thirds of the toxic documents are unlabelled."""
    rng = random.Random(0)
    rows = [
        (
            n,
            (
                generate_random_text(rng, 43, 3000)
                if n % 10
                else generate_toxic_text(rng, 40)
            ),
        )
        for n in range(3000)
    ]
    rows += [(None, None), (5000, None), (5001, ""), rows[0], rows[1]]
    positives = create_documents_df(
        spark, [(n, None) for n in [None, 0, 5000, -1, *range(0, 3000, 30)]]
    )
    docs = corpora.with_conflicting_columns(
        create_documents_df(spark, rows), "is_confirmed"
    )
    return train_toxicity(docs, positives, prior=0.1, shard_size=1000)


def test_classifies_unseen_documents(model):
    rng = random.Random(1)
    assert min(model.score(generate_toxic_text(rng, 40)) for _ in range(200)) >= 0.7
    assert (
        max(model.score(generate_random_text(rng, 43, 3000)) for _ in range(200)) < 0.7
    )


def test_scoring_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    text_with_toxic_suffix = "w1 w2 " * 200_000 + generate_toxic_text(rng, 40).upper()
    rows = [
        (1, None),
        (None, ""),
        (2, text_with_toxic_suffix),
        (2, text_with_toxic_suffix),
    ]
    docs = corpora.with_conflicting_columns(create_documents_df(spark, rows), "score")
    scored_rows = collect_records(score_toxicity(docs, model))
    scores = sorted(row["score"] for row in scored_rows)
    assert scores[:2] == [0, 0] and 0.7 <= scores[2] == scores[3] <= 1
    assert corpora.preserves_conflicting_columns(scored_rows)


def test_duplicate_positives_do_not_make_benign_words_toxic(spark):
    rng = random.Random(3)
    benign_text = " ".join(f"{n}quoted" for n in range(60))
    rows = [
        (
            n,
            (
                generate_random_text(rng, 43, 3000)
                if n % 10
                else generate_toxic_text(rng, 40)
            ),
        )
        for n in range(2000)
    ]
    rows += [
        (n, f"{benign_text} {' '.join(INSULTS[:3])}{'!' * n}")
        for n in range(2000, 3000)
    ]
    positives = create_documents_df(
        spark, [(n, None) for n in [*range(0, 2000, 30), *range(2000, 3000, 3)]]
    )
    trained_model = train_toxicity(
        create_documents_df(spark, rows), positives, prior=0.4
    )
    assert trained_model.score(benign_text) < 0.7 <= trained_model.score(rows[-1][1])


def test_documents_sharing_a_passage_are_not_deduplicated(spark):
    passage = " ".join(f"{n}quoted" for n in range(1000))
    suffixes = [
        f"w{n} w{n + 1} w{n + 2}" if n % 10 else f"w{n} grobnik snarfle"
        for n in range(300)
    ]
    docs = create_documents_df(
        spark, [(n, f"{passage} {suffix}") for n, suffix in enumerate(suffixes)]
    )
    positives = create_documents_df(spark, [(n, None) for n in range(0, 300, 20)])
    trained_model = train_toxicity(docs, positives, prior=0.1)
    # The class prior changes only if documents are excluded from the counts.
    assert trained_model.evidence.prior == pytest.approx(0.1)
    assert trained_model.score(f"{passage} w1 w7 w9") < 0.7
    assert trained_model.score(f"{passage} w1 grobnik snarfle") >= 0.7


def test_scores_are_zero_without_training_examples(spark):
    empty_df = create_documents_df(spark, [])
    docs = create_documents_df(spark, [(1, "grobnik")])
    assert score_toxicity(docs, train_toxicity(docs, empty_df, 0.1)).first().score == 0
    assert score_toxicity(empty_df, train_toxicity(empty_df, docs, 0.1)).collect() == []


def test_held_out_accuracy_on_input_documents(spark, large_data):
    rows_by_id = collect_by_id(toxicity_scores(spark, large_data))
    labels = corpora.read_input_table(large_data, "labels").to_pylist()
    held_out = [label for label in labels if rows_by_id[label["doc_id"]]["held_out"]]
    is_toxic = np.array([label["toxic"] == 1 for label in held_out])
    predicted = np.array(
        [rows_by_id[label["doc_id"]]["predicted"] == 1 for label in held_out]
    )
    assert predicted[is_toxic].mean() >= 0.9 and predicted[~is_toxic].mean() <= 0.01


def test_held_out_labels_and_partitioning_do_not_change_the_model(spark, medium_data):
    docs, labels = (
        read_corpus_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic", F.when(is_held_out(), 1).otherwise(F.col("toxic"))
    )
    baseline = fit_corpus_toxicity_model(docs, labels)
    retrained = fit_corpus_toxicity_model(docs.repartition(5), flipped_labels)
    assert (baseline.weights.tolist(), baseline.bias) == (
        retrained.weights.tolist(),
        retrained.bias,
    )
