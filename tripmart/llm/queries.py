"""Queries that run the corpus operators with production parameters on a directory of tables."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.errors import ParameterError
from tripmart.llm.bpe import decode, encode
from tripmart.llm.byte_dedup import remove_repeated_bytes
from tripmart.llm.embedding_dedup import cluster_by_cosine
from tripmart.llm.hamming_search import find_nearest_neighbours
from tripmart.llm.jaccard_join import cluster_by_jaccard
from tripmart.llm.main_text import extract_main_text
from tripmart.llm.mixing import plan_mix, build_cyclic_weights
from tripmart.llm.rows import iter_tuples, with_batch_result
from tripmart.llm.substring_dedup import remove_repeated_words
from tripmart.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tripmart.llm.vocabulary import Vocabulary, read_vocabulary

TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_COPIES = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from its Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ParameterError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return read_vocabulary(Path(directory, TOKENIZER_FILE))


def is_held_out() -> Column:
    """Return a predicate matching the third of documents held out for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def fit_corpus_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on toxic labels outside the holdout set; non-toxic labels only inform the prior."""
    train_labels = labels.filter(~is_held_out())
    prior = train_labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    return train_toxicity(docs, train_labels.filter("toxic = 1"), prior)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing later occurrences of 100-byte substrings."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_bytes(docs, min_length=100).selectExpr(
        "doc_id",
        "length(kept) + n_removed AS n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = load_production_vocabulary(tokenizer_dir)
    encoded_df = encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, chained=True
    )
    decoded_df = decode(encoded_df.select("doc_id", "ids"), vocabulary, chained=True)
    # Return only digests from the Python worker. Writing ids or texts back while a whole input
    # partition is pending can fill the socket buffers in both directions and deadlock the task.
    result_schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    digests_df = with_batch_result(
        decoded_df, _round_trip_digests, result_schema, "round_trip"
    )
    return digests_df.select("doc_id", "result.*")


def _round_trip_digests(round_trips: pa.StructArray) -> pa.StructArray:
    id_lists, texts = round_trips.flatten()
    id_digests, text_digests = [], []
    for ids, text in iter_tuples([id_lists, texts.cast(pa.binary())]):
        id_digests.append(hashlib.sha256(ids.astype("<u4")).hexdigest())
        text_digests.append(hashlib.sha256(text).hexdigest())
    digests = (pa.array(column, pa.string()) for column in (id_digests, text_digests))
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    return pa.StructArray.from_arrays(
        [id_lists.value_lengths().cast(pa.int64()), *digests], names
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at cosine similarity >= 0.9 and pick a representative per cluster."""
    return cluster_by_cosine(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at Jaccard similarity >= 0.85 over four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_by_jaccard(docs, shingle_words=4, threshold=0.85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all repeated 35-word sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    deduped_df = remove_repeated_words(docs, min_words=35)
    normalized_text = F.regexp_replace(
        F.coalesce("kept", F.lit("")), r"[\x20\x09-\x0D]+", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_corpus_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a mix 1.5 times the corpus size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, build_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_COPIES
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )
