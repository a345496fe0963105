"""Pipeline that transforms raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the input data directory. Its
output is materialized to shared storage before the next stage starts, so losing an executor
requires recomputing at most one stage's tasks.

All stages treat null text as empty, process text without truncation, pass through extra columns
regardless of name, and return an empty result for empty input. From the second stage on, rows
with a null ``doc_id`` are dropped and input rows are deduplicated by ``doc_id``.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import queries
from tripmart.llm.bpe import encode
from tripmart.llm.jaccard_join import drop_near_duplicates
from tripmart.llm.mixing import mix_sources, build_cyclic_weights
from tripmart.llm.rows import ColumnIsolator, workspace
from tripmart.llm.substring_dedup import remove_repeated_words
from tripmart.llm.toxicity import score_toxicity
from tripmart.session import build_session
from tripmart.sources.scratch import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic. Documents without text are retained."""
    model = queries.fit_corpus_toxicity_model(
        docs, queries.read_corpus_table(spark, sf_dir, "labels")
    )
    isolator = ColumnIsolator(docs, "text")
    scored_df = score_toxicity(isolator.rows, model)
    return isolator.restore(
        scored_df.filter(F.col("score") < queries.TOXICITY_THRESHOLD)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 35-word sequences and drop documents that become empty as a result."""
    isolator = ColumnIsolator(docs, "doc_id", "text", "n_chars")
    deduped_df = remove_repeated_words(isolator.rows, min_words=35)
    return isolator.restore(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words"),
        text=F.col("kept"),
        n_chars=F.expr("if(n_removed = 0, n_chars, length(kept))"),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Upsampled copies keep their original ``doc_id``."""
    weights = build_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, queries.MIX_VOLUME, queries.MAX_COPIES)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with token ``ids`` and the token count, ``n_tokens``."""
    encoded_df = encode(docs, queries.load_production_vocabulary())
    return encoded_df.drop("text").withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, retaining only the final output."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as persist_result:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir)).rows
        return persist_result(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the tokens, as Parquet"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
