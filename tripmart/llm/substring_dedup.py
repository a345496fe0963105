"""Substring deduplication: remove all occurrences of every long repeated word sequence.

The reference set is the corpus itself, reduced to the distinct passages that may repeat. It is
split into shards, a suffix automaton is built for each shard, and text is streamed through the
automata to compute its matching statistics.

The shard with the most frequent passages has a fixed size. It is broadcast and matched against
whole documents, so boilerplate does not skew the shuffle. The rest of the reference set grows with
the corpus and is too large to broadcast. Each remaining shard is replicated only to the tasks whose
text can match it, and the number of those tasks scales with the amount of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import ranges_to_mask, find_true_runs
from tripmart.llm.passages import WORDS, find_candidate_passages
from tripmart.llm.rows import (
    ColumnIsolator,
    deduplicate_by_doc_id,
    get_shuffle_partitions,
    text_bytes,
    iter_tuples,
    with_result,
    workspace,
)
from tripmart.llm.suffix_automaton import RepeatAutomaton
from tripmart.llm.tiles import compare_tiles, split_hot_keys
from tripmart.sources.scratch import materialize

_WORDS_PER_SHARD = 50_000
_MAX_BROADCAST_PASSAGE_BYTES = 1024
_IS_WHITESPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_RESULT_SCHEMA = "n_words long, n_removed long, kept binary, removed array<struct<start: long, end: long>>"


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 35,
    broadcast_passages: int = 1024,
    max_anchor_bytes: int = 1 << 19,
    passages_per_task: int = 50_000,
) -> DataFrame:
    """Remove every word in a sequence of ``min_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. Repeats are detected in
    the original input and may occur within one document. The result has the columns of ``docs``
    plus four more, which replace any existing columns of the same name:

    - ``kept``: the text without the removed words and their trailing whitespace.
    - ``removed``: the maximal spans of removed words, as ``start`` and exclusive ``end``.
    - ``n_words`` and ``n_removed``: the original and removed word counts.

    Texts with nothing to remove, including nulls, are returned unchanged, and long texts are never
    truncated. Rows with a null ``doc_id`` are dropped. Rows that share a ``doc_id`` are treated as
    one document with the longest of their texts, so duplicate rows do not count as repeats. Empty
    input produces an empty result.

    The remaining parameters limit memory usage and do not affect the result. The broadcast shard
    holds up to ``broadcast_passages`` passages of at most 1 KB each.
    """
    spark = docs.sparkSession
    isolator = ColumnIsolator(docs, "doc_id", "text")
    with workspace(spark) as persist:
        passages, num_passages = find_candidate_passages(
            isolator.rows, WORDS, min_words, max_anchor_bytes
        )
        copies = F.count("*").alias("copies")
        reference = materialize(passages.groupBy("anchor", "content").agg(copies)).rows
        frequent = _most_frequent_passages(reference, broadcast_passages)
        automaton_bc = spark.sparkContext.broadcast(
            tuple(RepeatAutomaton.of(frequent.collect()))
        )

        num_shards = max(
            get_shuffle_partitions(docs),
            num_passages * 2 * min_words // _WORDS_PER_SHARD,
        )
        shard = F.pmod("anchor", F.lit(num_shards)).alias("shard")
        remaining = passages.join(F.broadcast(frequent), "content", "left_anti")
        matches = _match_against_shards(
            remaining.select(shard, "doc_id", "start", "content"),
            reference.select(shard, "content", "copies"),
            min_words,
            passages_per_task,
        )
        spans = persist(
            matches.groupBy("doc_id").agg(
                F.expr("flatten(collect_list(span)) AS spans")
            )
        )

    def remove_repeats(text: bytes, shard_spans: np.ndarray | None) -> tuple:
        words = text.split()
        automaton = RepeatAutomaton(*automaton_bc.value)
        spans = (
            automaton.spans(words, min_words)
            if automaton.may_match(words, min_words)
            else []
        )
        if shard_spans is not None:
            spans.extend(shard_spans.reshape(-1, 2).tolist())
        if not spans:
            return len(words), 0, None, []
        removed_mask = ranges_to_mask(*np.array(spans).T, len(words))
        spans = list(zip(*(bounds.tolist() for bounds in find_true_runs(removed_mask))))
        return len(words), int(removed_mask.sum()), _remove_spans(text, spans), spans

    docs_with_spans = deduplicate_by_doc_id(isolator.rows).join(spans, "doc_id", "left")
    return isolator.restore(
        with_result(
            docs_with_spans, remove_repeats, _RESULT_SCHEMA, text_bytes(), "spans"
        ),
        kept=F.coalesce(F.col("result.kept").cast("string"), F.col("text")),
        removed=F.col("result.removed"),
        n_words=F.col("result.n_words"),
        n_removed=F.col("result.n_removed"),
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    is_space = _IS_WHITESPACE[np.frombuffer(text, np.uint8)]
    word_starts = np.append(find_true_runs(~is_space)[0], len(text))
    offsets = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def _most_frequent_passages(reference: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most repeated short passages, dropping ties at the cutoff."""
    short = reference.filter(
        f"copies > 1 AND length(content) <= {_MAX_BROADCAST_PASSAGE_BYTES}"
    )
    cutoff = 1
    for copies, count in (
        short.groupBy("copies").count().sort(F.desc("copies")).take(limit + 1)
    ):
        if (limit := limit - count) < 0:
            cutoff = copies
            break
    return materialize(
        short.filter(F.col("copies") > cutoff).select("content", "copies")
    ).rows


def _match_against_shards(
    passages: DataFrame, reference: DataFrame, min_words: int, passages_per_task: int
) -> DataFrame:
    """Match each passage against its reference shard and return ``(doc_id, span)`` rows."""

    def match_shard(shard: pa.Table, texts: pa.Table) -> Iterator[tuple]:
        automaton = RepeatAutomaton.of(iter_tuples([shard["content"], shard["copies"]]))
        span_cache = {}
        for doc_id, offset, content in iter_tuples(
            [texts["doc_id"], texts["start"], texts["content"]]
        ):
            if content not in span_cache:
                span_cache[content] = automaton.spans(content.split(), min_words)
            for start, end in span_cache[content]:
                yield doc_id, (offset + start, offset + end)

    passages, reference = split_hot_keys(
        passages, reference, ["shard"], F.lit(1), passages_per_task, "slice"
    )
    schema = "doc_id long, span array<int>"
    return compare_tiles(reference, passages, ["shard", "slice"], match_shard, schema)
