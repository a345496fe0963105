"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

All documents in a source have the same expected copy count. The cumulative sum of these counts is
shifted by a random per-source offset, and a document is sampled once for each integer in its
interval. Its copy count is therefore the expected count rounded up or down. Documents are sorted
by size, which keeps each source's word count within one document of its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.errors import ParameterError
from tripmart.llm.rows import ColumnIsolator, deduplicate_by_doc_id, workspace
from tripmart.operators.joins import skew_join
from tripmart.operators.running import before, whole, with_running_aggregates
from tripmart.sources.scratch import materialize

# Expected copy counts use fixed-point integers so that their sums do not depend on partitioning.
_PARTS_PER_COPY = 10_000_000


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def build_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, cycling ``pattern`` over sources by code point, nulls last."""
    order_by = [F.isnull("source"), "source"]
    sources = docs.select("source").distinct()
    indexed_df = with_running_aggregates(
        sources, [], order_by, place=before(F.sum, F.lit(1))
    )
    weight = F.lit(list(map(float, pattern)))[F.col("place") % len(pattern)]
    return indexed_df.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``volume`` times the corpus word count is allocated in proportion to ``weights``,
    a table of ``source`` and ``weight``. Each source is capped at ``max_copies`` times its own
    word count; any excess is redistributed to the others by weight. Returns ``doc_id``,
    ``source``, ``size`` in words, the source's ``source_size`` and ``target``, and ``copies``.
    The plan is deterministic for a given input and ``seed``.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    a source with multiple weights uses the largest. Null or blank texts have size 0 and are
    sampled normally. Texts are never truncated, and size ties are broken by ``doc_id``. Rows with
    a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the longest
    text. Other columns are ignored, and empty input produces an empty plan.
    """
    if volume < 0 or max_copies < 1:
        raise ParameterError(
            "the volume cannot be negative, and one copy must be allowed"
        )
    with workspace(docs.sparkSession) as persist_result:
        sized_df = docs.select("doc_id", "source", "text", word_count().alias("size"))
        doc_sizes = materialize(
            deduplicate_by_doc_id(sized_df, "source").drop("text")
        ).rows
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        targets = _compute_source_targets(source_sizes, weights, volume, max_copies)
        sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
        expected_df = skew_join(doc_sizes, targets, ["source"]).withColumn(
            "expected", F.rint(sampling_rate * _PARTS_PER_COPY).cast("long")
        )
        cumulative_df = with_running_aggregates(
            expected_df,
            ["source"],
            ["size", "doc_id"],
            min_slice_rows=256,
            earlier=before(F.sum, "expected"),
        )
        start = f"earlier + pmod(xxhash64({int(seed)}L, source), {_PARTS_PER_COPY})"
        copies_expr = f"({start} + expected) div {_PARTS_PER_COPY} - ({start}) div {_PARTS_PER_COPY}"
        columns = (
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            f"{copies_expr} AS copies",
        )
        return persist_result(cumulative_df.selectExpr(*columns))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return each document, with all its columns, as many times as ``plan_mix`` specifies."""
    isolator = ColumnIsolator(docs, "doc_id", "source", "text")
    plan = plan_mix(isolator.rows, weights, volume, max_copies, seed)
    copy_counts = plan.filter("copies > 0").select("doc_id", "copies")
    sampled_df = deduplicate_by_doc_id(isolator.rows, "source").join(
        copy_counts, "doc_id"
    )
    return isolator.restore(
        sampled_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )


def _compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Set each source's target to its weight times a common scale factor, up to its capacity.

    Uses water-filling: sources saturate in order of capacity divided by weight. Assuming that all
    preceding sources are saturated gives a candidate scale at each source; the largest is correct.
    """
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    max_weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted_df = skew_join(source_sizes, max_weights, ["source"], "left").fillna(
        {"weight": 0}
    )
    capacity = F.col("source_size") * max_copies
    cumulative_df = with_running_aggregates(
        weighted_df,
        [],
        [F.try_divide(capacity, "weight"), "source"],
        given=before(F.sum, F.when(F.col("weight") > 0, capacity)),
        weight_before=before(F.sum, "weight"),
        all_weights=whole(F.sum, "weight"),
        all_sizes=whole(F.sum, "source_size"),
    )
    remaining_budget = F.col("all_sizes") * float(volume) - F.col("given")
    candidate_scale = F.try_divide(
        remaining_budget, F.col("all_weights") - F.col("weight_before")
    )
    scale = cumulative_df.agg(F.max(candidate_scale)).first()[0] or 0.0
    target = F.least(capacity.cast("double"), F.col("weight") * scale).alias("target")
    return materialize(cumulative_df.select("source", "source_size", target)).rows
