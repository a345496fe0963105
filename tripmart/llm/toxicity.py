"""A toxicity classifier trained on confirmed toxic documents and the unlabelled corpus.

No negative labels are required. The unlabelled corpus is a mixture with a known fraction of toxic
text (the class prior), so the loss on clean text is the loss on the corpus minus the prior times
the loss on the confirmed examples. That estimate is clipped at zero, as in Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).

A document's features measure how overrepresented its most indicative words are among the confirmed
examples, the confidence in that signal, and how much of the text they make up. The corpus is
hash-partitioned into shards, one classifier is trained per shard, and their weights are averaged,
so every document contributes to the model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.errors import ParameterError
from tripmart.llm.arrays import mix64
from tripmart.llm.rows import (
    ColumnIsolator,
    flat_map,
    sample_by_hash,
    deduplicate_by_doc_id,
    valid_text,
    with_result,
    workspace,
)
from tripmart.llm.terms import PREFIX_MASKS, HashedWords, document_frequencies
from tripmart.llm.vectors import to_matrix
from tripmart.sources.scratch import materialize

# Terms are hashed into this many buckets, which bounds model size regardless of the vocabulary.
_BUCKETS = 1 << 23
# Prefixes of four to eight bytes approximate a word's stem.
_STEM_MASKS = PREFIX_MASKS[4:, None]
_TOP_WORDS = 6
_FEATURES = 2 * _TOP_WORDS + 3
# Prior log odds for each purity, the fraction of an indicative term's occurrences that are toxic.
_LOG_ODDS_BY_PURITY = {1.0: -5.0, 0.5: -7.0}
_STEPS, _STEP_SIZE, _WEIGHT_DECAY = 400, 0.3, 1e-5


def _buckets(words: HashedWords) -> np.ndarray:
    """Return the hash buckets of each word and its stems, with one column per word."""
    hashes = np.concatenate([words.keys[None], mix64(words.heads & _STEM_MASKS)])
    return (hashes & np.uint64(_BUCKETS - 1)).view(np.int64)


def _fingerprint(words: HashedWords) -> str:
    """Return an order-sensitive digest of a text's words, used to detect duplicates."""
    return xxhash.xxh3_128_hexdigest(words.keys.tobytes())


class TermStatistics:
    """Observed and expected document frequencies of terms in the confirmed examples."""

    def __init__(
        self,
        buckets: np.ndarray,
        observed: np.ndarray,
        expected: np.ndarray,
        prior: float,
    ):
        self._buckets = buckets.astype(np.int32)
        self._confirmed = np.append(0, observed).astype(np.float32)
        self._by_chance = np.append(0, expected).astype(np.float32)
        self.prior = prior

    def __len__(self) -> int:
        return len(self._buckets)

    def features(self, words: HashedWords, is_confirmed: bool = False) -> np.ndarray:
        """Return a text's top excess lift and confidence scores, plus three log-scaled totals.

        The totals are the number of distinct indicative words, the percentage of the text they
        make up, and the number of distinct words. A confirmed example is excluded from its own
        counts (leave-one-out), so its features resemble those of unlabelled toxic documents.
        """
        distinct, counts = words.counted()
        slots = self._slots.take(_buckets(distinct))
        scores = np.zeros((2, max(len(counts), _TOP_WORDS)), np.float32)
        scores[:, : len(counts)] = (
            self._ratings[is_confirmed].take(slots, axis=0).max(axis=0).T
        )
        confidence = scores[1, : len(counts)]
        percentage = 100 * (confidence * counts).sum() / max(len(words.keys), 1)
        totals = confidence.sum(), percentage, len(counts)
        top_scores = np.sort(scores)[:, -_TOP_WORDS:]
        return np.concatenate([*top_scores, np.log1p(totals)], dtype=np.float32)

    @cached_property
    def _slots(self) -> np.ndarray:
        slots = np.zeros(_BUCKETS, np.int32)
        slots[self._buckets] = np.arange(1, len(self._buckets) + 1)
        return slots

    @cached_property
    def _ratings(self) -> dict[bool, np.ndarray]:
        return {
            leave_out: self._rate(self._confirmed - leave_out)
            for leave_out in (False, True)
        }

    def _rate(self, observed: np.ndarray) -> np.ndarray:
        """Return one row per term: its excess lift and the probability it is not due to chance."""
        observed, log_odds = observed * (observed > 1), []
        max_excess = 1 / max(self.prior, 1e-6) - 1
        for purity, prior_logit in _LOG_ODDS_BY_PURITY.items():
            # Add the log-likelihood ratio of two Poisson rates to the prior log odds.
            excess = purity * max_excess
            log_odds.append(
                prior_logit + observed * math.log1p(excess) - excess * self._by_chance
            )
        confidence = (observed > 0) * _sigmoid(np.logaddexp.reduce(log_odds))
        return np.column_stack(
            [np.maximum((observed + 1) / (self._by_chance + 1) - 1, 0), confidence]
        )


class ToxicityModel(NamedTuple):
    """A linear classifier over ``TermStatistics.features``."""

    evidence: TermStatistics
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Return a toxicity score from 0 to 1, or 0 if the text has no indicative words."""
        features = self.evidence.features(HashedWords.of(text))
        if not features[:_TOP_WORDS].any():
            return 0.0
        return float(_sigmoid(features @ self.weights + self.bias))


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 50_000,
    shard_size: int = 50_000,
) -> ToxicityModel:
    """Train on all ``docs``, using those whose ``doc_id`` is in ``confirmed`` as toxic examples.

    ``prior`` is the fraction of toxic documents in the corpus, confirmed or not. At most
    ``max_confirmed`` confirmed ids are sampled by hash; the rest are treated as unlabelled.
    Duplicate confirmed texts count as one document, because their benign words would otherwise
    appear indicative of toxicity. Duplicates have the same words in the same order, ignoring case
    and punctuation. Each classifier is trained on about ``shard_size`` documents.

    Null texts are treated as empty, and long texts are never truncated. Rows with a null id are
    unlabelled. Duplicate rows count as often as they occur, but as a single example. Other columns
    are ignored. If there are no documents or no confirmed examples, the model scores everything 0.
    """
    if not 0 <= prior <= 1:
        raise ParameterError(f"the share of toxic documents cannot be {prior}")
    with workspace(docs.sparkSession):
        corpus = docs.select("doc_id", valid_text())
        examples = _deduplicate_examples(corpus, confirmed, max_confirmed)
        copies = dict(
            examples.filter("copies > 1").select("fingerprint", "copies").collect()
        )
        labels = examples.selectExpr("doc_id", "true AS is_confirmed")
        corpus = corpus.join(F.broadcast(labels), "doc_id", "left").fillna(
            {"is_confirmed": False}
        )
        term_stats = _compute_term_statistics(
            examples, corpus.filter("NOT is_confirmed"), copies, prior
        )
        if not len(term_stats):
            return ToxicityModel(term_stats, np.zeros(_FEATURES), 0.0)

        def featurize(shard: int, is_confirmed: bool, text: str) -> Iterator[tuple]:
            words = HashedWords.of(text)
            if is_confirmed or _fingerprint(words) not in copies:
                yield shard, is_confirmed, term_stats.features(words, is_confirmed)

        num_shards = math.ceil(docs.count() / shard_size)
        shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_shards))
        schema = "shard long, is_confirmed boolean, features array<float>"
        features = flat_map(
            corpus.select(shard, "is_confirmed", "text"), featurize, schema
        )
        # Duplicates have identical features, so send them to their shard as one row with a count.
        feature_counts = materialize(features.groupBy(*features.columns).count()).rows
        *weights, bias = _train_averaged_classifier(
            feature_counts, term_stats.prior, max_confirmed
        )
        return ToxicityModel(term_stats, np.array(weights), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column, computed solely from the full ``text``.

    Null and empty texts score 0. Every input row produces one output row, including duplicates.
    """
    isolator = ColumnIsolator(docs, "text")
    scored = with_result(isolator.rows, model.score, "double", valid_text())
    return isolator.restore(scored, score=F.col("result"))


def _deduplicate_examples(
    corpus: DataFrame, confirmed: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` confirmed documents and deduplicate them by ``fingerprint``.

    Keeps the lowest ``doc_id`` in each group and records the group size in ``copies``.
    """
    ids = confirmed.select("doc_id").dropna().distinct()
    sampled_ids = materialize(sample_by_hash(ids, "doc_id", ids.count(), limit)).rows
    texts = deduplicate_by_doc_id(
        corpus.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    )
    hashed = with_result(
        texts, lambda text: _fingerprint(HashedWords.of(text)), "string", "text"
    )
    deduplicated = hashed.groupBy(F.col("result").alias("fingerprint")).agg(
        F.expr("min(doc_id) AS doc_id"),
        F.expr("min_by(text, doc_id) AS text"),
        F.expr("count(*) AS copies"),
    )
    return materialize(deduplicated).rows


def _compute_term_statistics(
    examples: DataFrame, unlabelled: DataFrame, copies: Mapping[str, int], prior: float
) -> TermStatistics:
    """Compute term statistics, counting each fingerprint in ``copies`` as a single example."""

    def get_buckets(text: str) -> np.ndarray:
        return _buckets(HashedWords.of(text))

    def get_other_buckets(text: str) -> np.ndarray:
        words = HashedWords.of(text)
        # Count duplicates of the examples in an extra bucket at the end.
        return (
            np.array([_BUCKETS]) if _fingerprint(words) in copies else _buckets(words)
        )

    example_freqs, num_examples = document_frequencies(examples, get_buckets, _BUCKETS)
    candidates = np.flatnonzero(example_freqs > 1)
    bucket_ids = np.append(candidates, _BUCKETS)
    other_freqs, num_others = document_frequencies(
        unlabelled, get_other_buckets, _BUCKETS + 1, only=bucket_ids
    )
    example_ratio = num_examples / max(
        num_examples + num_others - int(other_freqs[_BUCKETS]), 1
    )
    # Deduplication reduces the toxic count by the same ratio as the confirmed count.
    num_confirmed = num_examples + sum(copies.values()) - len(copies)
    toxic_per_example = prior * (num_examples + num_others) / max(num_confirmed, 1)
    expected = (example_freqs[candidates] + other_freqs[candidates]) * example_ratio
    return TermStatistics(
        candidates,
        example_freqs[candidates],
        expected,
        min(1.0, toxic_per_example * example_ratio),
    )


def _train_averaged_classifier(
    feature_counts: DataFrame, prior: float, max_confirmed: int
) -> list[float]:
    """Train one classifier per shard and return the mean weights, followed by the mean bias."""
    examples = feature_counts.filter("is_confirmed").orderBy(
        F.xxhash64("features"), "shard"
    )
    positives = _WeightedSample.of(examples.limit(max_confirmed).toArrow())

    def train_shard(shard: pa.Table) -> pa.Table:
        coefficients = _fit(positives, _WeightedSample.of(shard), prior)
        return pa.table({"place": np.arange(len(coefficients)), "value": coefficients})

    trained = feature_counts.groupBy("shard").applyInArrow(
        train_shard, "place long, value double"
    )
    # Average as decimals so the result does not depend on the order in which shards finish.
    mean = F.avg(F.col("value").cast("decimal(24, 12)")).cast("double")
    return [value for _, value in sorted(trained.groupBy("place").agg(mean).collect())]


class _WeightedSample(NamedTuple):
    """Feature rows in deterministic order, each weighted by its fraction of the documents."""

    points: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _WeightedSample:
        points = to_matrix(table["features"])
        counts = table["count"].to_numpy()
        order = np.lexsort([counts, *points.T])
        return cls(points[order], counts[order] / counts.sum())

    def standardized(self, centre: np.ndarray, scale: np.ndarray) -> _WeightedSample:
        """Centre and scale the features, and append a column of ones for the bias."""
        ones = np.ones(len(self.points))
        return self._replace(
            points=np.column_stack([(self.points - centre) / scale, ones])
        )

    def mean(self) -> np.ndarray:
        return self.shares @ self.points

    def called_toxic(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score (the sigmoid loss if these rows are clean) and its gradient."""
        scores = _sigmoid(self.points @ weights)
        return self.shares @ scores, (self.shares * scores * (1 - scores)) @ self.points


def _fit(
    positives: _WeightedSample, unlabelled: _WeightedSample, prior: float
) -> np.ndarray:
    """Minimize the non-negative risk with Adam and return the weights, followed by the bias."""
    centre = (positives.mean() + unlabelled.mean()) / 2
    scale = np.sqrt(unlabelled.shares @ (unlabelled.points - centre) ** 2) + 0.1
    positives, unlabelled = (
        sample.standardized(centre, scale) for sample in (positives, unlabelled)
    )
    weights = (positives.mean() - unlabelled.mean()) / len(centre)
    moment1 = np.zeros_like(weights)
    moment2 = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        positive_score, positive_grad = positives.called_toxic(weights)
        unlabelled_score, unlabelled_grad = unlabelled.called_toxic(weights)
        grad = -prior * positive_grad
        # Use the estimated loss on clean text only while positive; below zero it means overfitting.
        if unlabelled_score > prior * positive_score:
            grad += unlabelled_grad - prior * positive_grad
        grad[:-1] += _WEIGHT_DECAY * weights[:-1]
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.999 * moment2 + 0.001 * grad**2
        denominator = np.sqrt(moment2 / (1 - 0.999**step)) + 1e-12
        weights -= (
            _STEP_SIZE * (1 - step / _STEPS) * moment1 / (1 - 0.9**step) / denominator
        )
    return np.append(weights[:-1] / scale, weights[-1] - weights[:-1] / scale @ centre)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
