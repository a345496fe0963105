"""A binary classifier for categorical features, represented as a scorecard."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.text import lookup_value
from tripmart.sources.scratch import materialize

# Hash buckets per feature. Feature hashing bounds the model size without dropping any values.
_BUCKETS = 1 << 16
# Digits beyond this precision are nondeterministic because they depend on Spark's summation order.
_DECIMALS = 5


@dataclass(frozen=True)
class Scorecard:
    """A log-odds model with an intercept and a weight per feature bucket (0 for unseen buckets)."""

    intercept: float
    weights: dict[str, dict[str, float]] = field(default_factory=dict)

    def chance(self) -> Column:
        """Return the positive-class probability. The features must be string columns."""
        log_odds = F.lit(self.intercept)
        for feature, bucket_weights in self.weights.items():
            log_odds += F.coalesce(
                lookup_value(bucket_weights, F.expr(_hash_bucket_expr(feature))),
                F.lit(0.0),
            )
        return 1 / (1 + F.exp(-log_odds))

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> Scorecard:
        return cls(**json.loads(text))


def train(
    training_data: DataFrame, feature_cols: Sequence[str], reg_param: float = 0.01
) -> Scorecard:
    """Fit a logistic regression to the boolean column ``label``.

    Identical examples are aggregated into one weighted row to keep solver iterations cheap.
    If either class is absent, return an intercept-only model.
    """
    term_exprs = ", ".join(
        f"concat('{name}=', {_hash_bucket_expr(name)})" for name in feature_cols
    )
    weighted = materialize(training_data.groupBy(*feature_cols, "label").count()).rows
    encoded = weighted.selectExpr(
        f"array({term_exprs}) AS terms", "double(label) AS label", "count"
    )
    positives, total = (
        encoded.selectExpr("sum(label * count)", "sum(count)").fillna(0).first()
    )
    if positives in (0, total):
        return Scorecard(math.log((positives + 1) / (total - positives + 1)))
    vocabulary = sorted(
        term for (term,) in encoded.select(F.explode("terms")).distinct().collect()
    )
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features")
    estimator = LogisticRegression(
        weightCol="count", regParam=reg_param, maxIter=100, tol=1e-5
    )
    model = estimator.fit(vectorizer.transform(encoded))
    scorecard = Scorecard(round(model.intercept, _DECIMALS))
    for term, weight in zip(vocabulary, model.coefficients.toArray().tolist()):
        feature, _, bucket = term.partition("=")
        scorecard.weights.setdefault(feature, {})[bucket] = round(weight, _DECIMALS)
    return scorecard


def area_under_roc(
    predictions: DataFrame, score_col: str, label_col: str
) -> float | None:
    """Return the ROC AUC over labeled predictions, or None if either class is absent."""
    labeled = predictions.selectExpr(
        f"{score_col} AS chance", f"double({label_col}) AS label"
    ).dropna()
    if not labeled.selectExpr("min(label) < max(label)").first()[0]:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="chance", numBins=0).evaluate(
        labeled
    )


def _hash_bucket_expr(feature: str) -> str:
    return f"string(pmod(xxhash64({feature}), {_BUCKETS}))"
