"""Score document quality by combining a text classifier with a per-site prior.

A logistic regression on text statistics scores each document. A grouped aggregation then
estimates the rate of good documents per host and per path within a host, each shrunk towards its
parent level. By Bayes' rule, that rate replaces the global prior in the document's odds.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, exp, greatest, least, lit, ln, log1p

from airshed.llm.quality_rules import mean_quality
from airshed.llm.shrinkage import NestedRates
from airshed.llm.text_statistics import RATIOS, text_statistics
from airshed.workspace import materialize

MIN_SCORE = 0.5
FEATURES = (*RATIOS, "n_words")
_REG_PARAM = 1e-3
# Cap the site prior so that a strong enough text score can always override it.
_MAX_SITE_ODDS = 1_000.0


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression model of document quality over log1p-transformed `FEATURES`."""

    intercept: float
    weights: tuple[float, ...] = (0.0,) * len(FEATURES)

    @classmethod
    def fit(cls, statistics: DataFrame) -> "TextClassifier":
        """Fit on rows with a non-null `quality`. If a class is missing, fit only the intercept."""
        examples = materialize(
            statistics.dropna(subset="quality")
            .select(*FEATURES, (F.col("quality") >= 0.5).cast("double").alias("label"))
            .hint("rebalance")
        )
        n_positive = examples.rows.filter("label = 1").count()
        if n_positive in (0, examples.n_rows):
            return cls(math.log((n_positive + 1) / (examples.n_rows - n_positive + 1)))
        features = array_to_vector(array(*map(log1p, FEATURES)))
        regression = LogisticRegression(regParam=_REG_PARAM, tol=1e-4)
        model = regression.fit(examples.rows.withColumn("features", features))
        return cls(model.intercept, tuple(model.coefficients.toArray().tolist()))

    def log_odds(self) -> Column:
        terms = (weight * log1p(name) for name, weight in zip(FEATURES, self.weights))
        return sum(terms, lit(self.intercept))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Estimate the probability that each document is good, given its text, `host` and `path`.

    Returns one row per input row: `doc_id`, `host`, `path`, the classifier-only `text_score`, the
    posterior `host_rate` and `path_rate`, the combined `score`, and `kept` (score of at least
    `min_score`). Each document contributes its label, or its text score if unlabelled, to its
    site's rates. That contribution is left out of the path rate when computing its own `score`.

    A null host or path is treated as the empty string. Null or empty text is scored as having zero
    words and is never kept. Null labels are ignored and duplicate labels are averaged. Duplicate
    rows and rows with a null id are scored normally. Without labels, every score is 0.5. Empty
    input returns an empty DataFrame.
    """
    site_cols = [coalesce(col.cast("string"), lit("")) for col in (host, path)]
    statistics = text_statistics(
        docs, ["doc_id", site_cols[0].alias("host"), site_cols[1].alias("path")]
    )
    # Rows with a null id bypass the join: they have no label and would skew it onto one task.
    materialized = materialize(statistics).rows
    labelled = materialized.dropna(subset="doc_id").join(
        mean_quality(labels), "doc_id", "left"
    )
    examples = materialize(
        labelled.unionByName(
            materialized.filter("doc_id IS NULL"), allowMissingColumns=True
        )
    ).rows

    text_log_odds = TextClassifier.fit(examples).log_odds()
    outcome = coalesce("quality", _sigmoid(text_log_odds))
    site_rates = NestedRates.fit(examples, ["host", "path"], outcome)

    loo_params = [
        greatest(param, lit(1e-9)) for param in _leave_one_out_posterior(outcome)
    ]
    max_shift = math.log(_MAX_SITE_ODDS)
    overall_log_odds = math.log(site_rates.overall_rate / (1 - site_rates.overall_rate))
    shift = ln(loo_params[0] / loo_params[1]) - overall_log_odds
    score = _sigmoid(
        text_log_odds + least(greatest(shift, lit(-max_shift)), lit(max_shift))
    )
    return site_rates.with_posterior(examples).select(
        "doc_id",
        "host",
        "path",
        _sigmoid(text_log_odds).alias("text_score"),
        "host_rate",
        "path_rate",
        score.alias("score"),
        ((score >= min_score) & (F.col("n_words") > 0)).alias("kept"),
    )


def _leave_one_out_posterior(outcome: Column) -> tuple[Column, Column]:
    """Return the posterior's alpha and beta parameters, excluding the row's own outcome."""
    return F.col("alpha") - outcome, F.col("beta") - (1 - outcome)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
