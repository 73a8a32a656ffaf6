"""Filter documents by two fixed rules and a decision list learned from quality labels.

Both training and filtering use only built-in Spark expressions and aggregates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from airshed.llm.corpus import doc_key_columns, exclude_documents
from airshed.llm.decision_list import DecisionList, SequentialCovering
from airshed.llm.text_statistics import RATIOS, text_statistics
from airshed.workspace import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
FEATURES = (*RATIOS, "n_words")


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    learner: SequentialCovering = SequentialCovering(),
) -> DataFrame:
    """Learn rules from `labels` and return each document's statistics and classification.

    Each text is read once, in full. See `apply_rules` for the output columns.

    Null or empty text has zero words and fails the fixed rules. Duplicate rows and rows with a
    null id are classified normally. Without usable labels, only the fixed rules apply. Empty input
    returns an empty DataFrame.
    """
    statistics = materialize(text_statistics(docs)).rows
    return apply_rules(statistics, learn_rules(statistics, labels, learner))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows that pass `classify_quality`, unchanged. Ids may be null or duplicated."""
    statistics = materialize(text_statistics(docs, doc_key_columns())).rows
    classified = apply_rules(statistics, learn_rules(statistics, labels))
    return exclude_documents(docs, classified.filter(~col("kept")))


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    learner: SequentialCovering = SequentialCovering(),
) -> DecisionList:
    """Learn rules that reject documents labelled low quality but missed by the fixed rules."""
    examples = (
        statistics.filter(~_fails_fixed_rules())
        .join(mean_quality(labels), "doc_id")
        .select("doc_id", *FEATURES, (col("quality") < 0.5).alias("positive"))
    )
    return learner.fit(materialize(examples.hint("rebalance")).rows, FEATURES)


def apply_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add `base_failed`, `kept`, and `rejected_by` (the first matching learned rule, or null)."""
    return statistics.withColumns(
        {
            "base_failed": _fails_fixed_rules(),
            "kept": ~_fails_fixed_rules() & rules.first_match().isNull(),
            "rejected_by": rules.first_match(),
        }
    )


def mean_quality(labels: DataFrame) -> DataFrame:
    """Return the mean `quality` per `doc_id`, from 0 (bad) to 1 (good), ignoring null labels."""
    valid_labels = labels.dropna(subset=["doc_id", "quality"])
    return valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))


def _fails_fixed_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
