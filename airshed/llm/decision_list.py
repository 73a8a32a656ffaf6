"""Learn an ordered list of threshold rules by sequential covering, with DataFrame aggregates.

The method is incremental reduced-error pruning (Fürnkranz and Widmer, 1994) with the pruning
metric of Cohen's RIPPER (1995). A rule is grown on two thirds of the examples that no earlier
rule covers, and pruned on the other third. Every step aggregates all remaining examples, and
only the best condition is collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    lead,
    ln,
    pmod,
    posexplode,
    when,
    xxhash64,
)


@dataclass(frozen=True)
class Condition:
    """A comparison of one feature with a threshold, using `<=` or `>`."""

    feature: str
    operator: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {self.operator} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions whose string form is a Spark SQL predicate."""

    conditions: tuple[Condition, ...] = ()

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions)) or "true"

    def holds(self) -> Column:
        return expr(str(self))


@dataclass(frozen=True)
class DecisionList:
    """Rules for the positive class in the order they were learned. Unmatched rows are negative."""

    rules: tuple[Rule, ...] = ()

    def sql(self) -> str:
        """Build a SQL expression that returns the text of the first matching rule, or null."""
        branches = " ".join(f"WHEN {rule} THEN '{rule}'" for rule in self.rules)
        return f"CASE {branches} END" if self.rules else "CAST(NULL AS STRING)"

    def first_match(self) -> Column:
        return expr(self.sql())


@dataclass(frozen=True)
class SequentialCovering:
    """A decision list learner.

    Training stops at the first rule that covers fewer than `min_support` positive examples, or
    whose precision on the pruning set is below `min_precision`.
    """

    max_rules: int = 16
    max_conditions: int = 4
    min_support: int = 3
    min_precision: float = 0.8

    def fit(self, examples: DataFrame, features: Sequence[str]) -> DecisionList:
        """Fit on rows with `doc_id`, a boolean `positive` label and non-negative `features`.

        The input is scanned many times, so materialize it first. Without positive examples the
        list is empty. Ties between conditions are broken by the wider gap, then by feature order.
        """
        uncovered_df = examples.select(
            *features, "positive", (pmod(xxhash64("doc_id"), 3) > 0).alias("growing")
        )
        rules = []
        while len(rules) < self.max_rules:
            candidate = self._grow(uncovered_df.filter("growing"), features)
            rule = (
                self._prune(uncovered_df, candidate) if candidate.conditions else None
            )
            if rule is None:
                break
            rules.append(rule)
            uncovered_df = uncovered_df.filter(~rule.holds())
        return DecisionList(tuple(rules))

    def _grow(self, examples: DataFrame, features: Sequence[str]) -> Rule:
        """Greedily add the highest-gain condition until the rule covers no negative examples."""
        rule = Rule()
        while len(rule.conditions) < self.max_conditions:
            best = _rank_conditions(examples.filter(rule.holds()), features).first()
            if best is None:
                break
            threshold = _round_number_between(best.below, best.above)
            condition = Condition(features[best.feature], best.operator, threshold)
            rule = Rule((*rule.conditions, condition))
            if best.positives == best.covered:
                break
        return rule

    def _prune(self, examples: DataFrame, rule: Rule) -> Rule | None:
        """Return the rule prefix with the best holdout precision, or None if none qualifies.

        A prefix must meet both `min_precision` and `min_support`.
        """
        prefixes = [Rule(rule.conditions[: n + 1]) for n in range(len(rule.conditions))]
        matches = posexplode(array(*[prefix.holds() for prefix in prefixes]))
        holdout_label = when(~col("growing"), col("positive").cast("double"))
        best = (
            examples.select("positive", "growing", matches.alias("prefix", "holds"))
            .filter("holds")
            .groupBy("prefix")
            .agg(
                avg(holdout_label).alias("precision"),
                count_if("positive").alias("support"),
            )
            .filter(col("precision") >= self.min_precision)
            .filter(col("support") >= self.min_support)
            .orderBy(desc("precision"), "prefix")
            .first()
        )
        return None if best is None else prefixes[best.prefix]


def _rank_conditions(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank both sides of every split between adjacent histogram bins by descending FOIL gain.

    Log-scale bins are 3% wide, so a feature has a few hundred of them regardless of row count.
    """
    values = posexplode(array(*[col(name).cast("double") for name in features]))
    histogram = (
        examples.select("positive", values.alias("feature", "value"))
        .groupBy("feature", floor(32 * ln("value")).alias("bin"))
        .agg(
            count("*").alias("n"),
            count_if("positive").alias("p"),
            F.min("value").alias("least"),
            F.max("value").alias("below"),
        )
    )
    feature_window = Window.partitionBy("feature")
    ordered_window = feature_window.orderBy("bin")
    splits = histogram.select(
        "feature",
        "below",
        lead("least").over(ordered_window).alias("above"),
        *[
            F.sum(count_col).over(ordered_window).alias(f"{count_col}_below")
            for count_col in "np"
        ],
        *[
            F.sum(count_col).over(feature_window).alias(f"{count_col}_all")
            for count_col in "np"
        ],
    )
    candidates = splits.selectExpr(
        "*",
        "stack(2, '<=', n_below, p_below, '>', n_all - n_below, p_all - p_below)"
        " AS (operator, covered, positives)",
    )
    gain = expr("positives * log2(try_divide(positives * n_all, covered * p_all))")
    return candidates.filter(gain > 0).orderBy(
        gain.desc(), col("below") / col("above"), "feature", "below", "operator"
    )


def _round_number_between(lower: float, upper: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (lower + upper) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (upper - lower) / 4
    )
