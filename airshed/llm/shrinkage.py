"""Empirical-Bayes rates for nested groups, such as hosts within domains.

Each group's rate has a beta prior centred on its parent's posterior mean. The prior strength is
estimated per level from all its groups, using the method of moments for the beta-binomial model.
Sparse groups therefore shrink towards their parent, and a level with no between-group variance
has little effect.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sqrt, zeroifnull

from airshed.operators.joins import join_lookup
from airshed.workspace import Sized, materialize

# Bounds on the prior strength, in pseudo-observations, and the default when it can't be estimated.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 1_000.0
DEFAULT_STRENGTH = 10.0


@dataclass(frozen=True)
class NestedRates:
    """An overall beta posterior, plus one table of per-group `alpha` and `beta` for each level."""

    levels: tuple[str, ...]
    overall: tuple[float, float]
    strengths: tuple[float, ...] = ()
    posteriors: tuple[Sized, ...] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, levels: Sequence[str], outcome: Column
    ) -> "NestedRates":
        """Fit rates to outcomes in [0, 1], ignoring null outcomes.

        `levels` must be non-null columns, ordered from coarsest to finest.
        """
        counts = materialize(
            df.groupBy(*levels).agg(
                count(outcome).alias("n"), F.sum(outcome).alias("hits")
            )
        ).rows.filter("n > 0")
        n, hits = counts.agg(
            *[zeroifnull(F.sum(name)) for name in ("n", "hits")]
        ).first()
        rates = cls((), (hits + 1.0, n - hits + 1.0))
        for level in levels:
            rates = rates._refined(counts, level)
        return rates

    @property
    def overall_rate(self) -> float:
        return self.overall[0] / sum(self.overall)

    def with_posterior(self, df: DataFrame) -> DataFrame:
        """Add `alpha` and `beta` for each row's finest group, and `<level>_rate` for each level.

        Groups not seen during fitting fall back to their prior.
        """
        alpha, beta = self.overall
        df = df.withColumns({"alpha": lit(alpha), "beta": lit(beta)})
        for depth, (strength, posterior) in enumerate(
            zip(self.strengths, self.posteriors), 1
        ):
            with_prior = df.withColumn("prior", beta_mean()).drop("alpha", "beta")
            df = join_lookup(
                with_prior, posterior, self.levels[:depth], "left"
            ).withColumns(
                {
                    "alpha": coalesce("alpha", strength * col("prior")),
                    "beta": coalesce("beta", strength * (1 - col("prior"))),
                }
            )
            df = df.drop("prior").withColumn(
                f"{self.levels[depth - 1]}_rate", beta_mean()
            )
        return df

    def _refined(self, counts: DataFrame, level: str) -> "NestedRates":
        levels = (*self.levels, level)
        totals = counts.groupBy(*levels).agg(
            F.sum("n").alias("n"), F.sum("hits").alias("hits")
        )
        groups = materialize(
            self.with_posterior(totals).select(
                *levels, "n", "hits", beta_mean().alias("prior")
            )
        )
        strength = _estimate_prior_strength(groups.rows)
        n = col("n")
        hits = col("hits")
        prior = col("prior")
        posterior = groups.view(
            lambda df: df.select(
                *levels,
                (strength * prior + hits).alias("alpha"),
                (strength * (1 - prior) + (n - hits)).alias("beta"),
            )
        )
        return NestedRates(
            levels,
            self.overall,
            (*self.strengths, strength),
            (*self.posteriors, posterior),
        )


def beta_mean() -> Column:
    """Return the mean of the beta distribution given by the `alpha` and `beta` columns."""
    return col("alpha") / (col("alpha") + col("beta"))


def wilson_lower_bound(z: float) -> Column:
    """Return the Wilson score lower bound on the posterior rate, at `z` standard deviations."""
    rate = beta_mean()
    n = col("alpha") + col("beta") + 1
    margin = z * sqrt(rate * (1 - rate) / n + (z / (2 * n)) ** 2)
    return (rate + z**2 / (2 * n) - margin) / (1 + z**2 / n)


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the prior strength from the groups' overdispersion relative to a binomial."""
    n, prior = col("n"), col("prior")
    variance = prior * (1 - prior)
    excess_variance, max_excess = groups.agg(
        F.sum((col("hits") - n * prior) ** 2 / n - variance), F.sum((n - 1) * variance)
    ).first()
    if not max_excess:
        return DEFAULT_STRENGTH
    strength = max_excess / excess_variance - 1 if excess_variance > 0 else MAX_STRENGTH
    return min(max(strength, MIN_STRENGTH), MAX_STRENGTH)
