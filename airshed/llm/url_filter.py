"""Allow or block pages by URL, using explicit rules and falling back to host reputation."""

import string
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    expr,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from airshed.llm.quality_rules import mean_quality
from airshed.llm.shrinkage import NestedRates, wilson_lower_bound
from airshed.operators.joins import join_lookup
from airshed.workspace import materialize

MAX_BAD_RATE = 0.3
# z-score for a one-sided 95% confidence bound.
CONFIDENCE_Z = 1.645
# Common multi-label public suffixes. Callers can pass the full Public Suffix List.
MULTI_LABEL_SUFFIXES = frozenset(
    "ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr"
    " com.tw gov.uk net.au org.au org.uk".split()
)


class UrlRule(NamedTuple):
    """A `verdict`, "allow" or "block", for the prefix `path` on `host` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
    public_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Assign an allow or block verdict to each row of `pages` based on its `url`.

    `outcomes` holds the `url` and `quality` (0 is bad, 1 is good) of labelled pages. Bad-page rates
    are shrunk hierarchically: host towards registered domain, domain towards suffix, and suffix
    towards the overall rate. A host is blocked if the lower confidence bound of its rate exceeds
    `max_bad_rate`. Matching rules take precedence: the longest applies, with ties going to the
    first listed.

    Returns one row per input row: `page_id`, `host`, `path`, `rule` (nullable), `verdict`,
    `bad_share` and `bad_share_bound`.

    URLs that are null or lack "://" get an empty host and path and are grouped as one host. Hosts
    without outcomes fall back to their domain. Null outcomes are ignored and duplicates are
    counted; with no outcomes, only rules can block a page. Duplicate rows and null ids are
    preserved. Empty input returns no rows.
    """
    levels = ["suffix", "domain", "site"]
    labelled = _with_site(
        outcomes.select("quality", *_host_and_path()), public_suffixes
    )
    reputation = NestedRates.fit(labelled, levels, 1 - col("quality"))
    parsed_pages = _with_site(
        pages.select("page_id", *_host_and_path()), public_suffixes
    )

    lower_bound = wilson_lower_bound(CONFIDENCE_Z)
    reputation_verdict = when(lower_bound > max_bad_rate, "block").otherwise("allow")
    return (
        reputation.with_posterior(parsed_pages)
        .withColumn("rule", _longest_matching_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            col("rule.name").alias("rule"),
            coalesce("rule.verdict", reputation_verdict).alias("verdict"),
            col("site_rate").alias("bad_share"),
            lower_bound.alias("bad_share_bound"),
        )
    )


def outcomes_from_documents(
    page_texts: DataFrame, docs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return `url` and `quality` for the pages (`url`, `text`) that match a labelled document.

    The join key is a hash of the longest line. If several documents match a page, their labels
    are averaged.
    """
    labelled = docs.select("doc_id", _longest_line_hash()).join(
        mean_quality(labels), "doc_id"
    )
    quality_by_hash = labelled.groupBy("line").agg(avg("quality").alias("quality"))
    page_hashes = materialize(page_texts.select("url", _longest_line_hash())).rows
    return join_lookup(page_hashes, materialize(quality_by_hash), ["line"]).select(
        "url", "quality"
    )


def _longest_line_hash() -> Column:
    """Hash the longest line with whitespace removed, or return null if that line is blank."""
    lines = split("text", "\n")
    by_length = transform(
        lines, lambda line: struct(F.length(line), line.alias("line"))
    )
    longest = regexp_replace(array_max(by_length)["line"], r"\s+", "")
    return unhex(md5(nullif(longest, lit("")))).alias("line")


def _host_and_path() -> list[Column]:
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [lowercase_host.alias("host"), path.alias("path")]


def _with_site(df: DataFrame, public_suffixes: Collection[str]) -> DataFrame:
    """Add `site` (the host without userinfo, port or trailing dot), `domain` and `suffix`.

    For IP addresses, the domain is the address itself and the suffix is empty.
    """
    site = col("site")
    n_labels = lit(1)
    for length in sorted({suffix.count(".") + 1 for suffix in public_suffixes}):
        is_listed = substring_index(site, ".", -length).isin(*public_suffixes)
        n_labels = when(is_listed, length).otherwise(n_labels)
    is_ip_address = site.rlike(r"^[\d.]+$|^\[")
    return (
        df.withColumn("site", regexp_replace("host", r"^.*@|\.?(:\d*)?$", ""))
        .withColumn("n_labels", when(~is_ip_address, n_labels))
        .withColumns(
            {
                "suffix": expr("nvl(substring_index(site, '.', -n_labels), '')"),
                "domain": expr("nvl(substring_index(site, '.', -n_labels - 1), site)"),
            }
        )
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null if none matches."""
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
