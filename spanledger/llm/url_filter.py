"""URL filtering with explicit allow/block rules, falling back to host reputation when no rule matches.

A host's reputation is the beta posterior of its share of bad pages. Priors are hierarchical: a host's prior mean comes
from the rest of its registered domain, a domain's from the rest of its public suffix, and a suffix's from all pages.
Prior strength is estimated from the between-group variance at each level (empirical Bayes). As a result, a few bad
pages do not block a host, while a new host on a consistently bad domain starts with a poor reputation.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanledger.llm.documents import ascii_lower
from spanledger.operators.joins import join_lookup
from spanledger.sources.workspace import stage

# The most common multi-label public suffixes. Pass the full Public Suffix List for a production crawl.
PUBLIC_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.id",
    "co.il",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "gov.uk",
    "ne.jp",
    "net.au",
    "or.jp",
    "org.au",
    "org.uk",
)

MAX_BAD_SHARE = 0.5

# Probability that a host's true bad share is below its lower bound.
_TAIL_PROBABILITY = 0.05

# Prior strength as a pseudo-count of pages: minimum, maximum, and the default when it cannot be estimated.
_LEAST_STRENGTH = 2.0
_MOST_STRENGTH = 1000.0
_DEFAULT_STRENGTH = 10.0

_LEVELS = ("suffix", "domain", "site")


class Rule(NamedTuple):
    """An allow or block ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query string and fragment; empty if the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = MAX_BAD_SHARE,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Classify ``pages`` (``page_id``, ``url``) as allowed or blocked, given ``outcomes`` (``url``, boolean ``is_bad``).

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule``, the ``verdict``, and the host's
    ``bad_share`` and ``bad_share_low``. Block rules take precedence over allow rules of equal length. If no rule
    matches, a page is blocked when the lower bound of its host's bad share exceeds ``max_bad_share``.

    Null and malformed URLs get an empty host and path, and share one reputation. Without outcomes, only rules block.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty ``pages`` gives empty output.
    """
    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    reputation = stage(
        host_reputation(parsed, outcomes, public_suffixes).select(
            "host", "bad_share", "bad_share_low"
        )
    )
    enriched = join_lookup(parsed, reputation, ["host"]).withColumn(
        "best", _longest_matching_rule(rules)
    )
    reputation_verdict = F.when(
        F.col("bad_share_low") > max_bad_share, "block"
    ).otherwise("allow")
    verdict = F.coalesce("best.verdict", reputation_verdict).alias("verdict")
    return enriched.select(
        "page_id", "host", "path", "best.rule", verdict, "bad_share", "bad_share_low"
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    best_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for verdict, host, path in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule can allow or block, not {verdict}")
        is_match = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(path)
        best_rule = best_rule.when(
            is_match,
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
    return best_rule


def host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Compute one reputation row per ``host`` in ``hosts`` or ``outcomes``. Outcomes with null labels are not counted.

    Returns the ``suffix``, the registered ``domain``, the ``judged`` and ``bad`` page counts, the posterior mean
    ``bad_share`` and its 95% lower bound ``bad_share_low``. Hosts that differ only by port, user name or trailing dot
    share a reputation. ``public_suffixes`` uses Public Suffix List syntax, including wildcards (``*.ck``) and
    exceptions (``!www.ck``).
    """
    is_bad = F.col("is_bad").cast("int")
    all_hosts = outcomes.select(url_host("url").alias("host"), "is_bad").unionByName(
        hosts.select("host"), True
    )
    counts = all_hosts.groupBy("host").agg(
        F.count(is_bad).alias("judged"), F.zeroifnull(F.sum(is_bad)).alias("bad")
    )
    counts = stage(_add_host_levels(counts, public_suffixes))
    totals = [
        F.zeroifnull(F.sum(name)).cast("double").alias(name)
        for name in ("judged", "bad")
    ]
    n_labelled, n_bad = counts.agg(*totals).first()

    posterior = _add_beta_posterior(
        counts.groupBy("suffix")
        .agg(*totals)
        .withColumn("mean", F.lit((n_bad + 1) / (n_labelled + 2)))
    )
    for depth in (1, 2):
        parents = posterior.select(*_LEVELS[:depth], "alpha", "weight")
        groups = join_lookup(
            counts.groupBy(*_LEVELS[: depth + 1]).agg(*totals),
            parents,
            _LEVELS[:depth],
            like=counts,
        )
        # Exclude a group's own pages from its prior; otherwise a domain's only host would count them three times.
        prior_mean = (F.col("alpha") - F.col("bad")) / (
            F.col("weight") - F.col("judged")
        )
        posterior = _add_beta_posterior(stage(groups.withColumn("mean", prior_mean)))

    alpha = F.col("alpha")
    beta = F.col("weight") - F.col("alpha")
    shares = {
        "bad_share": alpha / F.col("weight"),
        "bad_share_low": beta_lower_bound(alpha, beta),
    }
    sites = posterior.withColumns(shares).select("site", "judged", "bad", *shares)
    return join_lookup(counts.select("host", *_LEVELS), sites, ["site"]).drop("site")


def _add_host_levels(hosts: DataFrame, public_suffixes: Sequence[str]) -> DataFrame:
    """Add ``site`` (the normalised hostname), ``domain`` and ``suffix`` columns. An IP address is its own domain."""
    site = F.regexp_replace("host", r"^.*@|\.?(:\d*)?\z", "")
    sites = hosts.withColumn("site", site).withColumn(
        "labels", _count_suffix_labels(public_suffixes)
    )
    is_dns_name = ~F.col("site").rlike(r"^[\d.]*\z|^\[")
    domain = F.when(
        is_dns_name, F.expr("substring_index(site, '.', -labels - 1)")
    ).otherwise(F.col("site"))
    suffix = F.when(
        is_dns_name, F.expr("substring_index(site, '.', -labels)")
    ).otherwise("")
    return sites.withColumns({"domain": domain, "suffix": suffix}).drop("labels")


def _count_suffix_labels(public_suffixes: Sequence[str]) -> Column:
    """Count the labels in the public suffix of ``site``. Exception rules take precedence over the longest match."""
    match_len, exception_len = F.lit(1), F.lit(None)
    for n_labels in sorted({entry.count(".") + 1 for entry in public_suffixes} - {1}):
        entries = [
            entry for entry in public_suffixes if entry.count(".") + 1 == n_labels
        ]
        suffix = F.substring_index("site", ".", -n_labels)
        match_len = F.when(
            suffix.isin(entries)
            | F.regexp_replace(suffix, "^[^.]+", "*").isin(entries),
            n_labels,
        ).otherwise(match_len)
        exception_len = F.when(
            F.concat(F.lit("!"), suffix).isin(entries), n_labels - 1
        ).otherwise(exception_len)
    return F.coalesce(exception_len, match_len)


def _add_beta_posterior(groups: DataFrame) -> DataFrame:
    """Add the posterior parameters ``alpha`` and ``weight`` (alpha + beta) from each group's counts and prior ``mean``.

    Under a beta prior of strength s, two pages in the same group have correlation 1 / (s + 1). This intraclass
    correlation is estimated over all such pairs at the current level, using only the counts.
    """
    n_labelled = F.col("judged")
    n_bad = F.col("bad")
    mean = F.col("mean")
    pair_covariance = (
        (n_bad - n_labelled * mean) ** 2
        - n_bad * (1 - mean) ** 2
        - (n_labelled - n_bad) * mean**2
    )
    max_covariance = n_labelled * (n_labelled - 1) * mean * (1 - mean)
    (correlation,) = groups.agg(
        F.try_divide(F.sum(pair_covariance), F.sum(max_covariance))
    ).first()
    strength = _DEFAULT_STRENGTH
    if correlation is not None:
        strength = max(
            1 / max(correlation, 1 / (_MOST_STRENGTH + 1)) - 1, _LEAST_STRENGTH
        )
    return groups.withColumns(
        {"alpha": strength * mean + n_bad, "weight": strength + n_labelled}
    )


def beta_lower_bound(alpha: Column, beta: Column) -> Column:
    """Compute the 5% quantile of a beta distribution."""
    return F.arrow_udf(_beta_quantiles, "double")(alpha, beta)


def _beta_quantiles(alphas: pa.Array, betas: pa.Array) -> pa.Array:
    """Approximate quantiles by integrating the unimodal log-odds density on a grid that widens away from the mode."""
    alpha, beta = (
        np.maximum(values.to_numpy(), 1e-4)[:, None] for values in (alphas, betas)
    )
    edges = np.log(alpha / beta) + np.minimum(
        np.sqrt(1 / alpha + 1 / beta), 1
    ) * np.sinh(np.linspace(-12, 12, 241))
    midpoints = (edges[:, 1:] + edges[:, :-1]) / 2
    widths = np.diff(edges)
    log_density = alpha * midpoints - (alpha + beta) * np.logaddexp(0, midpoints)
    mass = (
        np.exp(np.maximum(log_density - log_density.max(axis=1, keepdims=True), -100))
        * widths
    )
    remaining_mass = _TAIL_PROBABILITY * mass.sum(axis=1, keepdims=True) - (
        mass.cumsum(axis=1) - mass
    )
    log_odds = edges[:, 0] + (np.clip(remaining_mass / mass, 0, 1) * widths).sum(axis=1)
    return pa.array((1 + np.tanh(log_odds / 2)) / 2)
