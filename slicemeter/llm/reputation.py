"""URL filtering by empirical Bayes host reputation, implemented entirely in Spark SQL.

Most hosts have few labelled pages, so their observed bad-page rate is noisy. Each host's rate gets
a beta prior centred on its registered domain's rate, each domain's on its suffix's, and each
suffix's on the global rate. Prior strength is estimated from the variance between siblings in this
hierarchy. A host is blocked when its posterior lower bound exceeds the threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    when,
)

from slicemeter.llm import urls
from slicemeter.llm.urls import UrlRule
from slicemeter.session import materialize

_LEVELS = ("suffix", "domain", "site")


@dataclass(frozen=True)
class ReputationModel:
    """Blocking threshold and prior strength settings for host reputation.

    A host is blocked if its posterior mean minus ``deviations`` posterior standard deviations
    exceeds ``max_bad_share``. The default approximates a one-sided 95% lower bound.
    Prior strength is a pseudo-count of labelled pages, clamped between ``min_strength`` and
    ``max_strength``. Levels with no siblings to compare use ``default_strength``.
    """

    max_bad_share: float = 0.3
    deviations: float = 1.645
    min_strength: float = 2.0
    max_strength: float = 1000.0
    default_strength: float = 10.0
    public_suffixes: Sequence[str] = urls.PUBLIC_SUFFIXES


def rate_hosts(
    pages: DataFrame, is_bad: Column, model: ReputationModel = ReputationModel()
) -> DataFrame:
    """Estimate the posterior bad-page rate for each ``site`` in the ``url`` column.

    ``is_bad`` is the page label, or null if unlabelled. The result includes ``domain``, ``suffix``,
    ``n_labelled``, ``n_bad``, the posterior mean ``bad_share`` and its ``lower_bound``. A host's
    prior comes from the other hosts in its domain, and likewise up the hierarchy, so no label is
    counted twice. An unlabelled host inherits its domain's reputation. Duplicate rows are all
    counted, null and unparsable URLs map to the empty site, and empty input returns no rows.
    """
    domain, suffix = urls.domain_and_suffix(col("site"), model.public_suffixes)
    sites = materialize(
        pages.groupBy(urls.site_name(urls.url_host(_url())).alias("site"))
        .agg(count(is_bad).alias("n"), count_if(is_bad).alias("bad"))
        .withColumns({"domain": domain, "suffix": suffix}),
        "sites",
    )
    domains = materialize(_totals(sites, "suffix", "domain"), "domains")
    suffixes = materialize(_totals(domains, "suffix"), "suffixes")
    global_n, global_bad = (lit(total or 0) for total in _totals(suffixes).first())

    def prefix_count_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed({"n": f"{prefix}_n", "bad": f"{prefix}_bad"})

    # Beta(alpha, weight - alpha) starts as the Jeffreys prior and propagates down the hierarchy.
    alpha = col("alpha")
    weight = col("weight")
    n = global_n
    n_bad = global_bad
    priors = (
        prefix_count_columns(sites, "site")
        .join(prefix_count_columns(domains, "domain"), ["suffix", "domain"])
        .join(prefix_count_columns(suffixes, "suffix"), "suffix")
        .withColumns({"alpha": lit(0.5), "weight": lit(1.0)})
    )
    for depth, (level, level_counts) in enumerate(
        zip(_LEVELS, (suffixes, domains, sites))
    ):
        child_n = col(f"{level}_n")
        child_bad = col(f"{level}_bad")
        strength = _estimate_prior_strength(level_counts, _LEVELS[:depth], model)
        # Discount the prior: the child's variance around its parent adds to the parent's own.
        discount = strength / (strength + weight + 1)
        priors = priors.withColumns(
            {"alpha": alpha + (n_bad - child_bad), "weight": weight + (n - child_n)}
        ).withColumns({"alpha": alpha * discount, "weight": weight * discount})
        n, n_bad = child_n, child_bad

    mean = (alpha + n_bad) / (weight + n)
    stddev = sqrt(mean * (1 - mean) / (weight + n + 1))
    reputations = priors.select(
        *reversed(_LEVELS),
        n.alias("n_labelled"),
        n_bad.alias("n_bad"),
        mean.alias("bad_share"),
        greatest(mean - model.deviations * stddev, lit(0.0)).alias("lower_bound"),
    )
    return materialize(reputations, "reputations")


def classify_urls(
    pages: DataFrame,
    reputations: DataFrame,
    rules: Sequence[UrlRule] = (),
    model: ReputationModel = ReputationModel(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each input row.

    The longest matching rule takes precedence. If none matches, a page is blocked when its host's
    ``lower_bound`` exceeds the model's threshold, and allowed otherwise, including for unrated
    hosts. A null URL, or one without ``://``, has an empty host and path. Duplicate rows and null
    ids are preserved, and empty input returns no rows. Reputations are joined without a broadcast
    hint; Spark's skew join handling splits the pages of hot hosts.
    """
    host, path = col("host"), col("path")
    reputation_verdict = when(
        col("lower_bound") > model.max_bad_share, "block"
    ).otherwise("allow")
    return (
        pages.select(
            "page_id",
            urls.url_host(_url()).alias("host"),
            urls.url_path(_url()).alias("path"),
        )
        .withColumns(
            {
                "site": urls.site_name(host),
                "rule": urls.longest_matching_rule(host, path, rules),
            }
        )
        .join(reputations.select("site", "bad_share", "lower_bound"), "site", "left")
        .select(
            "page_id",
            host,
            path,
            col("rule.name").alias("rule"),
            coalesce("rule.verdict", reputation_verdict).alias("verdict"),
            "bad_share",
            "lower_bound",
        )
    )


def _url() -> Column:
    return col("url").cast("string")


def _totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))


def _estimate_prior_strength(
    child_counts: DataFrame, parent_keys: Sequence[str], model: ReputationModel
) -> float:
    """Estimate prior strength by the beta-binomial method of moments, pooled over all parents.

    The chi-square statistic across siblings exceeds its degrees of freedom in proportion to the
    intraclass correlation of labels within a child, which is ``1 / (strength + 1)``.
    """
    n = col("n").cast("double")
    n_bad = col("bad").cast("double")
    parent_stats = (
        child_counts.filter(n > 0)
        .groupBy(*parent_keys)
        .agg(
            F.sum(n).alias("n"),
            F.sum(n_bad).alias("bad"),
            (count("*") - 1).alias("freedom"),
            F.sum(n_bad * n_bad / n).alias("squares"),
            F.sum(n * n).alias("squared_sizes"),
        )
        .filter((col("freedom") > 0) & (n_bad > 0) & (n_bad < n))
    )
    bad_rate, dof = n_bad / n, col("freedom")
    chi_square = (col("squares") - n_bad * bad_rate) / (bad_rate * (1 - bad_rate))
    excess_chi_square, correlation_scale = parent_stats.agg(
        F.sum(chi_square - dof), F.sum(n - col("squared_sizes") / n - dof)
    ).first()
    if not correlation_scale:
        return model.default_strength
    estimate = (
        correlation_scale / excess_chi_square - 1
        if excess_chi_square > 0
        else model.max_strength
    )
    return min(max(estimate, model.min_strength), model.max_strength)
