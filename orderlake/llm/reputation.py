"""Filter URLs by the empirical Bayes reputation of their hosts.

A host's bad-page rate has a hierarchical beta prior: the host's prior is centred on the estimate for
its registered domain, the domain's on its suffix, and the suffix's on the whole crawl. Prior strength
at each level is estimated from the variance between its groups. Hosts with few labels shrink towards
their domain's estimate, while hosts with many labels are dominated by their own data.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.arrays import let
from orderlake.functions.measures import sum_or_zero
from orderlake.llm import urls
from orderlake.llm.beta_distribution import beta_quantile
from orderlake.llm.columns import count_chars_not_in
from orderlake.operators.skew import skew_aware_join
from orderlake.storage.scratch import materialize

# Bounds on prior strength, expressed as a pseudo-count of pages.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0
_LEVELS = ("suffix", "domain", "site")
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)


def is_junk_page(html: Column, max_symbol_share: float = 0.1) -> Column:
    """Flag pages with no visible text or too high a share of non-alphanumeric characters.

    Intended as a heuristic label for unlabelled pages. Returns null if `html` is null.
    """

    def is_junk_text(visible_text: Column) -> Column:
        symbol_count = count_chars_not_in(visible_text, r"\p{L}\s\p{M}\p{N}")
        char_count = count_chars_not_in(visible_text, r"\s")
        return (char_count == 0) | (symbol_count > char_count * max_symbol_share)

    return let(F.regexp_replace(html, _MARKUP_PATTERN, " "), is_junk_text)


def _estimate_prior_strength(group_stats: DataFrame) -> float:
    """Estimate the beta-binomial concentration from dispersion around the priors, by the method of moments."""
    page_count = F.col("labelled").cast("double")
    prior = F.col("prior")
    excess_variance = (
        (F.col("bad") - page_count * prior) ** 2 - page_count * prior * (1 - prior)
    ) / (page_count * (page_count - 1))
    # Cap the weight: rates are precise enough at this sample size, and one huge host must not dominate.
    weight = F.least(page_count - 1, F.lit(100.0))
    variance_sums = group_stats.filter(page_count > 1).agg(
        sum_or_zero(weight * excess_variance), sum_or_zero(weight * prior * (1 - prior))
    )
    observed_excess, max_excess = variance_sums.collect()[0]
    if not max_excess:
        return _WEAKEST_PRIOR
    return (
        min(max(max_excess / observed_excess - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if observed_excess > 0
        else _STRONGEST_PRIOR
    )


def compute_host_reputation(
    pages: DataFrame,
    is_bad: Column,
    confidence: float = 0.95,
    suffixes: Iterable[str] = urls.COMMON_SUFFIXES,
) -> DataFrame:
    """Compute `labelled` and `bad` page counts and the posterior `bad_share` for each `site` parsed from `url`.

    `bad_share_bound` is the lower bound of the one-sided credible interval. Pages with a null `is_bad`
    are not counted, but their host still inherits the reputation of its domain or suffix. Duplicate
    rows are counted separately.
    """
    suffix, domain = urls.extract_suffix_and_domain(F.col("site"), suffixes)
    sites = materialize(
        pages.select(
            urls.extract_site(urls.extract_host(F.col("url"))).alias("site"),
            is_bad.alias("is_bad"),
        )
        .groupBy("site")
        .agg(F.count("is_bad").alias("labelled"), F.count_if("is_bad").alias("bad"))
        .withColumns({"suffix": suffix, "domain": domain})
    )
    sum_exprs = [sum_or_zero(name).alias(name) for name in ("labelled", "bad")]
    labelled_count, bad_count = sites.agg(*sum_exprs).collect()[0]
    alpha = F.col("alpha")
    beta = F.col("beta")
    prior = F.col("prior")

    posterior = None
    for depth in range(len(_LEVELS)):
        group_stats = sites.groupBy(*_LEVELS[: depth + 1]).agg(*sum_exprs)
        if posterior is None:
            group_stats = group_stats.withColumn(
                "prior", F.lit((bad_count + 0.5) / (labelled_count + 1))
            )
        else:
            parent_estimates = posterior.select(
                *_LEVELS[:depth], F.col("bad_share").alias("prior")
            )
            group_stats = skew_aware_join(
                group_stats, parent_estimates, _LEVELS[:depth]
            )
        group_stats = materialize(group_stats)
        prior_strength = _estimate_prior_strength(group_stats)
        posterior = (
            group_stats.withColumn("alpha", prior_strength * prior + F.col("bad"))
            .withColumn(
                "beta", prior_strength * (1 - prior) + F.col("labelled") - F.col("bad")
            )
            .withColumn("bad_share", alpha / (alpha + beta))
        )
    return materialize(
        posterior.withColumn(
            "bad_share_bound", beta_quantile(alpha, beta, 1 - confidence)
        )
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Iterable[urls.Rule] = (),
    max_bad_share: float = 0.5,
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, `rule` and `verdict`, with its host's `bad_share` and bound.

    The longest matching rule takes precedence. If none matches, a page is blocked when its host's
    `bad_share_bound` exceeds `max_bad_share`. A URL that is null, empty or missing `://` has an empty
    host, which is scored like any other. Hosts missing from `reputation` are allowed by default.
    All rows are returned, regardless of id or URL length.
    """
    host = F.col("host")
    path = F.col("path")
    url = F.col("url")
    parsed = pages.select(
        "page_id",
        urls.extract_host(url).alias("host"),
        urls.extract_path(url).alias("path"),
    )
    pages_with_rules = parsed.withColumns(
        {
            "site": urls.extract_site(host),
            "ruling": urls.match_longest_rule(host, path, rules),
        }
    )
    reputation_verdict = F.when(
        F.col("bad_share_bound") > max_bad_share, urls.BLOCK
    ).otherwise(urls.ALLOW)
    return skew_aware_join(
        pages_with_rules,
        reputation.select("site", "bad_share", "bad_share_bound"),
        ["site"],
    ).select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        F.coalesce("ruling.verdict", reputation_verdict).alias("verdict"),
        "bad_share",
        "bad_share_bound",
    )
