"""Tests for URL rules and host reputation. All URLs and pages are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import queries, reputation, urls
from orderlake.llm.beta_distribution import beta_quantile
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support.compare import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, junk boolean"


def test_url_rules_match_reference_sql(spark, sample_shop):
    expected = run_sql(sample_shop, queries.URL_RULE_MATCHES_SQL, "pages")
    assert_same_rows(
        queries.url_verdicts(spark, sample_shop).select(*expected.column_names),
        expected,
    )


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    long_path = "/en/" + "x" * 100_000
    cases = [
        (
            "HTTP://WWW.Example.COM/en/A?q=/b#c",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            f"http://a.b.example.com{long_path}",
            "a.b.example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?x=/en/", "example.com", "", None, "allow"),
        ("x://net/fr/://y/z", "net", "/fr/://y/z", "net/fr/", "block"),
        ("http://É.net/ES/", "É.net", "/ES/", None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.com/en/")],
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([(None, case[0], None) for case in cases], PAGES_SCHEMA)
    )
    classified = reputation.classify_urls(
        pages,
        reputation.compute_host_reputation(pages, F.col("junk")),
        queries.URL_RULES,
    )
    assert_same_rows(
        classified.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_extracts_suffix_and_registered_domain_from_host(spark):
    cases = [
        ("me:pw@a.b.shop.co.uk:8080", "co.uk", "shop.co.uk"),
        ("www.shop.test.", "test", "shop.test"),
        ("10.0.0.1:80", "", "10.0.0.1"),
        ("[::1]", "", "[::1]"),
    ]
    hosts = spark.createDataFrame([case[:1] for case in cases], "host string")
    assert_same_rows(
        hosts.select(
            "host", *urls.extract_suffix_and_domain(urls.extract_site(F.col("host")))
        ),
        cases,
    )


def test_small_samples_shrink_to_prior_and_large_samples_override_it(
    spark, large_data_plans
):
    counts = {f"h{n}.good{d}.org": (40, 1 + n % 3) for d in range(8) for n in range(10)}
    counts |= {f"h{n}.spam.org": (40, 39 - n % 3) for n in range(10)}
    counts |= {
        "new.spam.org": (0, 0),
        "unlucky.good0.org": (2, 2),
        "hacked.good1.org": (300, 290),
        "fresh.org": (0, 0),
    }
    rows = [(0, f"http://{host}/", None) for host in counts]
    rows += [
        (0, f"http://{host}/", n < bad_count)
        for host, (page_count, bad_count) in counts.items()
        for n in range(page_count)
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    hosts = reputation.compute_host_reputation(pages, F.col("junk"))
    blocked = (
        reputation.classify_urls(pages, hosts)
        .filter("verdict = 'block'")
        .select("host")
        .distinct()
    )
    assert_same_rows(
        blocked, [(host,) for host in counts if "spam" in host or "hacked" in host]
    )
    for row in hosts.filter("labelled > 0").collect():
        low, high = sorted([row.prior, row.bad / row.labelled])
        assert low <= row.bad_share <= high and row.bad_share_bound < row.bad_share


def test_recovers_prior_strength(spark):
    rng = np.random.default_rng(16)
    rows = [
        (50, int(bad_count), 0.2)
        for bad_count in rng.binomial(50, rng.beta(4, 16, 3000))
    ]
    label_counts = spark.createDataFrame(rows, "labelled long, bad long, prior double")
    assert reputation._estimate_prior_strength(label_counts) == pytest.approx(
        20, rel=0.15
    )


def test_beta_quantile_approximates_empirical_quantile(spark):
    rng = np.random.default_rng(17)
    shapes = [
        (alpha, beta)
        for alpha in (0.01, 0.6, 2.0, 30.0, 1e3, 1e6)
        for beta in (0.1, 0.6, 30.0, 1e3, 1e6)
    ]
    shapes_df = spark.createDataFrame(shapes, "a double, b double")
    actual = shapes_df.withColumn("bound", beta_quantile(F.col("a"), F.col("b"), 0.05))
    assert_same_rows(
        actual,
        [
            (*shape, float(np.quantile(rng.beta(*shape, 200_000), 0.05)))
            for shape in shapes
        ],
        0.01,
    )


def test_detects_junk_pages_from_visible_text(spark):
    cases = [
        ("<script>a={[(;)]}</script><p>Plain words &amp; more.</p>", False),
        ("<p>WIN!!! $$$</p>", True),
    ]
    cases += [("<!-- unclosed words", True), ("", True), (None, None)]
    pages = spark.createDataFrame([case[:1] for case in cases], "html string")
    assert_same_rows(
        pages.select("html", reputation.is_junk_page(F.col("html"))), cases
    )


def test_handles_empty_input(spark):
    pages = spark.createDataFrame([], PAGES_SCHEMA)
    assert reputation.classify_urls(
        pages, reputation.compute_host_reputation(pages, F.col("junk"))
    ).isEmpty()
