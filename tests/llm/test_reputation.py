"""Tests for URL parsing, rule matching, and host reputation against a hand-computed model."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from slicemeter.llm.queries import URL_RULES
from slicemeter.llm.reputation import ReputationModel, classify_urls, rate_hosts
from tests.builders import collect_tuples
from tests.llm.corpus import make_df, get_physical_plan

# Each case is a URL followed by its expected host, path and matching rule.
URL_CASES = [
    (None, "", "", None),
    ("example.com/en/", "", "", None),
    (
        "HTTP://WWW.Example.COM/en/A?x=/#y",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("http://awww.example.com/en/", "awww.example.com", "/en/", "example.com/en/"),
    ("http://example.com/en", "example.com", "/en", "com/"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
    ("http://example.com?q=/en/", "example.com", "", None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None),
    ("a?b://É.example.net/fr/\nx://y", "É.example.net", "/fr/\nx://y", "net/fr/"),
    (
        "http://example.net/ES/" + "x" * 1_000_000,
        "example.net",
        "/ES/" + "x" * 1_000_000,
        None,
    ),
]


def rate_hosts_from_counts(spark, counts, model=ReputationModel()):
    """Rate hosts from their (good, bad) page counts, adding one unlabelled page per host."""
    rows = [
        (f"https://{host}/", label)
        for host, (good, bad) in counts.items()
        for label in [None] + [False] * good + [True] * bad
    ]
    return rate_hosts(
        spark.createDataFrame(rows, "url string, bad boolean"), col("bad"), model
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    rows = [(page_id, url) for page_id, (url, *_) in enumerate(URL_CASES)] + [
        (None, URL_CASES[4][0])
    ] * 2
    pages = make_df(spark, rows, "pages")
    classified = classify_urls(
        pages, rate_hosts(pages, lit(None).cast("boolean")), URL_RULES
    )
    actual = collect_tuples(classified, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:4] for row in actual] == [
        case[1:] for case in [*URL_CASES, URL_CASES[4], URL_CASES[4]]
    ]
    assert [row[0] for row in actual if row[4] == "block"] == [4, 9, None, None]
    assert "Python" not in get_physical_plan(classified)


def test_hosts_roll_up_to_registered_domains_and_suffixes(spark):
    hosts = [
        "me@A.b.example.co.uk.:8080",
        "x.example.org",
        "localhost",
        "192.0.2.1:80",
        "[::1]",
    ]
    assert collect_tuples(
        rate_hosts_from_counts(spark, dict.fromkeys(hosts, (1, 0))),
        "site",
        "domain",
        "suffix",
    ) == [
        ("192.0.2.1", "192.0.2.1", ""),
        ("[::1]", "[::1]", ""),
        ("a.b.example.co.uk", "example.co.uk", "co.uk"),
        ("localhost", "localhost", "localhost"),
        ("x.example.org", "example.org", "org"),
    ]


def test_posterior_matches_manual_calculation(spark):
    counts = {
        "a.x.test": (2, 3),
        "b.x.test": (1, 9),
        "y.test": (18, 2),
        "z.invalid": (29, 1),
    }
    alpha, beta = 0.5, 0.5
    for good, bad in (counts["z.invalid"], counts["y.test"], counts["b.x.test"]):
        alpha, beta = alpha + bad, beta + good
        mean = alpha / (alpha + beta)
        posterior_variance = mean * (1 - mean) / (alpha + beta + 1)
        prior_variance = posterior_variance + (
            mean * (1 - mean) - posterior_variance
        ) / (7 + 1)
        prior_strength = mean * (1 - mean) / prior_variance - 1
        alpha = mean * prior_strength
        beta = (1 - mean) * prior_strength
    alpha, beta = alpha + 3, beta + 2
    mean = alpha / (alpha + beta)
    lower_bound = mean - 1.645 * math.sqrt(mean * (1 - mean) / (alpha + beta + 1))

    model = ReputationModel(min_strength=7, max_strength=7, default_strength=7)
    rating = (
        rate_hosts_from_counts(spark, counts, model).filter("site = 'a.x.test'").first()
    )
    assert (rating.n_labelled, rating.n_bad) == (5, 3)
    assert (rating.bad_share, rating.lower_bound) == pytest.approx((mean, lower_bound))


def test_blocks_new_host_on_bad_domain_but_not_host_with_one_bad_page(spark):
    counts = {
        f"h{host}.good{domain}.test": (19, 1)
        for domain in range(6)
        for host in range(4)
    }
    counts |= {f"h{host}.farm.test": (2, 18) for host in range(4)}
    counts |= {"new.farm.test": (0, 0), "unlucky.good0.test": (0, 1)}
    hosts = ["new.farm.test", "unlucky.good0.test", "unrated.test"]
    pages = make_df(spark, enumerate(f"http://{host}/" for host in hosts), "pages")
    classified = classify_urls(pages, rate_hosts_from_counts(spark, counts))
    assert collect_tuples(classified, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
        (2, "allow"),
    ]


def test_learned_priors_reduce_error_and_lower_bound_has_high_coverage(spark):
    rng, true_rates, counts = random.Random(4), {}, {}
    for domain in range(60):
        domain_rate = rng.betavariate(2, 5)
        for host in (f"h{i}.d{domain}.test" for i in range(8)):
            true_rates[host] = rng.betavariate(30 * domain_rate, 30 * (1 - domain_rate))
            bad = rng.binomialvariate(8, true_rates[host])
            counts[host] = (8 - bad, bad)
    rows = rate_hosts_from_counts(spark, counts).collect()
    posterior_error = sum((row.bad_share - true_rates[row.site]) ** 2 for row in rows)
    raw_error = sum((row.n_bad / 8 - true_rates[row.site]) ** 2 for row in rows)
    assert posterior_error < raw_error / 2
    assert sum(row.lower_bound <= true_rates[row.site] for row in rows) > 0.9 * len(
        rows
    )


def test_handles_empty_table(spark):
    pages = make_df(spark, [], "pages")
    assert classify_urls(pages, rate_hosts(pages, lit(True)), URL_RULES).collect() == []
