import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sievefold.llm import queries
from sievefold.llm.reputation import HostReputation, beta_quantile, classify_urls
from sievefold.llm.urls import Rule
from tests.helpers import get_query_plan
from tests.llm.corpus import assert_same_rows, read_sample_rows, table

PAGE_SCHEMA = "page_id long, url string"
OUTCOME_SCHEMA = "url string, bad boolean"


def reference_verdict(url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        r
        for r in queries.URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
    return host, path, rule and rule.host + rule.path, rule.verdict if rule else "allow"


def make_outcomes_df(spark, host_counts):
    rows = [
        (f"http://{host}/{n}", n < num_bad)
        for host, (num_pages, num_bad) in host_counts.items()
        for n in range(num_pages)
    ]
    return table(
        spark,
        [*rows, (None, True), ("no host", True), ("http://a.test/", None)],
        OUTCOME_SCHEMA,
    )


def test_sample_verdicts_match_reference_without_python_udfs(spark, medium_tables):
    verdicts_df = queries.url_verdicts(spark, medium_tables)
    assert not any(
        node in get_query_plan(verdicts_df) for node in ("Python", "Arrow", "Pandas")
    )
    expected = [
        (i, *reference_verdict(url))
        for i, url in read_sample_rows(medium_tables, "pages", "page_id", "url")
    ]
    assert_same_rows(verdicts_df.select(verdicts_df.columns[:5]), expected)


def test_classifies_edge_case_urls_without_labels(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://EXAMPLE.org/es/x?y#z",
        "http://example.org",
        "http://org?/es/",
    ]
    urls += [
        "http://notexample.org/es/",
        "ftp://a.Example.org/en/12",
        "http://É.com/de/",
    ]
    urls += ["http://a.com:80/de/", "a://b://c\n/d"]
    rows = [*enumerate(urls), (4, urls[4]), (None, "http://a.com/DE/")]
    empty_reputation = HostReputation.fit(table(spark, [], OUTCOME_SCHEMA))
    verdicts_df = classify_urls(
        table(spark, rows, PAGE_SCHEMA), empty_reputation, queries.URL_RULES
    )
    assert_same_rows(
        verdicts_df.select(verdicts_df.columns[:5]),
        [(i, *reference_verdict(url)) for i, url in rows],
    )
    assert (
        classify_urls(table(spark, [], PAGE_SCHEMA), empty_reputation).collect() == []
    )


def test_host_rates_shrink_toward_parent_domain_and_blocking_requires_confidence(spark):
    # All host names are synthetic.
    host_counts = {
        f"{sub}.fine{n}.co.uk": (30, 1 + (n + len(sub)) % 4)
        for n in range(12)
        for sub in ("a", "bb", "ccc")
    }
    host_counts |= {f"{sub}.junk.co.uk": (30, 28) for sub in "abc"}
    host_counts |= {"unlucky.fine0.co.uk": (1, 1), "lucky.junk.co.uk": (1, 0)}
    host_counts |= {"hacked.fine1.co.uk": (60, 58), "10.0.0.1": (50, 50)}
    expected = {
        "a.fine0.co.uk": "allow",
        "unlucky.fine0.co.uk": "allow",
        "hacked.fine1.co.uk": "block",
        "me@HACKED.fine1.co.uk.:8080": "block",
        "lucky.junk.co.uk": "allow",
        "unseen.junk.co.uk": "block",
        "unseen.co.uk": "allow",
        "10.0.0.1": "block",
        "a.junk.co.uk": "allow",
        "b.junk.co.uk": "block",
    }
    rules = [
        Rule("allow", "a.junk.co.uk", "/"),
        Rule("block", "b.junk.co.uk", "/"),
        Rule("allow", "b.junk.co.uk", "/"),
    ]
    pages_df = table(spark, [(0, f"https://{host}/") for host in expected], PAGE_SCHEMA)
    verdicts_df = classify_urls(
        pages_df,
        HostReputation.fit(make_outcomes_df(spark, host_counts)),
        rules,
        max_bad_rate=0.25,
        confidence=0.8,
    )
    assert_same_rows(
        verdicts_df.select("host", "verdict"),
        [(host.lower(), verdict) for host, verdict in expected.items()],
    )
    rates = dict(verdicts_df.select("host", "bad_rate").collect())
    assert rates["a.fine0.co.uk"] < rates["unlucky.fine0.co.uk"] < 0.5
    assert (
        0.3
        < rates["lucky.junk.co.uk"]
        < rates["unseen.junk.co.uk"]
        < rates["b.junk.co.uk"]
        < 28 / 30
    )


def test_fit_recovers_prior_and_shrinkage_outperforms_raw_rates(spark):
    rng = np.random.default_rng(5)
    domain_means = rng.beta(3, 7, 40)
    true_rates = {
        f"h{h}.d{d}.test": rng.beta(20 * p, 20 * (1 - p))
        for d, p in enumerate(domain_means)
        for h in range(20)
    }
    host_counts = {
        host: (12, rng.binomial(12, rate)) for host, rate in true_rates.items()
    }
    reputation = HostReputation.fit(make_outcomes_df(spark, host_counts))
    assert 12 < reputation.levels[0].strength < 35
    assert 5 < reputation.levels[1].strength < 20
    posteriors = reputation.posteriors(
        table(spark, zip(true_rates), "name string").selectExpr("name AS site")
    ).toPandas()
    errors = posteriors.bad_rate - posteriors.site.map(true_rates)
    assert (errors**2).mean() < 0.5 * np.mean(
        [(host_counts[host][1] / 12 - rate) ** 2 for host, rate in true_rates.items()]
    )
    variances = (
        posteriors.bad_rate * (1 - posteriors.bad_rate) / (posteriors.strength + 1)
    )
    assert (errors**2 / variances).mean() == pytest.approx(1, abs=0.3)


def test_beta_quantile_matches_closed_form_values(spark):
    expected = {
        (1.0, 1.0): 0.05,
        (4.0, 1.0): 0.05 ** (1 / 4),
        (1.0, 30.0): 1 - 0.95 ** (1 / 30),
        (0.5, 0.5): np.sin(0.05 * np.pi / 2) ** 2,
        (1e9, 1e9): 0.5 - 1.644854 * 0.5 / np.sqrt(2e9),
    }
    shape_params_df = table(spark, expected, "a double, b double")
    actual = shape_params_df.select(
        "a", "b", beta_quantile(0.05, F.col("a"), F.col("b"))
    ).collect()
    assert {(a, b): quantile for a, b, quantile in actual} == pytest.approx(
        expected, abs=2e-6
    )
