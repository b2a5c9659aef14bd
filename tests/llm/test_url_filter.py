"""Tests for URL filtering rules and host reputation. All hosts are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanledger.llm import queries
from spanledger.llm.url_filter import (
    Rule,
    beta_lower_bound,
    filter_urls,
    host_reputation,
)
from tests.llm.rows import collect_multiset, table, with_conflicting_columns

URL_RULE_CASES = {
    "https://a.NET/x": ("a.net", "/x", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?to=/x": ("a.net", "", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "http://cabinet/": ("cabinet", "/", None, "allow"),
    "http://m.example.net/en/1?a#b": (
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://m.example.net/EN/1": ("m.example.net", "/EN/1", "net/", "block"),
    "http://noexample.net/en/": ("noexample.net", "/en/", "net/", "block"),
    "http://example.com/de/#x/y": ("example.com", "/de/", "example.com/de/", "block"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "x/y?://É.org/fr/\nhttp://a.net/": (
        "É.org",
        "/fr/\nhttp://a.net/",
        "org/fr/",
        "allow",
    ),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://a.net/" + "x" * 200_000: ("a.net", "/" + "x" * 200_000, "net/", "block"),
}


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        table(spark, "page_id long, url string", ((None, url) for url in urls))
    )


def make_outcomes_df(spark, counts: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/", i < bad_count)
        for host, (bad_count, labeled_count) in counts.items()
        for i in range(labeled_count)
    ]
    return table(
        spark,
        "url string, is_bad boolean",
        [*rows, ("http://unjudged.com/", None), (None, None)],
    )


def test_longest_matching_rule_takes_precedence(spark):
    verdicts_df = filter_urls(
        make_pages_df(spark, [*URL_RULE_CASES, *URL_RULE_CASES]),
        make_outcomes_df(spark, {}),
        queries.URL_RULES,
    )
    assert collect_multiset(verdicts_df, "host", "path", "rule", "verdict") == Counter(
        2 * [*URL_RULE_CASES.values()]
    )


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [Rule("allow", "a.org"), Rule("block", "a.org"), Rule("allow", "a.org")]
    assert (
        filter_urls(
            make_pages_df(spark, ["http://a.org/"]), make_outcomes_df(spark, {}), rules
        )
        .first()
        .verdict
        == "block"
    )


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_reputation_is_pooled_by_domain_and_requires_evidence_to_block(
    request, session
):
    spark = request.getfixturevalue(session)
    counts = {
        f"{subdomain}.fine{n}.co.uk": (n % 3, 20)
        for n in range(15)
        for subdomain in "ab"
    }
    counts |= {f"{subdomain}.farm.co.uk": (19, 20) for subdomain in "abcd"} | {
        "unlucky.fine0.co.uk": (1, 1)
    }
    counts |= {"rogue.fine1.co.uk": (60, 60), "once.co.uk": (1, 1)}
    expected_verdicts = {
        "a.farm.co.uk": "block",
        "user@a.farm.co.uk.:8080": "block",
        "new.farm.co.uk": "block",
        "b.farm.co.uk": "allow",
        "rogue.fine1.co.uk": "block",
        "a.fine1.co.uk": "allow",
        "unlucky.fine0.co.uk": "allow",
        "once.co.uk": "allow",
        "unknown.example": "allow",
    }
    pages_df = make_pages_df(spark, [f"http://{host}/" for host in expected_verdicts])
    verdicts_df = filter_urls(
        pages_df, make_outcomes_df(spark, counts), [Rule("allow", "b.farm.co.uk")]
    )
    assert dict(verdicts_df.select("host", "verdict").collect()) == expected_verdicts


def test_single_host_posterior_does_not_double_count_page(spark):
    hosts_df = table(spark, "host string", [("10.0.0.1",), ("w.shop.co.uk",)])
    rows_by_host = {
        row.host: row
        for row in host_reputation(
            hosts_df, make_outcomes_df(spark, {"w.shop.co.uk": (1, 1)})
        ).collect()
    }
    assert (
        rows_by_host["w.shop.co.uk"].domain,
        rows_by_host["w.shop.co.uk"].suffix,
    ) == ("shop.co.uk", "co.uk")
    assert (rows_by_host["10.0.0.1"].domain, rows_by_host["10.0.0.1"].suffix) == (
        "10.0.0.1",
        "",
    )
    assert rows_by_host["w.shop.co.uk"].bad_share == pytest.approx(
        (10 * 2 / 3 + 1) / 11
    )
    assert rows_by_host["10.0.0.1"].bad_share == pytest.approx(2 / 3)


def test_shrinkage_has_lower_mse_than_raw_rates_on_simulated_hosts(spark):
    rng = np.random.default_rng(2)
    domain_rates = {f"d{i}.com": rate for i, rate in enumerate(rng.beta(2, 5, 40))}
    true_rates = {
        f"{subdomain}.{domain}": rng.beta(30 * p, 30 * (1 - p))
        for domain, p in domain_rates.items()
        for subdomain in "abcdefgh"
    }
    counts = {
        host: (int(rng.binomial(6, rate)), 6) for host, rate in true_rates.items()
    }
    reputation_df = host_reputation(
        table(spark, "host string", []), make_outcomes_df(spark, counts)
    )
    posterior_rates = dict(reputation_df.select("host", "bad_share").collect())
    squared_errors = (
        np.array(
            [
                (posterior_rates[host] - rate, counts[host][0] / 6 - rate)
                for host, rate in true_rates.items()
            ]
        )
        ** 2
    )
    assert squared_errors[:, 0].mean() < 0.4 * squared_errors[:, 1].mean()


def test_beta_lower_bound_approximates_empirical_quantile(spark):
    shape_params = [
        (0.01, 5.0),
        (1.0, 1.0),
        (2.0, 30.0),
        (5.0, 5.0),
        (9.0, 1.0),
        (400.0, 100.0),
        (1.9, 0.1),
        (1e7, 3e7),
    ]
    bounds_df = table(spark, "a double, b double", shape_params).select(
        "*", beta_lower_bound(F.col("a"), F.col("b"))
    )
    for alpha, beta, bound in bounds_df.collect():
        samples = np.random.default_rng(0).beta(alpha, beta, 500_000)
        assert bound == pytest.approx(np.quantile(samples, 0.05), abs=0.005)


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(
            make_pages_df(spark, []), make_outcomes_df(spark, {}).limit(0)
        ).count()
        == 0
    )


def test_url_verdicts_query_covers_every_page(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert collect_multiset(verdicts_df, "page_id") == collect_multiset(
        queries.read_table(spark, sample_dir, "pages"), "page_id"
    )
    assert set(collect_multiset(verdicts_df.dropna(), "rule", "verdict")) == {
        (host + path, verdict) for verdict, host, path in queries.URL_RULES
    }


def test_public_suffixes_support_wildcards_and_exceptions(spark):
    expected_by_host = {
        "a.shop.co.uk": ("shop.co.uk", "co.uk"),
        "a.shop.uk": ("shop.uk", "uk"),
        "a.shop.co.ck": ("shop.co.ck", "co.ck"),
        "a.www.ck": ("www.ck", "ck"),
        "a.shop.ward.kobe.jp": ("shop.ward.kobe.jp", "ward.kobe.jp"),
        "a.city.kobe.jp": ("city.kobe.jp", "kobe.jp"),
        "kobe.jp": ("kobe.jp", "jp"),
        "co.uk": ("co.uk", "co.uk"),
    }
    suffixes = ["uk", "co.uk", "*.ck", "!www.ck", "*.kobe.jp", "!city.kobe.jp"]
    reputation_df = host_reputation(
        table(spark, "host string", zip(expected_by_host)),
        make_outcomes_df(spark, {}).limit(0),
        suffixes,
    )
    assert {
        row.host: (row.domain, row.suffix) for row in reputation_df.collect()
    } == expected_by_host
