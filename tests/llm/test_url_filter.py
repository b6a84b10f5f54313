"""URL rules and host reputations, over made-up URLs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.url_filter import Rule, chance_above, filter_urls

PAGES = "page_id long, url string, host string, verdict string"


def judge(spark, urls, outcomes=(), **options):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], PAGES)
    known = spark.createDataFrame(list(outcomes), "url string, bad boolean")
    return {r.page_id: r for r in filter_urls(pages, known, **options).collect()}


def test_longest_rule_that_fits_host_and_path_decides(spark):
    cases = {
        "http://A.Net/x?y": ("a.net", "/x", "net/", "block"),
        "https://net/": ("net", "/", "net/", "block"),
        "http://www.example.net/en/1#t": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "http://m.example.com/de/a/?q=://b.net/": ("m.example.com", "/de/a/", "example.com/de/", "block"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://É.ORG/Fr/": ("É.org", "/Fr/", None, "allow"),
        "x/y": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    found = judge(spark, list(cases))
    assert [tuple(found[i])[1:5] for i in range(len(cases))] == list(cases.values())


def test_reputation_needs_evidence_and_falls_back_to_the_domain(spark):
    rng = random.Random(3)
    outcomes = [(f"http://h{i % 40}.fine.com/{i}", rng.random() < 0.1) for i in range(2000)]
    outcomes += [(f"http://h{i % 40}.spam.com/{i}", rng.random() < 0.95) for i in range(2000)]
    outcomes += [("http://h1.fine.com/0", None), ("http://turned.fine.com/1", True)]
    urls = ["http://h1.fine.com/", "http://new.fine.com/", "http://turned.fine.com/", "http://new.spam.com/", "http://h1.spam.com/", "http://bad.fine.com/"]
    found = judge(spark, urls, outcomes, rules=())
    assert [found[i].verdict for i in range(6)] == ["allow", "allow", "allow", "block", "block", "allow"]
    assert found[1].bad_rate < found[2].bad_rate < found[3].bad_rate
    assert judge(spark, urls, outcomes, rules=(Rule("allow", "spam.com"),))[3].verdict == "allow"

    # Enough bad pages of one host outweigh its good domain.
    found = judge(spark, urls, outcomes + [(f"http://bad.fine.com/{i}", True) for i in range(60)], rules=())
    assert [found[i].verdict for i in range(6)] == ["allow", "allow", "allow", "block", "block", "block"]


def binomial_tail(a, b, limit):
    """The same probability for whole numbers: at most a - 1 successes in a + b - 1 draws."""
    n = a + b - 1
    log = lambda k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(limit) + (n - k) * math.log(1 - limit)
    return sum(math.exp(log(k)) for k in range(a))


def test_posterior_probability(spark):
    cases = [(a, b, limit, binomial_tail(a, b, limit)) for a, b, limit in [(3, 2, 0.5), (40, 3, 0.9), (900, 1100, 0.45), (1, 1, 0.2), (5000, 20, 0.99)]]
    cases += [(a, 1.0, 0.5, 1 - 0.5**a) for a in (0.2, 0.001)]
    cases += [(0.5, 0.5, 0.3, 1 - 2 / math.pi * math.asin(math.sqrt(0.3)))]
    for a, b, limit, want in cases:
        got = spark.range(1).select(chance_above(limit, F.lit(float(a)), F.lit(float(b))).alias("p")).first().p
        assert got == pytest.approx(want, abs=1e-3), (a, b, limit)


def test_empty_tables(spark):
    assert judge(spark, []) == {}
