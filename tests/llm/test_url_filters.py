"""Url filters: parts of urls, listed rules and reputations, against plain Python."""

import re

import pytest
from pyspark.sql import functions as F

from ridewell.llm.jobs import URL_RULES
from ridewell.llm.url_filters import has_running_text, judge_urls, prior_strength


@pytest.fixture
def rules(spark):
    return spark.createDataFrame(URL_RULES, "verdict string, host string, path string")


def listed(url):
    """Host, path and the longest fitting rule of a url."""
    found = re.match(r"(?s)(?:(?!://).)*://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [(len(h + p), h + p, v) for v, h, p in URL_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_rules_and_parts_of_urls(spark, rules):
    urls = [
        None, "", "no scheme/x", "http://", "http://A.Example.COM/en/1?x=/fr/#y", "https://www.example.com/en/#top", "x://m.www.example.com/en/z",
        "http://example.com/en", "http://notexample.com/en/", "http://net/es/1", "http://a.net/fr/2/", "http://a.net/de/2", "http://com", "http://com?/en/",
        "http://b.com:80/en/", "http://a.org/http://b.com/en/", "ftp://a\n.com/en/\nx", "http://" + "a." * 3000 + "com/" + "en/" * 3000, "http://a.com/\u00c4", "http://a..com/",
    ]
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls * 2)], "page_id long, url string, rules string")
    got = {r.page_id: r for r in judge_urls(pages, F.lit(None).cast("boolean"), rules).collect()}
    assert len(got) == 2 * len(urls)
    for i, url in enumerate(urls * 2):
        host, path, rule, verdict = listed(url)
        assert tuple(got[i]) == (i, host, path, rule, verdict or "allow"), url
    assert judge_urls(pages.limit(0), F.lit(True), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, F.lit(None).cast("boolean"), rules.limit(0)).collect()} == {"allow"}


def test_poor_hosts_go_and_few_pages_prove_little(spark, rules):
    # Made-up hosts: the number of pages and of good ones.
    hosts = {"bad.one.org": (200, 10), "once.fine.org": (1, 0), "fine.fine.org": (500, 470), "new.poor.org": (2, 0), "old.poor.org": (400, 4), "so.so.org": (100, 60)}
    hosts |= {f"h{i}.site{i % 7}.org": (20, 18 + i % 3) for i in range(60)}
    rows = [(f"http://{host}/{i}", i < good) for host, (n, good) in hosts.items() for i in range(n)]
    pages = spark.createDataFrame(rows, "url string, good boolean").withColumn("page_id", F.monotonically_increasing_id())
    got = judge_urls(pages, F.col("good"), rules).groupBy("host").agg(F.collect_set("verdict")[0]).collect()
    assert {host for host, verdict in got if verdict == "block"} == {"bad.one.org", "new.poor.org", "old.poor.org"}


def test_prior_strength_follows_the_spread_of_groups(spark):
    def groups(goods):
        return spark.createDataFrame([(100, good, 0.5) for good in goods], "n long, good long, prior double")

    assert prior_strength(groups([0, 100] * 20)) == pytest.approx(1)
    assert prior_strength(groups([50] * 20)) > 5000
    # Shares of 0.3 and 0.7 deviate by 20 of 100 pages each: correlation (400 - 25) / (99 * 25).
    assert prior_strength(groups([30, 70] * 20)) == pytest.approx(99 * 25 / 375 - 1)
    assert prior_strength(groups([])) > 5000


def test_running_text(spark):
    words = "word " * 50
    pages = [None, "", f"<p>{words}</p>", f"<p {words}>", f"<script>{words}</script>", f"<STYLE a>\n{words}</style >{words}", "<p>a</p>" * 50]
    table = spark.createDataFrame([(i, page) for i, page in enumerate(pages)], "id int, html string")
    got = dict(table.select("id", has_running_text(F.col("html"))).collect())
    assert got == {0: False, 1: False, 2: True, 3: False, 4: False, 5: True, 6: True}
