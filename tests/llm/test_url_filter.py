import re

import pytest

from ordermill.llm.bloom_cascade import listed_keys
from ordermill.llm.url_filter import ALLOWED, BLOCKED, judge_urls

URLS = [None, "", "example.org/es/", "http://example.org/es/1", "http://A.Example.ORG/es/1?x#y", "https://org",
        "https://org/", "https://x.org/en/1", "https://example.org/en/12#/es/", "http://example.org/en/2",
        "http://shop.com/fr/x", "http://shop.com/de/x", "http://shop.com/en/", "http://www.best-pills.net/a",
        "http://best-pills.net", "http://notbest-pills.net/", "http://u@h://x/de/", "http://É.com/de/\n?a",
        "http://myexample.org/es/", "http://com/de/", "http:///de/"]


def expected(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
    fits = [(len(rule), verdict, rule) for rules, verdict in ((ALLOWED, "allow"), (BLOCKED, "block")) for rule in rules
            for own, start in [(rule[:rule.index("/")], rule[rule.index("/"):])]
            if ("." + host).endswith("." + own) and path.startswith(start)]
    unwanted = host == "best-pills.net" or host.endswith(".best-pills.net")
    _, verdict, rule = max(fits, default=(0, "block" if unwanted else "allow", None))
    return host, path, rule, verdict


def test_verdicts_match_a_plain_reading_of_the_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, keys string")
    lists = [spark.createDataFrame([(k,) for k in keys], "key string")
             for keys in (ALLOWED, BLOCKED, ["best-pills.net"])]
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, *lists).collect()}
    assert found == {i: expected(u) for i, u in enumerate(URLS)}


def test_no_pages_and_no_rules(spark):
    none = spark.createDataFrame([], "key string")
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), none, none, none).collect() == []
    one = judge_urls(spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string"), none, none, none)
    assert [tuple(r) for r in one.collect()] == [(1, "a.b", "/c", None, "allow")]


@pytest.mark.parametrize("size", [1 << 20, 300])
def test_cascade_is_exact_over_its_universe(spark, size):
    rows = spark.range(5000).selectExpr("id", "array(concat('k', id), concat('k', id + 7), null) AS keys")
    listed = spark.range(0, 6000, 9).selectExpr("concat('k', id) AS key")
    for r in listed_keys(rows, "keys", listed, "found", size).collect():
        assert sorted(r.found) == sorted(f"k{n}" for n in (r.id, r.id + 7) if n % 9 == 0 and n < 6000)
