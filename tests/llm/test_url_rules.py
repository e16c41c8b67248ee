"""Deciding rules against a loop over all rules."""

import re

from tallyho.llm.url_rules import RULES, judge

RULE = "host string, path string, verdict string"


def loop(url, rules, default="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, default)


URLS = [None, "", "no scheme", "http://a.org", "http://A.Org/", "https://example.org/es/x?y=/en/1", "x://www.example.org/en/1234#f", "http://notexample.org/es/", "http://org/es/",
        "http://É.com/fr/é", "http://a.b.c.com/de/?q", "http://com/de", "http://user@b.com:80/fr/", "a://b://c.org/", "http://x.org//", "http://.org/", "http://" + "s." * 300 + "org/" + "p/" * 3000]


def test_verdicts_equal_a_loop_over_the_rules(spark):
    rules = [*RULES, ("b.c.com", "/d", "allow"), ("c.com", "/de/?", "block")]
    urls = spark.createDataFrame([(i, u, "old", "x", 1) for i, u in enumerate([*URLS, URLS[4]])], "page_id int, url string, rule string, found string, row int")
    judged = judge(urls, spark.createDataFrame(rules, RULE))
    assert judged.columns == ["page_id", "url", "found", "row", "host", "path", "rule", "verdict"]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert found == {i: loop(u, rules) for i, u in enumerate([*URLS, URLS[4]])}


def test_repeated_conflicting_and_null_rules(spark):
    rules = [("org", "/", "allow"), ("org", "/", "block"), ("org", "/", "block"), (None, "/", "allow"), ("com", None, "allow"), ("com", "/", None)]
    urls = spark.createDataFrame([("http://a.org/x",), ("http://a.com/x",)], "url string")
    found = {r.url: (r.rule, r.verdict) for r in judge(urls, spark.createDataFrame(rules, RULE), default="block").collect()}
    assert found == {"http://a.org/x": ("org/", "block"), "http://a.com/x": (None, "block")}


def test_empty_tables(spark):
    urls, rules = spark.createDataFrame([("http://a.org/",)], "url string"), spark.createDataFrame(RULES, RULE)
    assert judge(urls, rules.limit(0)).first().verdict == "allow"
    assert judge(urls.limit(0), rules).count() == 0
