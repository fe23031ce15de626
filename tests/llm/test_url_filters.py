"""Rules against a plain restatement, and held-out accuracy of the learnt filter. All URLs are
made up for the test."""

import random

from zonecast.llm.url_filters import RULES, judge_urls

PAGES = "page_id long, url string, host int, features string, ngrams string"


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "?#" if c in rest], default=len(rest))
    head = rest[:cut]
    host, slash, path = head.partition("/")
    host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path
    best = (None, None)
    for rule in sorted(RULES, key=lambda r: len(r.where)):
        h, _, p = rule.where.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            best = rule.where, rule.verdict
    return host, path, *best


def test_rules_and_parts_equal_the_plain_reading(spark):
    urls = [None, "", "example.net/x", "http://", "http://Example.NET/en/1", "http://example.net/en", "http://example.net",
            "ftp://a.example.com/de/?x=/de/", "http://b.org/fr/#top", "http://borg/fr/", "http://notexample.com/de/1",
            "http://x?://y/z", "http://ÄÖ.net/", "http://a.net//en/", "x://y://z.org/fr/", "http://a.net/" + "p" * 90_000]
    pages = spark.createDataFrame([(i, u, 1, "f", "n") for i, u in enumerate(urls + urls[:3])], PAGES)
    got = {r["page_id"]: r for r in judge_urls(pages).collect()}
    assert len(got) == len(urls) + 3
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain(url)
        r = got[i]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule), url
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")


def test_learnt_filter_on_held_out_urls(spark):
    rng = random.Random(4)
    make = lambda bad: "http://%s%d.test/%s/%d" % (
        rng.choice(["casino", "pillshop", "winbig"] if bad else ["library", "museum", "school"]), rng.randrange(1000), rng.choice("abc"), rng.randrange(10**6))
    rows = [(make(i % 2), "block" if i % 2 else "allow") for i in range(600)]
    labelled = spark.createDataFrame(rows[:300] + [(None, None), ("http://x.test", "maybe")], "url string, verdict string")
    pages = spark.createDataFrame([(i, u, 1, "f", "n") for i, (u, _) in enumerate(rows[300:])], PAGES)
    verdicts = {r["page_id"]: r["verdict"] for r in judge_urls(pages, labelled, rules=()).collect()}
    assert sum(verdicts[i] == v for i, (_, v) in enumerate(rows[300:])) >= 290


def test_no_pages_and_one_kind_of_label(spark):
    assert judge_urls(spark.createDataFrame([], PAGES)).collect() == []
    labelled = spark.createDataFrame([("http://a.test/", "block")], "url string, verdict string")
    page = spark.createDataFrame([(1, "http://b.test/", 1, "", "")], PAGES)
    assert [r["verdict"] for r in judge_urls(page, labelled).collect()] == ["block"]
