"""URL verdicts: rules against plain Python, templates on made-up hosts."""

from __future__ import annotations

import re

from quayline.llm.url_filter import RULES, page_url_verdicts, url_verdicts


def _expected(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_rules(spark, small_dir):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    rows = page_url_verdicts(spark, small_dir).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule) == _expected(urls[r.page_id])
        assert r.verdict == (RULES[r.rule] if r.rule else r.verdict) and r.verdict in ("allow", "block")


def test_templates_and_odd_urls(spark):
    odd = [None, "", "no scheme/a", "HTTP://A.Example.NET?x=/en/", "http://b.net", "x://example.net/en/1://y", "a://É.org/fr/#1",
           "http://c.com/" + "a/" * 50]
    urls = [*odd, *(f"http://shop.com/{'spam' if i % 2 else 'blog'}/{'ab'[i // 2 % 2]}{i}/x" for i in range(200))]
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    labels = spark.createDataFrame([(i, u.startswith("http://shop.com/spam")) for i, u in enumerate(urls) if i % 3 == 0 and u],
                                   "page_id long, bad boolean")
    rows = {r.page_id: r for r in url_verdicts(table, labels).collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        assert (rows[i].host, rows[i].path, rows[i].rule) == _expected(url)
    shop = {(r.template, r.verdict) for r in rows.values() if r.host == "shop.com"}
    assert shop == {("/spam/*/*", "block"), ("/blog/*/*", "allow")} or shop == {("/spam/*/*", "block"), ("/*/*/*", "allow")}
    assert url_verdicts(table.limit(0), labels.limit(0)).collect() == []
    assert {r.verdict for r in url_verdicts(table, labels.limit(0), {}).collect()} == {"allow"}
