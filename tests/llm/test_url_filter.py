"""URL verdicts against a plain search through all rules."""

import re

from ledgerlake.llm.url_filter import judge_urls

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"), ("b.c/x/yy", "block"), ("c/x/yy/z", "allow")]


def plain(url):
    host, path = "", ""
    if url and "://" in url:
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(r), r.index("/"), r, v) for r, v in RULES if ("." + host).endswith("." + r[: r.index("/")]) and path.startswith(r[r.index("/") :])]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_matches_plain_search(spark):
    urls = [None, "", "no scheme", "http://", "http://org", "HTTP://WWW.Example.ORG/en/1?x", "https://a.example.org/es/9#t", "https://notexample.org/es/", "http://x.com/de/", "http://x.com/fr", "ftp://com/fr/://org/", "http://É.b.c/x/yy/z", "http://b.c/x/yyz", "http://..org/", "http://a.org\n/x", "https://example.org/en/2" + "0" * 50_000, "https://" + "a." * 100_000 + "example.org/es/"]
    urls += [f"https://{h}/{p}" for h in ("m.example.org", "example.com", "t.example.net") for p in ("es/", "en/1", "en/2", "de/5", "fr/")]
    rows = [(i, u, "x") for i, u in enumerate(urls)] + [(0, None, "x"), (None, "http://a.org/", "x"), (1, "http://b.org/", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    got = judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string")).collect()
    def order(row):
        return tuple(map(str, row))

    assert sorted(((r.page_id, r.url, r.host, r.path, r.rule, r.verdict) for r in got), key=order) == sorted(((i, u, *plain(u)) for i, u, _ in rows), key=order)
    assert {r.verdict for r in judge_urls(pages, spark.createDataFrame([], "rule string, verdict string")).collect()} == {"allow"}
