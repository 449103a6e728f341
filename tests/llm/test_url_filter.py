"""Url rules against a plain loop over all rules, with colliding digests and odd rows."""

import numpy as np
from conftest import DATA_DIR

from vigil.llm import queries, url_filter

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("WWW.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
#: Urls and rules made up for the tests.
URLS = [
    None, "", "no scheme", "://", "http://", "https://COM", "https://com/", "ftp://a.b.example.com/en/x?y#z", "http://www.example.com/en/", "http://wwwexample.com/en/1",
    "http://x.net/es/://y.com/", "http://x.net?/es/", "http://x.net/é/s", "x://net./es/", "x://.net/es/", "http://both.org/a/b", "http://both.org/a", "line\nbreak://net/fr/\nz", "http://ü.net/es/", "a" * 50_000 + "://net/es/",
]
ODD_RULES = [*RULES, ("both.org", "/a", "allow"), ("both.org", "/a", "block"), ("org", None, "allow"), (None, "/", "block"), ("", "/", "block"), ("net", "fr", "block"), ("net", "/é", "block"), ("x.net", "/", None)]


def split_url(url):
    rest = (url or "").partition("://")[2]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[end:].split("?")[0].split("#")[0]
    return "".join(c.lower() if c.isascii() else c for c in rest[:end]), path


def judge(url, rules):
    host, path = split_url(url)
    fits = {}
    for name, start, verdict in rules:
        if name and verdict and f".{host}".endswith(f".{name.lower()}") and path.startswith(start or ""):
            fits.setdefault(name.lower() + (start or ""), set()).add(verdict)
    rule = max(fits, key=len, default=None)
    return host, path, rule, "allow" if rule is None else "block" if "block" in fits[rule] else "allow"


def test_rules_as_a_plain_loop_finds_them(spark):
    for rules in (ODD_RULES, RULES, []):
        listed = spark.createDataFrame(rules, "host string, path string, verdict string")
        pages = spark.createDataFrame([(u, "old") for u in URLS + URLS[:3]], "url string, rule string")
        rows = url_filter.judge_urls(pages, listed, file_bytes=100).collect()
        assert len(rows) == len(URLS) + 3
        for row in rows:
            assert tuple(row)[1:] == judge(row.url, [r for r in rules if r[1] != "fr"]), row.url


def test_colliding_digests_are_told_apart(scratch):
    texts = [f"t{k}".encode() for k in range(100)]
    url_filter.DigestArray.write(f"{scratch}/a", texts, np.arange(1, 101), digest=len)
    stored = url_filter.DigestArray(f"{scratch}/a", digest=len)
    assert stored.find([*texts, b"t", b"xx", b"t100", b""]).tolist() == [*range(1, 101), 0, 0, 0, 0]


def test_query_judges_every_page(spark):
    rows = queries.judged_urls(spark, f"{DATA_DIR}/sf0.01").collect()
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{DATA_DIR}/sf0.01/pages.parquet").select("page_id", "url").collect()}
    assert len(rows) == len(urls)
    assert all(tuple(r)[1:] == judge(urls[r.page_id], RULES) for r in rows)


def test_empty_table(spark):
    listed = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert url_filter.judge_urls(spark.createDataFrame([], "url string"), listed).count() == 0
