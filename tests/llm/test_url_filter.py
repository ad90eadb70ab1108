import math
import random
import zlib
from collections import Counter
from urllib.parse import urlsplit

import pytest

from carta.llm import url_filter

RULES = {"org/": "allow", "shop.org/sale/": "block", "shop.org/sale/ok": "allow", "net/ads/": "block"}
COLUMNS = "page_id long, url string, verdict string, html string"


def _pages(spark, urls):
    # "verdict" and "html" are columns that the filter must not mistake for its own.
    return spark.createDataFrame([(k, u, "other", None) for k, u in enumerate(urls)], COLUMNS)


def test_longest_rule_decides(spark):
    urls = {
        "https://Shop.ORG/sale/1": ("shop.org", "/sale/1", "shop.org/sale/", "block"),
        "https://a.shop.org/sale/ok?x=/y": ("a.shop.org", "/sale/ok", "shop.org/sale/ok", "allow"),
        "https://workshop.org/sale/1#top": ("workshop.org", "/sale/1", "org/", "allow"),
        "http://b.net/ads/?q": ("b.net", "/ads/", "net/ads/", "block"),
        "http://b.net?next=http://c.org/": ("b.net", "", None, None),
        "no scheme": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = url_filter.judge(_pages(spark, urls), RULES).orderBy("page_id").collect()
    for (url, (host, path, rule, verdict)), row in zip(urls.items(), rows, strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule), url
        assert row.verdict == verdict or verdict is None and row.verdict in ("allow", "block")
        if url and "://" in url:
            assert row.host == urlsplit(url).netloc.lower() and row.path == urlsplit(url).path


def test_models_judge_urls_without_a_rule(spark):
    good = [f"https://site{k}.org/articles/history-of-town-{k}" for k in range(120)]
    bad = [f"http://x{k}.net/ads/win-cash-now?id={k}" for k in range(120)]
    fresh = [f"https://other{k}.com/articles/history-of-river-{k}" for k in range(30)]
    spam = [f"http://y{k}.com/win-cash-now?id={k}" for k in range(30)]
    rows = url_filter.judge(_pages(spark, good + bad + fresh + spam), RULES).orderBy("page_id").collect()
    right = [r.verdict == "allow" for r in rows[240:270]] + [r.verdict == "block" for r in rows[270:]]
    assert sum(right) >= 57


def test_without_examples_of_both_kinds_everything_else_is_allowed(spark):
    rows = url_filter.judge(_pages(spark, ["http://a.org/", "http://a.com/"]), RULES).collect()
    assert {r.verdict for r in rows} == {"allow"}
    assert url_filter.judge(_pages(spark, ["http://a.org/"]).limit(0), RULES).count() == 0


def test_scores_equal_exact_counts_however_many_contexts(spark):
    source = random.Random(3)
    urls = [f"http://{source.choice(['a.org', 'b.net/ads', 'c.com'])}/{''.join(source.choices('abcdefghijklmnopqrstuvwxyz0123456789', k=60))}" for _ in range(6000)]
    order, counts = url_filter.ORDER, {"allow": Counter(), "block": Counter()}
    for url in urls:
        label = "allow" if "a.org" in url else "block" if "b.net" in url else None
        if label and zlib.crc32(url.encode()) % 5:
            raw = "\0" * order + url + "\0"
            for at in range(order, len(raw)):
                for k in range(order + 1):
                    counts[label][raw[at - k : at + 1]] += 1
                    counts[label][k, raw[at - k : at]] += 1

    def score(url):
        raw, total = "\0" * order + url + "\0", 0.0
        for at in range(order, len(raw)):
            for label, sign in (("allow", 1), ("block", -1)):
                chance = 1 / 256
                for k in range(order + 1):
                    chance = (counts[label][raw[at - k : at + 1]] + url_filter.BACKOFF * chance) / (counts[label][k, raw[at - k : at]] + url_filter.BACKOFF)
                total += sign * math.log(chance)
        return total / (len(raw) - order)

    rows = url_filter.judge(_pages(spark, urls), RULES).orderBy("page_id").collect()
    assert len(rows) == len(urls)
    for url, row in list(zip(urls, rows, strict=True))[:300]:
        assert row.score == pytest.approx(score(url), abs=1e-9)
