import hashlib
import re

import pytest

from carta.llm import decontamination


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(text, items):
    """Words hit and items found, comparing every window with every place."""
    words, hit, found = _words(text), set(), set()
    for item, own in items:
        own = _words(own)
        size = min(13, len(own))
        for a in range(len(own) - size + 1) if own else ():
            for k in range(len(words) - size + 1):
                if words[k : k + size] == own[a : a + size]:
                    hit.update(range(k, k + size))
                    found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


@pytest.mark.parametrize("broadcast", [decontamination.BROADCAST_ROWS, 0])
def test_hits_equal_a_plain_search(spark, documents, prose, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast)
    long, other, repeated = prose(40), prose(13), "yes " * 30
    items = [(1, long), (2, other), (3, "Two Words"), (10, "single"), (4, repeated), (5, ""), (6, None), (1, long), (7, long[10:])]
    part = " ".join(long.split()[7:22])
    texts = [
        long, f"{prose(90)} {part.upper()} {prose(60)}", f"{prose(400)} {other} {prose(300)}", " ".join(other.split()[:12]), f"a two-words b {prose(10)}",
        f"{prose(20)} single. Single {prose(3)}", "yes " * 50, "yes " * 12, prose(500), "", None, f"{other} {long}",
    ]
    rows = decontamination.find(documents(list(enumerate(texts))), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        n_words, n_hit, n_items, digest = _plain(texts[row.doc_id], items)
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (n_words, n_hit, n_items, digest), texts[row.doc_id]
        assert row.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)


def test_repeated_rows_and_empty_tables(spark, documents, prose):
    text = prose(30)
    docs, items = documents([(1, text), (1, text)]), spark.createDataFrame([(1, text)], "item_id long, text string")
    assert [(r.n_hit, r.contaminated) for r in decontamination.find(docs, items).collect()] == [(30, True)]
    assert [(r.n_hit, r.contaminated) for r in decontamination.find(docs, items.limit(0)).collect()] == [(0, False)]
    assert decontamination.find(docs.limit(0), items).count() == 0
