from collections import Counter

import pytest
from pyspark.sql import functions as F

from carta.llm import language_id
from carta.llm.language_id import Ranker, gram_counts

SENTENCES = {
    "en": "the river runs through the old town and the people walk along the water with their children",
    "de": "der fluss fließt durch die alte stadt und die leute gehen mit ihren kindern am wasser entlang",
    "fr": "la rivière traverse la vieille ville et les gens marchent le long de leau avec leurs enfants",
}


def _counted(text):
    letters = "".join(c.lower()[0] if c.isalpha() else " " for c in text)
    padded = f" {' '.join(letters.split())} "
    grams = [padded[k : k + n] for n in (1, 2, 3) for k in range(len(padded) - n + 1)]
    return Counter(g for g in grams if g != " " and (len(g) < 3 or g[1] != " "))


@pytest.mark.parametrize("text", ["The old Town, 1999!", "a", "Über  allem -- Ñandú"])
def test_grams_equal_a_plain_count(text):
    grams, counts = gram_counts(text)
    found = {}
    for gram, n in zip(grams.tolist(), counts.tolist(), strict=True):
        codes = [gram >> 42, gram >> 21 & 0x1FFFFF, gram & 0x1FFFFF]
        while codes[0] == 0:
            codes.pop(0)
        found["".join(map(chr, codes))] = n
    assert found == dict(_counted(text))


def test_parts_of_long_texts_add_up(monkeypatch):
    text = SENTENCES["en"] * 3
    whole = gram_counts(text)
    monkeypatch.setattr(language_id, "PART", 50)
    cut = gram_counts(text)
    near = dict(zip(cut[0].tolist(), cut[1].tolist(), strict=True))
    # Only grams at the seams may differ.
    assert sum(abs(near.get(g, 0) - n) for g, n in zip(*map(list, whole), strict=True)) <= 12 * (len(text) // 50)


def test_distance_is_zero_for_a_text_that_is_its_own_profile(documents):
    profiles = language_id.learn(documents([(1, SENTENCES["en"], "en")]))
    assert Ranker(profiles).judge(SENTENCES["en"]) == ("en", 1.0)


def test_unseen_sentences_get_their_language(documents):
    # Alternate words teach, the others are judged.
    taught = [(k, " ".join(s.split()[::2]), lang) for k, (lang, s) in enumerate(SENTENCES.items())]
    judged = [(k, " ".join(s.split()[1::2]), lang) for k, (lang, s) in enumerate(SENTENCES.items())]
    profiles = language_id.learn(documents(taught + [(9, None, "en"), (10, SENTENCES["fr"], None)]))
    assert set(profiles) == set(SENTENCES)
    rows = language_id.identify(documents(judged), profiles).collect()
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in rows)


def test_odd_rows_and_clashing_columns(documents):
    profiles = language_id.learn(documents([(1, SENTENCES["en"], "en")]))
    docs = documents([(1, None), (2, ""), (3, "12 + 34"), (3, "12 + 34"), (None, "the town")]).withColumn("score", F.lit("old"))
    rows = language_id.identify(docs, profiles).collect()
    assert sorted((r.doc_id or 0, r.lang_pred, r.score > 0) for r in rows) == [(0, "en", True), (1, "und", False), (2, "und", False), (3, "und", False), (3, "und", False)]
    assert language_id.learn(docs.limit(0)) == {}
    assert [r.lang_pred for r in language_id.identify(documents([(1, "text")]), {}).collect()] == ["und"]
