import re
import time

from carta.llm import license_scan
from carta.llm.license_scan import NOTICES, PHRASES


def _words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def _phrases(text):
    """Places and labels of all phrases, by comparing every place."""
    words = _words(text)
    found = [(k, t.label) for t in PHRASES for k in range(len(words)) if words[k : k + len(t.words)] == t.words]
    return sorted(k for k, _ in found), ",".join(sorted({label for _, label in found}))


def test_places_and_labels_equal_a_search_of_every_place(documents, prose):
    texts = [
        "MIT License",
        "mit-license; the Apache\nLicense and the General  Public License. MIT license mit license",
        "license mit license mit",
        "general public notice license public general",
        "Éclair mit license",  # the no-break space is part of the word
        prose(300) + " apache license " + prose(450) + " mit license",
        "license " * 200,
        "",
        None,
    ]
    rows = license_scan.scan(documents(list(enumerate(texts)))).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows, strict=True):
        places, labels = _phrases(text)
        assert (row.n_words, row.n_base, row.base_labels) == (len(_words(text)), len(places), labels), text
        assert (row.first_word, row.last_word) == ((places[0], places[-1]) if places else (None, None))
        assert set(labels.split(",")) <= set(row.labels.split(",")) or not labels
        assert 0 <= row.score <= 1


def test_every_block_over_the_threshold_is_found(documents, prose):
    texts, expected = [], []
    for t in NOTICES:
        for lead in (0, 17, 64):
            words = t.words
            drop = len(set(words)) - -(-len(set(words)) * t.threshold // 1)
            spare = sorted(w for w in set(words) if words.count(w) == 1)[: int(drop)]
            texts.append(f"{prose(lead)} {' '.join(w for w in words if w not in spare)} {prose(30)}")
            expected.append(t.label)
    rows = license_scan.scan(documents(list(enumerate(texts)))).orderBy("doc_id").collect()
    for label, row in zip(expected, rows, strict=True):
        assert label in row.labels.split(","), (row.doc_id, label)


def test_repeated_rows_are_one_document_and_no_rows_give_none(documents):
    docs = documents([(1, "the mit license")])
    assert [(r.doc_id, r.n_base) for r in license_scan.scan(docs.union(docs)).collect()] == [(1, 1)]
    assert license_scan.scan(docs.limit(0)).count() == 0


def test_long_texts_of_license_words_take_time_in_step_with_their_length(documents, prose):
    words = sorted({w for t in NOTICES for w in t.words})

    def seconds(n):
        text = " ".join(words[k * k % len(words)] for k in range(n))
        start = time.perf_counter()
        assert license_scan.scan(documents([(1, text)])).first().n_words == n
        return time.perf_counter() - start

    seconds(100)
    assert seconds(80_000) < 3 * seconds(40_000) + 3


def test_only_texts_over_the_threshold_are_found(documents, prose):
    """Every notice in part, against the share of its words in any block."""
    stride, texts = max(len(t.words) for t in PHRASES + NOTICES), []
    for t in NOTICES:
        for share in (0.5, 0.7, 0.8, 0.9, 1):
            texts.append(f"{prose(40)} {' '.join(t.words[: round(share * len(t.words))])} {prose(40)}")
    for text, row in zip(texts, license_scan.scan(documents(list(enumerate(texts)))).orderBy("doc_id").collect(), strict=True):
        words = _words(text)
        blocks = [set(words[k : k + 2 * stride]) for k in range(0, len(words), stride)]
        met = {t.label for t in NOTICES for b in blocks if len(b & set(t.words)) >= t.threshold * len(set(t.words)) - 1e-9}
        assert set(row.labels.split(",")) - {""} == met | (set(_phrases(text)[1].split(",")) - {""}), text
