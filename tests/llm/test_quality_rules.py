import base64
import hashlib
import re

import pytest

from carta.llm import quality_rules


def _plain(text):
    """Counts by the rules' wording, window by window."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_counts_equal_a_plain_version(documents, prose):
    part = prose(12)
    texts = [
        prose(200), f"{part} {prose(30)} {part}", "word " * 60, "a b c d e f g h", "a b c d e f g h a b c d e f g h", "same\nsame\n \nsame \n\nsame",
        "# * $ % & | < > # x y", "日本 語　の 👍", "\x0b\x0c\x1c \x1f x", " ", "", None,
    ]
    rows = {r.doc_id: r for r in quality_rules.assess(documents(list(enumerate(texts)))).collect()}
    for k, text in enumerate(texts):
        own = rows[k]
        n_words, *_, repeats = expected = _plain(text)
        assert (own.n_words, own.word_chars, own.n_symbols, own.n_dup_lines, own.n_repeat_words) == expected, text
        assert own.base_failed == (n_words < 20 or 100 * repeats > 30 * n_words)
        assert not (own.base_failed and own.kept)


@pytest.mark.parametrize("size", [60, 400, 3000, 9000])
def test_prose_is_kept_and_noise_and_repetition_are_not(size, prose):
    # Encoded digests stand for binary data; one sentence with a running number for spam.
    noise = " ".join(base64.b64encode(hashlib.sha512(str(k).encode()).digest()).decode() for k in range(size // 8))
    spam = " ".join(f"buy now {k} cheap best offer" for k in range(size))
    kept = quality_rules.OUTPUT.split(", ").index("kept boolean")
    assert quality_rules.judge(prose(size))[kept]
    assert not quality_rules.judge(spam)[kept]
    assert not quality_rules.judge(noise)[kept]


def test_noise_in_any_part_counts(prose):
    noise = " ".join(base64.b64encode(hashlib.sha512(str(k).encode()).digest()).decode() for k in range(60))
    kept = quality_rules.OUTPUT.split(", ").index("kept boolean")
    text = prose(700)
    assert quality_rules.judge(text)[kept] and len(text) < 2 * quality_rules.CHUNK
    assert not quality_rules.judge(f"{prose(1300)} {noise[:5000]}")[kept]


def test_repeated_rows_and_no_rows(documents, prose):
    docs = documents([(1, prose(50)), (None, "x")])
    assert quality_rules.assess(docs.union(docs)).count() == 4
    assert quality_rules.assess(docs.limit(0)).count() == 0
