import hashlib
import re
from collections import Counter

from carta.llm import repeated_passages

WINDOW = repeated_passages.WINDOW


def _plain(rows):
    """Per document: words, removed words and the text left, by looking every window up in order."""
    seen, out = set(), {}
    for doc, text in sorted(dict(rows).items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - WINDOW + 1):
            window = tuple(words[k : k + WINDOW])
            if window in seen:
                gone.update(range(k, k + WINDOW))
            seen.add(window)
        out[doc] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    return out


def test_removal_equals_a_plain_version(documents, prose):
    passage, exact, short = prose(55), prose(WINDOW), prose(WINDOW - 1)
    rows = [
        (4, f"{prose(33)} {passage} {prose(21)}"),
        (2, f"{prose(7)} {passage}"),
        (9, f"{passage} {passage}\n{passage}"),
        (5, f"{prose(3)} {exact} {prose(4)}"), (6, f"{exact}"), (7, f"x {short} y"), (8, f"z {short} w"),
        (11, "again " * 70), (12, prose(5)), (13, ""), (14, None), (15, exact.upper()), (16, f"{exact[:-1]}"), (17, prose(40).replace(" ", " ")),
        (20, prose(300)),
    ]
    rows += [(30 + k, f"{prose(k)} {passage} {prose(11)}") for k in range(25)]
    found = {r.doc_id: r for r in repeated_passages.find(documents(rows)).collect()}
    for doc, (n_words, n_removed, left) in _plain(rows).items():
        assert (found[doc].n_words, found[doc].n_removed) == (n_words, n_removed), doc
        assert found[doc].kept_sha256 == hashlib.sha256(left.encode()).hexdigest()
        assert found[doc].kept == (left if n_removed else None)


def test_repeated_rows_count_once_and_rows_without_an_id_stay_whole(documents, prose):
    text = prose(45)
    docs = documents([(1, text), (1, text), (None, text), (3, text)])
    found = Counter((r.doc_id, r.n_words, r.n_removed) for r in repeated_passages.find(docs).collect())
    assert found == {(1, 45, 0): 2, (None, 45, 0): 1, (3, 45, 45): 1}
    assert repeated_passages.find(docs.limit(0)).count() == 0
