import re
from itertools import combinations
from random import Random

import numpy as np
from xxhash import xxh64_intdigest

from carta.llm import simhash


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_components(prints):
    root = list(range(len(prints)))
    for _ in prints:
        for a, b in combinations(range(len(prints)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprints_equal_plain_ones(prose):
    texts = [prose(n) for n in (1, 2, 3, 4, 5, 40, 300)] + ["", "  \n", None, "É B c É  D e\tf", "same same same same same same"]
    assert [simhash.fingerprint(None if t is None else t.encode()) for t in texts] == [_plain_fingerprint(t) for t in texts]


def test_any_two_fingerprints_within_four_bits_share_a_key():
    random = Random(3)
    own = np.array([random.getrandbits(64) for _ in range(4000)], np.uint64)
    flips = [random.sample(range(64), random.randint(1, 4)) for _ in own]
    other = own ^ np.array([sum(1 << b for b in f) for f in flips], np.uint64)
    shared = np.zeros(len(own), bool)
    for (a, row_a), (b, row_b) in zip(simhash.keys(own), simhash.keys(other), strict=True):
        held = {*zip(a.tolist(), row_a.tolist(), strict=True)} & {*zip(b.tolist(), row_b.tolist(), strict=True)}
        shared[[row for _, row in held]] = True
    assert shared.all()


def test_components_equal_those_of_all_pairs(documents, prose, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 5)  # so that common keys are compared in blocks
    rows = []
    for size in (150, 300):
        words = prose(size).split()
        rows += [" ".join([*words[:k], f"changed{k}", *words[k + 1 :]]) for k in range(0, size, 12)]
    rows += [prose(60) for _ in range(15)] + ["one two", "One  TWO", "", None, " "]
    found = {r.doc_id: r for r in simhash.find(documents(list(enumerate(rows)))).collect()}
    prints = [_plain_fingerprint(r) for r in rows]
    assert [found[k].fingerprint for k in range(len(rows))] == [f"{p:016x}" for p in prints]
    assert [found[k].component_id for k in range(len(rows))] == _plain_components(prints)


def test_odd_rows(documents):
    docs = documents([(5, "a b c d e f"), (5, "a b c d e f"), (7, "A b c d e f"), (None, "a b c d e f"), (None, "alone here")])
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.find(docs).collect())
    assert found == [(0, 0), (0, 5), (5, 5), (5, 5), (7, 5)]
    assert simhash.find(docs.limit(0)).count() == 0


def test_keys_are_never_gathered_for_a_join(spark):
    prints = spark.createDataFrame([(1,), (3,), (1 << 40,)], "print long")
    plan = simhash._links(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
