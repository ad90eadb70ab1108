from itertools import combinations

from carta.llm import near_duplicates
from carta.operators.graph import components


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _similar(a, b):
    return len(a & b) / len(a | b) if a and b else 0


def _changed(text, *places):
    words = text.split()
    for place in places:
        words[place] = f"changed{place}"
    return " ".join(words)


def test_links_equal_those_of_all_pairs(documents, prose):
    rows = []
    for size in (60, 120, 400):
        base = prose(size)
        rows += [base, base.upper(), _changed(base, 0), _changed(base, size - 1), _changed(base, *range(9, size, size // 4))]
    rows += [prose(50) for _ in range(20)] + ["one two", "One  TWO", "one", "", None]
    found = {r.doc_id: r for r in near_duplicates.find(documents(list(enumerate(rows)))).collect()}
    assert sorted(found) == list(range(len(rows)))

    sets = [_shingles(r) for r in rows]
    for a, b in combinations(range(len(rows)), 2):
        if _similar(sets[a], sets[b]) >= 0.8:
            assert found[a].class_id == found[b].class_id, (a, b)
    for k, own in enumerate(sets):
        assert found[k].class_id <= k
        others = {frozenset(s) for s in sets if s != own and _similar(own, s) >= 0.8}
        if own not in sets[:k]:  # the first of equal texts stands for them
            assert found[k].n_links == len(others)
        if not others and own not in sets[:k]:
            assert found[k].class_id == k


def test_a_group_larger_than_one_block_stays_one_class(documents, prose):
    base = prose(200)
    rows = [(k, f"{base} ending{k}") for k in range(near_duplicates.BLOCK + 150)]
    found = near_duplicates.find(documents(rows)).collect()
    assert {r.class_id for r in found} == {0}
    assert {r.n_links for r in found} == {len(rows) - 1}


def test_odd_rows(documents):
    docs = documents([(5, "a b c d e f"), (5, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f")])
    found = sorted((r.doc_id or 0, r.class_id or 0) for r in near_duplicates.find(docs).collect())
    assert found == [(0, 0), (5, 5), (5, 5), (7, 5)]
    assert near_duplicates.find(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 101), (7, 7), (0, 1)]
    found = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100}
