from hashlib import sha256
from random import Random

from carta.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def _plain(conversations):
    """Nodes by walking every prefix of every conversation."""
    nodes = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(conv_id)
    children = {p: [q for q in nodes if len(q) == len(p) + 1 and q[: len(p)] == p] for p in nodes}

    def below(p):
        return [p, *(x for c in children[p] for x in below(c))]

    def row(p, members):
        ends = ",".join(str(c) for c in sorted(members) if conversations[c] == p)
        under = below(p)
        saved = sum((len(nodes[q]) - 1) * len(q[-1][1].encode()) for q in under if q)
        return (min(members), len(p), min(nodes[p[:-1]]) if p else None, len(members), len(children[p]), sum(not children[q] for q in under), saved, sha256(ends.encode()).hexdigest())

    return sorted((row(p, m) for p, m in nodes.items()), key=str)


def _built(spark, conversations):
    rows = [(c, k, role, text) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    nodes = prefix_trie.build(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert nodes.columns == prefix_trie.COLUMNS
    return sorted(map(tuple, nodes.collect()), key=str)


def _made_up(seed, n):
    """Made-up conversations over few different turns, so that openings repeat."""
    random = Random(seed)
    turns = [("user", "a"), ("user", "b é"), ("assistant", ""), ("assistant", "long text"), ("", "a")]
    return {random.randrange(10**6): tuple(random.choice(turns) for _ in range(random.choice([0, 1, 2, 3, 4, 9]))) for _ in range(n)}


def test_nodes_equal_those_of_a_plain_walk(spark, monkeypatch):
    for seed, n, size in ((1, 40, 10**6), (2, 150, 20), (3, 150, 5), (4, 1, 1)):
        monkeypatch.setattr(prefix_trie, "TURNS", size)  # small ranges, so that many nodes cross borders
        made_up = _made_up(seed, n)
        assert _built(spark, made_up) == _plain(made_up), seed


def test_equal_conversations_spread_over_ranges(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "TURNS", 30)
    same = (("user", "hello"), ("assistant", "hi"))
    made_up = {k: same for k in range(90)} | {200: same[:1], 201: (*same, ("user", "more")), 202: (), 203: ()}
    assert _built(spark, made_up) == _plain(made_up)


def test_odd_rows(spark):
    rows = [(1, None, "user", None), (1, 0, None, "x"), (2, 5, "", "x"), (2, 1, "user", ""), (None, 0, "user", "lost")]
    found = prefix_trie.build(spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS key", "2 AS path")).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in found) == [(1, 0, 2), (1, 1, 2), (1, 2, 2)]  # nulls are empty, and come first
    assert prefix_trie.build(spark.createDataFrame([], TURNS)).count() == 0
