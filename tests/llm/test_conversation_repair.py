import re
from itertools import product

from carta.llm import conversation_repair as C

TURNS = "conv_id long, turn long, role string, text string"


def _plain(kinds):
    """The cheapest edits by trying all, with at most one inserted turn in each place."""
    best = None
    for inserted in product(["", "u", "a"], repeat=len(kinds) + 1):
        for edits in product("DKRS", repeat=len(kinds)):  # R gives the row to the user, S to the assistant
            cost, roles, audit = 0, "", ""
            for k, new in enumerate(inserted):
                cost, roles, audit = cost + 5 * len(new), roles + new, audit + "I" * len(new)
                if k == len(kinds):
                    break
                letter, kind = edits[k], kinds[k]
                if letter != "D" and kind[1:] == "x":
                    break
                cost += {"D": 2, "K": 0, "R": 1, "S": 1}[letter] + 5 * (letter != "D" and kind[1:] == "t")
                roles += {"D": "", "K": kind[0], "R": "u", "S": "a"}[letter]
                audit += letter.replace("S", "R")
            else:
                continue
            if k == len(kinds) and re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_edits_equal_the_best_of_all():
    kinds = ["s", "u", "a", "?", "ux", "ut", "at"]
    for n in range(4):
        for rows in product(kinds, repeat=n):
            assert C.cheapest_edits(rows) == _plain(rows), rows
    assert C.cheapest_edits(("u", "u", "at", "s", "a")) == _plain(("u", "u", "at", "s", "a"))


def test_a_long_conversation():
    assert C.cheapest_edits(("u", "a") * 1500 + ("u",)) == (2, "K" * 3000 + "D")


def test_reports_and_repairs(spark):
    # Made-up turns with faults of every kind.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "user", "Well?"), (1, 5, "assistant", " \n"), (1, 6, "assistant", "Yes. \t"),
        (2, None, "user", "cut off"), (2, 3, "assistant", "Fine."),
        (3, 0, None, None), (None, 0, "user", "lost."),
    ]
    found = {r.conv_id: r.asDict() for r in C.repair(spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS t"), spark.createDataFrame([(1,), (9,)], "conv_id long")).collect()}
    assert sorted(found) == [1, 2, 3, 9]
    assert found[1] == {
        "conv_id": 1, "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 0, "illegal": 3, "cost": 6, "audit": "KDDKDK",
        "roles": ["system", "user", "assistant"], "texts": ["Be kind.", "Well?", "Yes. \t"],
    }
    assert (found[2]["gaps"], found[2]["truncated"], found[2]["cost"], found[2]["audit"]) == (0, 1, 4, "DD")
    assert (found[3]["blank"], found[3]["audit"], found[3]["roles"]) == (1, "D", [])
    assert (found[9]["gaps"], found[9]["cost"], found[9]["audit"], found[9]["texts"]) == (0, 0, "", [])
    assert C.repair(spark.createDataFrame([], TURNS)).count() == 0
