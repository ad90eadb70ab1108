import hashlib
import re

from carta.llm import personal_data

# All names, addresses and numbers here are made up for the tests.
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
        "card": 12 <= len(digits) <= 19 and _luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def _known(text):
    found = [(m.start(), n, m.end(), kind) for n, (kind, form) in enumerate(FORMS.items()) for m in re.finditer(form, text or "") if _valid(kind, m[0])]
    return sorted(found)


TEXTS = [
    "write to ann.lee@example.org, or bob@mail.example.co.uk. From 10.0.0.256 or 192.168.001.7",
    "😀 after an emoji: x@y.zz and +44 (0)20 7946-0123, card 4111 1111 1111 1111 end",
    "4111-1111-1111-1112 4111111111111111 1.2.3.4.5.6.7.8 +1 2 +123456789012345678",
    "a@b a@b.c@d.e @@x.y %+-@-.- 12@34.56.78.90 999.1.1.1.1 0.0.0.0",
    "line\n+49 170 1234567\n+49 170 1234567\r\nx" + " y" * 3000,
    "1" * 4000 + "@" + "a." * 500 + "b",
    "", None,
]


def test_known_forms_equal_plain_matching(documents):
    rows = {r.doc_id: r for r in personal_data.report(documents(list(enumerate(TEXTS)))).collect()}
    for k, text in enumerate(TEXTS):
        known = _known(text)
        spans = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in known)
        assert [rows[k][f"n_{kind}"] for kind in FORMS] == [sum(s[3] == kind for s in known) for kind in FORMS], text
        assert rows[k].base_sha256 == hashlib.sha256(spans.encode()).hexdigest(), (k, spans, rows[k].spans)
        assert set(filter(None, spans.split(","))) <= set(rows[k].spans.split(","))


def test_patterns_find_identifiers_of_no_known_form(documents):
    seeds = [(k, f"For help reach me at user{k}@example.org any day") for k in range(8)]
    text = "For help reach me at user-77[at]example any day, in room 1234 of 2020"
    rows = {r.doc_id: r for r in personal_data.find(documents([*seeds, (50, text), (51, "It was built in 1850 by hand")])).collect()}
    assert [(s.kind, s.value) for s in rows[50].found] == [("email", "user-77[at]example")]
    start, stop = rows[50].found[0].start, rows[50].found[0].stop
    assert text[start:stop] == "user-77[at]example"
    assert not rows[51].found and not rows[0].found


def test_redacted_texts_keep_all_else(documents):
    docs = documents([(1, "mail a@b.org now"), (1, "mail a@b.org now"), (2, "no data"), (3, None), (4, "😀 +49 170 1234567!"), (None, "plain")])
    found = sorted(((r.doc_id or 0, r.text, r.source) for r in personal_data.redact(docs).collect()), key=str)
    assert found == sorted(
        [(1, "mail <email> now", "made up")] * 2 + [(2, "no data", "made up"), (3, None, "made up"), (4, "😀 <phone>!", "made up"), (0, "plain", "made up")], key=str
    )
    assert personal_data.redact(docs.limit(0)).count() == 0


def test_each_row_is_redacted_by_its_own_text(documents):
    docs = documents([(None, "mail a@b.org now"), (None, "call +49 170 1234567"), (1, "first c@d.org"), (1, "then another e@f.org, g@h.org"), (1, "nothing here")])
    found = sorted(r.text for r in personal_data.redact(docs).collect())
    assert found == ["call <phone>", "first <email>", "mail <email> now", "nothing here", "then another <email>, <email>"]


def test_seeds_and_finds_need_no_digits(documents):
    seeds = [(k, f"For help reach me at {name}.lee@example.org any day") for k, name in enumerate(["ann", "bob", "eve", "dan"])]
    found = personal_data.find(documents([*seeds, (50, "Please reach me at anna.lee[at]example soon"), (51, "See [note] at the end")])).collect()
    assert {r.doc_id: [s.value for s in r.found] for r in found if r.found} == {50: ["anna.lee[at]example"]}


def test_columns_with_the_names_used_inside_come_back(spark):
    docs = spark.createDataFrame([("call a@b.org now", 1, 2, 3)], "text string, _row int, _spans int, known int")
    assert [tuple(r) for r in personal_data.redact(docs).collect()] == [("call <email> now", 1, 2, 3)]
