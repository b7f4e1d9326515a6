"""Personal data against plain patterns, and discovery by context. All identifiers are made up."""

import random
import re
from hashlib import sha256

from staffwise.llm.personal_data import personal_data_report

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _is(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        double = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(double) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _plain(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, shape in PLAIN.items() for m in re.finditer(shape, text or "") if _is(kind, m.group())]


def test_fixed_patterns_equal_plain_search(spark, table):
    rng = random.Random(4)
    parts = ["a@b.c", "_d@e.f", "x%y", "@", ".", "-", " ", "  ", "\n", "+", "+1 (", ")", "1.2.3.4", "256.1.1.1", "0001.2.3.255", "4111 1111-1111 1111", "4111111111111111",
             "41111111111111110000", "5", "555", "٣", "é", "😀", "word", "+49 30 123456", "+1-", "0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += ["", None, "a" * 3000, "1" * 3000, "1 " * 3000, "." * 3000, "a@b.c " * 3000, "+" + "1" * 3000, "a.b@" * 3000]
    got = {r.doc_id: r for r in personal_data_report(table(list(enumerate(texts)))).collect()}
    assert len(got) == len(texts)
    for n, text in enumerate(texts):
        want = _plain(text)
        assert got[n].base_sha256 == sha256(",".join(want).encode()).hexdigest(), (text or "")[:200]
        assert set(want) <= set(got[n].spans.split(",")) or not want
        assert [got[n][f"n_{k}"] for k in PLAIN] == [sum(s.startswith(k) for s in want) for k in PLAIN]


def test_context_discovers_identifiers_that_no_fixed_pattern_describes(spark, table):
    texts = [f"Hello, please call me at +49 30 55512{i:02} today." for i in range(9)]
    local = [f"She said: call me at 030/55598{i:02} today." for i in range(2)]
    # These numbers are known from the first pattern and make a second one trusted.
    texts += local + [f"Home number 030/55598{i:02}, ring twice." for i in range(2)] + [f"Home number +49 30 55512{i:02}, ring twice." for i in range(3)]
    second = "My home number 0171-99887, ring once."
    orders = [f"Your order number 2024-77{i:03} was sent to +49 30 77712{i:02}." for i in range(9)]
    rows = list(enumerate([*texts, second, *orders, *orders]))
    got = {r.doc_id: r.spans for r in personal_data_report(table(rows)).collect()}
    for n, text in rows:
        want = _plain(text)
        hidden = re.search(r"030/\d+|0171-\d+", text)
        assert got[n] == ",".join(want + ([f"phone:{hidden.start()}:{hidden.end()}"] if hidden else [])), text


def test_rows_without_or_with_shared_ids(spark, table):
    out = personal_data_report(table([(None, "a@b.c"), (None, "x"), (1, "a@b.c"), (1, ""), (1, "")]))
    assert sorted(r.spans for r in out.collect()) == ["", "", "", "email:0:5", "email:0:5"]
    assert personal_data_report(table([(1, "a")]).limit(0)).count() == 0
