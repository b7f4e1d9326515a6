"""Repair of conversations against trying edits in the order of cost and letters. All turns are made up."""

import heapq
import random
import re
from hashlib import sha256

import pytest

from staffwise.llm.turn_repair import CHAT, Grammar, cheapest_repair, repair, repair_report

TOOLS = Grammar(
    (("", "su"), ("s", "u"), ("u", "a"), ("a", "ut"), ("t", "at")), ("", "a", "t"), (("u", "user"), ("a", "assistant"), ("t", "tool"))
)


def _search(letters, grammar):
    """Least cost, and its first audit in ASCII order, by always extending the least one so far."""
    follows, names = dict(grammar.follows), dict(grammar.names)
    heap, seen = [(0, "", 0, "", "")], set()
    while heap:
        cost, audit, n, last, roles = heapq.heappop(heap)
        if n == len(letters) and last in grammar.ends:
            return cost, audit, roles
        if (n, last) in seen:
            continue
        seen.add((n, last))
        options = [(2, "I", n, r) for r in follows[last] if r in names]
        if n < len(letters):
            turn = letters[n]
            cut = int(turn.isupper() or turn == "!")
            options += [(cut, "K", n + 1, turn.lower())] if turn.lower() in follows[last] else []
            options += [(2 + cut, "R", n + 1, r) for r in follows[last] if r in names and turn not in " ="]
            heapq.heappush(heap, (cost + 3, audit + "D", n + 1, last, roles + "-"))
        for more, edit, at, role in options:
            heapq.heappush(heap, (cost + more, audit + edit, at, role, roles + role))


@pytest.mark.parametrize("grammar", [CHAT, TOOLS])
def test_cheapest_repair_equals_search_however_the_turns_are_cut(grammar):
    rng = random.Random(3)
    for _ in range(1500):
        letters = "".join(rng.choices("suauatSUA ?!=", k=rng.choice([1, 2, 3, 4, 5, 6, 7, 12])))
        cuts = sorted(rng.sample(range(1, len(letters)), min(len(letters) - 1, rng.choice([0, 0, 1, 2]))))
        pieces = [letters[a:b] for a, b in zip([0, *cuts], [*cuts, len(letters)])]
        cost, found = cheapest_repair(pieces, grammar)
        audit, roles = map("".join, zip(*found))
        expected = _search(letters, grammar)
        assert (cost, audit) == expected[:2], (letters, cuts)
        assert grammar is TOOLS or roles == expected[2]  # with tools, one audit can leave different roles


def _expected(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    letters, seen = "", set()
    for _, role, text in rows:
        shown = text.rstrip(" \t\n\x0b\x0c\r")
        letter = role[:1] if role[:1] in ("s", "u", "a") else "?"
        letter = letter if shown[-1:] in (".", "!", "?") else "!" if letter == "?" else letter.upper()
        letters += " " if not shown else "=" if (role, text) in seen else letter
        seen.add((role, text))
    cost, audit, roles = _search(letters, CHAT)
    lines, left = [], iter(rows)
    for edit, role in zip(audit, roles):
        _, old, text = (None, "", "") if edit == "I" else next(left)
        if edit != "D":
            lines.append(f"{old if edit == 'K' else {'u': 'user', 'a': 'assistant'}[role]}:{text}")
    initials = [r[1][:1] for r in rows]
    turns = [r[0] for r in rows if r[0] is not None]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        letters.count(" "),
        letters.count("="),
        len(re.findall("[A-Z!]", letters)),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_report_on_odd_conversations(spark):
    rng = random.Random(9)
    texts = ["Yes.", "No", "why?\n", "", " \t\x0b", None, "\xa0", "é!", "x" * 9000 + ".", "a\nb:."]
    talks = {
        n: [(rng.choice([None, 0, 1, 2, 3, 4, 9]), rng.choice(["system", "user", "assistant", "user", "assistant", None, "", "tool", "User"]), rng.choice(texts)) for _ in range(rng.randint(1, 9))]
        for n in range(60)
    }
    talks[None] = [(0, "user", "Hi."), (1, "assistant", "Hi.")]
    talks[700] = [(i, "user" if i % 2 else "assistant", f"{i // 3}.") for i in range(5000)]
    rows = [(n, *turn, "extra") for n, talk in talks.items() for turn in talk]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(4)
    ids = spark.createDataFrame([(n,) for n in [*talks, 800]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    assert got.pop(800) == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert got == {n: _expected(talk) for n, talk in talks.items()}


def test_repaired_turns_and_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, 0, "assistant", "Hello."), (1, 1, "user", "Fine."), (1, 2, "user", "Fine.")], schema)
    report, repaired = repair(turns)
    assert [(r.cost, r.audit) for r in report.collect()] == [(7, "IKKDI")]
    assert [(r.role, r.text) for r in repaired.orderBy("place", "step").collect()] == [
        ("user", ""), ("assistant", "Hello."), ("user", "Fine."), ("assistant", "")
    ]
    report, repaired = repair(spark.createDataFrame([], schema))
    assert report.count() == repaired.count() == 0
