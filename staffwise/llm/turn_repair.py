"""Repair of the turn structure of conversations, with the fewest and cheapest edits.

Turns can be blank, repeated, cut off or out of order. Per turn one letter says what is wrong with
it, and the letters of a conversation are all that its repair needs: a least-cost search over (turn,
last role) finds which edits are on a cheapest path, and prefix doubling ranks the places on those
paths by the edits that follow them, one, two, four and so on at a time. The ranks tell which of
several equally cheap repairs comes first in ASCII order, and doubled pointers read it off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.llm.storage import stored

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
BLANK, DUPLICATE, OTHER = " ", "=", "?"
#: White space: space, tab, newline, vertical tab, form feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"
PIECE = 4096  # turns that one search handles at once


@dataclass(frozen=True)
class Grammar:
    """Which roles may follow which, by initial.

    ``follows`` maps an initial, or "" for the start, to those allowed next; ``ends`` lists where a
    conversation may end. ``names`` holds the roles that an edit may give a turn.
    """

    follows: tuple[tuple[str, str], ...]
    ends: tuple[str, ...]
    names: tuple[tuple[str, str], ...]

    @property
    def states(self) -> list[str]:
        return [state for state, _ in self.follows]


#: An optional system turn, then user and assistant in turn; a conversation may also be empty.
CHAT = Grammar((("", "su"), ("s", "u"), ("u", "a"), ("a", "u")), ("", "a"), (("u", "user"), ("a", "assistant")))


@lru_cache(1 << 16)
def _step(grammar: Grammar, turn: str, ahead: tuple[float, ...]) -> tuple[tuple, tuple]:
    """Least costs before a turn, given those after it, and the edits that reach them.

    ``turn`` is its letter, in upper case if the turn is cut off, or "" behind the last one. An edit
    is (letter, whether it takes the turn, state it leads to).
    """
    states, follows, names = grammar.states, dict(grammar.follows), dict(grammar.names)
    cut = TRUNCATED if turn.isupper() or turn == "!" else 0
    edits = []
    for k, state in enumerate(states):
        found = [(DELETE, "D", True, k)] if turn else []
        for role in follows[state]:
            to = states.index(role)
            if turn.lower() == role:
                found.append((cut, "K", True, to))
            if role in names:
                found.append((INSERT, "I", False, to))
                if turn and turn not in (BLANK, DUPLICATE):
                    found.append((REROLE + cut, "R", True, to))
        edits.append(found)
    best = [min((c + ahead[to] for c, _, taken, to in found if taken), default=np.inf) for found in edits]
    if not turn:
        best = list(ahead)
    for _ in states:  # insertions lead from state to state before the turn is taken
        best = [min([b, *(c + best[to] for c, _, taken, to in found if not taken)]) for b, found in zip(best, edits, strict=True)]
    optimal = tuple(
        tuple((letter, taken, to) for c, letter, taken, to in found if c + (ahead if taken else best)[to] == b) for b, found in zip(best, edits, strict=True)
    )
    return tuple(best), optimal


def _least_paths(layers: list[tuple], beyond: np.ndarray) -> tuple[list[tuple[str, str, int]], np.ndarray]:
    """The first path in ASCII order from each state of the first layer to behind the last one.

    ``layers`` holds the optimal edits per state, and ``beyond`` ranks the states behind them.
    Returns per state the edits' letters, the states they lead to and the last one; and ranks.
    """
    width, count = len(beyond), len(layers) * len(beyond)
    arcs = [(n * width + k, ord(letter), (n + taken) * width + to) for n, layer in enumerate(layers) for k, edits in enumerate(layer) for letter, taken, to in edits]
    start, letter, to = np.array(arcs, np.int64).reshape(-1, 3).T
    # Places behind the last layer lead to themselves and keep their rank.
    rank = np.concatenate([np.full(count, 128), beyond]).astype(np.int64)
    np.minimum.at(rank, start, letter)
    # Edits of equal letters take equally many turns, so what they reach lies in one layer.
    first = letter == rank[start]
    layer = np.repeat(np.arange(len(layers) + 1), width)
    reach = np.zeros((len(rank), width), bool)
    reach[np.arange(count, len(rank)), np.arange(width)] = True
    layer[start[first]] = to[first] // width
    reach[start[first], to[first] % width] = True
    while True:
        places = layer[:, None] * width + np.arange(width)
        next_rank = np.where(reach, rank[places], np.iinfo(np.int64).max)
        least = next_rank.min(1)
        done = (layer == len(layers)).all()
        least[~reach.any(1)] = len(rank) + 128
        rank = np.unique(rank * (len(rank) + 129) + least, return_inverse=True)[1]
        if done:
            break
        best = reach & (next_rank == least[:, None])
        reach = (best[:, :, None] & reach[places]).any(1)
        layer = layer[places[np.arange(len(rank)), best.argmax(1)]]

    # Of each place's edits, the one with the least letter and the least rank behind it.
    order = np.lexsort((rank[to], letter, start))
    chosen = order[np.unique(start[order], return_index=True)[1]]
    follow, edit = np.arange(len(rank)), np.zeros(len(rank), np.int64)
    follow[start[chosen]], edit[start[chosen]] = to[chosen], letter[chosen]
    jumps = [follow]
    while (jumps[-1] < count).any():
        jumps.append(jumps[-1][jumps[-1]])
    paths = []
    for state in range(width):
        walk = np.array([state])
        for jump in jumps:
            if walk[-1] >= count:
                break
            walk = np.concatenate([walk, jump[walk]])
        inside = walk[walk < count]
        end = int(walk[-1]) if walk[-1] >= count else int(jumps[-1][state])
        paths.append((bytes(edit[inside].astype(np.uint8)).decode(), follow[inside] % width, end % width))
    return paths, rank[:width]


def cheapest_repair(pieces: list[str], grammar: Grammar = CHAT) -> tuple[int, list[tuple[str, str]]]:
    """Least cost of a repair, and per piece its edits and the role initial that each one leaves.

    ``pieces`` are the turns' letters in order, cut anywhere. Of equally cheap repairs the one whose
    letters come first in ASCII order is taken. A deleted turn leaves ``-``.
    """
    states = grammar.states
    ahead, end = _step(grammar, "", tuple(0.0 if s in grammar.ends else np.inf for s in states))
    # Behind the last turn an edit inserts, or the conversation ends, which comes before any letter.
    final = tuple(edits if s not in grammar.ends else (("\0", True, k),) for k, (s, edits) in enumerate(zip(states, end, strict=True)))
    ranks, cost, found = np.arange(len(states)), 0, []
    for number, piece in reversed(list(enumerate(pieces))):
        layers = [final] if number == len(pieces) - 1 else []
        for turn in reversed(piece):
            ahead, edits = _step(grammar, turn, ahead)
            lowest = min(ahead)
            ahead, cost = tuple(c - lowest for c in ahead), cost + lowest
            layers.append(edits)
        paths, ranks = _least_paths(layers[::-1], ranks)
        found.append(paths)
    state, repaired = 0, []
    for paths in reversed(found):
        letters, roles, state = paths[state]
        roles = "".join("-" if edit == "D" else states[role] for edit, role in zip(letters, roles, strict=True))
        repaired.append((letters.rstrip("\0"), roles[: len(letters.rstrip("\0"))]))
    return int(cost + ahead[0]), repaired


def _letters(role: Column, text: Column, grammar: Grammar) -> tuple[Column, Column]:
    """Role initial of a turn, and the letter that says what is wrong with it, repeats apart."""
    initial = F.left(role, F.lit(1))
    initial = F.when(initial.isin([s for s in grammar.states if s]), initial).otherwise(OTHER)
    visible = F.rtrim(text, F.lit(SPACES))
    whole = F.right(visible, F.lit(1)).isin(".", "!", "?")
    return initial, F.when(visible == "", BLANK).when(whole, initial).when(initial == OTHER, "!").otherwise(F.upper(initial))


def _repairs(batches: Iterator[pa.RecordBatch], grammar: Grammar) -> Iterator[pa.RecordBatch]:
    """Add to each conversation the cost of its repair and, per piece and turn, the edits made."""
    known = lru_cache(1 << 15)(lambda letters: cheapest_repair([letters], grammar))
    kind = pa.list_(pa.struct([("first", pa.int64()), ("edits", pa.list_(pa.string()))]))
    for batch in batches:
        costs, repairs = [], []
        for pieces in batch.column("pieces"):
            pieces = pieces.as_py()
            letters = [p["letters"] for p in pieces]
            cost, found = known(letters[0]) if len(letters) == 1 and len(letters[0]) <= 64 else cheapest_repair(letters, grammar)
            costs.append(cost)
            repairs.append([{"first": p["first"], "edits": _by_turn(*edits)} for p, edits in zip(pieces, found, strict=True)])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(costs, pa.int64()), pa.array(repairs, kind)], names=[*batch.schema.names, "cost", "repair"])


def _by_turn(letters: str, roles: str) -> list[str]:
    """Edits as pairs of letter and role: per turn those before it, its own, and at the end the rest."""
    turns, waiting = [], ""
    for edit, role in zip(letters, roles, strict=True):
        waiting += edit + role
        if edit != "I":
            turns.append(waiting)
            waiting = ""
    turns[-1] += waiting
    return turns


def repair(turns: DataFrame, grammar: Grammar = CHAT) -> tuple[DataFrame, DataFrame]:
    """Repair conversations, given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns go by number, nulls first, and equal numbers by role and text. A turn's first fault counts:
    blank (only white space), duplicate (role and text stood earlier in the conversation) or truncated
    (its last visible sign doesn't end a sentence). Blank turns and duplicates must be deleted, at a
    cost of 3. Giving a turn another role costs 2, as does inserting an empty turn anywhere, and each
    truncated turn that stays costs 1. A null role or text counts as one space, and a role without an
    initial that the grammar knows can't stay as it is.

    Returns two tables. The first has a row per conversation: ``letters`` (one per turn: role initial,
    in upper case if truncated; ``?`` or ``!`` for other roles, a space for blank, ``=`` for duplicate),
    ``initials``, ``cost`` and ``audit``, the edits Keep, Rerole, Delete and Insert by initial. The second
    has the repaired turns, in the order of ``place`` and ``step``. Other columns don't matter, and
    an empty table gives two empty ones.

    Texts of one conversation never meet in a task; only their letters do, as in the audit itself.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    initial, letter = _letters(role, text, grammar)
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = rows.repartitionByRange(*order[:3], F.left("text", F.lit(32))).sortWithinPartitions(*order)
    rows = rows.select(*order, initial.alias("initial"), letter.alias("letter"), F.sha2("text", 256).alias("digest"), F.monotonically_increasing_id().alias("place"))
    rows = stored(rows, "turns")

    first = rows.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    marked = rows.select("conv_id", "place", "initial", "letter").join(first, "place", "left")
    letter = F.when(F.col("new") | (F.col("letter") == BLANK), F.col("letter")).otherwise(DUPLICATE)
    pieces = (
        marked.groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece"))
        .agg(F.sort_array(F.collect_list(F.struct("place", letter.alias("letter"), "initial"))).alias("turns"))
        .select("conv_id", F.struct(F.col("turns")[0]["place"].alias("first"), _joined("turns", "letter"), _joined("turns", "initial")).alias("piece"))
    )
    conversations = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    schema = f"{_ddl(conversations)}, cost long, repair array<struct<first: long, edits: array<string>>>"
    repaired = stored(conversations.mapInArrow(lambda batches: _repairs(batches, grammar), schema), "repairs")

    edits = F.array_join(F.flatten(F.transform("repair", lambda p: p["edits"])), "")
    report = repaired.select("conv_id", _joined("pieces", "letters"), _joined("pieces", "initials"), "cost", F.regexp_replace(edits, "(.).", "$1").alias("audit"))
    names = F.create_map(*(F.lit(x) for pair in grammar.names for x in pair))
    edits = repaired.select(F.explode("repair").alias("piece")).select("piece.first", F.posexplode("piece.edits").alias("number", "edits"))
    edits = edits.select((F.col("first") + F.col("number")).alias("place"), "edits").where("edits not like 'D_'")
    steps = rows.select("place", "conv_id", "role", "text").join(edits, "place").select("*", F.posexplode(F.regexp_extract_all("edits", F.lit("(..)"), 1)).alias("step", "edit"))
    made = F.left("edit", F.lit(1))
    steps = steps.where(made != "D").select(
        "conv_id",
        "place",
        "step",
        F.when(made == "K", F.col("role")).otherwise(names[F.right("edit", F.lit(1))]).alias("role"),
        F.when(made == "I", "").otherwise(F.col("text")).alias("text"),
    )
    return report, steps


def _joined(turns: str, field: str) -> Column:
    name = field if field.endswith("s") else f"{field}s"
    return F.array_join(F.transform(turns, lambda t: t[field]), "").alias(name)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each conversation's lines, which arrive in order, one batch at a time."""
    current, digest, schema = None, None, None
    for batch in batches:
        schema = batch.schema
        done = []
        for conv, line in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if digest is None or conv != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv, sha256()
            else:
                digest.update(b"\n")
            digest.update(line.as_buffer())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (schema.types[0], pa.string()))], names=["conv_id", "sha"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], schema.types[0]), pa.array([digest.hexdigest()])], names=["conv_id", "sha"])


def repair_report(turns: DataFrame, conversations: DataFrame, grammar: Grammar = CHAT) -> DataFrame:
    """Faults and repair of every conversation in ``conversations`` (``conv_id``), with or without turns.

    ``gaps`` counts the turn numbers missing between the first and the last, and ``illegal`` the
    neighbours whose roles may not follow each other. ``repaired_sha256`` is the digest of the repaired
    ``role:text`` lines; a digest has to read a conversation in order, so one task streams through it.
    """
    report, repaired = repair(turns, grammar)
    gaps = turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    lines = lines.select("conv_id", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    digests = lines.mapInArrow(_digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha string")
    legal = "|".join(f"{a}(?=[{after}])" for a, after in grammar.follows if a)
    found = conversations.select("conv_id").distinct()
    for part in (report, gaps, digests):
        found = found.join(part.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")

    def count(text: str, pattern: str) -> Column:
        return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")

    return found.select(
        "conv_id",
        F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        count("letters", BLANK).alias("blank"),
        count("letters", DUPLICATE).alias("duplicate"),
        count("letters", "[A-Z!]").alias("truncated"),
        F.coalesce(F.length("initials") - 1 - count("initials", legal), F.lit(0)).cast("long").alias("illegal"),
        F.coalesce("cost", F.lit(0)).cast("long").alias("cost"),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
