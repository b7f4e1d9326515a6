"""Credentials in text: three fixed patterns, and a linear-chain random field for the rest.

The field tags each token as the begin of a secret, as inside one or as outside, from its
shape, its neighbouring words and features of the file. It learns in a bounded sample from the
secrets that the patterns find and from made-up keys of many forms put between the words, next to
long harmless names. So it also finds secrets that no pattern describes.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.rolling import prefix_sums, span_hashes

#: Kinds of secret with a fixed pattern, in the order in which equal starts are listed.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "tagged")
_KEYWORDS = ("passw", "secret", "token", "api")

OUTSIDE, BEGIN, INSIDE = range(3)
#: Hashed words, and after them the shapes and bands.
WORDS = 1 << 14
FEATURES = 3 * WORDS + 8 * 64

# Bytes of a token, and the class of each byte: small, capital, digit, joining sign, other letter.
_CLASS = np.zeros(256, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[[43, 45, 47, 95]], _CLASS[128:] = 1, 2, 3, 4, 5
_HEX = np.zeros(256, np.int64)
_HEX[[*range(48, 58), *range(97, 103)]] = 1
# What stands right before a token: white space, a quote, a sign of assignment, or else.
_BEFORE = np.full(256, 3, np.uint8)
_BEFORE[[9, 10, 11, 12, 13, 32]], _BEFORE[[34, 39, 96]], _BEFORE[[58, 61]] = 0, 1, 2

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, as (kind, start, end) in characters, by start and kind."""
    lower, found = text.lower(), []
    if any(word in lower for word in _KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return _ordered(found)


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


class Tokens:
    """Tokens of one text: where they stand, in bytes, and the features of each."""

    def __init__(self, text: str) -> None:
        raw = np.frombuffer(b" " + text.encode("utf-8", "surrogatepass") + b" ", np.uint8)
        kind = _CLASS[raw]
        edges = np.flatnonzero(np.diff(kind > 0)) + 1
        self.start, self.end = edges[::2], edges[1::2]
        self.raw = raw
        n = len(self.start)
        self.features = np.zeros((n, 9), np.int32)
        if not n:
            return
        folded = np.where(kind == 2, raw + 32, raw)
        words = (span_hashes(prefix_sums(folded), self.start, self.end) >> np.uint64(50)).astype(np.int32)
        length = self.end - self.start
        has = [np.logical_or.reduceat(kind == k, edges)[::2] for k in range(1, 6)]
        digits = np.add.reduceat(kind == 3, edges, dtype=np.int32)[::2]
        mixed = np.add.reduceat(np.diff(kind, prepend=0) != 0, edges, dtype=np.int32)[::2]
        hexed = np.add.reduceat(_HEX[raw], edges)[::2] == length
        size = np.minimum(length, 63).astype(np.int32)
        shape = sum(h.astype(np.int32) << k for k, h in enumerate(has)) | hexed.astype(np.int32) << 5
        digits = (7 * digits // length).astype(np.int32)
        signs = min(7, int(2000 * np.isin(raw, (58, 61)).sum() / len(raw)))
        small = (
            size,
            shape,
            digits * 8 + np.minimum(size // 6, 7),
            _BEFORE[raw[self.start - 1]].astype(np.int32) * 8 + np.minimum(size // 6, 7),
            np.minimum(mixed, 15) * 4 + np.minimum(size // 12, 3),
            np.full(n, signs * 8 + min(7, int(16 * (kind == 3).sum() / len(raw))), np.int32),
        )
        self.features[:, 0] = words
        self.features[1:, 1] = words[:-1] + WORDS
        self.features[0, 1] = WORDS
        self.features[:-1, 2] = words[1:] + 2 * WORDS
        self.features[-1, 2] = 2 * WORDS
        for k, values in enumerate(small):
            self.features[:, 3 + k] = 3 * WORDS + 64 * k + values

    def characters(self, at: np.ndarray) -> np.ndarray:
        """Places in bytes as places in characters of the text."""
        return np.cumsum((self.raw & 0xC0) != 0x80)[at - 1] - 1

    def labels(self, text: str, planted: list[tuple[int, int]]) -> np.ndarray:
        """Tags of the ``planted`` spans and of what the fixed patterns find: of an assignment, the value only."""
        spans = planted + [m.span(2) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
        spans += [(a, b) for kind, a, b in pattern_spans(text) if kind != "assign"]
        tags = np.zeros(len(self.start), np.int8)
        if spans and len(tags):
            first, last = self.characters(self.start), self.characters(self.end)
            for a, b in sorted(spans):
                inside = np.flatnonzero((first >= a) & (last <= b))
                tags[inside] = INSIDE
                tags[inside[:1]] = BEGIN
        return tags


_DIGITS, _SMALL = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Characters that made-up keys are drawn from.
ALPHABETS = (
    _DIGITS + "ABCDEF",
    _DIGITS + "abcdef",
    _DIGITS + _SMALL,
    _DIGITS + _SMALL.upper(),
    _DIGITS + _SMALL + _SMALL.upper(),
    _DIGITS + _SMALL + _SMALL.upper() + "+/",
    _DIGITS + _SMALL + _SMALL.upper() + "-_",
)


def made_up_key(rng: random.Random) -> str:
    """A random key of 20 to 64 characters; some have a short prefix, as issuers of keys give them."""
    prefix = "".join(rng.choices(_SMALL, k=rng.randint(2, 4))) + rng.choice("_-") if rng.random() < 0.3 else ""
    return prefix + "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(20, 64)))


def harmless_name(rng: random.Random, words: list[str]) -> str:
    """A long name without a secret: joined words, a path with a date, or a number."""
    some = rng.choices(words, k=rng.randint(2, 8))
    joined = [sign.join(some) for sign in "_-/"]
    dated = f"{joined[2]}/{rng.randint(1990, 2040)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}"
    number = "".join(rng.choices(_DIGITS, k=rng.randint(6, 24)))
    return rng.choice([*joined, "".join(w.capitalize() for w in some), "_".join(some).upper(), "".join(some), dated, number])


def plant(text: str, rng: random.Random) -> tuple[str, list[tuple[int, int]], list[tuple[int, int]]]:
    """``text`` with a made-up key and a harmless name put in, and the spans of keys and of names.

    Both stand alone or as the value of a name, which is a word of the text, so the field
    learns the look of a key rather than a list of names.
    """
    words = re.findall(r"[A-Za-z]{2,20}", text) or ["name"]
    gaps = [m.end() for m in re.finditer(r"\s", text)] or [len(text)]
    keys, names, parts, at, size = [], [], [], 0, 0
    values = [(keys, made_up_key(rng)), (names, harmless_name(rng, words))]
    rng.shuffle(values)
    for place, (spans, value) in zip(sorted(rng.choices(gaps, k=2)), values, strict=True):
        quote = rng.choice(["", "'", '"'])
        before = rng.choice(["", f"{rng.choice(words)}{rng.choice([' = ', '=', ': ', ':'])}"]) + quote
        parts += [text[at:place], before, value, quote, " "]
        size += place - at + len(before)
        spans.append((size, size + len(value)))
        at, size = place, size + len(value) + len(quote) + 1
    return "".join([*parts, text[at:]]), keys, names


@dataclass
class SecretTagger:
    """Weights of features per tag, and of each tag after another."""

    weights: np.ndarray
    steps: np.ndarray

    def tags(self, features: np.ndarray) -> np.ndarray:
        """The best sequence of tags (Viterbi).

        A token whose lead for *outside* exceeds all that two changed steps can bring is
        outside in the best sequence, so only the stretches between such tokens are searched.
        """
        best = np.zeros(len(features), np.int8)
        if not len(features):
            return best
        score = self.weights[features].sum(1)
        open_ = score[:, 0] - score[:, 1:].max(1) <= 2 * np.ptp(self.steps)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], open_, [False]))))
        for a, b in zip(edges[::2], edges[1::2], strict=True):
            best[a:b] = self._search(score[a:b])
        return best

    def _search(self, score: np.ndarray) -> list[int]:
        steps, scores = self.steps.tolist(), score.tolist()
        total, back = [steps[0][t] + scores[0][t] for t in range(3)], []
        for here in scores[1:]:
            came = [max(range(3), key=lambda p: total[p] + steps[p][t]) for t in range(3)]
            total = [total[came[t]] + steps[came[t]][t] + here[t] for t in range(3)]
            back.append(came)
        tags = [max(range(3), key=lambda t: total[t] + steps[t][0])]
        for came in reversed(back):
            tags.append(came[tags[-1]])
        return tags[::-1]

    def spans(self, text: str) -> list[Span]:
        """Tagged secrets of a text, as spans in characters."""
        tokens = Tokens(text)
        tags = self.tags(tokens.features)
        hits = np.flatnonzero(tags)
        if not len(hits):
            return []
        first = hits[(tags[hits] == BEGIN) | (np.diff(hits, prepend=-2) > 1)]
        last = np.concatenate((hits[np.searchsorted(hits, first[1:]) - 1], hits[-1:]))
        starts, ends = tokens.characters(tokens.start[first]), tokens.characters(tokens.end[last])
        return [("tagged", a, b) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def fit(features: np.ndarray, tags: np.ndarray, rounds: int = 40) -> SecretTagger:
    """Maximise the likelihood of ``tags`` (rows of equal length) by forward and backward sums."""
    n, length = tags.shape
    weights, steps = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    seen_w, seen_s = np.full(weights.shape, 1e-3), np.full(steps.shape, 1e-3)
    gold = np.eye(3)[tags]
    used, where = np.unique(features, return_inverse=True)
    where = where.reshape(n * length, -1)
    for _ in range(rounds if n else 0):
        score = np.exp(np.clip(weights[features].sum(2), -30, 30))
        move = np.exp(steps)
        ahead, behind = np.empty_like(score), np.empty_like(score)
        ahead[:, 0], behind[:, -1] = move[0] * score[:, 0], move[:, 0]
        ahead[:, 0] /= ahead[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            ahead[:, t] = (ahead[:, t - 1] @ move) * score[:, t]
            ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
            behind[:, -1 - t] = (behind[:, -t] * score[:, -t]) @ move.T
            behind[:, -1 - t] /= behind[:, -1 - t].sum(1, keepdims=True)
        node = ahead * behind
        node /= node.sum(2, keepdims=True)
        pair = ahead[:, :-1, :, None] * move * (score * behind)[:, 1:, None, :]
        pair /= pair.sum((2, 3), keepdims=True)
        slope = (node - gold).reshape(n * length, 3)
        step_w = 1e-2 * weights[used]
        for f in range(where.shape[1]):
            for t in range(3):
                step_w[:, t] += np.bincount(where[:, f], slope[:, t], len(used))
        step_s = pair.sum((0, 1)) - np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:]) + 1e-2 * steps
        seen_w[used] += step_w**2
        seen_s += step_s**2
        weights[used] -= 0.3 * step_w / np.sqrt(seen_w[used])
        steps -= 0.3 * step_s / np.sqrt(seen_s)
    return SecretTagger(weights.astype(np.float32), steps)


def train(docs: DataFrame, max_rows: int = 3000, length: int = 16) -> SecretTagger:
    """Fit on stretches of tokens from at most ``max_rows`` rows, taken by a hash of their id.

    Each text gives the stretches around what the patterns find, and one from its middle. The same
    text with made-up keys and harmless names put in gives the stretches around those.
    """

    def stretches(text: str, keys: list[tuple[int, int]], names: list[tuple[int, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        tokens = Tokens(text)
        tags, n = tokens.labels(text, keys), len(tokens.start)
        if n < length:
            return
        places = np.flatnonzero(tags == BEGIN).tolist() + [n // 2]
        places += np.searchsorted(tokens.characters(tokens.start), [a for a, _ in names]).tolist()
        for a in sorted({max(0, min(n - length, i - length // 2)) for i in places}):
            yield tokens.features[a : a + length].ravel(), tags[a : a + length]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, tagged = [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                for features, tags in (*stretches(text, [], []), *stretches(*plant(text, random.Random(text)))):
                    found.append(features)
                    tagged.append(tags)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.int32())), pa.array(tagged, pa.list_(pa.int8()))], names=["features", "tags"]
            )

    chosen = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    spark = docs.sparkSession
    few = spark.createDataFrame([(r[0],) for r in chosen.collect()], "doc_id long")
    rows = docs.select("doc_id", "text").join(F.broadcast(few), "doc_id")  # max_rows ids at most
    found = rows.mapInArrow(windows, "features array<int>, tags array<tinyint>").toArrow()
    features = found["features"].combine_chunks().flatten().to_numpy().reshape(found.num_rows, length, -1) if found.num_rows else np.zeros((0, length, 9), np.int32)
    tags = found["tags"].combine_chunks().flatten().to_numpy().reshape(-1, length) if found.num_rows else np.zeros((0, length), np.int8)
    order = np.lexsort((*tags.T[:2], *features[:, :, 0].T))  # tasks may return in any order
    return fit(features[order], tags[order])


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """``doc_id`` and ``spans`` (array of kind, start, end) of every row of ``docs``.

    All spans of the fixed patterns are listed; a tagged span is added where it overlaps none
    of them. Places count characters and ends are exclusive. A null text has no spans;
    repeated rows repeat; an empty table gives no rows.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tagger)  # of fixed size
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def spans(text: str) -> list[dict]:
        known = pattern_spans(text)
        more = [s for s in shipped.value.spans(text) if all(s[2] <= a or b <= s[1] for _, a, b in known)]
        return [dict(zip(("kind", "start", "end"), s, strict=True)) for s in _ordered(known + more)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spans(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], names=["doc_id", "spans"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>")


def secret_digests(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Counts per fixed pattern, a digest of their spans, and all spans as one string, per row."""
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    of = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return find_secrets(docs, tagger).select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s.kind != "tagged")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
