"""Byte-pair encoding to exact ids, and back, by dynamic programming over prefixes.

The encoding of every prefix of a piece of text ends in one certain token. It is the token
that ends at that place and agrees with the last token of the prefix before it: encoding the
two side by side would not merge across their border. Storing that token for every prefix and
following the stored tokens back from the end gives the ids, with no merge ever replayed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's text is cut into pieces that never share a token.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space with the word after it, or the signs that follow a word. No piece crosses from letters or digits into
#: white space or an ASCII sign, so a word is the same unit whatever sign follows it.
UNITS = re.compile(r"[\t-\r ]*[^\W_]++(?=[\t-\r !-/:-@\[-`{-~]|\Z)|[\t-\r ]*[^\t-\r ]+|[\t-\r ]+")
#: Distinct units, and distinct pairs of tokens, a worker remembers before it starts anew.
REMEMBERED = 150_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class BytePairs:
    """One vocabulary: encodes text to ids and decodes ids to text."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model, letters = described["model"], byte_letters()
        as_bytes = lambda token: bytes(map(letters.__getitem__, token))
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.token_bytes = {i: as_bytes(t) for t, i in ids.items() if t not in self.special}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.written_bytes = {str(i): content for i, content in self.token_bytes.items()}
        # Merges in order; the earlier one wins wherever two could apply.
        self.rank: dict[tuple[int, int], int] = {}
        made_of: dict[int, tuple[int, int, int]] = {}
        for order, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, whole = ids[left], ids[right], ids[left + right]
            self.rank.setdefault((a, b), order)
            made_of.setdefault(whole, (a, b, order))
        self.left_edge: dict[int, list[tuple[int, float]]] = {}
        self.right_edge: dict[int, list[tuple[int, float]]] = {}
        self.matches = ahocorasick.Automaton()
        for token, content in self.token_bytes.items():
            if len(content) == 1 or token in made_of:
                self.left_edge[token] = self._edge(token, 0, made_of)
                self.right_edge[token] = self._edge(token, 1, made_of)
                self.matches.add_word(content.decode("latin-1"), (len(content), token))
        self.matches.make_automaton()
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.unit_ids = Memo(self._unit)
        self.unit_bytes = {str(i): self.token_bytes[i] for i in self.special.values()}
        self.agreed: dict[int, bool] = {}

    @staticmethod
    def _edge(token: int, side: int, made_of: dict) -> list[tuple[int, float]]:
        """The parts at one edge of a token, smallest first, each with the merge that ends it."""
        parts, ends = [], float("inf")
        while True:
            parts.append((token, ends))
            if token not in made_of:
                return parts[::-1]
            ends = made_of[token][2]
            token = made_of[token][side]

    def agree(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay apart while their text is merged.

        Follow the parts that touch the border through time. They merge with each other
        if that merge comes before the one which takes either of them into its own token;
        where one merge would apply twice, the leftmost place comes first.
        """
        a, b, i, j = self.right_edge[left], self.left_edge[right], 0, 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            across = self.rank.get((x, y))
            if across is not None and across < x_ends and across <= y_ends:
                return False
            if x_ends == y_ends == float("inf"):
                return True
            if x_ends <= y_ends:
                i += 1
            if y_ends <= x_ends:
                j += 1

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece of text."""
        last, starts = [-1] * (len(piece) + 1), [0] * (len(piece) + 1)  # by length of the prefix
        agreed, agree = self.agreed, self.agree
        for at, (length, token) in self.matches.iter(piece.decode("latin-1")):
            end = at + 1
            if last[end] >= 0:
                continue
            if start := end - length:
                pair = last[start] << 32 | token
                if (fits := agreed.get(pair)) is None:
                    fits = agreed[pair] = agree(last[start], token)
                if not fits:
                    continue
            last[end], starts[end] = token, start
        if len(agreed) > REMEMBERED:
            agreed.clear()
        ids, end = [], len(piece)
        while end:
            ids.append(last[end])
            end = starts[end]
        return ids[::-1]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; the strings of special tokens become those tokens."""
        return [int(i) for i in self.written_ids(text).split(",") if i]

    def written_ids(self, text: str) -> str:
        """The ids of a whole text as decimal numbers joined by commas."""
        return ",".join(self.units(text))

    def units(self, text: str) -> list[str]:
        """The ids of a whole text, joined by commas within each unit."""
        ids: list[str] = []
        for k, part in enumerate(self.cut.split(text) if self.cut else [text]):
            if k % 2:
                ids.append(str(self.special[part]))
            elif part:
                ids += map(self.unit_ids.__getitem__, UNITS.findall(part))
        return ids

    def read_units(self, units: list[str]) -> str:
        """The text that the ids of :meth:`units` decode to."""
        return b"".join(map(self.unit_bytes.__getitem__, units)).decode("utf-8", "replace")

    def forget(self) -> None:
        """Start anew once too much is remembered; called between texts."""
        if len(self.unit_ids) > REMEMBERED:
            self.unit_ids.clear()
            self.unit_bytes.clear()
            self.unit_bytes |= {str(i): self.token_bytes[i] for i in self.special.values()}

    def _unit(self, unit: str) -> str:
        ids = ",".join([str(i) for piece in PIECES.findall(unit) for i in self.encode_piece(piece.encode())])
        self.unit_bytes[ids] = b"".join(map(self.written_bytes.__getitem__, ids.split(",")))
        return ids


class Memo(dict):
    """Remembers what ``make`` gives for each key."""

    def __init__(self, make: Callable[[str], str]) -> None:
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> str:
        self[key] = made = self.make(key)
        return made


@lru_cache(maxsize=2)
def vocabulary(path: str) -> BytePairs:
    """The vocabulary at ``path``, read once per worker."""
    return BytePairs(path)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with a column ``ids``: the exact ids of each whole text (null text: none).

    Repeated rows repeat and an empty table gives no rows. A table that already has such a column is refused.
    """
    if "ids" in map(str.lower, docs.columns):
        raise ValueError("the documents already have a column 'ids'")

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        pairs = vocabulary(tokenizer)
        pairs.forget()
        joined = (pairs.written_ids(text or "") for text in texts)
        return pd.Series([np.array(found.split(","), np.int32) if found else [] for found in joined])

    return docs.withColumn("ids", ids("text"))


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every whole text and return digests of both results.

    One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by commas) and ``decoded_sha256``. A null text counts as empty and has no ids.
    """

    def digest(text: str) -> tuple[int, str, str]:
        pairs = vocabulary(tokenizer)
        pairs.forget()
        units = pairs.units(text)
        ids, decoded = ",".join(units), pairs.read_units(units)
        n_tokens = ids.count(",") + 1 if ids else 0
        return n_tokens, sha256(ids.encode()).hexdigest(), sha256(decoded.encode()).hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [digest(text.as_py() or "") for text in batch.column(1)]
            n, ids, decoded = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(digests, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
