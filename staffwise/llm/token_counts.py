"""Token counts of whole texts, without keeping any token.

White space never lies inside a token of the vocabularies served here, so the counts of
the pieces of a text add up. Texts are cut at white space, each distinct piece is encoded
once per worker, and pieces go to the tokenizer in batches of about equal size in bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longest stretch of text that is cut into pieces at once, in characters.
STRETCH = 1 << 20
#: Bytes that go to the tokenizer in one batch.
BATCH_BYTES = 1 << 18
#: Distinct pieces a worker remembers before it starts anew.
REMEMBERED = 600_000


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """Cut ``text`` at spaces into stretches of about ``size`` characters, losing nothing but the space."""
    start = 0
    while len(text) - start > size:
        cut = text.rfind(" ", start + 1, start + size)
        if cut < 0:
            cut = text.find(" ", start + size)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut + 1
    yield text[start:] if start else text


class PieceLengths:
    """Tokens per piece of text, for pieces between white space."""

    def __init__(self, path: str) -> None:
        if path.endswith(".model"):
            raise ValueError("pieces between white space add up for .json vocabularies only")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.seen: dict[str, int] = {}

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces not seen yet, in batches balanced by bytes."""
        batch, size = [], 0
        for piece in pieces:
            batch.append(piece)
            size += len(piece)
            if size >= BATCH_BYTES:
                self._encode(batch)
                batch, size = [], 0
        self._encode(batch)

    def _encode(self, batch: list[str]) -> None:
        encoded = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        self.seen.update(zip(batch, map(len, encoded), strict=True))

    def count(self, text: str) -> int:
        total = 0
        for stretch in stretches(text):
            pieces = stretch.replace("\n", " ").split(" ")
            if missing := set(pieces).difference(self.seen):
                if len(self.seen) + len(missing) > REMEMBERED:
                    self.seen.clear()
                    missing = set(pieces)
                self.learn(missing)
            total += sum(map(self.seen.__getitem__, pieces))
        return total


@lru_cache(maxsize=2)
def _lengths(path: str) -> PieceLengths:
    return PieceLengths(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of each row of ``docs``.

    ``tokenizer`` is the path of a vocabulary whose tokens hold no white space. No begin,
    end or padding tokens are added and nothing is truncated. A null text counts as empty,
    with no bytes and no tokens; repeated rows repeat; an empty table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths(tokenizer)
        for batch in batches:
            tokens = [lengths.count(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.int64())], names=["key", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct("doc_id", F.octet_length(text).cast("long").alias("n_bytes")).alias("key"), text.alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, n_tokens long"
    return rows.mapInArrow(count, schema).select("key.*", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
