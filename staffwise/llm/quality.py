"""Text quality, scored by a factorisation machine.

A text is described by its hashed words, by bands of structure statistics (shares of
capitals, digits and symbols, repeated words and lines, lengths) and by metadata the
caller names. Every pair of features has a weight of low rank, so the score needs one pass
over a text's features: the sum over pairs is half of (squared sum - sum of squares).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.rolling import WordRuns

#: Hashed words, and after them the bands of each statistic.
WORDS = 1 << 16
BANDS = 16
STATISTICS = 10
METADATA = 4
FEATURES = WORDS + BANDS * (STATISTICS + METADATA)

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _band(share: float) -> int:
    """Band of a share between 0 and 1, finer near 0."""
    return min(BANDS - 1, int(BANDS * max(0.0, share) ** 0.5))


def features(text: str | None, metadata: tuple[float | None, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one whole text; metadata are amounts, banded by size."""
    runs = WordRuns(text, fold_case=True)
    words, counts = np.unique((runs.hashes(1) >> np.uint64(48)).astype(np.int32), return_counts=True)
    weight = 1 + np.log(counts)
    weight /= max(1.0, np.sqrt((weight**2).sum()))

    raw = np.bincount(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    size, letters = max(1, raw.sum()), max(1, raw[_LETTER].sum())
    lines = [line for line in (text or "").split("\n") if line.strip()]
    symbols = size - raw[_LETTER].sum() - raw[_DIGIT].sum() - raw[_SPACE].sum()
    n = len(runs)
    pairs = runs.hashes(2)
    shares = (
        raw[_CAPITAL].sum() / letters,
        raw[_DIGIT].sum() / size,
        symbols / size,
        symbols / max(1, n) / 4,
        raw[_SPACE].sum() / size,
        1 - len(words) / max(1, n),
        1 - len(np.unique(pairs)) / max(1, len(pairs)),
        1 - len(set(lines)) / max(1, len(lines)),
        min(1.0, size / max(1, n) / 40),
        min(1.0, np.log1p(n) / 16),
    )
    bands = [WORDS + BANDS * k + _band(share) for k, share in enumerate(shares)]
    for k, amount in enumerate(metadata[:METADATA], STATISTICS):
        if amount is not None:
            bands.append(WORDS + BANDS * k + min(BANDS - 1, int(np.log2(1 + abs(amount)))))
    return np.concatenate((words, np.array(bands, np.int32))), np.concatenate((weight, np.full(len(bands), 0.3)))


@dataclass
class FactorisationMachine:
    """Bias, a weight per feature, and a vector per feature for the pairs."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        """Probability of good quality, between 0 and 1."""
        part = self.factors[index] * value[:, None]
        pairs = 0.5 * float((part.sum(0) ** 2).sum() - (part**2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + float(self.weights[index] @ value) + pairs, -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], rank: int = 8, passes: int = 4, seed: int = 7) -> FactorisationMachine:
    """Fit by gradient steps with per-weight step sizes; both labels weigh the same in total."""
    rng = np.random.default_rng(seed)
    weights, factors = np.zeros(FEATURES), rng.normal(0, 0.02, (FEATURES, rank))
    bias, seen_w, seen_f = 0.0, np.full(FEATURES, 1e-4), np.full((FEATURES, rank), 1e-4)
    labels = np.array([y for *_, y in rows], float)
    share = labels.mean() if len(rows) else 0.5
    if share in (0.0, 1.0) or not rows:
        return FactorisationMachine(4.0 * (2 * share - 1), weights, factors)
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    for _ in range(passes):
        for batch in np.array_split(rng.permutation(len(rows)), -(-len(rows) // 64)):
            index = np.concatenate([rows[i][0] for i in batch])
            value = np.concatenate([rows[i][1] for i in batch])
            starts = np.cumsum([0] + [len(rows[i][0]) for i in batch[:-1]])
            row = np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch])
            part = factors[index] * value[:, None]
            total = np.add.reduceat(part, starts)
            pairs = 0.5 * ((total**2).sum(1) - np.add.reduceat((part**2).sum(1), starts))
            margin = bias + np.add.reduceat(weights[index] * value, starts) + pairs
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]) * importance[batch]
            bias -= 0.05 * error.mean()
            slope = error[row] * value
            used, where = np.unique(index, return_inverse=True)
            step_w = np.bincount(where, slope, len(used)) + 1e-4 * weights[used]
            step_f = np.zeros((len(used), rank))
            np.add.at(step_f, where, slope[:, None] * (total[row] - part))
            seen_w[used] += step_w**2
            seen_f[used] += step_f**2
            weights[used] -= 0.1 * step_w / np.sqrt(seen_w[used])
            factors[used] -= 0.02 * step_f / np.sqrt(seen_f[used])
    return FactorisationMachine(bias, weights, factors)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 5000, metadata: tuple[str, ...] = ()) -> FactorisationMachine:
    """Fit on at most ``max_rows`` documents that have a row (``doc_id``, ``label`` 0 or 1) in ``labels``.

    Rows are taken in the order of a hash of their id, so the same tables give the same
    model. Null labels are left out. With one label only, every score is alike.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            found = [features(r["text"], tuple(r[m] for m in metadata)) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([i.astype(np.int32) for i, _ in found], pa.list_(pa.int32())),
                    pa.array([v.astype(np.float32) for _, v in found], pa.list_(pa.float32())),
                    pa.array([int(r["label"]) for r in rows], pa.int32()),
                ],
                names=["index", "value", "label"],
            )

    known = labels.where("doc_id is not null and label is not null").select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows).collect()
    few = docs.sparkSession.createDataFrame(chosen, "doc_id long, label int")
    # Columns of the documents that aren't used go first: one may be called ``label`` too.
    rows = docs.select("doc_id", "text", *metadata).join(F.broadcast(few), "doc_id").select("text", "label", *metadata)  # max_rows at most
    table = rows.mapInArrow(described, "index array<int>, value array<float>, label int").toArrow()
    found = zip(table["index"], table["value"], table["label"].to_pylist(), strict=True)
    rows = [(i.values.to_numpy(), v.values.to_numpy().astype(float), y) for i, v, y in found]
    # Tasks may return in any order; training must not depend on it.
    return fit(sorted(rows, key=lambda r: (r[2], len(r[0]), r[0].tobytes(), r[1].tobytes())))


def quality_scores(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``; a null text scores as an empty one.

    Repeated rows repeat and an empty table gives no rows. A null metadata value is left out.
    """
    bias, weights, factors = model.bias, model.weights.astype(np.float32), model.factors.astype(np.float32)
    shipped = docs.sparkSession.sparkContext.broadcast((bias, weights, factors))  # of fixed size

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = FactorisationMachine(*shipped.value)
        for batch in batches:
            more = list(zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)) or [()] * len(batch)
            scores = [machine.score(*features(t.as_py(), m)) for t, m in zip(batch.column(1), more, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = docs.select("doc_id", "text", *metadata)
    return rows.mapInArrow(scored, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def keep_above(docs: DataFrame, model: FactorisationMachine, least: float, metadata: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``docs``, all columns as they are, whose text scores ``least`` or more."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, more = batch.column("text"), [batch.column(m).to_pylist() for m in metadata]
            rows = [features(t.as_py(), tuple(m[k] for m in more)) for k, t in enumerate(texts)]
            yield batch.filter(pa.array([shipped.value.score(*row) >= least for row in rows], pa.bool_()))

    return docs.mapInArrow(chosen, docs.schema)
