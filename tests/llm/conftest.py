import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def table(spark):
    """Builds a table of documents from (id, text) pairs."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in rows], SCHEMA).repartition(3)

    return build


@pytest.fixture(scope="session")
def corpus():
    """Made-up texts: unique ones, exact and near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(900)]
    words = lambda n: rng.choices(vocabulary, k=n)
    texts = [" ".join(words(rng.randint(1, 400))) for _ in range(40)]
    base = words(160)
    for edits in [0, 0, 1, 2, 3, 4, 5, 6, 8, 10, 12, 20] * 2:
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append("  ".join(copy) + "\n")
    passage = words(70)
    for k in (49, 50, 51, 70, 70):
        texts.append(" ".join(words(30) + passage[:k] + words(25)))
    texts.append(" ".join(passage + words(3) + passage))
    texts += ["same words here now " * 60, "same words here now " * 60, "Same Words here now " * 30]
    texts += ["", None, "   \n\t ", "one", "One", "two words", "é è x\x1cy z", "a" * 5000, " ".join(words(9000))]
    rng.shuffle(texts)
    return list(enumerate(texts))
