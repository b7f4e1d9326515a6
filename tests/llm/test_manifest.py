"""The manifest against a plain tree over all rows."""

from hashlib import sha256

import pytest

from staffwise.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _rise(nodes):
    """Root of a tree of three, and the siblings of every leaf on each level, with its place."""
    nodes = list(nodes)
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for way, k in zip(ways, at):
            run = runs[k // 3]
            way.append((run[: k % 3], run[k % 3 + 1 :]))
        nodes, at = [_hash(*run) for run in runs], [k // 3 for k in at]
    return nodes[0], ways


def _expected(rows, copy):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))) for s in sources}
    built = {s: _rise(map(_leaf, t)) for s, t in trees.items()}
    root, tops = _rise(built[s][0] for s in sources)
    out = []
    for s, top in zip(sources, tops):
        for row, way in zip(trees[s], built[s][1]):
            siblings = [(a, b) for a, b in way + top]
            folded = _leaf(copy[row]) if copy[row] else None
            for a, b in siblings if folded else ():
                folded = _hash(*a, folded, *b)
            proof = _hash(*(x for a, b in siblings for x in a + b))
            out.append((row[0], _leaf(row), built[s][0], root, proof, folded, folded == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("page_levels", [1, 2, 6])
def test_manifest_equals_plain_tree(spark, page_levels):
    rows = [(i, ["web", "é", None, "", "only"][0 if i % 3 else i % 4], "en", None if i % 7 == 0 else i, f"line\n{i}" if i % 5 else None) for i in range(70)]
    rows += [(900, "only", None, 0, ""), (901, "x,y*z", "de", 1, "a" * 9000)]
    copy = {r: (*r[:4], r[4].replace("\n", "")) if r[4] and r[0] % 2 else r for r in rows}
    copy[rows[3]] = None  # missing from the copy
    recorded = manifest.record(spark.createDataFrame(rows, SCHEMA).repartition(5), levels=page_levels)
    theirs = spark.createDataFrame([r for r in copy.values() if r], SCHEMA)
    got = sorted((tuple(r) for r in recorded.verify(theirs).collect()), key=repr)
    assert got == _expected(rows, copy)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a", "en", 1, "x")] * 5 + [(None, None, None, None, None)] * 2 + [(None, "a", "en", 1, "y"), (1, "a", "en", 1, "other")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = manifest.record(df).verify(df.withColumn("extra", df.text)).collect()
    assert sorted(tuple(r) for r in out if r.doc_id) == [t for t in _expected(rows, {r: r for r in rows}) if t[0]]
    assert len(out) == 9 and all(r.verified for r in out)


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    (row,) = manifest.record(spark.createDataFrame([(7, "s", "en", 1, "t")], SCHEMA)).verify(spark.createDataFrame([], SCHEMA)).collect()
    assert row.leaf == row.subroot == row.root == _leaf((7, "s", "en", 1, "t"))
    assert row.proof_sha256 == _hash() and row.folded_root is None and not row.verified
    empty = spark.createDataFrame([], SCHEMA)
    assert manifest.record(empty).verify(empty).count() == 0
