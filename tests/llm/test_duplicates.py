import hashlib
import random
import re

from staffwise.llm.components import components
from staffwise.llm.exact_dedup import DigestIndex, drop_exact_copies
from staffwise.llm.near_dedup import near_duplicates
from staffwise.llm.substring_dedup import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_exact_copies_keep_the_largest_id(spark, table, corpus):
    rows = {r.doc_id: r for r in DigestIndex(spark).add(table(corpus)).collect()}
    assert len(rows) == len(corpus)
    for i, text in corpus:
        same = [j for j, other in corpus if (other or "") == (text or "")]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected = (max(same), len(same), i == max(same), digest)
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept, rows[i].text_sha256) == expected


def test_a_later_batch_meets_the_index(spark, table):
    index = DigestIndex(spark)
    index.add(table([(1, "a"), (2, "a"), (3, "b")])).collect()
    found = index.add(table([(10, "a"), (11, "c"), (12, None), (13, "")])).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in found} == {(10, 2, False), (11, 11, True), (12, 13, False), (13, 13, True)}
    assert index.read().count() == 4


def test_a_repeated_batch_gets_the_same_answer(spark, table):
    index, batch = DigestIndex(spark), table([(1, "a"), (2, "a"), (3, "b"), (3, "b"), (None, "c"), (None, None)])
    first = sorted(index.add(batch).collect(), key=str)
    assert sorted(index.add(batch).collect(), key=str) == first
    for _ in range(2):
        assert sorted(r.text or "" for r in drop_exact_copies(batch, index).collect()) == ["", "a", "b", "c"]
    assert [r.doc_id for r in drop_exact_copies(table([(9, "a"), (8, "d")]), index).collect()] == [8]
    assert index.read().count() == 5


def test_loads_from_large_to_small_ids_equal_one_load(spark, table, corpus):
    whole = sorted(DigestIndex(spark).add(table(corpus)).collect())
    ids = sorted(i for i, _ in corpus)
    cuts = [ids[2 * len(ids) // 3], ids[len(ids) // 3]]
    loads = [
        table([r for r in corpus if r[0] > cuts[0]]),
        table([r for r in corpus if cuts[1] < r[0] <= cuts[0]]),
        table([r for r in corpus if r[0] <= cuts[1]]),
        table([]),
    ]
    assert sorted(DigestIndex(spark).add_all(loads).collect()) == whole


def test_columns_of_any_name_survive(table):
    docs = table([(1, "a"), (2, "a")]).selectExpr("*", "'x' as copy", "'y' as row", "'z' as digest", "'w' as keep_id")
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns and [tuple(r)[-4:] for r in left.collect()] == [("x", "y", "z", "w")]


def test_dropping_exact_copies_leaves_one_row_per_text(table):
    left = drop_exact_copies(table([(1, "a"), (2, "a"), (2, "a"), (3, None), (4, "b")]))
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4]
    assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_texts_without_an_id_or_with_the_same_one_all_stay(table):
    rows = [(None, "a"), (None, "b"), (None, "b"), (1, "c"), (1, "d"), (2, "c"), (None, "d"), (3, "e"), (3, "f")]
    left = drop_exact_copies(table(rows)).collect()
    assert sorted((r.text, r.doc_id) for r in left) == [("a", None), ("b", None), ("c", 2), ("d", 1), ("e", 3), ("f", 3)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 150)] + [(7, 5), (5, 6), (3, 3)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 150)}, 5: 5, 6: 5, 7: 5}


def brute_components(corpus, size, percent):
    sets = {}
    for i, text in corpus:
        words = WORD.findall(fold(text or ""))
        n = min(size, max(1, len(words)))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_near_duplicates_match_all_pairs_by_brute_force(table, corpus):
    found = near_duplicates(table(corpus), words=4, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_components(corpus, 4, 80)


def test_near_duplicates_of_repeated_and_unnamed_rows(table):
    text = "a b c d e f g h i j"
    found = near_duplicates(table([(5, text), (5, text), (4, text), (None, text), (6, "")])).collect()
    expected = [(None, None, True), (4, 4, True), (5, 4, False), (5, 4, False), (6, 6, True)]
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in found), key=lambda r: r[0] or 0) == expected
    assert near_duplicates(table([])).count() == 0


def brute_repeats(corpus, window):
    words = {i: WORD.findall(text or "") for i, text in corpus}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    for i, found in words.items():
        gone = set()
        for k in range(len(found) - window + 1):
            if first[tuple(found[k : k + window])] < i:
                gone.update(range(k, k + window))
        kept = " ".join(w for k, w in enumerate(found) if k not in gone)
        yield i, len(found), len(gone), kept


def test_repeats_match_every_window_by_brute_force(table, corpus):
    for window in (50, 7):
        found = remove_repeats(table(corpus), window=window).collect()
        expected = set(brute_repeats(corpus, window))
        assert {(r.doc_id, r.n_words, r.n_removed, r.kept) for r in found} == expected
        assert any(gone for _, _, gone, _ in expected)
    digests = remove_repeats(table(corpus), digest=True).collect()
    expected = {(i, hashlib.sha256(kept.encode()).hexdigest()) for i, _, _, kept in brute_repeats(corpus, 50)}
    assert {(r.doc_id, r.kept) for r in digests} == expected


def test_repeats_of_repeated_and_unnamed_rows(table):
    text = " ".join(map(str, range(60)))
    found = remove_repeats(table([(5, text), (5, text), (4, text), (None, text)])).collect()
    assert sorted(((r.doc_id or 0, r.n_removed) for r in found)) == [(0, 0), (4, 0), (5, 60), (5, 60)]
    assert remove_repeats(table([])).count() == 0


def test_large_group_around_the_threshold_matches_brute_force(table):
    # Made-up copies of one text with two to eight words replaced: most pairs lie around 80 percent.
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(40)]
    base, texts = rng.choices(vocabulary, k=120), []
    for n in range(500):
        copy = list(base)
        for _ in range(rng.randint(2, 8)):
            copy[rng.randrange(120)] = rng.choice(vocabulary)
        texts.append((n, " ".join(copy)))
    found = near_duplicates(table(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_components(texts, 5, 80)
