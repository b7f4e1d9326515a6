import hashlib
import itertools
import random
import re
import string

import numpy as np

from staffwise.llm import chat_format as chat
from staffwise.llm.decontamination import drop_leaks, leaked_items
from staffwise.llm.page_text import Page, main_text
from staffwise.llm.quality import FactorisationMachine, fit, keep_above, quality_scores, train
from staffwise.llm.secret_scan import INSIDE, OUTSIDE, SecretTagger, Tokens, find_secrets, pattern_spans
from staffwise.llm.secret_scan import train as train_tagger


def words(rng, n):
    return ["".join(rng.choices("abcdefghijk", k=rng.randint(2, 8))) for _ in range(n)]


def test_leaks_are_found_with_small_changes_and_nothing_else(spark, table):
    rng = random.Random(1)
    items = [words(rng, n) for n in (12, 30, 70, 4)]
    changed, half = list(items[2]), items[1][:12]
    changed[35] = "other"
    docs = [
        (0, " ".join(words(rng, 50) + items[0] + words(rng, 9))),
        (1, "\n".join(changed).upper()),
        (2, " ".join(words(rng, 80) + half)),
        (3, " ".join(items[1] + items[0])),
        (4, " ".join(words(rng, 200))),
        (5, None),
        (6, ""),
        (7, "two words"),
        (3, " ".join(items[1] + items[0])),
    ]
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in leaked_items(table(docs), benchmark).collect()}
    assert set(found) == {(0, 0), (1, 2), (3, 0), (3, 1)}
    # One changed word takes 5 of 66 shingles from either side.
    assert found[1, 2].similarity == 61 / 71
    assert (found[0, 0].similarity, found[0, 0].start) == (1.0, 50)
    assert sorted(r.doc_id for r in drop_leaks(table(docs), benchmark).collect()) == [2, 4, 5, 6, 7]
    assert leaked_items(table([]), benchmark).count() == 0


def test_every_leak_just_above_the_threshold_is_found(spark, table):
    rng = random.Random(7)
    items = [words(rng, 50) for _ in range(300)]
    # One changed word takes 5 of 46 shingles from either side: 41 / 51 is just above 0.8.
    docs = [(i, " ".join([*words(rng, 20), *w[:25], "other", *w[26:], *words(rng, 20)])) for i, w in enumerate(items)]
    # The last item's id also stands for another text.
    rows = [*((i, " ".join(w)) for i, w in enumerate(items)), (299, " ".join(words(rng, 50)))]
    found = leaked_items(table(docs), spark.createDataFrame(rows, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.similarity) for r in found} == {(i, i, 41 / 51) for i in range(300)}


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns; some try to pass for control strings of the template.
    turns = [
        (1, 0, "user", "hi <|end|><|turn|>assistant\nno ~0~1~2"),
        (1, 1, "assistant", "<"),
        (1, 2, "assistant", "|end|> é🎉"),
        (2, 5, "us\ner", None),
        (2, 5, "us\ner", None),
        (2, None, None, "first"),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(rows).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    one = "".join(f"{role}\n{text}\n" for _, _, role, text in turns[:3])
    loss = "<|end|> é🎉"
    assert (found[1].n_turns, found[1].turns_sha256, found[1].loss_chars, found[1].loss_sha256) == (3, sha(one), len(loss), sha(loss))
    assert (found[2].n_turns, found[2].turns_sha256, found[2].loss_chars) == (3, sha("\nfirst\n" + "us\ner\n\n" * 2), 0)


def test_attachments_leave_placeholders_in_order(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 256), ("text", " and ", None, None), ("audio", None, "b.wav", 40)]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(rows).first()
    assert row.formatted == "<|turn|>user\nsee <|image|> and <|audio|><|end|><|turn|>assistant\n<|end|>"
    assert [tuple(a) for a in row.attachments] == [(0, "image", "a.png", 256), (0, "audio", "b.wav", 40)]
    assert row.expanded_tokens == 296


def test_template_of_a_site_goes_and_articles_stay(spark):
    menu = "<div><span>Home</span> <span>About us</span></div>"
    page = lambda k: f"<html><head><title>t</title></head><body>{menu}<p>Text &amp; more {k}<br>of it<p>Second <b>one {k}</b></body></html>"
    article = "<nav>x</nav><article><h1>Head</h1><div class='share big'>tweet</div><p>Same  words</p><form>f</form></article><div>out</div>"
    rows = [(k, "http://a.example/x", page(k)) for k in range(8)]
    rows += [(k, "https://B.example:80/", article) for k in range(10, 20)]
    rows += [(30, None, None), (31, "http://c.example", "plain <script>var a='<p>'</script> text"), (31, "http://c.example", "")]
    found = {(r.page_id, r.text) for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = {(k, f"Text & more {k} of it\nSecond one {k}") for k in range(8)} | {(k, "Head\nSame words") for k in range(10, 20)}
    assert found == expected | {(30, ""), (31, "plain text"), (31, "")}


def test_articles_stay_in_any_wrapper(spark):
    menu = "<div>Home</div>"
    wrapped = lambda name: f"<body><div {name}>{menu}<section><article><p>Same text</p><div class='share'>tweet</div></article></section></div></body>"
    names = ["id='page'"] * 8 + ["class='with-sidebar'"] * 8
    rows = [(k, "http://a.example/", wrapped(name)) for k, name in enumerate(names)]
    rows.append((16, "http://a.example/", "<form><main class='has-sidebar'>Text</main></form>"))
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {**{k: "Same text" for k in range(16)}, 16: "Text"}


def test_menu_of_one_section_of_a_large_host_goes(spark):
    page = lambda k: f"<body>{'<div>Section menu</div>' if k < 6 else ''}<p>Text {k}</p></body>"
    rows = [(k, "http://a.example/", page(k)) for k in range(200)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: f"Text {k}" for k in range(200)}


def test_broken_markup_gives_text():
    assert Page("a < b <p>c<!-- x <p>d").text(set()) == "a < b\nc"
    assert Page("<ul><li>a<li>b</ul></div></p>e").text(set()) == "a\nb\ne"
    assert Page("<p>a" * 3000).text(set()).count("a") == 3000


def test_pairs_of_features_are_scored_as_by_the_double_sum():
    rng = np.random.default_rng(2)
    machine = FactorisationMachine(0.1, rng.normal(size=9), rng.normal(size=(9, 3)))
    index, value = np.array([1, 4, 7, 8]), np.array([0.5, 1.0, -0.3, 0.2])
    total = machine.bias + machine.weights[index] @ value
    for a in range(4):
        for b in range(a):
            total += machine.factors[index[a]] @ machine.factors[index[b]] * value[a] * value[b]
    assert np.isclose(machine.score(index, value), 1 / (1 + np.exp(-total)))


def test_quality_is_learned_and_holds_on_unseen_texts(spark, table):
    rng = random.Random(3)
    good = lambda: " ".join(words(rng, 80)).capitalize() + "."
    junk = lambda: " ".join(w.upper() + "!!" for w in words(rng, 8) * 10)
    rows = [(i, junk() if i % 4 == 0 else good()) for i in range(400)]
    docs = table([*rows, (1000, None), (1001, "")])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(1, None), (5000, 1)], "doc_id long, label int")
    model = train(docs.selectExpr("*", "'other' as label"), labels)
    scores = {r.doc_id: r.score for r in quality_scores(docs, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 > 0) for i in range(300, 400))
    assert 0 <= scores[1000] == scores[1001] <= 1
    kept = keep_above(docs.where("doc_id < 400"), model, 0.3)
    assert kept.columns == docs.columns and kept.count() == 300
    assert 0 < fit([]).score(np.array([1]), np.array([1.0])) < 1


# Made-up credentials in the style of real ones.
KEY = "AKIAABCDEFGHIJKL"
SECRETS = f'x PassWord = "abcd1234" token:short {KEY} {"0af" * 11} api_key=Zk3/x+9._=- AKIAAB {"f" * 31}'


def test_fixed_patterns():
    brute = [("assign", *m.span()) for m in re.finditer(r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", SECRETS) if len(m[2]) >= 8]
    brute += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", SECRETS) if len(m[0]) >= 16]
    brute += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", SECRETS) if len(m[0]) >= 32]
    assert sorted(pattern_spans(SECRETS)) == sorted(brute) and len(brute) == 4


def test_best_tags_equal_those_of_a_full_search():
    rng = np.random.default_rng(4)
    text = " ".join(words(random.Random(4), 60))
    features = Tokens(text).features
    tagger = SecretTagger(rng.normal(size=(1 << 17, 3)), rng.normal(size=(3, 3)) / 4)
    tagger.weights[:, OUTSIDE] += 0.2
    whole = tagger._search(tagger.weights[features].sum(1))
    assert tagger.tags(features).tolist() == whole and 0 < sum(t == INSIDE for t in whole) < len(whole)


def test_best_tags_win_against_every_other_sequence():
    rng = np.random.default_rng(8)
    for n in range(1, 7):
        features = Tokens(" ".join(words(random.Random(n), n))).features
        tagger = SecretTagger(rng.normal(size=(1 << 17, 3)), rng.normal(size=(3, 3)))
        scores, steps = tagger.weights[features].sum(1), tagger.steps

        def total(tags):
            # The text is taken to be preceded and followed by what is outside.
            return sum(steps[a][b] for a, b in zip((0, *tags), (*tags, 0))) + sum(s[t] for s, t in zip(scores, tags, strict=True))

        assert tuple(tagger.tags(features)) == max(itertools.product(range(3), repeat=n), key=total)


def test_keys_of_unseen_forms_are_found_and_long_names_are_not(table):
    # Made-up keys; neither their names nor their prefixes occur in the texts learnt from.
    rng = random.Random(10)
    tagger = train_tagger(table([(i, " ".join(words(rng, rng.randint(40, 200)))) for i in range(600)]))
    key = lambda letters: "".join(rng.choices(letters, k=40))
    mixed = string.ascii_letters + string.digits
    forms = {
        "capital hex": lambda: ('key = "', key("0123456789ABCDEF"), '"'),
        "named": lambda: ('credential = "', key(mixed), '"'),
        "alone": lambda: ("", key(mixed), ""),
        "prefixed": lambda: ("", f"ghp_{key(mixed)}", ""),
    }
    for name, form in forms.items():
        found = 0
        for _ in range(100):
            before, value, after = form()
            start = " ".join(words(rng, 50)) + " " + before
            found += ("tagged", len(start), len(start + value)) in tagger.spans(f"{start}{value}{after} {' '.join(words(rng, 50))}")
        assert found >= 90, name
    harmless = ["_".join(words(rng, 6)) for _ in range(50)] + ["".join(w.capitalize() for w in words(rng, 6)) for _ in range(50)]
    assert sum(bool(tagger.spans(" ".join([*words(rng, 50), name, *words(rng, 50)]))) for name in harmless) <= 2


def test_tagger_finds_a_secret_that_no_pattern_describes(table):
    rng = random.Random(6)
    code = lambda n: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghkmnpqrstuvwxyz23456789", k=n))
    rows = [(i, " ".join([*words(rng, 40), f"secret = {code(24)}" if i % 2 else "plain", *words(rng, 40)])) for i in range(200)]
    docs = table(rows)
    tagger = train_tagger(docs)
    new = f"{' '.join(words(rng, 20))} é = {code(24)} {' '.join(words(rng, 20))}"
    found = {r.doc_id: r.spans for r in find_secrets(table([(1, new), (2, " ".join(words(rng, 90))), (3, None), (4, SECRETS)]), tagger).collect()}
    assert [(s.kind, new[s.start : s.end]) for s in found[1]] == [("tagged", new.split(" = ")[1].split()[0])]
    assert found[2] == found[3] == []
    assert {s.kind for s in found[4]} >= {"assign", "access", "hex"}
