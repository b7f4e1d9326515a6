import hashlib
import itertools
import os

import pytest
from tokenizers import Tokenizer

from staffwise.llm import token_counts as counting
from staffwise.llm.bpe import PIECES, UNITS, encode_texts, round_trip_digests, vocabulary

ODD = [
    "a  b\n\n c<|endoftext|> x",
    "<|endoftext|><|startoftext|>",
    "aaaaaaaaaaaaa bbb  ",
    "don't we'll 'S 'll",
    "日本語 テスト 🎉🎉 \x85\xa0x \x1c y z",
    "é ́a İK",
    "tab\t\tx\r\n y \n \n",
    "the" * 300,
    "= == === !!!! ------- 1234567 12 0000000",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(corpus):
    return corpus + list(enumerate(ODD, 1000))


def test_ids_and_decoded_text_equal_the_library(table, texts):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    found = {r.doc_id: r for r in round_trip_digests(table(texts), path("byte_bpe_50k.json")).collect()}
    for i, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), decoded)]
        assert [found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256] == [len(ids), *digests], text


def test_ids_decode_to_the_text(table, texts):
    pairs = vocabulary(path("byte_bpe_50k.json"))
    for row in encode_texts(table(texts), path("byte_bpe_50k.json")).collect():
        assert pairs.decode(row.ids) == (row.text or "")


def test_a_word_is_one_unit_whatever_sign_follows():
    assert UNITS.findall("word, word. (word)\nword") == ["word", ",", " word", ".", " (word)", "\nword"]


def test_no_piece_crosses_units():
    every = map("".join, itertools.product("asé7²_', \n\x1c\u0301日", repeat=4))
    letters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    signs = ("".join(f"{c},a{c}'s" for c in letters[k : k + 5000]) for k in range(0, len(letters), 5000))
    for text in itertools.chain(every, signs):
        assert [p for unit in UNITS.findall(text) for p in PIECES.findall(unit)] == PIECES.findall(text), ascii(text)


def test_counts_equal_the_library(table, texts, monkeypatch):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    found = {r.doc_id: r for r in counting.token_counts(table(texts), path("word_bpe_49k.json")).collect()}
    for i, text in texts:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        expected = (len((text or "").encode()), n, n > 2048)
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == expected, text


def test_stretches_lose_only_the_space_between_them():
    text = "ab cd  efghijklmnop q " * 5
    parts = list(counting.stretches(text, 8))
    assert " ".join(parts) == text
    assert len(parts) > 5
    assert list(counting.stretches("x" * 50, 8)) == ["x" * 50]


def test_empty_table(table):
    assert round_trip_digests(table([]), path("byte_bpe_50k.json")).count() == 0
    assert counting.token_counts(table([]), path("word_bpe_49k.json")).count() == 0


def test_documents_that_already_have_ids_are_refused(table):
    docs = table([(1, "a")]).selectExpr("*", "array(7) as IDs")
    with pytest.raises(ValueError, match="ids"):
        encode_texts(docs, "unused")
