"""Token ids of texts encoded in parts, against the tokenizers library."""

import os
import random

import pytest

from tunedeck.llm.joined_bpe import Vocabulary, encode_texts, halves, join_all

PARTS = ["'", "s", "re", "l", "ll", "v", " ", "  ", "\n", "a", "the", "1", "22", "!", "日本", "語",
         "<|endoftext|>", "é", "'re", " ", "\U0001f642", "-", "=", "ing", "ࡰ"]


@pytest.fixture(scope="module")
def source():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        return file.read()


@pytest.fixture(scope="module")
def library(source):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(source)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_joined_parts_equal_the_whole(source, library):
    vocabulary, rng = Vocabulary(source), random.Random(4)
    for _ in range(4000):
        own = rng.sample(PARTS, rng.choice([1, 2, 3, 6, 12]))
        text = "".join(rng.choice(own) for _ in range(rng.randrange(2, rng.choice([12, 60, 200]))))
        cut = halves(text, rng.choice([3, 7, 20, 40]), vocabulary.special)
        ids = join_all([vocabulary.encode(part) for part in cut], vocabulary)
        assert "".join(cut) == text == vocabulary.decode(ids)
        assert ids.tolist() == library(text), text


def test_every_letter_and_digit(source, library):
    vocabulary = Vocabulary(source)
    for first in range(0, 0x110000, 64):
        letters = [chr(c) for c in range(first, first + 64) if not 0xD800 <= c < 0xE000]
        text = "".join(f"a{c}'s{c}1 {c}" for c in letters)
        assert vocabulary.encode(text).tolist() == library(text), hex(first)


def test_whole_tables(spark, source, library):
    rng = random.Random(6)
    texts = [None, "", " ", "short", " " * 200_001, "ab" * 100_000, "日本語" * 50_000]
    texts += ["".join(rng.choice(PARTS) for _ in range(rng.randrange(3000))) for _ in range(30)]
    rows = [*enumerate(texts), (None, texts[-1]), (3, texts[-2]), (3, texts[-2])]
    docs = spark.createDataFrame([(i, t, "k", "i") for i, t in rows], "doc_id long, text string, key string, ids string")
    got = encode_texts(docs.repartition(3), source, part_chars=500).collect()
    assert sorted(((r.doc_id, r.ids) for r in got), key=repr) == sorted(
        ((i, library(t or "")) for i, t in rows), key=repr)
    assert encode_texts(docs.limit(0), source).collect() == []
