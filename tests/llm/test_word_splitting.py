"""Splitting texts into BPE words, against the tiktoken library."""

import os
import random

import pyarrow as pa
import pytest

from tunedeck.llm.byte_bpe import SPLIT_PATTERN, load_ranks, split_words

PARTS = ["'", "s", "re", "r", "l", "ll", "v", "ve", " ", "  ", "\n", " ", "a", "1", "!", "日", "'s", "T", "'t", "ࡰ"]


@pytest.fixture(scope="module")
def library():
    import tiktoken
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def assert_same_ids(texts, library):
    words, firsts = split_words(pa.array(texts, pa.string()))
    words = words.to_pylist()
    for i, text in enumerate(texts):
        own = words[firsts[i]:firsts[i + 1]]
        assert "".join(own) == (text or "")
        assert [x for word in own for x in library(word)] == library(text or ""), (text, own)


def test_random_texts(library):
    rng = random.Random(2)
    for _ in range(1000):
        assert_same_ids(["".join(rng.choice(PARTS) for _ in range(rng.randrange(12))) for _ in range(20)] + [None, ""],
                        library)
    assert_same_ids([], library)


def test_every_character(library):
    for first in range(0, 0x110000, 4096):
        assert_same_ids([f"a{c}'s{c}1 {c} 1{c}.{c}" for c in map(chr, range(first, first + 4096))
                         if not 0xD800 <= ord(c) < 0xE000], library)
