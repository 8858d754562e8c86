"""BPE of long texts in parallel: parts are encoded apart, then joined exactly."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import sha256_hex, whole_text

#: Splits a text into the words within which tokens are merged.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: Texts with more code points than this are encoded in parts.
PART_CHARS = 1 << 15


def _byte_letters() -> dict[str, int]:
    """Vocabulary files write each byte as a letter: printable Latin-1
    characters stand for themselves, all other bytes for U+0100 onwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level BPE vocabulary, from the text of its JSON file.

    Ids must rise in the order of merges, as in every trained vocabulary, so
    that they rank the merges.
    """

    def __init__(self, source: str):
        import tiktoken
        known, letters = json.loads(source), _byte_letters()
        self.ranks = {bytes(letters[c] for c in word): i for word, i in known["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in known["added_tokens"]}
        self.ranks = {word: i for word, i in self.ranks.items() if i not in self.special.values()}
        self.words = {i: word for word, i in self.ranks.items()}
        self.words |= {i: text.encode() for text, i in self.special.items()}
        self._bpe = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks,
                                      special_tokens=self.special)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; special tokens in it count as such."""
        return self._bpe.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.words.__getitem__, ids.tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def _vocabulary(source: str) -> Vocabulary:
    """Workers build a vocabulary once, not in every task."""
    return Vocabulary(source)


def halves(text: str, limit: int, special: Iterable[str] = ()) -> list[str]:
    """``text`` in parts of at most about ``limit`` code points, by halving.
    No cut falls inside a special token."""
    if len(text) <= limit:
        return [text]
    middle = len(text) // 2
    for token in special:
        at = text.find(token, max(middle - len(token) + 1, 0), middle + len(token) - 1)
        middle = at if 0 <= at < middle else middle
    if not middle:
        return [text]
    return halves(text[:middle], limit, special) + halves(text[middle:], limit, special)


def _agreement(ids: np.ndarray, starts: np.ndarray, window: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Positions in ``window`` of tokens that ``ids`` has too, at the same
    place, and whose next token is shared as well."""
    spots = np.searchsorted(starts, at)
    inside = spots < len(ids)
    shared = np.zeros(len(window) + 1, bool)
    shared[:-1][inside] = (starts[spots[inside]] == at[inside]) & (ids[spots[inside]] == window[inside])
    return np.flatnonzero(shared[:-1] & shared[1:])


def join_ids(left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary, width: int = 8) -> np.ndarray:
    """The ids of two texts' concatenation, from the ids of each.

    The text around the join is encoded again, in windows that double from
    ``width`` tokens a side, until the window shares two tokens in a row with
    each side.  That is exact: a sequence of tokens is what BPE gives if it
    gives each neighbouring pair, and every pair of the result stands in the
    left ids, the window or the right ids.
    """
    words = vocabulary.words

    def starts_inside(token: int) -> bool:
        return words[token][0] & 0xC0 == 0x80

    while True:
        first, last = max(len(left) - width, 0), min(width, len(right))
        while first and starts_inside(int(left[first])):
            first -= 1
        while last < len(right) and starts_inside(int(right[last])):
            last += 1
        before, after = left[first:], right[:last]
        window = vocabulary.encode(vocabulary.decode(np.concatenate([before, after])))
        sizes = [np.array([len(words[i]) for i in ids.tolist()], np.int64) for ids in (before, after, window)]
        at = np.cumsum(sizes[2]) - sizes[2]
        own = _agreement(before, np.cumsum(sizes[0]) - sizes[0], window, at)
        other = _agreement(after, sizes[0].sum() + np.cumsum(sizes[1]) - sizes[1], window, at)
        # Where a side has no more text, the window reaches to its end.
        if (first == 0 or len(own)) and (last == len(right) or len(other)):
            begin, end = 0, len(window)
            if first:
                begin = int(own[0])
                first += int(np.searchsorted(np.cumsum(sizes[0]), at[begin], "right"))
            if last < len(right):
                end = int(other[-1])
                last = int(np.searchsorted(np.cumsum(sizes[1]), at[end] - sizes[0].sum(), "right"))
            return np.concatenate([left[:first], window[begin:end], right[last:]])
        width *= 2


def join_all(parts: list[np.ndarray], vocabulary: Vocabulary) -> np.ndarray:
    """The ids of all parts' concatenation: neighbours are joined, then the
    joined neighbours, up to the whole."""
    while len(parts) > 1:
        parts = [join_ids(*pair, vocabulary) if len(pair) == 2 else pair[0]
                 for pair in (parts[i:i + 2] for i in range(0, len(parts), 2))]
    return parts[0]


def _id_lists(ids: list[np.ndarray], vocabulary: Vocabulary) -> list[pa.Array]:
    return [pa.array(ids, pa.list_(pa.int32()))]


def encode_texts(docs: DataFrame, source: str, id_col: str = "doc_id", text_col: str = "text",
                 part_chars: int = PART_CHARS,
                 then: Callable[[list[np.ndarray], Vocabulary], list[pa.Array]] = _id_lists,
                 schema: str = "ids array<int>") -> DataFrame:
    """(doc_id, ids): each whole text as token ids.

    ``source`` is the text of a vocabulary's JSON file.  Texts of up to
    ``part_chars`` code points are encoded where they lie.  Longer ones are
    halved until no part is longer; the parts of all texts are encoded as rows
    of their own, so that many tasks share a long text, and joined in a tree.
    Long texts that repeat are encoded once.

    ``then`` turns ids into columns of the given ``schema`` in the task that
    holds them, if something smaller than the ids is to leave it.

    Null counts as the empty text, which has no ids.  Each row gives a row,
    also if its id is null or repeats.  An empty table gives an empty result;
    other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(F.col(text_col)).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    names = [field.split()[0] for field in schema.split(", ")]
    is_long = F.char_length("text") > part_chars

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vocabulary = _vocabulary(source)
            ids = [vocabulary.encode(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *then(ids, vocabulary)], ["doc_id", *names])

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                cut = halves(text.as_py(), part_chars, _vocabulary(source).special)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * len(cut)), pa.array(range(len(cut)), pa.int32()), pa.array(cut)],
                    ["key", "at", "part"])

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [_vocabulary(source).encode(part.as_py()) for part in batch["part"]]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["at"], pa.array(ids, pa.list_(pa.int32()))],
                                             ["key", "at", "ids"])

    def joined(text: pa.Table) -> pa.Table:
        vocabulary = _vocabulary(source)
        ids = join_all([part.values.to_numpy() for part in text.sort_by("at")["ids"]], vocabulary)
        return pa.Table.from_arrays([text["key"].combine_chunks()[:1], *then([ids], vocabulary)], ["key", *names])

    short = texts.where(~is_long).mapInArrow(whole, f"doc_id {id_type}, {schema}")
    keyed = texts.where(is_long).withColumn("key", sha256_hex(F.col("text")))
    long = (keyed.select("key", "text").mapInArrow(parts, "key string, at int, part string")
            .groupBy("key", "at").agg(F.first("part").alias("part"))
            .mapInArrow(encoded, "key string, at int, ids array<int>")
            .groupBy("key").applyInArrow(joined, f"key string, {schema}"))
    return short.unionByName(keyed.select("doc_id", "key").join(long, "key").drop("key"))


def _digests(ids: list[np.ndarray], vocabulary: Vocabulary) -> list[pa.Array]:
    return [pa.array(map(len, ids), pa.int64()),
            pa.array([hashlib.sha256(own.astype("<u4").tobytes()).hexdigest() for own in ids], pa.string()),
            pa.array([hashlib.sha256(vocabulary.decode(own).encode()).hexdigest() for own in ids], pa.string())]


def document_joined_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and hashes of all documents, encoded and decoded again
    with the vocabulary ``byte_bpe_50k.json`` in ``tokenizer_dir``, which
    defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        source = file.read()
    return encode_texts(spark.read.parquet(f"{root}/documents.parquet"), source, then=_digests,
                        schema="n_tokens long, ids_sha256 string, decoded_sha256 string")
