"""Byte-level BPE: each distinct word of the corpus is encoded once."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import whole_text
from .words import list_array, run_hashes, text_bytes, text_runs

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: Bytes of text that travel together; their distinct words are looked up once.
CHUNK_BYTES = 32 << 20
#: Words whose ids are put in place at a time.
RUN_WORDS = 1 << 17


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and an id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


#: Kinds of characters that the pattern tells apart; anything else is 0.
LETTER, NUMBER, SPACE = 1, 2, 3


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of each code point, as the tokeniser's own pattern matcher sees
    it: which characters count as letters depends on its Unicode version."""
    import tiktoken
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in [(LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")]:
        matcher = tiktoken.Encoding(pattern, pat_str=pattern, special_tokens={},
                                    mergeable_ranks={bytes([i]): i for i in range(256)})
        matched = matcher.encode_to_numpy(every).astype(np.uint8).tobytes().decode()
        kinds[np.frombuffer(matched.encode("utf-32-le"), np.uint32)] = kind
    return kinds


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts as SPLIT_PATTERN finds them, and the index of
    each text's first word (and the total at the end)."""
    data, offsets = text_bytes(texts)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    places = np.flatnonzero(data & 0xC0 != 0x80)
    kinds = _kinds()[codes]
    is_first = np.zeros(len(codes) + 3, bool)
    is_first[np.searchsorted(places, offsets)] = True
    starts = is_first[:len(codes)].copy()
    if len(codes):
        is_space = kinds == SPACE
        # A blank belongs to what follows it; of more white space, the last character stands apart.
        starts[1:] |= (kinds[1:] != kinds[:-1]) & ~((codes[:-1] == 0x20) & ~is_space[1:])
        starts[:-1] |= is_space[:-1] & ~is_space[1:] & ~is_first[1:len(codes)]
        quotes = np.flatnonzero(starts & (codes == 0x27))
        after = np.append(codes, np.zeros(2, np.uint32))
        one, two = after[quotes + 1], after[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & ~is_first[quotes + 1]
        long = np.zeros(len(quotes), bool)
        for ending in ("re", "ve", "ll"):
            long |= (one == ord(ending[0])) & (two == ord(ending[1]))
        long &= ~is_first[quotes + 1] & ~is_first[quotes + 2]
        starts[quotes[short | long] + 1] = False
        ends = np.concatenate([quotes[short] + 2, quotes[long] + 3])
        starts[ends[ends < len(codes)]] = True
    edges = np.append(places[starts], len(data))
    words = pa.Array.from_buffers(pa.string(), len(edges) - 1, [
        None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])
    return words, np.searchsorted(edges[:-1], offsets)


def _dealt(words: pa.Array, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order in which distinct words travel, and the part that encodes
    each, in that order.  It depends on the words alone, so their ids can
    return without them."""
    data, offsets = text_bytes(words)
    part = run_hashes(data.astype(np.uint64) + np.uint64(1), offsets[:-1], offsets[1:]) % np.uint64(parts)
    keys = {"part": part.astype(np.int32), "size": np.diff(offsets), "word": words}
    order = pc.sort_indices(pa.table(keys), sort_keys=[(k, "ascending") for k in keys]).to_numpy()
    return order, keys["part"][order]


def _packed(chunk: int, words: pa.Array, parts: int) -> pa.RecordBatch:
    """A chunk's distinct words: one row per part, its words joined."""
    order, part = _dealt(words, parts)
    data, offsets = text_bytes(words.take(pa.array(order)))
    found, firsts = np.unique(part, return_index=True)
    bounds = np.append(firsts, len(part))
    joined = pa.Array.from_buffers(pa.binary(), len(found), [
        None, pa.py_buffer(offsets[bounds].astype(np.int32)), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(found), chunk, np.int32)), pa.array(found), joined,
         list_array(np.diff(offsets), bounds, pa.int32())], ["chunk", "part", "words", "sizes"])


def _distinct_words(parts: int):
    """Sends each chunk's distinct words to the parts that encode them."""
    def distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, []
        for batch in batches:
            for chunk in pc.unique(batch["chunk"]).to_pylist():
                if chunk != current and seen:
                    yield _packed(current, pc.unique(pa.concat_arrays(seen)), parts)
                    seen = []
                current = chunk
                for run in text_runs(batch.filter(pc.equal(batch["chunk"], chunk)), "text"):
                    seen.append(pc.unique(split_words(run["text"])[0]))
        if seen:
            yield _packed(current, pc.unique(pa.concat_arrays(seen)), parts)
    return distinct


def _encoded_words(ranks: dict[bytes, int]):
    """Encodes each distinct word of the task's parts once."""
    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        encode = None
        known: dict[bytes, bytes] = {}
        for batch in batches:
            encode = encode or tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                                 special_tokens={}).encode_to_numpy
            ids, counts = [], []
            for joined, sizes in zip(batch["words"], batch["sizes"], strict=True):
                edges = np.append(0, np.cumsum(sizes.values.to_numpy())).astype(np.int32)
                words = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [
                    None, pa.py_buffer(edges), joined.as_buffer()]).to_pylist()
                for word in words:
                    if word not in known:
                        known[word] = encode(word.decode()).astype("<i4").tobytes()
                own = [known[word] for word in words]
                # All lowest bytes first, then the next: zeros lie together and compress.
                ids.append(np.frombuffer(b"".join(own), np.uint8).reshape(-1, 4).T.tobytes())
                counts.append([len(i) // 4 for i in own])
            yield pa.RecordBatch.from_arrays(
                [batch["chunk"], batch["part"], pa.array(ids, pa.binary()),
                 pa.array(counts, pa.list_(pa.int32()))], ["chunk", "part", "ids", "counts"])
    return encoded


def _assembled(docs: pa.Table, coded: pa.Table, parts: int) -> pa.Table:
    """Each document's ids, word by word in order."""
    runs, counts = [], [np.zeros(1, np.int64)]
    for batch in docs.to_batches():
        for run in text_runs(batch, "text"):
            words, firsts = split_words(run["text"])
            runs.append(words.dictionary_encode())
            counts.append(np.diff(firsts))
    words = pa.chunked_array(runs, pa.dictionary(pa.int32(), pa.string())).unify_dictionaries()
    at = np.concatenate([np.zeros(0, np.int32)] + [c.indices.to_numpy() for c in words.chunks])
    distinct = words.chunk(0).dictionary if words.num_chunks else pa.array([], pa.string())
    del words, runs
    order, _ = _dealt(distinct, parts)
    coded = coded.sort_by("part")
    values = np.concatenate([np.zeros(0, "<i4")] + [
        np.frombuffer(own.as_py(), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()
        for own in coded["ids"]])
    sent = pc.list_flatten(coded["counts"]).to_numpy()
    lengths, starts = np.zeros(len(order), np.int32), np.zeros(len(order), np.int32)
    lengths[order], starts[order] = sent, np.cumsum(sent) - sent
    edges = np.zeros(len(at) + 1, np.int32)
    np.cumsum(lengths[at], out=edges[1:])
    ids = np.empty(edges[-1], np.int32)
    # In runs of words, as the places of all ids at once take far more room than the ids.
    for first in range(0, len(at), RUN_WORDS):
        own = at[first:first + RUN_WORDS]
        begin, ends = edges[first], edges[first + 1:first + 1 + len(own)]
        ids[begin:ends[-1]] = values[np.arange(begin, ends[-1])
                                     + np.repeat(starts[own] + lengths[own] - ends, lengths[own])]
    firsts = np.cumsum(np.concatenate(counts))
    return pa.table({"doc_id": docs["doc_id"], "ids": list_array(ids, edges[firsts], pa.int32())})


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                 text_col: str = "text", then: Callable[[pa.Table], pa.Table] | None = None,
                 schema: str = "doc_id long, ids array<int>", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(doc_id, ids): each whole text as token ids, without special tokens.

    Texts are dealt into chunks of about ``chunk_bytes`` and split into words in
    the task that reads them, about a megabyte at a time.  A task holds one chunk
    and its ids; smaller chunks take less memory and send more words.  The
    distinct words of all chunks are shuffled by word, so each is encoded once
    for the corpus, and their ids return to the chunks, where every document
    is put together in order.  The texts are shuffled once; what travels
    besides them grows with the vocabulary of a chunk, not with its length.
    ``spark.sql.shuffle.partitions`` sets in how many parts words are encoded.

    ``then`` is applied to the ids where they are put together, if something
    smaller of the given ``schema`` is to leave the tasks.

    Null counts as the empty text, which has no ids.  Rows that repeat an id
    are encoded one by one.  An empty table gives an empty result; other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(F.col(text_col)).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // chunk_bytes + 1)).cast("int")
    dealt = (texts.withColumn("chunk", chunk).repartition("chunk").sortWithinPartitions("chunk")
             .select("chunk", "doc_id", "text"))
    # Takes all columns of ``dealt``, so that both uses share one shuffle.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    coded = (dealt.mapInArrow(_distinct_words(parts), "chunk int, part int, words binary, sizes array<int>")
             .repartition("part")
             .mapInArrow(_encoded_words(ranks), "chunk int, part int, ids binary, counts array<int>"))

    def assembled(docs: pa.Table, coded: pa.Table) -> pa.Table:
        encoded = _assembled(docs, coded, parts)
        # Workers live on between chunks and stages; what they don't use goes back.
        pa.default_memory_pool().release_unused()
        return then(encoded) if then else encoded
    return dealt.groupBy("chunk").cogroup(coded.groupBy("chunk")).applyInArrow(assembled, schema)


def decode_ids(ids: pa.ListArray, ranks: dict[bytes, int]) -> Iterator[bytes]:
    """The bytes that each list of ids stands for, looked up in the table of
    token bytes.  An unknown id fails."""
    table = {rank: token for token, rank in ranks.items()}
    return (b"".join(map(table.__getitem__, own.values.to_numpy().tolist())) for own in ids)


def _digests(ranks: dict[bytes, int]):
    def digests(encoded: pa.Table) -> pa.Table:
        ids = encoded["ids"].combine_chunks()
        return pa.table({
            "doc_id": encoded["doc_id"], "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": pa.array([hashlib.sha256(own.values.to_numpy().astype("<u4").tobytes()).hexdigest()
                                    for own in ids], pa.string()),
            "decoded_sha256": pa.array([hashlib.sha256(text).hexdigest()
                                        for text in decode_ids(ids, ranks)], pa.string())})
    return digests


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and hashes of all documents, encoded and decoded again
    with the multilingual vocabulary in ``tokenizer_dir``, which defaults to
    the environment variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = load_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    return encode_texts(spark.read.parquet(f"{root}/documents.parquet"), ranks, then=_digests(ranks),
                        schema="doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
