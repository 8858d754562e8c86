"""Fill-in-the-middle training texts, by rearranging pieces of documents."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import whole_text
from .words import Words, text_runs

#: What stands before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
#: The order of prefix (0), suffix (1) and middle (2) in each form of output.
ORDERS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}


class Piece(NamedTuple):
    """A stretch of one of the buffers, which never change."""

    buffer: memoryview
    start: int
    stop: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(stop=at), self._replace(start=at)

    def content(self) -> memoryview:
        return self.buffer[self.start:self.stop]


def arrange(parts: list[Piece], marks: list[Piece], form: str) -> list[Piece]:
    """Prefix, suffix and middle in the form's order, each after its mark."""
    return [piece for i in ORDERS[form] for piece in (marks[i], parts[i])]


def restore(pieces: list[Piece], form: str) -> list[Piece]:
    """The document's pieces in their first order, from an arrangement."""
    own = dict(zip(ORDERS[form], pieces[1::2], strict=True))
    return [own[0], own[2], own[1]]


def _digest(pieces: list[Piece]) -> str:
    total = sha256()
    for piece in pieces:
        total.update(piece.content())
    return total.hexdigest()


def _drawn(seed: int, key: object) -> list[int]:
    digest = sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def _rows(batch: pa.RecordBatch, sentinels: tuple[str, str, str], rate: int, suffix_first: int,
          seed: int) -> Iterator[tuple]:
    """(id, tokens, form, prefix and middle in code points, pieces) of each document."""
    words = Words(batch["text"])
    joined_text = words.data.tobytes()
    text = memoryview(joined_text)
    letters = np.append(0, np.cumsum(words.data & 0xC0 != 0x80))
    signs = memoryview("".join(sentinels).encode())
    marks, end = [], 0
    for sentinel in sentinels:
        marks.append(Piece(signs, end, end := end + len(sentinel.encode())))
    for row, key in enumerate(batch["doc_id"].to_pylist()):
        begin, stop = int(words.offsets[row]), int(words.offsets[row + 1])
        first, last = int(words.firsts[row]), int(words.firsts[row + 1])
        # White space after the last word is a token of its own.
        n = last - first + (stop > (words.ends[last - 1] if last > first else begin))
        whole = Piece(text, begin, stop)
        h = _drawn(seed, key)
        marked = any(joined_text.find(s.encode(), begin, stop) >= 0 for s in sentinels)
        if begin == stop or marked or h[2] % 100 >= rate:
            yield key, n, "plain", None, None, [whole]
            continue

        def edge(units: int) -> int:
            if not units:
                return begin
            return int(words.ends[first + units - 1]) if units <= last - first else stop
        edges = sorted(edge(x % (n + 1)) for x in h[:2])
        prefix, rest = whole.cut(edges[0])
        middle, suffix = rest.cut(edges[1])
        form = "spm" if h[3] % 100 < suffix_first else "psm"
        yield (key, n, form, int(letters[edges[0]] - letters[begin]), int(letters[edges[1]] - letters[edges[0]]),
               arrange([prefix, suffix, middle], marks, form))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: int = 50,
                   suffix_first: int = 80, seed: int = 42, sentinels: tuple[str, str, str] = SENTINELS,
                   digests: bool = False) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every document.

    A document is a piece of its batch's text buffer.  Two cuts between tokens
    (a word with the white space before it, or white space at the end; ``n`` of
    them) make prefix, middle and suffix, which are put into a new order after
    their sentinels.  Texts are read where they lie and never copied before the
    output is written.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) for ``suffix_first`` percent of them, or ``plain``,
    the text as it was: for empty texts, texts that hold a sentinel, and all but
    ``rate`` percent of the others.  The choice depends on ``seed`` and id only.

    With ``digests``, output_sha256 and restored_sha256 take the output's place:
    hashes of the output and of the text put back in order, without either
    being written.  :func:`restored_text` restores written outputs.

    Null counts as the empty text; a null id draws as an empty one.  Each row
    gives a row, also if its id repeats.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(F.col(text_col)).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    names = ["output_sha256", "restored_sha256"] if digests else ["output"]
    counts = [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]

    def written(pieces: list[Piece], form: str) -> list[str]:
        if digests:
            return [_digest(pieces), _digest(pieces if form == "plain" else restore(pieces, form))]
        return [b"".join(piece.content() for piece in pieces).decode()]

    def filled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch, "text"):
                rows = [(*row[1:5], *written(row[5], row[2]))
                        for row in _rows(run, sentinels, rate, suffix_first, seed)]
                columns = zip(*rows, strict=True)
                kinds = [kind for _, kind in counts] + [pa.string()] * len(names)
                yield pa.RecordBatch.from_arrays(
                    [run["doc_id"], *[pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]],
                    ["doc_id", *[name for name, _ in counts], *names])

    strings = ", ".join(f"{name} string" for name in names)
    return texts.mapInArrow(filled, f"doc_id {id_type}, n long, form string, prefix_chars long, "
                                    f"middle_chars long, {strings}")


def restored_text(output: Column, form: Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The document that an output of :func:`fill_in_middle` was made from."""
    parts = F.split(output, "|".join(re.escape(s) for s in sentinels), -1)
    put_back = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
    return put_back.when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """All documents as fill-in-the-middle texts: lengths, forms and hashes."""
    return fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"), digests=True)
