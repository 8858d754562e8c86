"""Fill-in-the-middle texts against a plain rearrangement of strings."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tunedeck.llm.fill_middle import fill_in_middle, restored_text

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(key, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    n = len(tokens)
    digest = sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    low, high = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(tokens[a:b]) for a, b in [(0, low), (low, high), (high, n)])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    parts = ["word", "日本", "é", " ", "\n", "\t ", " ", "<P", "S>", "<", "\U0001f642", "it's"]
    texts = [None, "", " ", "one", " one ", "has <S> inside", "ends <P", ">starts", "x" * 3_000_000, "ab \n" * 400_000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(400)]
    found = [*enumerate(texts), (None, "no id here"), (5, "repeated id")]
    return found + found[-30:]


def test_outputs_and_restored_texts(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, form string, n int")
    made = fill_in_middle(docs.repartition(3)).withColumn("back", restored_text(F.col("output"), F.col("form")))
    got = [tuple(r) for r in made.collect()]
    want = [(i, *expected(i, t), t or "") for i, t in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r[2] for r in got} == {"plain", "spm", "psm"}


def test_digests_are_those_of_the_written_texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in fill_in_middle(docs, digests=True).collect()]
    want = [(i, *(e := expected(i, t))[:4], *(sha256(s.encode()).hexdigest() for s in (e[4], t or ""))) for i, t in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert fill_in_middle(docs.limit(0)).collect() == []
