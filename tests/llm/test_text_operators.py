"""Text operators against brute force, on small tables that each test builds
with nulls, odd white space, ties and repeated rows."""

import hashlib
import itertools
import os
import random
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tunedeck.llm import (byte_bpe, embedding_dedup, exact_dedup, line_dedup, mixing, near_dedup,
                          page_text, quality, substring_dedup, url_filter)
from tunedeck.llm.columns import sha256_hex

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, keep_id string, digest string, at string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = ["alpha", "Beta", "gamma\u00e9", "\u00a0delta", "epsilon,", "\u65e5\u672c", "ZETA", "it's", "12", "x"]
    passage = " ".join(rng.choice(vocabulary) + str(i) for i in range(60))
    line = "  This Line stands in MANY documents, more or less alike \t"
    found = [None, "", " \t\n", "one", "one", "One", "a" * 5000, passage, passage]
    for i in range(60):
        words = [rng.choice(vocabulary) + str(rng.randrange(40)) for _ in range(rng.randrange(1, 120))]
        if i % 3 == 0:
            words[len(words) // 2:len(words) // 2] = passage.split(" ")[i % 20:i % 20 + 25 + i % 30]
        text = "".join(w + rng.choice([" ", "  ", "\n", "\t"]) for w in words)
        found.append(text + ("\n" + (line if i % 4 else line.strip().upper()) + "\n") * (1 + i % 2))
    for i in range(20):  # near copies of one text
        words = passage.split(" ") * 3
        words[i * 5] = f"changed{i}"
        found.append(" ".join(words))
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Other columns bear names that the operators use for their own.
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts.items()], DOCS).repartition(3)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("counters", [2, 256])
def test_exact_duplicates_keep_the_largest_id(docs, texts, counters):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    got = rows(exact_dedup.exact_duplicates(docs, counters=counters))
    assert len(got) == len(texts)
    for t, ids in groups.items():
        for i in ids:
            assert got[i][1:] == (max(ids), len(ids), i == max(ids), sha(t))


def test_shared_lines_stay_in_one_document(spark, docs, texts):
    con = duckdb.connect()
    documents = docs.select("doc_id", "text").toPandas()
    con.register("documents", documents)
    expected = {r[0]: r for r in con.sql(line_dedup.SHARED_LINES_SQL).fetchall()}
    got = rows(line_dedup.drop_shared_lines(docs).withColumn("sha", sha256_hex(F.col("kept_text"))))
    assert {i: (i, r["n_lines"], r["n_dropped"], r["sha"]) for i, r in got.items()} == expected
    assert sum(r["n_dropped"] for r in got.values()) > 50


def test_repeated_passages_go(docs, texts):
    seen, expected = set(), {}
    for i, t in sorted(texts.items()):
        words = WORD.findall(t or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(gone), " ".join(itertools.compress(words, [not g for g in gone])))
    got = rows(substring_dedup.drop_repeated_passages(docs.unionByName(docs.where("doc_id = 9")).repartition(5)))
    assert {i: tuple(r[1:]) for i, r in got.items()} == expected
    assert sum(e[1] for e in expected.values()) > 500


def test_a_row_repeated_in_one_task_is_no_copy_of_itself(spark):
    text = " ".join(f"word{i}" for i in range(40))
    table = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string").coalesce(1)
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        got = substring_dedup.drop_repeated_passages(table).collect()
    finally:
        spark.conf.set(broadcast, before)
    assert sorted(tuple(r) for r in got) == [(1, 40, 0, text), (1, 40, 0, text), (2, 40, 40, "")]


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(docs, texts, width):
    sets = {}
    for i, t in texts.items():
        words = WORD.findall((t or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, bool(words)))}
    root = {i: i for i in sets}
    for _ in range(len(sets)):
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = rows(near_dedup.near_duplicates(docs, width=width))
    assert {i: tuple(r[1:]) for i, r in got.items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert len(set(root.values())) < len(root) - 15


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 16))
    vectors = [(base[i % 12] + rng.normal(size=16) * 0.12 * (i % 5)).tolist() for i in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15,
           [1.0, 2.0], vectors[0], [x * 1e3 for x in vectors[1]]]
    table = vectors + odd
    x = np.array(vectors + odd[-2:])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    ids = np.array([*range(300), 307, 308])
    linked = (x @ x.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    root = ids.copy()
    for _ in range(20):
        root = np.minimum(root, np.where(linked, root[None], 10**6).min(axis=1))
    expected = {i: (0, i, True) for i in range(len(table))}
    expected |= {int(i): (int(n), int(r), bool(i == r)) for i, n, r in zip(ids, linked.sum(1), root, strict=True)}
    got = rows(embedding_dedup.similar_vectors(
        spark.createDataFrame(list(enumerate(table)), "vec_id long, embedding array<double>")), "vec_id")
    assert {i: tuple(r[1:]) for i, r in got.items()} == expected


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(1)
    data = [(i, "w " * rng.randrange(1, 300), rng.choice(["a", "b", "c", "d", None])) for i in range(2_000)]
    data += [(5_000, None, "a"), (5_001, "", "empty"), (5_002, "three words here", "tiny")]
    table = spark.createDataFrame(data, "doc_id long, text string, source string")
    got = rows(mixing.mix_sources(table, [1, 2, 9]))
    again = rows(mixing.mix_sources(table.repartition(7), [1, 2, 9]))
    assert {i: r["taken"] for i, r in got.items()} == {i: r["taken"] for i, r in again.items()}
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in got.values())
    by_source = defaultdict(list)
    for r in got.values():
        by_source[r["source"]].append(r)
    assert sum(own[0]["target"] for own in by_source.values()) == pytest.approx(
        sum(r["size"] for r in got.values()))
    for own in by_source.values():
        assert own[0]["target"] <= 3 * own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 4 * mixing.BLOCK_WORDS


def test_seats_go_to_the_highest_quotients():
    rng = np.random.default_rng(0)
    for _ in range(200):
        votes, seats = rng.integers(0, 50, 6), int(rng.integers(0, 40))
        limits = rng.integers(0, 20, 6)
        held = np.zeros(6, int)
        for _ in range(min(seats, int(limits[votes > 0].sum()))):
            held[np.argmax(np.where((held < limits) & (votes > 0), votes / (2 * held + 1), -1))] += 1
        assert mixing.apportion(votes, seats, limits).sum() == held.sum()
        if (limits >= seats).all():
            assert (mixing.apportion(votes, seats, limits) == held).all()


def test_ids_match_the_tokenizer_library_and_decode(docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, ranks).toArrow()
    ids = dict(zip(encoded["doc_id"].to_pylist(), encoded["ids"].to_pylist(), strict=True))
    assert ids == {i: whole.encode_ordinary(t or "") for i, t in texts.items()}
    decoded = byte_bpe.decode_ids(encoded["ids"].combine_chunks(), ranks)
    assert dict(zip(ids, decoded, strict=True)) == {i: (texts[i] or "").encode() for i in ids}


def test_quality_is_learned_from_labels(spark):
    # Made-up documents: prose is good, rows of signs and shouting are bad.
    rng = random.Random(2)
    def text(good):
        word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 8)))
        words = [word() for _ in range(rng.randrange(20, 90))]
        return " ".join(words if good else [w.upper() + "!!" for w in words])
    data = [(i, text(i % 4 > 0), rng.choice(["en", None]), "s", None) for i in range(800)]
    data += [(900, None, None, None, None), (901, "", "en", "s", 0)]
    table = spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(1, None), (7_777, 1)],
                                   "doc_id long, quality int")
    got = rows(quality.score_quality(table, labels))
    assert len(got) == 802
    assert np.mean([got[i]["kept"] == (i % 4 > 0) for i in range(400, 800)]) > 0.99
    assert got[900]["kept"] and got[901]["kept"]
    untaught = quality.score_quality(table, labels.where("quality = 1"))
    assert untaught.where("kept").count() == 802


def test_rules_decide_before_the_models(spark):
    urls = ["http://A.Example.NET/x?q", "https://example.net/en/1", "http://notexample.com/de/1",
            "http://sub.example.com/de/1#a", "http://b.org/fr/2", "no scheme", None, "http://c.org/en/", "x://net"]
    urls += [f"http://good{i}.org/fr/{i}" for i in range(50)] + [f"http://casino{i}.net/bet/{i}" for i in range(50)]
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow"),
             url_filter.Rule("example.com", "/de/", "block"), url_filter.Rule("org", "/fr/", "allow")]
    urls += ["http://casino77.com/bet/9", "http://good77.com/fr/9"]
    got = rows(url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                                      rules), "page_id")
    assert [got[i][1:4] for i in range(9)] == [
        ("a.example.net", "/x", "net/"), ("example.net", "/en/1", "example.net/en/"),
        ("notexample.com", "/de/1", None), ("sub.example.com", "/de/1", "example.com/de/"),
        ("b.org", "/fr/2", "org/fr/"), ("", "", None), ("", "", None), ("c.org", "/en/", None), ("net", "", None)]
    assert [got[i]["verdict"] for i in (0, 1, 3, 4)] == ["block", "allow", "block", "allow"]
    assert [got[len(urls) - k]["verdict"] for k in (2, 1)] == ["block", "allow"]


def test_article_without_what_stands_around_it(spark):
    def page(i, body):
        return (i, f"http://h{i % 2}.example/{i}", f"""<!DOCTYPE html><html><head><title>T{i}</title>
            <style>p{{}}</style></head><body><nav><a>Menu {i}</a></nav><div class="site-notice">N{i}</div>
            {body}<p>Printed by the example press</p><div id="comments"><p>Reader {i}</p></div>
            <footer>F{i}</footer></body></html>""")
    data = [page(i, f"<h1>Title {i}</h1><p>Text&nbsp;of <b>page</b>\n {i} &amp; more<p>End{i}<br>here")
            for i in range(40)]
    data += [(50, None, "<article><h1>A</h1><p>b</article><p>not this"), (51, "u", None), (52, "u", "plain &lt;"),
             (53, "u", '<main><aside>x</aside><p>y</p><script>var a="</p>"</script></main>')]
    got = rows(page_text.extract_text(spark.createDataFrame(data, "page_id long, url string, html string")),
               "page_id")
    assert got[50]["text"] == "A\nb" and got[51]["text"] == "" and got[52]["text"] == "plain <"
    assert got[53]["text"] == "y"
    assert got[7]["text"] == "Title 7\nText of page 7 & more\nEnd7 here"


def test_varying_text_outweighs_what_elements_and_classes_hint(spark):
    def story(i):
        return "\n".join(f"Line {k} of story {i} is long enough to tell it from a teaser" for k in range(12))
    def page(i):
        lines = "".join(f"<p>{line}</p>" for line in story(i).split("\n"))
        teasers = "".join(f"<article><p>Teaser {i + k}</p></article>" for k in range(3))
        body = (f"<div>{lines}</div>{teasers}", f"<div class='social-story'>{lines}</div><p>Day {i}</p>")[i % 2]
        return i, f"http://h{i % 2}.example/{i}", f"<body><nav>Menu {i}</nav>{body}<div class=ad>Buy {i}</div></body>"
    table = spark.createDataFrame([page(i) for i in range(24)], "page_id long, url string, html string")
    got = rows(page_text.extract_text(table), "page_id")
    assert {i: r["text"] for i, r in got.items() if i % 2 == 0} == {i: story(i) for i in range(0, 24, 2)}
    assert all(r["text"].startswith(story(i)) for i, r in got.items() if i % 2)


def test_small_hosts_have_templates_whatever_their_first_page(spark):
    press = "<section>Printed by the example press</section>"
    data = [None, "<h1>Not found</h1>"] + [f"<div><p>Story {i}</p></div>{press}" for i in range(2, 5)]
    data += [f"<ul><li>Item {i}</ul>{press}<h2>All items</h2>" for i in range(5, 7)]
    table = spark.createDataFrame([(i, "http://h.example/", h) for i, h in enumerate(data)],
                                  "page_id long, url string, html string")
    got = rows(page_text.extract_text(table), "page_id")
    assert [got[i]["text"] for i in range(7)] == [
        "", "Not found", "Story 2", "Story 3", "Story 4", "Item 5", "Item 6"]


def test_words_that_articles_share_stay_in_them(spark):
    quote = "<blockquote>All are welcome</blockquote>"
    def page(i):
        return (f"<nav>Menu</nav><article><h1>Title {i}</h1><p>Story {i}</p><h2>Summary</h2><p>Same words</p>{quote}"
                f"<p>End {i}</p><p>Share this page</p></article><footer>Press</footer>")
    table = spark.createDataFrame([(i, f"http://h{i // 12}.example/", page(i)) for i in range(14)],
                                  "page_id long, url string, html string")
    got = rows(page_text.extract_text(table), "page_id")
    assert all(r["text"] == f"Title {i}\nStory {i}\nSummary\nSame words\nAll are welcome\nEnd {i}"
               for i, r in got.items())


def test_pages_of_many_blocks_depths_and_shapes(spark):
    press = "<section>Printed by the example press</section>"
    def letters(i):
        return "".join(chr(97 + int(d)) for d in str(i))
    data = ["<ul>" + "".join(f"<li>Item {k}" for k in range(5000)),
            "<div>" * 5000 + "Deep",
            "".join(f"<h2>Part {k}</h2><p>Text {k}</p>" for k in range(5000))]
    # More shapes than are joined at a time, all with the same line below.
    data += [f"<div class={letters(i)}><p>Story {i}</p></div>{press}" for i in range(150)]
    table = spark.createDataFrame([(i, "http://h.example/", h) for i, h in enumerate(data)],
                                  "page_id long, url string, html string")
    got = rows(page_text.extract_text(table), "page_id")
    assert got[0]["text"] == "\n".join(f"Item {k}" for k in range(5000)) and got[1]["text"] == "Deep"
    assert got[2]["text"] == "\n".join(f"Part {k}\nText {k}" for k in range(5000))
    assert [got[i + 3]["text"] for i in range(150)] == [f"Story {i}" for i in range(150)]


def test_alignment_finds_the_largest_match():
    def tree(rng):
        nodes = [(-1, "")]
        for _ in range(rng.randrange(9)):
            nodes.append((rng.randrange(len(nodes)), rng.choice("abc")))
        return tuple(nodes)
    def largest(a, b, i=0, k=0):
        if a[i][1] != b[k][1]:
            return 0
        left, right = ([n for n, node in enumerate(t) if node[0] == parent] for t, parent in ((a, i), (b, k)))
        best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for x, y in itertools.product(range(len(left)), range(len(right))):
            best[x + 1][y + 1] = max(best[x][y + 1], best[x + 1][y],
                                     best[x][y] + largest(a, b, left[x], right[y]))
        return best[-1][-1] + 1
    rng = random.Random(3)
    for _ in range(500):
        a, b = tree(rng), tree(rng)
        matched = page_text.align(a, b)
        assert len(matched) == len(set(matched.values())) == largest(a, b)
        assert all(a[i][1] == b[k][1] and matched.get(a[i][0], -1) == b[k][0] for i, k in matched.items())


@pytest.mark.parametrize("result", [
    exact_dedup.exact_duplicates, line_dedup.drop_shared_lines, substring_dedup.drop_repeated_passages,
    near_dedup.near_duplicates, lambda d: mixing.mix_sources(d, [1]), lambda d: byte_bpe.encode_texts(d, {}),
    lambda d: embedding_dedup.similar_vectors(d.select(F.col("doc_id").alias("vec_id"), F.array().cast(
        "array<float>").alias("embedding"))),
    lambda d: url_filter.filter_urls(d.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url")), []),
    lambda d: page_text.extract_text(d.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"),
                                              F.col("text").alias("html"))),
    lambda d: quality.score_quality(d.withColumns({c: F.lit(None) for c in ("lang", "source", "n_chars")}),
                                    d.select("doc_id", F.lit(1).alias("quality")))])
def test_empty_tables_give_empty_results(spark, result):
    assert result(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
