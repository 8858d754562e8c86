"""The character models of the URL filter against plain counting."""

import math
import random
from collections import Counter

import pytest

from tunedeck.llm import url_filter

RULES = [url_filter.Rule("net", "/", "block"), url_filter.Rule("org", "/", "allow")]


def plain_scores(learnt: list[tuple[str, str]], addresses: list[str]) -> list[float]:
    """Mean log ratio per character, counting every context in dictionaries."""
    order = url_filter.ORDER
    seen = {side: Counter() for side in ("allow", "block")}
    before = {side: Counter() for side in seen}

    def contexts(address):
        padded = url_filter.START * order + address
        for i in range(order, len(padded)):
            yield [(padded[i - n:i], padded[i]) for n in range(order + 1)]

    for side, address in learnt:
        for own in contexts(address):
            for context, char in own:
                seen[side][context, char] += 1
                before[side][context] += 1

    def chance(side, own):
        value = url_filter.UNSEEN
        for context, char in own:
            value = ((seen[side][context, char] + url_filter.BACK_OFF * value)
                     / (before[side][context] + url_filter.BACK_OFF))
        return value

    return [sum(math.log(chance("allow", own) / chance("block", own)) for own in contexts(a)) / len(a) if a else 0.0
            for a in addresses]


def test_scores_equal_plain_counting(spark):
    draw = random.Random(3)
    # Made-up addresses, some with letters outside ASCII and beyond 16 bits.
    urls = [f"http://{''.join(draw.choices('abcé𝄞', k=draw.randint(1, 6)))}.{end}/{'x/' * draw.randint(0, 3)}"
            for end in ("net", "org", "com") for _ in range(60)]
    table = spark.createDataFrame(list(enumerate([*urls, None, "x://"])), "page_id long, url string")
    parts = url_filter.filter_urls(table, RULES).collect()
    held = {r[0] for r in spark.createDataFrame([(r.host + r.path,) for r in parts], "a string")
            .where("pmod(xxhash64(a), 5) = 0").collect()}
    learnt = [(r.verdict, r.host + r.path) for r in parts if r.rule and r.host + r.path not in held]
    expected = plain_scores(learnt, [r.host + r.path for r in parts])
    assert [r.score for r in parts] == pytest.approx(expected, abs=1e-8)
    assert len({r.score for r in parts}) > 50


def test_very_long_address(spark):
    urls = [(0, "http://a.com/" + "long/" * 60_000), (1, "http://a.org/b"), (2, "http://a.net/b")]
    got = {r.page_id: r for r in url_filter.filter_urls(
        spark.createDataFrame(urls, "page_id long, url string"), RULES).collect()}
    assert len(got[0].path) == 300_001 and (got[1].verdict, got[2].verdict) == ("allow", "block")
