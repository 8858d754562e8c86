"""URL filtering by rules, and by character models where no rule fits."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import lookup_join
from ..session import checkpointed
from .columns import lower_ascii, whole_text

#: Characters of context, at most.
ORDER = 5
#: Weight of the shorter context's estimate, in observations.
BACK_OFF = 4.0
#: A character's chance before anything is counted.
UNSEEN = 1 / 256
#: Steps of the score at which the threshold is set.
STEP = 0.01
#: Stands before an address; hosts and paths can't hold it.
START = "#"
#: Windows that hold this share of all characters are looked up without a shuffle.
HOT_SHARE = 1 / 1000


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains, below a path."""
    host: str
    path: str
    verdict: str


def _after_scheme(url: Column, group: int) -> Column:
    return F.regexp_extract(whole_text(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)


def _first_rule(rules: list[Rule], value) -> Column:
    """``value`` of the longest rule that fits the row, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.endswith(F.col("host"), F.lit("." + rule.host)))
        found = F.when(fits & F.startswith(F.col("path"), F.lit(rule.path)),
                       F.lit(value(rule))).otherwise(found)
    return found


def _windows(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and one window per character of each address: the character
    with the ``ORDER`` ones before it."""
    chars = rows.where(F.col("address") != "").select(
        *columns, F.char_length("address").alias("_n"),
        F.split(F.concat(F.lit(START * ORDER), "address"), "").alias("_chars"))
    windows = F.transform(F.sequence(F.lit(0), F.col("_n") - 1),
                          lambda i: F.concat(*[F.get("_chars", i + k) for k in range(ORDER + 1)]))
    return chars.select(*columns, F.explode(windows).alias("window"))


def _gains(windows: DataFrame) -> DataFrame:
    """(window, gain): how much likelier a window's last character is after the
    others in allowed addresses than in blocked ones, as a difference of logs.

    ``windows`` has distinct windows with their ``allowed`` and ``blocked``
    counts.  The chance after each context starts from that after the next
    shorter one.  Joins and groups here hold one row per distinct character at
    most, however often a context occurs.
    """
    sides = ("allowed", "blocked")
    shorter = None
    for order in range(ORDER + 1):
        grams = (windows.groupBy(F.right("window", F.lit(order + 1)).alias("gram"))
                 .agg(*[F.sum(side).alias(side) for side in sides]))
        context = Window.partitionBy(F.substring("gram", 1, order))
        grams = grams.select("gram", *sides, *[F.sum(side).over(context).alias(f"{side}_context") for side in sides])
        if shorter is None:
            grams = grams.select("*", *[F.lit(UNSEEN).alias(f"{side}_shorter") for side in sides])
        else:
            grams = grams.withColumn("end", F.substring("gram", 2, order)).join(shorter, "end")
        chances = [((F.col(side) + BACK_OFF * F.col(f"{side}_shorter")) / (F.col(f"{side}_context") + BACK_OFF))
                   .alias(f"{side}_shorter") for side in sides]
        shorter = grams.select(F.col("gram").alias("end"), *chances)
    return shorter.select(F.col("end").alias("window"),
                          (F.log("allowed_shorter") - F.log("blocked_shorter")).alias("gain"))


def _scores(parts: DataFrame) -> DataFrame:
    """(row, score): the mean gain over an address's characters."""
    learnt = F.col("rule").isNotNull() & ~F.col("held")
    counted = checkpointed(
        _windows(parts.withColumn("_learnt", learnt), "ruled", "_learnt").groupBy("window")
        .agg(F.count_if(F.col("_learnt") & (F.col("ruled") == "allow")).alias("allowed"),
             F.count_if(F.col("_learnt") & (F.col("ruled") == "block")).alias("blocked"),
             F.count(F.lit(1)).alias("n")))
    total = counted.agg(F.sum("n")).first()[0] or 0
    # Shares of a whole: at most 1 / HOT_SHARE windows.
    hot = [r[0] for r in counted.where(F.col("n") >= max(total * HOT_SHARE, 1)).select("window").collect()]
    scored = lookup_join(_windows(parts, "row"), checkpointed(_gains(counted)), "window", hot)
    # Sums differ in their last digits with the order of rows.
    return scored.groupBy("row").agg(F.round(F.avg("gain"), 9).alias("score"))


def _threshold(judged: DataFrame) -> float:
    """The score that best separates held-out allowed and blocked URLs, each
    side counting as a whole, halfway between their nearest scores; 0 if either side is missing."""
    bins = (judged.groupBy(F.round(F.col("score") / STEP).cast("int").alias("bin"))
            .agg(F.sum(1 - F.col("blocked")).alias("a"), F.sum("blocked").alias("b"))
            .orderBy("bin").collect())
    allowed, blocked = (np.array([r[c] for r in bins], dtype=float) for c in ("a", "b"))
    if not allowed.sum() or not blocked.sum():
        return 0.0
    # Right decisions if everything from this bin on is allowed.
    right = (allowed[::-1].cumsum()[::-1] / allowed.sum()
             + np.append(0, blocked.cumsum()[:-1]) / blocked.sum())
    best = int(right.argmax())
    return (bins[max(best - 1, 0)]["bin"] + bins[best]["bin"]) / 2 * STEP


def filter_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """Per page: its URL's host and path, the rule that decides, the verdict
    and the model's score.

    The longest rule that fits wins.  Where none fits, two smoothed character
    models of variable order judge the host and path: one counts the URLs
    that rules allow, the other those they block.  A character's chance backs
    off from up to 5 characters of context to fewer as counts thin out.  The
    URL is allowed if the difference in log-likelihood per character reaches
    a threshold, calibrated on every fifth ruled URL, which the models do not
    count.

    All ruled URLs are counted, each character in each context, in tables that
    grow with the URLs.  Only the few windows that are very common and a
    histogram of scores reach the driver.

    Null URLs and those without ``://`` have an empty host and path and score
    0.  If rules allow or block nothing, the threshold is 0.  Repeated rows
    are judged each.  An empty table gives an empty result; other columns are
    ignored.
    """
    url = F.col(url_col)
    parts = checkpointed(
        pages.select(F.col(id_col).alias("page_id"), lower_ascii(_after_scheme(url, 1)).alias("host"),
                     _after_scheme(url, 2).alias("path"))
        .withColumn("rule", _first_rule(rules, lambda r: r.host + r.path))
        .withColumn("ruled", _first_rule(rules, lambda r: r.verdict))
        .withColumn("address", F.concat("host", "path"))
        .withColumn("held", F.col("rule").isNotNull() & (F.pmod(F.xxhash64("address"), F.lit(5)) == 0))
        .withColumn("row", F.monotonically_increasing_id()))
    judged = checkpointed(parts.drop("address").join(_scores(parts), "row", "left").fillna(0.0, ["score"]))
    threshold = _threshold(judged.where("held").select(
        "score", (F.col("ruled") == "block").cast("int").alias("blocked")))
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce("ruled", by_model).alias("verdict"), "score")


def page_urls(spark: SparkSession, root: str) -> DataFrame:
    """All pages judged by a small rule list and the models it teaches."""
    return filter_urls(spark.read.parquet(f"{root}/pages.parquet"), [
        Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
        Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow")])
