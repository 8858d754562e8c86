"""Generic operators against brute-force results on small made-up tables,
including a group holding most rows, ties and null keys."""

import random

import pandas as pd
from pyspark.sql import functions as F

from tunedeck.operators.audits import key_violations, orphans
from tunedeck.operators.dedup import drop_all_duplicates, keep_first
from tunedeck.operators.ranking import number_rows, top_n


def skewed_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        score = rnd.choice([None, 1, 2, 3, 5, 8])
        rows.append((group, score, f"id{i:05d}"))
    return rows


def test_number_rows_matches_window_order(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "g string, score int, id string").repartition(13)
    got = number_rows(df, ["g"], [F.col("score").desc_nulls_last(), F.col("id")], "rn").toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "score", "id"])
    pdf["g"] = pdf["g"].fillna("<null>")
    pdf = pdf.sort_values(["g", "score", "id"], ascending=[True, False, True], na_position="last")
    pdf["rn"] = pdf.groupby("g").cumcount() + 1
    got["g"] = got["g"].fillna("<null>")
    merged = got.merge(pdf, on=["g", "id"], suffixes=("", "_exp"))
    assert len(merged) == len(rows)
    assert (merged["rn"] == merged["rn_exp"]).all()


def test_number_rows_without_groups(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"))
    got = number_rows(df, [], [F.col("v")], "rn").collect()
    assert sorted((r["v"], r["rn"]) for r in got) == [(v, v + 1) for v in range(1000)]


def test_top_n_per_group(spark):
    rows = skewed_rows(500)
    df = spark.createDataFrame(rows, "g string, score int, id string")
    got = top_n(df.where("score IS NOT NULL"), ["g"], [F.col("score").desc(), F.col("id")], 3)
    pdf = pd.DataFrame([r for r in rows if r[1] is not None], columns=["g", "score", "id"])
    pdf["g"] = pdf["g"].fillna("<null>")
    exp = (pdf.sort_values(["g", "score", "id"], ascending=[True, False, True])
           .groupby("g").head(3).groupby("g")["id"].apply(list).to_dict())
    out = got.toPandas()
    out["g"] = out["g"].fillna("<null>")
    assert out.sort_values(["g", "rank"]).groupby("g")["id"].apply(list).to_dict() == exp


def test_drop_all_duplicates_and_keep_first(spark):
    df = spark.createDataFrame([(1, "x", 5), (1, "x", 5), (2, None, 1), (2, None, 1), (3, None, 2),
                                (4, "y", 3)], "k int, v string, o int")
    once = sorted(tuple(r) for r in drop_all_duplicates(df, ["k", "v", "o"]).collect())
    assert once == [(3, None, 2), (4, "y", 3)]
    firsts = spark.createDataFrame([(1, "late", 9), (1, "early", 2), (2, "only", 4)],
                                   "k int, v string, o int")
    got = sorted(tuple(r) for r in keep_first(firsts, ["k"], ["o"]).collect())
    assert got == [(1, "early", 2), (2, "only", 4)]


def test_key_and_link_audits(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "1"), ("a", "2"), (None, "3"), (None, "3")],
                               "x string, y string")
    row = key_violations(df, ["x", "y"], "t").collect()[0]
    assert (row["rows"], row["null_keys"], row["repeated_keys"]) == (5, 2, 2)
    parent = spark.createDataFrame([("a",)], "x string")
    assert orphans(df, "x", parent, "x", "t.x").collect()[0]["orphans"] == 2
