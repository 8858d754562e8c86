"""Streaming jobs over landed files split by landing week: after a stop, a
restart and a re-landed file, the results equal the batch results."""

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tunedeck.plans import digest
from tunedeck.streaming import sinks

TABLES = ["release_feed", "track_pages", "artist_profiles"]


def split_by_landing_week(src: str, dest: str) -> list[list[str]]:
    """Write each table as one file per landing week; return the file names
    grouped by week, in landing order."""
    weeks: dict[int, list[str]] = {}
    for table in TABLES:
        data = pq.read_table(f"{src}/{table}.parquet")
        week = pc.divide(pc.cast(pc.cast(data["landed_at"], "int64"), "int64"),
                         604_800_000_000)
        for w in sorted(set(week.to_pylist())):
            name = f"{table}-{w:06d}.parquet"
            pq.write_table(data.filter(pc.equal(week, w)), f"{dest}/{name}")
            weeks.setdefault(w, []).append(name)
    return [weeks[w] for w in sorted(weeks)]


@pytest.fixture(scope="module")
def landing(data_dir):
    """Files of the first half of the weeks, then the rest arriving later."""
    staged = tempfile.mkdtemp(prefix="landed-all-")
    groups = split_by_landing_week(f"{data_dir}/sf0.001", staged)
    return staged, groups


def test_interrupted_upsert_loses_no_stored_row(spark, monkeypatch):
    monkeypatch.setattr(sinks, "FOLD_EVERY", 3)
    path = tempfile.mkdtemp(prefix="upserts-", dir=spark.conf.get("spark.checkpoint.dir"))

    def write(batch_id, rows):
        sinks.upsert(spark.createDataFrame(rows, "k string, v long"), path, ["k"], batch_id)

    def stored():
        table = sinks.read_table(spark, path, spark.createDataFrame([], "k string, v long").schema, ["k"])
        return {r["k"]: r["v"] for r in table.collect()}

    assert stored() == {}
    write(0, [("a", 1), ("b", 1)])
    broken = spark.createDataFrame([("a", 2), ("c", 2)], "k string, v long").withColumn(
        "v", F.when(F.col("k") == "c", F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stopped"):
        sinks.upsert(broken, path, ["k"], 1)
    assert stored() == {"a": 1, "b": 1}
    write(1, [("a", 2), ("c", 2)])
    for _ in range(2):
        write(2, [("b", 3), ("d", None)])
        assert stored() == {"a": 2, "b": 3, "c": 2, "d": None}
    assert os.path.exists(f"{path}/folded/2/_SUCCESS")
    write(3, [("a", 4)])
    assert stored() == {"a": 4, "b": 3, "c": 2, "d": None}
