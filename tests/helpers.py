"""Shared test helpers: DuckDB reference runs, frame comparison and small
hand-built landed tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from tunedeck import schemas

LANDED = ["release_feed", "track_pages", "artist_profiles", "recipients"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.sql(sql).df()


def _cell(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, dict):
        return repr({k: _cell(x) for k, x in v.items()})
    if hasattr(v, "asDict"):
        return repr({k: _cell(x) for k, x in v.asDict().items()})
    if hasattr(v, "__len__"):
        return repr([_cell(x) for x in v])
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        return repr(round(v, 9)) if not math.isnan(v) else None
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return str(v.date()) if v == v.normalize() else v.isoformat()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return str(v.date()) if v.time() == dt.time() else v.isoformat()
    return str(v)


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = out[c].map(_cell).astype(object)
    return out.sort_values(list(out.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Equal as multisets of rows, on the actual frame's columns."""
    a = normalized(actual)
    e = normalized(expected[list(actual.columns)])
    if not a.equals(e):
        merged = a.merge(e, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"]
        raise AssertionError(f"{len(a)} vs {len(e)} rows; differing rows:\n{diff.head(20)}")


# ---------------------------------------------------------------- small landed tables

T0 = dt.datetime(2020, 5, 1, 6, 0, tzinfo=dt.timezone.utc)


def feed_row(release_id, day, pos, album_type, name, release_date, artists,
             images=("https://img.example/{}/640",), total_tracks=1, landed=None):
    imgs = [{"url": u.format(release_id), "height": 640, "width": 640} for u in images]
    return {"release_id": release_id, "collection_date": day, "feed_offset": (pos // 50) * 50,
            "feed_index": pos % 50, "album_type": album_type, "name": name,
            "release_date": release_date, "total_tracks": total_tracks, "images": imgs,
            "artists": [{"id": a, "name": n} for a, n in artists],
            "landed_at": landed or T0}


def track_item(track_id, number, name, preview, artists):
    return {"id": track_id, "name": name, "track_number": number, "disc_number": 1,
            "duration_ms": 180000, "explicit": False, "preview_url": preview,
            "artists": [{"id": a, "name": n} for a, n in artists]}


def page_row(release_id, day, items, offset=0, total=None, landed=None):
    return {"release_id": release_id, "page_offset": offset,
            "page_total": total if total is not None else len(items), "items": items,
            "collection_date": day, "landed_at": landed or T0}


def profile_row(artist_id, day, name, popularity, genres, landed=None, followers=1000):
    return {"artist_id": artist_id, "collection_date": day, "name": name,
            "popularity": popularity, "followers": followers, "genres": list(genres),
            "landed_at": landed or T0}


def landed_frames(spark, feed, pages, profiles):
    from tunedeck.sources.landed import Landed
    return Landed(spark.createDataFrame(feed, schemas.RELEASE_FEED),
                  spark.createDataFrame(pages, schemas.TRACK_PAGES),
                  spark.createDataFrame(profiles, schemas.ARTIST_PROFILES))


def shuffled(df, metric: str = "shuffleRecordsWritten") -> int:
    """What the shuffles of a collected frame wrote: rows, or another metric
    such as ``shuffleBytesWritten``."""
    def total(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return total(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return total(node.plan())
        if kind == "ReusedExchangeExec":
            return 0
        metrics, children = node.metrics(), node.children()
        own = metrics.apply(metric).value() if metrics.contains(metric) else 0
        return own + sum(total(children.apply(i)) for i in range(children.size()))
    return total(df._jdf.queryExecution().executedPlan())
