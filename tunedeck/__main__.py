"""Command line: run one job over a landed folder, or the daily run.

    python -m tunedeck job album_cards --landed /landing --out /reports/album_cards
    python -m tunedeck daily-run --landed /landing --store /catalog [--date 2026-03-06]
    python -m tunedeck list

Jobs write their result as Parquet; the daily run appends to the catalog
store below ``--store`` and replaces the outbox rows of its days there.
The session comes from ``spark-submit`` settings; keep ``spark.checkpoint.dir``
on shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from . import jobs
from .plans import digest, ingest
from .session import build_session
from .sources.catalog_store import CatalogStore
from .sources.landed import read_landed, read_recipients


def job_names() -> list[str]:
    params = ["spark", "root"]
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters)[:2] == params and n != "catalog")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tunedeck")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--landed", required=True, help="folder holding the landed tables")
    job.add_argument("--out", required=True, help="output folder (overwritten)")
    run = sub.add_parser("daily-run", help="ingest days and publish their digests")
    run.add_argument("--landed", required=True)
    run.add_argument("--store", required=True, help="catalog store folder")
    run.add_argument("--date", action="append", type=dt.date.fromisoformat,
                     help="collection day to run (repeatable); default every landed day")
    again = sub.add_parser("publish", help="publish digests again from the stored catalog")
    again.add_argument("--landed", required=True, help="folder holding the recipients table")
    again.add_argument("--store", required=True, help="catalog store folder")
    again.add_argument("--date", action="append", required=True, type=dt.date.fromisoformat,
                       help="run date to publish (repeatable)")
    for publishing in (run, again):
        publishing.add_argument("--max-cards", type=int, default=digest.DEFAULT_MAX_CARDS)
        publishing.add_argument("--sender", default=digest.DEFAULT_SENDER)
        publishing.add_argument("--title", default=digest.DEFAULT_TITLE)
        publishing.add_argument("--subject", default=digest.DEFAULT_SUBJECT)
    run.add_argument("--format", choices=["parquet", "json"], default="parquet",
                     help="how the landed tables are stored")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = build_session()
    if args.command == "job":
        if args.name not in job_names():
            parser.error(f"unknown job {args.name!r}; see 'list'")
        getattr(jobs, args.name)(spark, args.landed).write.mode("overwrite").parquet(args.out)
        return
    store = CatalogStore(spark, args.store)
    options = {"max_cards": args.max_cards, "sender": args.sender, "title": args.title,
               "subject": args.subject}
    if args.command == "publish":
        (ingest.publish(store, read_recipients(spark, args.landed), args.date, **options)
         .orderBy("run_date").show(truncate=False))
        return
    landed = read_landed(spark, args.landed, args.format)
    if args.date:
        landed = type(landed)(*(df.where(df.collection_date.isin(args.date))
                                for df in (landed.feed, landed.pages, landed.profiles)))
    result = ingest.daily_run(store, landed, read_recipients(spark, args.landed, args.format), **options)
    result.orderBy("run_date").show(truncate=False)


if __name__ == "__main__":
    main()
