"""Command line: list the reports, run one over a folder of landed tables, or follow a feed.

    python -m hashtide list
    python -m hashtide run trending_hashtags /data/landing --rows 20
    python -m hashtide run hashtag_report /data/landing --out /data/reports/hashtag_report
    python -m hashtide stream trending_hashtags /data/feed /data/reports/live --checkpoint /shared/live

``stream`` follows a folder of raw feed files until it is stopped, and goes on from its
checkpoint when started again.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hashtide.plans.catalog import REPORTS
from hashtide.session import configure
from hashtide.streaming import jobs, landing

def _relayed(start: Callable, **options) -> Callable:
    """A job over socket lines as one over the feed, whose subscribed posts are its lines."""

    def started(lines: DataFrame, out: str, quarantine: str, checkpoint: str, trigger: dict | None = None) -> tuple:
        report = start(jobs.relayed_lines(lines), out, f"{checkpoint}/report", trigger=trigger, **options)
        return report, jobs.start_quarantine(lines, quarantine, f"{checkpoint}/quarantine", trigger)

    return started


FEED_JOBS = {
    "batch_top_words": jobs.start_feed_batch_top_words,
    "current_posts": jobs.start_current_posts,
    "fm_running_estimates": _relayed(jobs.start_fm_estimates),
    "hashtag_report": _relayed(jobs.start_hashtag_report),
    "ingest": jobs.start_ingest,
    "running_hashtag_totals": _relayed(jobs.start_running_totals),
    "running_word_totals": _relayed(jobs.start_running_totals, hashtags_only=False),
    "trending_hashtags": jobs.start_feed_trending,
    "trending_words": _relayed(jobs.start_trending, hashtags_only=False),
}


def follow_feed(spark: SparkSession, job: str, feed: str, out: str, checkpoint: str, available_now: bool) -> None:
    """Run a feed job: lines with their ids go to ``out/lines``, results to ``out/result`` and
    rejected lines to ``out/quarantine``."""
    trigger = {"availableNow": True} if available_now else None
    files = landing.read_feed_files(spark, feed)
    landed = landing.start_landing(files, f"{out}/lines", f"{out}/file_numbers", f"{checkpoint}/landing", trigger)
    if available_now:
        landed.awaitTermination()
    lines = landing.read_feed_stream(spark, f"{out}/lines")
    started = FEED_JOBS[job](lines, f"{out}/result", f"{out}/quarantine", f"{checkpoint}/{job}", trigger=trigger)
    queries = (landed, *started) if isinstance(started, tuple) else (landed, started)
    if not available_now:
        # If one of a job's queries ends, the job ends.
        spark.streams.awaitAnyTermination()
    for query in queries:
        if not available_now:
            query.stop()
        query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hashtide", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list report names")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("name", choices=sorted(REPORTS))
    run.add_argument("tables", help="folder holding the landed tables as {name}.parquet")
    run.add_argument("--rows", type=int, default=20, help="rows to show when --out is not given")
    run.add_argument("--out", help="write the result as Parquet to this folder instead of showing it")
    stream = sub.add_parser("stream", help="follow a folder of raw feed files")
    stream.add_argument("name", choices=sorted(FEED_JOBS))
    stream.add_argument("feed", help="folder that raw feed files land in, one JSON record per line")
    stream.add_argument("out", help="folder for results and rejected lines")
    stream.add_argument("--checkpoint", required=True, help="folder that keeps the job's progress")
    stream.add_argument("--available-now", action="store_true", help="stop when all present files are read")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(REPORTS):
            print(name)
        return
    spark = configure(SparkSession.builder.appName(f"hashtide-{args.name}").getOrCreate())
    if args.command == "stream":
        follow_feed(spark, args.name, args.feed, args.out, args.checkpoint, args.available_now)
        return
    result = REPORTS[args.name](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
