"""The command line lists the reports and runs one."""

import glob

import pytest
from pyspark.sql import functions as F

from hashtide.__main__ import FEED_JOBS, main
from hashtide.plans.catalog import REPORTS
from hashtide.streaming import jobs


def test_list_prints_every_report(capsys):
    main(["list"])
    assert capsys.readouterr().out.split() == sorted(REPORTS)


def test_run_shows_a_report(spark, sf0001, capsys):
    main(["run", "top_hashtags_overall", sf0001, "--rows", "3"])
    out = capsys.readouterr().out
    assert "hashtag_count" in out and "only showing top 3 rows" in out


def test_run_writes_a_report(spark, sf0001, tmp_path):
    main(["run", "fm_ranks", sf0001, "--out", str(tmp_path / "fm_ranks")])
    assert spark.read.parquet(str(tmp_path / "fm_ranks")).count() == REPORTS["fm_ranks"](spark, sf0001).count()


def test_stream_follows_a_feed_and_resumes(spark, tmp_path):
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    feed.mkdir()
    command = ["stream", "ingest", str(feed), out, "--checkpoint", str(tmp_path / "checkpoint"), "--available-now"]
    # Made-up feed records; the feed job keeps English posts with a hashtag.
    for name in ("first", "second"):
        (feed / f"{name}.json").write_text(f'{{"text":"{name} #post","lang":"en"}}\nnot json\n')
        main(command)
    texts = [r.value for r in spark.read.text(f"{out}/result").collect()]
    rejects = spark.read.parquet(f"{out}/quarantine")
    assert sorted(texts) == ["first #post", "second #post"]
    assert [r.value for r in rejects.collect()] == ["not json", "not json"]


@pytest.mark.parametrize("job", sorted(FEED_JOBS))
def test_every_feed_job_runs_and_resumes(spark, tmp_path, job):
    feed, out = tmp_path / "feed", tmp_path / "out"
    command = ["stream", job, str(feed), str(out), "--checkpoint", str(tmp_path / "checkpoint"), "--available-now"]
    # Made-up feed records of three minutes each, so that the first windows close.
    for hour in ("09", "10"):
        for minute in ("00", "02", "04"):
            folder = feed / f"20260406T{hour}{minute}"
            folder.mkdir(parents=True)
            (folder / "posts.json").write_text('{"id":1,"text":"a #post","lang":"en"}\n' * 2)
        main(command)
    assert spark.read.parquet(f"{out}/lines").select("line_id").distinct().count() == 12
    result = f"{out}/result"
    if job == "ingest":
        assert spark.read.text(result).count() == 12
    elif job == "current_posts":
        assert [r.deliveries for r in jobs.current_posts(spark, result).collect()] == [12]
    elif job.endswith("_totals"):
        key = "hashtag" if "hashtag" in job else "word"
        assert {r.total for r in jobs.latest_totals(spark, result, key).collect()} == {12}
    else:
        ends = "batch_end" if job == "batch_top_words" else "window_end"
        reported = spark.read.option("pathGlobFilter", "*.parquet").parquet(*glob.glob(f"{result}/batch_id=*"))
        assert reported.select(F.hour(ends)).distinct().count() == 2
