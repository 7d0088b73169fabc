"""Raw feed files get lasting line ids, whatever the order and cut they are read in."""

import datetime as dt
import time

from hashtide.sources.schemas import TABLE_SCHEMAS
from hashtide.streaming import jobs, landing, sinks

NOW = {"availableNow": True}


def land(spark, root, checkpoint, numbers="numbers", **options):
    files = landing.read_feed_files(spark, str(root / "feed"), **options)
    return landing.start_landing(files, f"{root}/{checkpoint}-out", f"{root}/{numbers}", f"{root}/{checkpoint}", NOW)


def landed(spark, root, checkpoint):
    return sorted((r.line_id, r.landed_at, r.value) for r in sinks.read_batches(spark, f"{root}/{checkpoint}-out").collect())


def write(root, minute, name, text):
    folder = root / "feed" / f"minute={minute}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode())


def test_equal_lines_get_lasting_ids(spark, tmp_path):
    # Lines made up for the test: repeated, blank, and with each kind of line end.
    write(tmp_path, "20260406T0900", "a.txt", "same\nsame\n\nsame\r\n\rlast")
    write(tmp_path, "20260406T0900", "b.txt", "same\nsame\n")
    land(spark, tmp_path, "one").awaitTermination()
    write(tmp_path, "20260406T0901", "a.txt", "é\n" * 3)
    write(tmp_path, "20260406T0859", "a.txt", "")
    land(spark, tmp_path, "one").awaitTermination()
    rows = landed(spark, tmp_path, "one")
    assert [r[2] for r in rows] == ["same", "same", "", "same", "", "last", "same", "same", "é", "é", "é"]
    assert len({r[0] for r in rows}) == len(rows)
    assert {r[1].replace(tzinfo=None).minute for r in rows} == {0, 1} and rows[0][1] < rows[-1][1]
    # A new job cuts files into small blocks and reads one file at a time, yet gives the same ids.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7b")
    try:
        land(spark, tmp_path, "two", max_files_per_trigger=1).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert landed(spark, tmp_path, "two") == rows


def test_files_that_land_later_reach_a_running_job(spark, tmp_path):
    write(tmp_path, "20260406T0900", "a.txt", '{"text":"one"}\n\n')
    files = landing.read_feed_files(spark, str(tmp_path / "feed"))
    fast = {"processingTime": "0 seconds"}
    first = landing.start_landing(files, f"{tmp_path}/lines", f"{tmp_path}/numbers", f"{tmp_path}/landing", fast)
    lines = landing.read_feed_stream(spark, f"{tmp_path}/lines")
    assert lines.schema.fieldNames() == TABLE_SCHEMAS["feed_lines"].fieldNames()
    second = jobs.start_quarantine(lines, f"{tmp_path}/rejects", f"{tmp_path}/checkpoint", fast)
    try:
        first.processAllAvailable()
        write(tmp_path, "20260406T0905", "b.txt", "not json\n")
        deadline = time.time() + 60
        found = []
        while len(found) < 2 and time.time() < deadline:
            first.processAllAvailable()
            second.processAllAvailable()
            found = sinks.read_batches(spark, f"{tmp_path}/rejects").collect()
        assert sorted((r.value, r.reason) for r in found) == [("", "malformed_json"), ("not json", "malformed_json")]
    finally:
        first.stop()
        second.stop()


def test_without_a_minute_lines_land_when_their_file_was_written(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "plain.json").write_text("x\n")
    land(spark, tmp_path, "one").awaitTermination()
    (row,) = landed(spark, tmp_path, "one")
    assert abs(row[1].timestamp() - dt.datetime.now().timestamp()) < 300
