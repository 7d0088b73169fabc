"""Paths taken only at scale: a large filter table, a widely split input, a cut lineage."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import assert_same_rows
from hashtide.operators import filters
from hashtide.session import materialize
from hashtide.sources import tables


def test_filter_join_without_broadcast_matches(spark, sf001, capsys):
    posts = tables.posts(spark, sf001).select("post_id", "received_at", "lang", "text", "lon", "lat")
    stored = tables.feed_filters(spark, sf001)
    broadcast = filters.filter_matches(posts, stored).toPandas()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = filters.filter_matches(posts, stored)
        capsys.readouterr()
        shuffled.explain()
        plan = capsys.readouterr().out
        assert "BroadcastHashJoin" not in plan and "BroadcastExchange" not in plan
        assert_same_rows(shuffled, broadcast)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_widely_split_input_is_not_spread(spark, sf001, tmp_path):
    folder = tmp_path / "posts.parquet"
    folder.mkdir()
    table = pq.read_table(f"{sf001}/posts.parquet")
    step = -(-table.num_rows // 16)
    for i in range(16):
        pq.write_table(table.slice(i * step, step), folder / f"part-{i:02d}.parquet")
    wide = tables.posts(spark, str(tmp_path))
    narrow = tables.posts(spark, sf001)
    cores = spark.sparkContext.defaultParallelism
    assert wide.rdd.getNumPartitions() >= cores
    assert narrow.rdd.getNumPartitions() == cores
    assert wide.count() == narrow.count()


def test_materialize_cuts_lineage(spark, sf0001, capsys):
    counts = tables.socket_lines(spark, sf0001).groupBy("value").count()
    kept = materialize(counts)
    capsys.readouterr()
    kept.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan and all("/intermediate-" in name for name in kept.inputFiles())
    assert kept.agg(F.sum("count")).first()[0] == tables.socket_lines(spark, sf0001).count()


def test_stream_run_over_a_folder_landing(spark, sf001, tmp_path):
    from hashtide.plans import continuous, socket_reports

    folder = tmp_path / "socket_lines.parquet"
    folder.mkdir()
    table = pq.read_table(f"{sf001}/socket_lines.parquet").sort_by("arrived_at")
    step = -(-table.num_rows // 12)
    for i in range(12):
        pq.write_table(table.slice(i * step, step), folder / f"part-{i:02d}.parquet")
    streamed = continuous.trending_hashtags(spark, str(tmp_path))
    assert_same_rows(streamed, socket_reports.trending_hashtags(spark, sf001).toPandas())
