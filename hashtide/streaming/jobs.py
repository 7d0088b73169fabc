"""Continuous versions of the reports.

Every job takes a streaming DataFrame in the landed-table columns (from
:mod:`hashtide.streaming.sources`), an output folder and a checkpoint folder, and returns the
started ``StreamingQuery``. Windowed jobs use append mode behind a watermark: a window is
emitted once, when the watermark passes its end, and its state is then dropped. The ranking
of a closed window is done inside ``foreachBatch`` with the batch operators, because
row_number is not available on a streaming aggregation.

A window closes only when later data moves the watermark past its end, so on an idle stream
the last windows wait for the next rows. At the end of a bounded input, :func:`finish` reports
the windows still open from the checkpointed state; :func:`replay` starts queries for such
an input.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hashtide.functions.text import is_ascii
from hashtide.functions.time import LATENESS_SECONDS, event_time, within_lateness
from hashtide.operators import feed, ranking, sketch, tokens, windows
from hashtide.session import RECOMMENDED_CONF
from hashtide.streaming import late, sinks

DEFAULT_TRIGGER = {"processingTime": "2 seconds"}
# Append times of a topic are ordered within a partition, up to this much. Streams of single
# partitions keep a slow one's messages on time, however far behind it is.
TOPIC_WATERMARK_DELAY = "10 seconds"
# Landed files may be picked up this much out of order before their lines count as late.
LANDING_WATERMARK_DELAY = "30 seconds"
_IDLE_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
# Written into a checkpoint whose open windows have been reported.
_FINISHED = "finished"


@contextmanager
def replay(spark: SparkSession):
    """Start queries for a bounded replay on a fresh checkpoint.

    * Micro-batches run only when new data arrives. Normally a query runs an extra batch
      whenever the watermark moves, to emit the windows it closed; a replay that ends with
      :func:`finish` reports the windows still in state at the end instead.
    * Window state is kept in RocksDB on local disk, not on the heap.

    Queries capture these settings when they start, so they are restored as soon as the
    block ends.
    """
    settings = {_IDLE_BATCHES_CONF: "false"}
    settings |= {key: value for key, value in RECOMMENDED_CONF.items() if ".stateStore." in key}
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_finished(spark: SparkSession, checkpoint: str) -> bool:
    try:
        return not spark.read.schema("id long").parquet(f"{checkpoint}/{_FINISHED}").isEmpty()
    except AnalysisException:
        return False


def start_query(
    df_writer, checkpoint: str, trigger: dict | None, name: str | None, out_dir: str | None = None
) -> StreamingQuery:
    """Start a query; a windowed one, which has an ``out_dir``, reports what came too late."""
    if _is_finished(SparkSession.active(), checkpoint):
        raise ValueError(f"{checkpoint} was finished: its open windows are reported, a new run needs a new checkpoint")
    w = df_writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    query = w.trigger(**(trigger or DEFAULT_TRIGGER)).start()
    if out_dir:
        late.report_late_counts(query, out_dir)
    return query


def _line_tokens(lines: DataFrame, hashtags_only: bool) -> DataFrame:
    toks = tokens.tokenize(lines, "value", keep=["arrived_at"])
    return tokens.hashtags(toks) if hashtags_only else toks


class RankWindows:
    """``foreachBatch`` function: rank the closed windows of a batch and write the top k."""

    def __init__(self, out_dir: str, key: str, count: str, end_col: str = "window_end", k: int = ranking.TOP_K,
                 group_cols: tuple[str, ...] = ()):
        self.out_dir, self.key, self.count, self.end_col, self.k = out_dir, key, count, end_col, k
        self.group_cols = list(group_cols)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # A micro-batch that closes no window writes nothing.
            if not batch.isEmpty():
                top = ranking.top_k_per_group(batch, [*self.group_cols, self.end_col], self.count, self.key, self.k)
                sinks.write_batch_parquet(top, self.out_dir, batch_id)
        finally:
            batch.unpersist()


def start_ranked_windows(
    keyed: DataFrame,
    ts_col: str,
    key_col: str,
    key: str,
    count: str,
    out_dir: str,
    checkpoint: str,
    length_s: int = windows.WINDOW_SECONDS,
    slide_s: int = windows.SLIDE_SECONDS,
    k: int = ranking.TOP_K,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Top-k keys of every window of a watermarked stream, each window reported once.

    ``keyed`` holds one row per occurrence (``ts_col``, ``key_col``). Tumbling windows (equal
    length and slide) are reported as ``batch_start, batch_end``.
    """
    tumbling = length_s == slide_s
    start_name, end_name = ("batch_start", "batch_end") if tumbling else ("window_start", "window_end")
    counts = windows.windowed_counts(keyed, ts_col, key_col, key, count, length_s, slide_s,
                                     start_name=start_name, end_name=end_name)
    rank = RankWindows(out_dir, key, count, end_name, k)
    return start_query(counts.writeStream.outputMode("append").foreachBatch(rank), checkpoint, trigger, name, out_dir)


def start_trending(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    hashtags_only: bool = True,
    k: int = ranking.TOP_K,
    watermark_delay: str = LANDING_WATERMARK_DELAY,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Sliding top-k hashtags (or words) of socket lines by arrival time.

    Writes ``window_start, window_end, <key>, <key>_count, rank`` for each closed window.
    """
    key, count = ("hashtag", "hashtag_count") if hashtags_only else ("word", "word_count")
    keyed = _line_tokens(lines.withWatermark("arrived_at", watermark_delay), hashtags_only)
    return start_ranked_windows(keyed, "arrived_at", "token", key, count, out_dir, checkpoint, k=k, trigger=trigger, name=name)


def _with_running_rank(ranks: DataFrame, earlier: int) -> DataFrame:
    """Per-window ranks of a batch plus ``_running``: the running maximum from ``earlier`` on."""
    running = sketch.running_max_rank(ranks, "window_end", "_rank", "_running")
    return running.withColumn("_running", F.greatest(F.col("_running"), F.lit(earlier)))


def _write_running_rank(spark: SparkSession, ranks: DataFrame | None, earlier: int, running_dir: str, batch_id: int) -> None:
    """One row for the next batch: the running rank after this one."""
    if ranks is None:
        latest = spark.createDataFrame([(earlier,)], "running_rank int")
    else:
        latest = ranks.agg(F.max("_running").alias("_m")).select(
            F.coalesce(F.col("_m"), F.lit(earlier)).cast("int").alias("running_rank")
        )
    sinks.write_batch_parquet(latest, running_dir, batch_id)


class FmEstimates:
    """``foreachBatch`` function: per closed window, the Flajolet-Martin estimate of its
    hashtags and the running estimate since the start (carried between batches as in
    :class:`HashtagReport`)."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir
        self.running_dir = f"{out_dir.rstrip('/')}/_running"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            earlier = _previous_running_rank(spark, self.running_dir, batch_id)
            if batch.isEmpty():
                _write_running_rank(spark, None, earlier, self.running_dir, batch_id)
                return
            ranks = _with_running_rank(batch.select("window_start", "window_end", "_rank"), earlier).persist()
            out = ranks.select(
                "window_start", "window_end", sketch.estimate("_rank").alias("fm_window"),
                sketch.estimate("_running").alias("fm_running"),
            )
            sinks.write_batch_parquet(out, self.out_dir, batch_id)
            _write_running_rank(spark, ranks, earlier, self.running_dir, batch_id)
            ranks.unpersist()
        finally:
            batch.unpersist()


def start_fm_estimates(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    watermark_delay: str = LANDING_WATERMARK_DELAY,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Per-window and running Flajolet-Martin estimates of distinct hashtags.

    The state holds one maximum rank per open window; the running value after each batch
    is one row in ``{out_dir}/_running``, so both survive a restart.
    """
    tagged = _line_tokens(lines.withWatermark("arrived_at", watermark_delay), True)
    ranks = windows.windowed_agg(tagged, "arrived_at", [], [sketch.max_rank("token").alias("_rank")])
    return start_query(ranks.writeStream.outputMode("append").foreachBatch(FmEstimates(out_dir)), checkpoint, trigger, name,
                  out_dir)


class HashtagReport:
    """``foreachBatch`` function of the hashtag report: top k per closed window plus the
    window's and the running Flajolet-Martin estimates.

    Each batch writes, under ``{out_dir}/_running``, one row: the largest rank seen up to and
    including its windows. The next batch reads only its predecessor's row, so the work per
    batch does not grow with the stream's age. Windows close in time order, so the running
    rank of a window is the predecessor's value combined with this batch's windows ending at
    or before it.
    """

    def __init__(self, out_dir: str, k: int = ranking.TOP_K):
        self.out_dir, self.k = out_dir, k
        self.running_dir = f"{out_dir.rstrip('/')}/_running"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            earlier = _previous_running_rank(spark, self.running_dir, batch_id)
            if batch.isEmpty():
                # No window closed: carry the running rank forward and report nothing.
                _write_running_rank(spark, None, earlier, self.running_dir, batch_id)
                return
            ranks = batch.groupBy("window_end").agg(sketch.max_rank("hashtag").alias("_rank"))
            ranks = _with_running_rank(ranks, earlier).persist()
            estimates = ranks.select(
                "window_end", sketch.estimate("_rank").alias("fm_window"), sketch.estimate("_running").alias("fm_running")
            )
            top = ranking.top_k_per_group(batch, ["window_end"], "hashtag_count", "hashtag", self.k)
            out = top.join(estimates, "window_end").select(
                "window_start", "window_end", "hashtag", "hashtag_count", "rank", "fm_window", "fm_running"
            )
            sinks.write_batch_parquet(out, self.out_dir, batch_id)
            _write_running_rank(spark, ranks, earlier, self.running_dir, batch_id)
            ranks.unpersist()
        finally:
            batch.unpersist()


def start_hashtag_report(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    k: int = ranking.TOP_K,
    watermark_delay: str = LANDING_WATERMARK_DELAY,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Top-k hashtags per closed window with per-window and running Flajolet-Martin estimates."""
    watermarked = lines.withWatermark("arrived_at", watermark_delay)
    counts = windows.windowed_counts(_line_tokens(watermarked, True), "arrived_at", "token", "hashtag", "hashtag_count")
    report = HashtagReport(out_dir, k)
    return start_query(counts.writeStream.outputMode("append").foreachBatch(report), checkpoint, trigger, name, out_dir)


def _previous_running_rank(spark, running_dir: str, batch_id: int) -> int:
    """Running rank after the batch before ``batch_id`` (-1 before any hashtag).

    Batch ids run consecutively, so the predecessor's one-row folder is read directly; only
    when it is missing is the whole folder consulted.
    """
    if batch_id == 0:
        return -1
    try:
        row = spark.read.parquet(sinks.batch_folder(running_dir, batch_id - 1)).first()
    except AnalysisException:
        try:
            prior = sinks.read_batches(spark, running_dir).filter(F.col("batch_id") < batch_id)
            row = prior.agg(F.max("running_rank").alias("running_rank")).first()
        except AnalysisException:
            return -1
    return -1 if row is None or row.running_rank is None else int(row.running_rank)


# -- end of input -----------------------------------------------------------------------------


def open_windows(
    spark: SparkSession,
    checkpoint: str,
    keys: list[str],
    count: str,
    start_name: str = "window_start",
    end_name: str = "window_end",
) -> DataFrame:
    """Counts of the windows still open in a windowed job's state, shaped like emitted rows.

    Read with Spark's state data source from the query's checkpoint; the state of an
    append-mode aggregation holds exactly the windows the watermark has not yet closed.
    """
    state = spark.read.format("statestore").load(checkpoint)
    window_field = next(f for f in state.schema["key"].dataType.fieldNames() if f not in keys)
    value_field = state.schema["value"].dataType.fields[0].name
    key, window = F.col("key"), F.col("key").getField(window_field)
    groups, last = (keys[:-1], keys[-1:]) if keys else ([], [])
    return state.select(
        *[key.getField(g).alias(g) for g in groups],
        window.getField("start").alias(start_name),
        window.getField("end").alias(end_name),
        *[key.getField(k).alias(k) for k in last],
        F.col("value").getField(value_field).alias(count),
    )


def next_batch_id(spark: SparkSession, out_dir: str) -> int:
    """One more than the largest batch id written to ``out_dir`` (0 when none)."""
    try:
        last = sinks.read_batches(spark, out_dir).agg(F.max("batch_id")).first()[0]
    except AnalysisException:
        return 0
    return 0 if last is None else int(last) + 1


def finish(
    spark: SparkSession,
    checkpoint: str,
    out_dir: str,
    batch_fn,
    keys: list[str],
    count: str,
    start_name: str = "window_start",
    end_name: str = "window_end",
) -> None:
    """End of a bounded input: report the windows still open as one final batch.

    A watermark only moves with new rows, so after the last row of a replay the newest
    windows stay open. This passes them, read from the checkpointed state, through the
    job's own batch function under the next batch id. Call it after the query has stopped and
    when no more input will come. The checkpoint is then marked as finished: calling this again
    does nothing, and starting a job on it is an error, as it would report windows twice.
    """
    if _is_finished(spark, checkpoint):
        return
    opened = open_windows(spark, checkpoint, keys, count, start_name, end_name)
    batch_fn(opened, next_batch_id(spark, out_dir))
    spark.range(1).write.parquet(f"{checkpoint}/{_FINISHED}")


def start_running_totals(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    hashtags_only: bool = True,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Running total per hashtag (or word) since the start, in checkpointed state.

    Update mode emits only the keys whose totals changed in a micro-batch; the current
    total of a key is its row of the highest batch id (see :func:`latest_totals`).
    """
    key = "hashtag" if hashtags_only else "word"
    totals = _line_tokens(lines, hashtags_only).groupBy(F.col("token").alias(key)).agg(F.count(F.lit(1)).alias("total"))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch_parquet(batch, out_dir, batch_id)

    return start_query(totals.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger, name)


def latest_totals(spark, out_dir: str, key: str) -> DataFrame:
    """Current total of every key from the batches written by :func:`start_running_totals`."""
    rows = sinks.read_batches(spark, out_dir)
    latest = rows.groupBy(key).agg(F.max_by("total", "batch_id").alias("total"))
    return latest


def start_fm_running(
    lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Flajolet-Martin estimate of distinct hashtags since the start (one integer of state)."""
    ranks = _line_tokens(lines, True).agg(sketch.max_rank("token").alias("_rank"))
    est = ranks.select(sketch.estimate("_rank").alias("fm_running"))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch_parquet(batch, out_dir, batch_id)

    return start_query(est.writeStream.outputMode("complete").foreachBatch(write), checkpoint, trigger, name)


def start_batch_top_words(
    messages: list[DataFrame],
    out_dir: str,
    checkpoint: str,
    k: int = ranking.TOP_K,
    seconds: int = windows.BATCH_SECONDS,
    watermark_delay: str = TOPIC_WATERMARK_DELAY,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Top-k words of each 2 s batch of topic messages, each batch reported once.

    ``messages`` are the streams of the topic's partitions (see :func:`_message_tokens`).
    """
    toks = _message_tokens(messages, watermark_delay)
    return start_ranked_windows(toks, "msg_ts", "token", "word", "word_count", out_dir, checkpoint, seconds, seconds, k,
                                trigger, name)


def start_topic_trending(
    messages: list[DataFrame],
    out_dir: str,
    checkpoint: str,
    k: int = ranking.TOP_K,
    watermark_delay: str = TOPIC_WATERMARK_DELAY,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Sliding 30 s, every 10 s, top-k words of topic messages, given like those of
    :func:`start_batch_top_words`."""
    toks = _message_tokens(messages, watermark_delay)
    return start_ranked_windows(toks, "msg_ts", "token", "word", "word_count", out_dir, checkpoint, k=k,
                                trigger=trigger, name=name)


def _message_tokens(messages: list[DataFrame], watermark_delay: str) -> DataFrame:
    """Words of a topic, given as one stream per partition with a watermark each.

    Windows close by the slowest of the watermarks, so no message is late because its partition is
    behind. One stream over several partitions would lose those messages, so it is refused. A
    partition that never had a message keeps all windows open: leave it out until it is used.
    """
    from hashtide.operators.messages import message_text

    if isinstance(messages, DataFrame):
        raise TypeError("give one stream per topic partition, so that windows wait for the slowest")
    timed = reduce(DataFrame.unionByName, [stream.withWatermark("msg_ts", watermark_delay) for stream in messages])
    return tokens.tokenize(message_text(timed), "text", keep=["msg_ts"])


def start_late_trending(
    posts: DataFrame,
    out_dir: str,
    dropped_dir: str,
    checkpoint: str,
    k: int = ranking.TOP_K,
    trigger: dict | None = None,
    name: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Event-time top-k hashtags of a posts stream, ignoring posts more than 10 minutes late.

    A post counts only if its arrival is within 10 minutes of its event time (either way).
    The watermark trails the largest event time by that bound plus the window length, so a
    counted post always finds its windows open, and state stays bounded. A second query
    counts the dropped posts. Returns both queries.
    """
    with_ts = posts.withColumn("ts", event_time())
    delay = f"{2 * LATENESS_SECONDS + windows.WINDOW_SECONDS} seconds"
    # Only counted rows move the watermark: a row stamped far in the future is dropped by the
    # lateness rule and must not close windows early.
    kept = with_ts.filter(within_lateness("received_at", "ts")).withWatermark("ts", delay)
    tagged = tokens.hashtags(tokens.post_tokens(kept, "text", keep=["ts"]))
    main = start_ranked_windows(tagged, "ts", "token", "hashtag", "hashtag_count", out_dir, f"{checkpoint}/windows",
                                k=k, trigger=trigger, name=name)
    dropped = with_ts.filter(~within_lateness("received_at", "ts")).agg(F.count(F.lit(1)).alias("dropped_rows"))

    def write_dropped(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch_parquet(batch, dropped_dir, batch_id)

    side = start_query(
        dropped.writeStream.outputMode("complete").foreachBatch(write_dropped), f"{checkpoint}/dropped", trigger,
        f"{name}_dropped" if name else None,
    )
    return main, side


def start_ingest(
    lines: DataFrame,
    text_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    posts_dir: str | None = None,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Land the raw feed: quarantine rejects, write subscribed posts' text as LF-framed lines.

    Per micro-batch the lines are classified once (cached), rejects go to
    ``quarantine_dir/batch_id=N`` as ``line_id, value, reason`` and accepted, subscribed
    texts to ``text_dir/batch_id=N`` as UTF-8 lines; with ``posts_dir`` the same posts are
    also kept as ``line_id, text`` rows. A bad line never stops the job.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        classified = feed.classify(batch).persist()
        try:
            rejects = classified.filter(F.col("status") != feed.ACCEPTED).select(
                "line_id", "value", F.col("status").alias("reason")
            )
            sinks.write_batch_parquet(rejects, quarantine_dir, batch_id)
            kept = feed.subscribed(feed.parse_posts(classified))
            kept = kept.select("line_id", "text").persist()
            sinks.write_batch_text(kept, "text", text_dir, batch_id)
            if posts_dir:
                sinks.write_batch_parquet(kept, posts_dir, batch_id)
            kept.unpersist()
        finally:
            classified.unpersist()

    return start_query(lines.writeStream.foreachBatch(land), checkpoint, trigger, name)


def start_publish(
    lines: DataFrame,
    quarantine_dir: str,
    checkpoint: str,
    publish,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Relay subscribed ASCII posts as keyless messages; rejects go to the quarantine.

    ``publish(messages_df, batch_id)`` delivers ``line_id, msg_key, msg_value`` rows, e.g.
    ``lambda df, _: sinks.write_kafka_batch(df, servers, "feed.posts")``. A topic write is
    at least once: a retried batch may publish again, so consumers de-duplicate on
    ``line_id`` if they need exactly once.
    """

    def relay(batch: DataFrame, batch_id: int) -> None:
        classified = feed.classify(batch).persist()
        try:
            rejects = classified.filter(F.col("status") != feed.ACCEPTED).select(
                "line_id", "value", F.col("status").alias("reason")
            )
            sinks.write_batch_parquet(rejects, quarantine_dir, batch_id)
            kept = feed.subscribed(feed.parse_posts(classified))
            msgs = kept.filter(is_ascii("text")).select(
                "line_id", F.lit(None).cast("binary").alias("msg_key"), F.col("text").cast("binary").alias("msg_value")
            )
            publish(msgs, batch_id)
        finally:
            classified.unpersist()

    return start_query(lines.writeStream.foreachBatch(relay), checkpoint, trigger, name)


def start_console_report(
    lines: DataFrame,
    checkpoint: str,
    hashtags_only: bool = True,
    k: int = ranking.TOP_K,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Print each closed window's time header, title and ranked table to the console."""
    key, count = ("hashtag", "hashtag_count") if hashtags_only else ("word", "word_count")
    title = "Top 10 Hashtags" if hashtags_only else "Top 10 Words"
    counts = windows.windowed_counts(
        _line_tokens(lines.withWatermark("arrived_at", LANDING_WATERMARK_DELAY), hashtags_only), "arrived_at", "token", key, count
    )

    def show(batch: DataFrame, batch_id: int) -> None:
        ranked = ranking.top_k_per_group(batch, ["window_end"], count, key, k)
        sinks.print_report(sinks.report_lines(ranked, key, count, title))

    return start_query(counts.writeStream.outputMode("append").foreachBatch(show), checkpoint, trigger, name)


def start_preview(
    df: DataFrame, checkpoint: str, rows: int = 10, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Print up to ``rows`` records of every micro-batch, in no set order."""
    writer = df.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")
    return start_query(writer, checkpoint, trigger, name)


def start_quarantine(
    lines: DataFrame, quarantine_dir: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Write every rejected feed line with its reason, per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch_parquet(feed.rejected_records(batch), quarantine_dir, batch_id)

    return start_query(lines.writeStream.foreachBatch(write), checkpoint, trigger, name)


def start_feed_trending(
    lines: DataFrame,
    out_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    k: int = ranking.TOP_K,
    watermark_delay: str = LANDING_WATERMARK_DELAY,
    trigger: dict | None = None,
    name: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """End to end: feed lines to sliding top-k hashtags of subscribed posts by landing time.

    Two queries over the same source, each with its own checkpoint: the quarantine of rejected
    lines, and the windowed ranking. Returns ``(ranking, quarantine)``.
    """
    posts = feed.subscribed(feed.parse_posts(lines.withWatermark("landed_at", watermark_delay)))
    tagged = tokens.hashtags(tokens.post_tokens(posts, "text", keep=["landed_at"]))
    main = start_ranked_windows(tagged, "landed_at", "token", "hashtag", "hashtag_count", out_dir, f"{checkpoint}/windows",
                                k=k, trigger=trigger, name=name)
    side = start_quarantine(lines, quarantine_dir, f"{checkpoint}/quarantine", trigger, f"{name}_quarantine" if name else None)
    return main, side


def start_feed_batch_top_words(
    lines: DataFrame,
    out_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    k: int = ranking.TOP_K,
    seconds: int = windows.BATCH_SECONDS,
    watermark_delay: str = LANDING_WATERMARK_DELAY,
    trigger: dict | None = None,
    name: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """End to end on the message path: top-k words per 2 s landing batch of the ASCII posts
    the relay would publish (newlines stay inside tokens). Returns ``(ranking, quarantine)``."""
    posts = feed.subscribed(feed.parse_posts(lines.withWatermark("landed_at", watermark_delay)))
    toks = tokens.tokenize(posts.filter(is_ascii("text")), "text", keep=["landed_at"])
    main = start_ranked_windows(toks, "landed_at", "token", "word", "word_count", out_dir, f"{checkpoint}/batches",
                                seconds, seconds, k, trigger, name)
    side = start_quarantine(lines, quarantine_dir, f"{checkpoint}/quarantine", trigger, f"{name}_quarantine" if name else None)
    return main, side


def start_current_posts(
    lines: DataFrame,
    out_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep one row per post of the feed, without those withdrawn by delete notices.

    The state of a post is its latest delivery, when it first and last came, how often, and
    whether it was withdrawn. All of these combine in any order, so it makes no difference how the
    feed is cut into micro-batches, or whether a notice comes before its post. State is kept for
    every post, as a notice holds for good. Each batch writes the posts that it changed (see
    :func:`current_posts`). Returns ``(posts, quarantine)``.
    """
    changed = feed.post_states(feed.post_changes(lines))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch_parquet(batch, out_dir, batch_id)

    main = start_query(changed.writeStream.outputMode("update").foreachBatch(write), f"{checkpoint}/posts", trigger, name)
    side = start_quarantine(lines, quarantine_dir, f"{checkpoint}/quarantine", trigger, f"{name}_quarantine" if name else None)
    return main, side


def current_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table of posts that :func:`start_current_posts` keeps, as of its last batch."""
    states = sinks.read_batches(spark, out_dir)
    columns = [c for c in states.columns if c not in ("post_id", "batch_id")]
    latest = states.groupBy("post_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("state"))
    return feed.not_withdrawn(latest.select("post_id", "state.*"))


def relayed_lines(lines: DataFrame) -> DataFrame:
    """The lines a socket receiver gets of the subscribed feed posts: ``arrived_at, value``."""
    posts = feed.subscribed(feed.parse_posts(lines))
    return tokens.split_lines(posts, "text", keep=["landed_at"], line_col="value").withColumnRenamed("landed_at", "arrived_at")
