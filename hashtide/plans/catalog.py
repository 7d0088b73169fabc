"""Catalog of the named reports: name -> function of ``(spark, table_dir)``.

Used by the command line (``python -m hashtide``) and by tests to look reports up by name.
Reports defined over a stream (``read as a stream`` in their description) run the
continuous job to the end of the landed input (:mod:`hashtide.plans.continuous`); their batch
twins stay available in the report modules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hashtide.plans import continuous, feed_jobs, post_reports, socket_reports, topic_reports

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    # socket lines, by arrival time
    "tokenize": socket_reports.tokenize,
    "hashtag_tokens": socket_reports.hashtag_tokens,
    "sliding_word_counts": socket_reports.sliding_word_counts,
    "sliding_hashtag_counts": socket_reports.sliding_hashtag_counts,
    "trending_words": continuous.trending_words,
    "trending_hashtags": continuous.trending_hashtags,
    "hashtag_report": continuous.hashtag_report,
    "console_window_report": socket_reports.console_window_report,
    "fm_ranks": socket_reports.fm_ranks,
    "fm_window_estimates": socket_reports.fm_window_estimates,
    "fm_running_estimates": continuous.fm_running_estimates,
    "distinct_hashtags_per_window": socket_reports.distinct_hashtags_per_window,
    "approx_distinct_hashtags_per_window": socket_reports.approx_distinct_hashtags_per_window,
    "fm_vs_exact_per_window": socket_reports.fm_vs_exact_per_window,
    "fm_distinct_words_window": socket_reports.fm_distinct_words_window,
    "window_volumes": socket_reports.window_volumes,
    "running_hashtag_totals": continuous.running_hashtag_totals,
    "running_word_totals": continuous.running_word_totals,
    "running_hashtag_history": socket_reports.running_hashtag_history,
    "top_hashtags_since_start": socket_reports.top_hashtags_since_start,
    "rising_hashtags": socket_reports.rising_hashtags,
    "new_hashtags_per_step": socket_reports.new_hashtags_per_step,
    # stored posts, by event time
    "split_lines": post_reports.split_lines,
    "top_hashtags_overall": post_reports.top_hashtags_overall,
    "top_words_overall": post_reports.top_words_overall,
    "trending_hashtags_event_time": post_reports.trending_hashtags_event_time,
    "trending_words_event_time": post_reports.trending_words_event_time,
    "trending_hashtags_by_language": post_reports.trending_hashtags_by_language,
    "trending_words_by_language": post_reports.trending_words_by_language,
    "trending_hashtags_in_box": post_reports.trending_hashtags_in_box,
    "stream_trending_hashtags_late": continuous.stream_trending_hashtags_late,
    "hashtag_report_event_time": post_reports.hashtag_report_event_time,
    "hourly_top_hashtags": post_reports.hourly_top_hashtags,
    "language_volume": post_reports.language_volume,
    "late_post_counts": post_reports.late_post_counts,
    "fm_estimates_by_language": post_reports.fm_estimates_by_language,
    "filter_language": post_reports.filter_language,
    "filter_bbox": post_reports.filter_bbox,
    "filter_keywords": post_reports.filter_keywords,
    "feed_filter_select": post_reports.feed_filter_select,
    "ascii_only": post_reports.ascii_only,
    "filter_matches": post_reports.filter_matches,
    "filter_match_counts": post_reports.filter_match_counts,
    "filter_trending_hashtags": post_reports.filter_trending_hashtags,
    "posts_to_text_lines": post_reports.posts_to_text_lines,
    "author_activity": post_reports.author_activity,
    "related_hashtags": post_reports.related_hashtags,
    "redelivery_counts": post_reports.redelivery_counts,
    "trending_hashtags_unique_posts": post_reports.trending_hashtags_unique_posts,
    # topic messages
    "message_text": topic_reports.message_text,
    "tumbling_word_counts": topic_reports.tumbling_word_counts,
    "batch_top_words": continuous.batch_top_words,
    "kafka_top_hashtags_per_batch": topic_reports.kafka_top_hashtags_per_batch,
    "kafka_trending_words": continuous.kafka_trending_words,
    "batch_preview": topic_reports.batch_preview,
    "micro_batch_sizes": topic_reports.micro_batch_sizes,
    "query_word_counts": topic_reports.query_word_counts,
    "posts_to_messages": topic_reports.posts_to_messages,
    # raw feed
    "extract_text": feed_jobs.extract_text,
    "rejected_records": feed_jobs.rejected_records,
    "feed_reject_summary": feed_jobs.feed_reject_summary,
    "parse_feed_posts": feed_jobs.parse_feed_posts,
    "mention_influence": feed_jobs.mention_influence,
    "current_posts": continuous.current_posts,
    "stream_row_audit": continuous.stream_row_audit,
    "ingest_feed_lines": continuous.ingest_feed_lines,
    "publish_feed_messages": continuous.publish_feed_messages,
    "feed_to_trending_hashtags": continuous.feed_to_trending_hashtags,
    "feed_to_batch_top_words": continuous.feed_to_batch_top_words,
}
