"""Column expressions shared by batch and streaming steps."""

from hashtide.functions.text import (
    HASH_MARK,
    is_ascii,
    is_hashtag,
    line_array,
    token_array,
    utf8_text,
)
from hashtide.functions.sketch import fm_hash, fm_rank, fm_estimate
from hashtide.functions.time import bucket_start, bucket_end, event_time, seconds_between

__all__ = [
    "HASH_MARK",
    "is_ascii",
    "is_hashtag",
    "line_array",
    "token_array",
    "utf8_text",
    "fm_hash",
    "fm_rank",
    "fm_estimate",
    "bucket_start",
    "bucket_end",
    "event_time",
    "seconds_between",
]
