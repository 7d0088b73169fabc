"""Text rules of the feed: lines, tokens, hashtags, encodings.

The rules are deliberately literal, because every report depends on them:

* A post is cut into lines the way a newline-framed socket delivers it: one trailing CR is
  dropped, then the text is split at CRLF, CR or LF (a CRLF is a single break). Empty lines
  stay, an empty text is one empty line and a null text has no lines.
* A line is cut into tokens at U+0020 only. Doubled, leading and trailing spaces give empty
  tokens, which count. Tabs, CR and every other character stay inside tokens; nothing is
  case-folded, trimmed or normalized.
* A hashtag is any token that contains '#' (U+0023): '#', 'x#y' and '#a,' all qualify.
  The full-width sign U+FF03 is a different character and does not.

All of these are JVM-side expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marker that makes a token a hashtag.
HASH_MARK = "#"
# The token separator: one literal space, U+0020.
TOKEN_SEPARATOR = " "
# Line breaks of the socket framing, longest first so that CRLF is one break.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"
# One carriage return at the very end of the text.
TRAILING_CR_PATTERN = r"\r\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_array(text: Column | str) -> Column:
    """Array of the lines of ``text`` (null for null text)."""
    stripped = F.regexp_replace(_col(text), TRAILING_CR_PATTERN, "")
    return F.split(stripped, LINE_BREAK_PATTERN, -1)


# Token boundaries of a whole post: a line break (CRLF as one) or a space. Splitting at
# these gives exactly the tokens of each line, line after line.
POST_TOKEN_BOUNDARY = r"\r\n|[\r\n ]"


def post_token_array(text: Column | str) -> Column:
    """Tokens of every line of ``text``, in order, in one split (null for null text)."""
    stripped = F.regexp_replace(_col(text), TRAILING_CR_PATTERN, "")
    return F.split(stripped, POST_TOKEN_BOUNDARY, -1)


def token_array(text: Column | str) -> Column:
    """Array of the space-separated tokens of ``text``, empty tokens kept (null for null)."""
    return F.split(_col(text), TOKEN_SEPARATOR, -1)


def is_hashtag(token: Column | str, marker: str = HASH_MARK) -> Column:
    """True when the token contains the hashtag marker anywhere."""
    return _col(token).contains(marker)


def is_ascii(text: Column | str) -> Column:
    """True when every character is in U+0000..U+007F; null for null text.

    A UTF-8 string is pure ASCII exactly when its byte length equals its character count.
    """
    t = _col(text)
    return F.octet_length(t) == F.length(t)


def utf8_text(value: Column | str) -> Column:
    """Decode a binary value as UTF-8; null when the value is null or not valid UTF-8."""
    as_text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text)
