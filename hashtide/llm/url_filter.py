"""Allow and block rules for page addresses, found through their rarest literal token.

A rule is a pattern over ``host + path`` together with the literal tokens that every match
contains. Of these the rule is filed under the one that fewest addresses hold. An address looks
its own tokens up in that index and only the rules found run their regular expressions, so a
list of many thousand rules costs an address a handful of matches.

Listed rules name a host and a path prefix, fit the host and its subdomains, and the longest
one decides. Addresses that no listed rule fits are blocked when a word pattern matches their
host, and allowed otherwise.

Nulls and odd input: an address that is null or holds no ``://`` has an empty host and path,
fits no rule and is allowed. Repeated addresses are judged once and get the same verdict. An
empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``listed`` rules go before patterns; ``name`` is what a verdict reports."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    listed: bool


def listed_rule(verdict: str, rule: str) -> Rule:
    """A rule written as ``host/path``: that host and its subdomains, paths that start so."""
    host, _, path = rule.partition("/")
    # The last token of the path may go on in an address unless a delimiter ends it.
    tokens = re.findall(_TOKEN, host.lower()) + re.findall(f"{_TOKEN}(?=[^a-z0-9])", path.lower())
    return Rule(rule, rf"\A(?:[^/]*\.)?{_quoted(host + '/' + path)}", tuple(tokens), verdict, True)


def host_word_rule(verdict: str, word: str) -> Rule:
    """A rule for hosts with ``word`` between dots and hyphens."""
    return Rule(word, rf"\A(?:[^/]*[.-])?{_quoted(word)}[.-]", tuple(re.findall(_TOKEN, word)), verdict, False)


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/_])", r"\\\1", text)


# Words that mark hosts of gambling, pill, adult and link-farm pages.
BLOCKED_HOST_WORDS = (
    "adult", "bets", "betting", "casino", "escort", "jackpot", "pharma", "pills", "poker", "porn",
    "slots", "spam", "viagra", "warez", "xxx",
)
DEFAULT_PATTERNS = tuple(host_word_rule("block", word) for word in BLOCKED_HOST_WORDS)


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lowered."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule`` (the listed rule that decided, or
    null), ``verdict`` and ``pattern`` (the word pattern that decided, or null)."""
    spark = pages.sparkSession
    url = F.col(f"`{url_column}`")
    parts = pages.select(F.col(f"`{id_column}`"), host_of(url).alias("host"), path_of(url).alias("path"))
    address = F.concat("host", "path")
    tokens = parts.select("host", "path").distinct().select(
        "host", "path", F.explode(F.array_distinct(F.regexp_extract_all(F.lower(address), F.lit(_TOKEN), F.lit(0)))).alias("token")
    )
    listing = list(rules)
    for rule in listing:
        if not rule.tokens:
            raise ValueError(f"rule {rule.name!r} has no literal token to file it under")
    table = spark.createDataFrame(
        [(r.name, r.pattern, list(r.tokens), r.verdict, r.listed) for r in listing],
        "name string, pattern string, tokens array<string>, verdict string, listed boolean",
    )
    filed = table.select("*", F.explode(F.array_distinct("tokens")).alias("token")).drop("tokens")
    seen = tokens.join(filed.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("addresses"))
    rarity = F.struct(F.coalesce("addresses", F.lit(0)), F.col("token"))
    index = filed.join(seen, "token", "left").groupBy("name", "pattern", "verdict", "listed").agg(
        F.min_by("token", rarity).alias("token")
    )
    rank = F.struct("listed", F.length("name"), "name")
    verdicts = (
        tokens.join(index, "token")
        .where(F.rlike(F.concat("host", "path"), F.col("pattern")))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("name", "verdict", "listed"), rank).alias("best"))
    )
    return parts.join(verdicts, ["host", "path"], "left").select(
        F.col(f"`{id_column}`"),
        "host",
        "path",
        F.when(F.col("best.listed"), F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
        F.when(~F.col("best.listed"), F.col("best.name")).alias("pattern"),
    )
