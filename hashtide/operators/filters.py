"""Feed subscription filters: language, box, tracked terms, and their combination.

Matching rules:

* language: ``lang`` equals one of the accepted codes exactly; a null ``lang`` never matches
  a language list.
* box: ``west <= lon <= east`` and ``south <= lat <= north``, inclusive; a null point never
  matches.
* terms: the text contains a term as a case-sensitive substring, byte for byte; null text
  never matches.

The subscription rule is ``language AND (box OR term)``, or with ``match_all``
``language AND box AND term``. A condition that a filter leaves absent (no language list,
no box, no or empty term list) is dropped from the rule, and an empty group is true.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtide.functions.text import HASH_MARK

# Subscription defaults of the feed: English posts, in this box or mentioning a hashtag.
DEFAULT_LANGS = ("en",)
DEFAULT_BOX = (-130.0, -20.0, 100.0, 50.0)  # west, south, east, north
DEFAULT_TERMS = (HASH_MARK,)

# Start of the join keys that stand for "any language" on both sides of the filter join, and how
# many there are, so that no single key holds every post.
ANY_LANG_KEYS = 16
ANY_LANG = "\u0000any"


def language_match(lang: Column, langs: Sequence[str]) -> Column:
    return F.coalesce(lang.isin(list(langs)), F.lit(False))


def box_match(lon: Column, lat: Column, box: Sequence[float]) -> Column:
    west, south, east, north = box
    inside = lon.between(F.lit(west), F.lit(east)) & lat.between(F.lit(south), F.lit(north))
    return F.coalesce(inside, F.lit(False))


def terms_match(text: Column, terms: Sequence[str]) -> Column:
    if not terms:
        return F.lit(False)
    hit = None
    for term in terms:
        cond = text.contains(term)
        hit = cond if hit is None else (hit | cond)
    return F.coalesce(hit, F.lit(False))


def filter_language(df: DataFrame, langs: Sequence[str] = DEFAULT_LANGS, lang_col: str = "lang") -> DataFrame:
    return df.filter(language_match(F.col(lang_col), langs))


def filter_bbox(
    df: DataFrame, box: Sequence[float] = DEFAULT_BOX, lon_col: str = "lon", lat_col: str = "lat"
) -> DataFrame:
    return df.filter(box_match(F.col(lon_col), F.col(lat_col), box))


def filter_keywords(df: DataFrame, terms: Sequence[str] = DEFAULT_TERMS, text_col: str = "text") -> DataFrame:
    return df.filter(terms_match(F.col(text_col), terms))


def subscription_rule(
    lang: Column,
    lon: Column,
    lat: Column,
    text: Column,
    langs: Sequence[str] = DEFAULT_LANGS,
    box: Sequence[float] = DEFAULT_BOX,
    terms: Sequence[str] = DEFAULT_TERMS,
    match_all: bool = False,
) -> Column:
    """The feed's rule with fixed parameters, as one boolean column."""
    in_lang = language_match(lang, langs)
    in_box = box_match(lon, lat, box)
    has_term = terms_match(text, terms)
    if match_all:
        return in_lang & in_box & has_term
    return in_lang & (in_box | has_term)


def feed_filter_select(df: DataFrame, match_all: bool = False) -> DataFrame:
    """Posts kept by the default subscription: English AND (in the box OR mentions '#')."""
    rule = subscription_rule(F.col("lang"), F.col("lon"), F.col("lat"), F.col("text"), match_all=match_all)
    return df.filter(rule)


def stored_rule_matches() -> Column:
    """Boolean column: does the joined post satisfy the joined stored filter row?"""
    lang_ok = F.col("langs").isNull() | F.coalesce(F.array_contains(F.col("langs"), F.col("lang")), F.lit(False))
    has_box = F.col("west").isNotNull() & F.col("south").isNotNull() & F.col("east").isNotNull() & F.col("north").isNotNull()
    box_ok = F.coalesce(
        F.col("lon").between(F.col("west"), F.col("east")) & F.col("lat").between(F.col("south"), F.col("north")),
        F.lit(False),
    )
    has_terms = F.col("track").isNotNull() & (F.size(F.col("track")) > 0)
    terms_ok = F.coalesce(F.exists(F.col("track"), lambda term: F.col("text").contains(term)), F.lit(False))
    any_group = F.when(has_box | has_terms, (has_box & box_ok) | (has_terms & terms_ok)).otherwise(F.lit(True))
    all_group = (~has_box | box_ok) & (~has_terms | terms_ok)
    return lang_ok & F.when(F.col("match_all"), all_group).otherwise(any_group)


def filter_matches(posts: DataFrame, filters: DataFrame, post_cols: Sequence[str] | None = None) -> DataFrame:
    """Every (stored filter, post row) pair the filter selects.

    The join is an equi-join on language: each filter contributes one key per accepted
    language, or the "any language" keys when it has no list; each post offers its own
    language and one of the "any language" keys, over which the posts are spread evenly. The
    remaining box and term conditions are checked on the joined pairs. Spark broadcasts the
    filters if they are small enough and shuffles both sides otherwise.
    """
    post_cols = list(post_cols or posts.columns)
    filter_cols = ["filter_id", "langs", "west", "south", "east", "north", "track", "match_all"]
    keyed_filters = filters.select(
        *filter_cols,
        F.explode(
            F.when(F.col("langs").isNull(), F.array(*[F.lit(f"{ANY_LANG}{i}") for i in range(ANY_LANG_KEYS)])).otherwise(F.array_distinct(F.col("langs")))
        ).alias("_lang_key"),
    )
    any_key = F.concat(F.lit(ANY_LANG), F.pmod(F.xxhash64("text", "lon", "lat"), F.lit(ANY_LANG_KEYS)))
    keyed_posts = posts.select(*post_cols, F.explode(F.array_compact(F.array(F.col("lang"), any_key))).alias("_lang_key"))
    joined = keyed_posts.join(keyed_filters, "_lang_key")
    return joined.filter(stored_rule_matches()).drop("_lang_key")
