"""Validation of raw feed lines.

A line is accepted when, ignoring surrounding white space, it is a single JSON object whose
top-level ``text`` is a string. A repeated key takes its last value. Every other line is
quarantined with one reason:

* ``malformed_json`` -- blank, only white space, cut off, or otherwise not valid JSON;
* ``missing_text`` -- valid JSON that is not an object (an array holding an object, a bare
  string) or an object without ``text`` (limit and delete notices);
* ``non_string_text`` -- ``text`` is null, a number, a boolean, an array or an object.

Lines are parsed once into Spark's VARIANT type (binary JSON, JVM-side); the reason and all
fields are read from that value, so a bad line never stops the job. Accepted and rejected
lines partition the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashtide.functions.time import bucket_start
from hashtide.operators.filters import DEFAULT_BOX, DEFAULT_LANGS, DEFAULT_TERMS, subscription_rule

MALFORMED_JSON = "malformed_json"
MISSING_TEXT = "missing_text"
NON_STRING_TEXT = "non_string_text"
ACCEPTED = "accepted"
REASONS = (MALFORMED_JSON, MISSING_TEXT, NON_STRING_TEXT)
# White space JSON allows around a value: space, tab, LF, CR.
JSON_WHITESPACE = " \t\n\r"

# Keep the last value of a repeated JSON key, as common JSON readers do.
_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let VARIANT parsing accept repeated keys (last value wins) in this session."""
    spark.conf.set(_DUPLICATE_KEYS_CONF, "true")


def _vget(v: Column, path: str, type_name: str = "variant") -> Column:
    """The value at ``path`` cast to ``type_name`` (a VARIANT by default); null if absent."""
    return F.try_variant_get(v, path, type_name)


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def classify(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_doc`` (parsed VARIANT) and ``status`` (``accepted`` or a reject reason).

    The line is parsed exactly once: the VARIANT is produced by a one-element generator, so
    the optimizer cannot copy the parse into every filter and field read that uses it.
    Field reads from a VARIANT are cheap binary lookups.

    Spark's parser stops after the first complete value and ignores what follows. So the line is
    parsed as the first element of an array whose second one is a checksum of the line: only
    when the line is one complete value does the checksum come out right behind it.
    """
    allow_duplicate_keys(df.sparkSession)
    trimmed = F.trim(F.col(value_col), F.lit(JSON_WHITESPACE))
    checksum = F.md5(F.col(value_col))
    framed = F.concat(F.lit("["), trimmed, F.lit(',"'), checksum, F.lit('"]'))
    parsed = df.select(
        *df.columns, F.inline(F.array(F.struct(F.try_parse_json(framed).alias("_pair"), checksum.alias("_sum"))))
    )
    complete = F.coalesce(_vget(F.col("_pair"), "$[1]", "string") == F.col("_sum"), F.lit(False))
    parsed = parsed.select(*df.columns, _vget(F.col("_pair"), "$[0]").alias("_doc"), complete.alias("_complete"))
    text_value = _vget(F.col("_doc"), "$.text")
    status = (
        F.when(~F.col("_complete"), F.lit(MALFORMED_JSON))
        .when(text_value.isNull(), F.lit(MISSING_TEXT))
        .when(_json_type(text_value) == "STRING", F.lit(ACCEPTED))
        .otherwise(F.lit(NON_STRING_TEXT))
    )
    return parsed.withColumn("status", status).drop("_complete")


def extract_text(lines: DataFrame) -> DataFrame:
    """Accepted lines: ``line_id, text`` (the decoded string, nothing trimmed)."""
    c = classify(lines)
    return c.filter(F.col("status") == ACCEPTED).select("line_id", _vget(F.col("_doc"), "$.text", "string").alias("text"))


def rejected_records(lines: DataFrame) -> DataFrame:
    """Quarantined lines: ``line_id, value, reason``."""
    c = classify(lines)
    return c.filter(F.col("status") != ACCEPTED).select("line_id", "value", F.col("status").alias("reason"))


def _integer(v: Column, path: str) -> Column:
    """A JSON integer that fits 64 bits, else null (strings, decimals and floats give null)."""
    field = _vget(v, path)
    return F.when(_json_type(field) == "BIGINT", _vget(v, path, "bigint"))


def _post_fields(doc: Column) -> list[Column]:
    """What a post's record holds besides its id.

    ``created_at`` is ISO-8601 text in UTC; an absent or unparsable value gives null. The point
    comes from ``coordinates.coordinates`` as ``[lon, lat]``.
    """
    created_text = _vget(doc, "$.created_at", "string")
    created = F.coalesce(
        F.try_to_timestamp(created_text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(created_text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )
    return [
        created.alias("created_at"),
        _integer(doc, "$.user.id").alias("author_id"),
        _vget(doc, "$.lang", "string").alias("lang"),
        _vget(doc, "$.text", "string").alias("text"),
        _vget(doc, "$.coordinates.coordinates[0]", "double").alias("lon"),
        _vget(doc, "$.coordinates.coordinates[1]", "double").alias("lat"),
    ]


def parse_posts(lines: DataFrame) -> DataFrame:
    """Typed post rows of the accepted lines, read from the declared record fields.

    Lines that :func:`classify` has been through already are not parsed again.
    """
    c = lines if "_doc" in lines.columns else classify(lines)
    doc = F.col("_doc")
    return c.filter(F.col("status") == ACCEPTED).select(
        "line_id", "landed_at", _integer(doc, "$.id").alias("post_id"), *_post_fields(doc)
    )


def post_changes(lines: DataFrame) -> DataFrame:
    """What each line does to a post: ``post_id, delivery`` or, for a delete notice, no delivery.

    A delete notice is an object without a usable text whose ``delete.status.id`` is an integer.
    """
    c = classify(lines)
    doc, accepted = F.col("_doc"), F.col("status") == ACCEPTED
    notice = F.when(F.col("status") != MALFORMED_JSON, _integer(doc, "$.delete.status.id"))
    delivery = F.when(accepted, F.struct("landed_at", "line_id", *_post_fields(doc)))
    changes = c.select(F.when(accepted, _integer(doc, "$.id")).otherwise(notice).alias("post_id"), delivery.alias("delivery"))
    return changes.filter(F.col("post_id").isNotNull())


def post_states(changes: DataFrame) -> DataFrame:
    """Per post: its ``latest`` delivery, the first and last time it came, ``deliveries`` and
    ``withdrawn``."""
    landed = F.col("delivery.landed_at")
    return changes.groupBy("post_id").agg(
        F.max("delivery").alias("latest"),
        F.min(landed).alias("first_landed_at"),
        F.max(landed).alias("last_landed_at"),
        F.count("delivery").alias("deliveries"),
        F.max(F.col("delivery").isNull()).alias("withdrawn"),
    )


def not_withdrawn(states: DataFrame) -> DataFrame:
    """The current posts, each as its latest delivery has it."""
    fields = ("created_at", "author_id", "lang", "text", "lon", "lat")
    return states.filter(~F.col("withdrawn")).select(
        "post_id", *[F.col(f"latest.{name}").alias(name) for name in fields], "first_landed_at", "last_landed_at", "deliveries"
    )


def subscribed(parsed: DataFrame, langs=DEFAULT_LANGS, box=DEFAULT_BOX, terms=DEFAULT_TERMS, match_all=False) -> DataFrame:
    """Parsed posts kept by the subscription rule (defaults: English AND (box OR '#'))."""
    rule = subscription_rule(F.col("lang"), F.col("lon"), F.col("lat"), F.col("text"), langs, box, terms, match_all)
    return parsed.filter(rule)


def reject_summary(lines: DataFrame, minutes_col: str = "landed_at") -> DataFrame:
    """Per landing minute: accepted lines and rejected lines per reason."""
    c = classify(lines)
    counts = [F.count(F.when(F.col("status") == s, 1)).alias(s) for s in (ACCEPTED,) + REASONS]
    return c.groupBy(bucket_start(minutes_col, 60).alias("minute_start")).agg(*counts)


def posts_by_name(lines: DataFrame, name_pattern: str) -> DataFrame:
    """``account, text`` of accepted lines whose author's screen name matches the pattern as a
    whole; names in lower case."""
    c = classify(lines).filter(F.col("status") == ACCEPTED)
    name = _vget(F.col("_doc"), "$.user.screen_name")
    named = c.select(
        F.when(_json_type(name) == "STRING", _vget(F.col("_doc"), "$.user.screen_name", "string")).alias("account"),
        _vget(F.col("_doc"), "$.text", "string").alias("text"),
    )
    return named.filter(F.col("account").rlike(rf"\A(?:{name_pattern})\z")).withColumn("account", F.lower("account"))
