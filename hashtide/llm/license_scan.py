"""License statements in texts, found by ordered signature rules.

Texts are reduced to lower-case words. Those that mention licenses at all are searched. A rule is
a regular expression over the words, gated by a keyword: it runs only on texts that hold it. Where statements overlap, one that lies within
another of the same or a higher priority is suppressed; of two on the same words, the first in
the order of the rules stays. So ``licensed under the apache license version 2 0`` is one grant
and not also a name and a family of licenses.

Everything is made of Spark functions within a row: texts are never moved, and the work on a text
grows with its length and (but for a logarithm) with the number of statements in it.

Nulls and odd input: a null text is an empty one and has no words; repeated rows are scanned each;
texts are scanned whole; an empty table gives an empty result.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtide.llm.license_rules import CONFIDENCE, MENTIONS, PRIORITY, LicenseRule, license_rules

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GATES = "array<struct<keyword:string,rules:array<struct<pattern:string,priority:int,place:int,label:string,kind:string>>>>"
STATEMENTS = "array<struct<start:int,until:int,priority:int,place:int,label:string,kind:string>>"


def spaced_words(text: Column) -> Column:
    """The words of a text in lower case, with one space around each."""
    return F.regexp_replace(F.concat(F.lit(" "), F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(" ")), NO_WORD, " ")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, in steps of twice the reach."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))

    def reach(so_far: Column, step: Column) -> Column:
        back = F.pow(F.lit(2), step).cast("int")
        return F.transform(so_far, lambda x, i: F.when(i >= back, combine(x, F.get(so_far, i - back))).otherwise(x))

    return F.aggregate(steps, values, reach)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _matches(words: Column, rule: Column) -> Column:
    """Where a rule matches, told from the spaces of the matches and of what lies between them."""

    def places(found: Column) -> Column:
        between = F.slice(F.split(words, rule["pattern"]), F.lit(1), F.size(found))
        steps = F.zip_with(between, found, lambda gap, match: _spaces(gap) + _spaces(match))
        return F.zip_with(
            _running(steps, lambda a, b: a + b), found,
            lambda end, match: F.struct(
                (end - _spaces(match)).alias("start"), end.alias("until"), rule["priority"].alias("priority"),
                rule["place"].alias("place"), rule["label"].alias("label"), rule["kind"].alias("kind"),
            ),
        )

    found = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
    return F.flatten(F.transform(F.filter(F.array(found), lambda any_: F.size(any_) > 0), places))


def _with_kept(statements: Column) -> Column:
    """Add ``kept``: whether no other statement suppresses one. Statements come in order of start,
    longest first, then of the rules, so that only earlier ones can hold a statement."""
    levels = F.sequence(F.lit(1), F.lit(len(PRIORITY)))
    ends = F.transform(statements, lambda s: F.transform(levels, lambda level: F.when(s["priority"] <= level, s["until"]).otherwise(0)))
    farthest = _running(ends, lambda a, b: F.zip_with(a, b, lambda x, y: F.greatest(x, y)))

    def judge(before: Column) -> Column:
        return F.transform(statements, lambda s, i: F.struct(
            s["label"].alias("label"), s["kind"].alias("kind"), s["start"].alias("start"), s["until"].alias("until"),
            ((i == 0) | (F.get(F.get(before, i - 1), s["priority"] - 1) < s["until"])).alias("kept"),
        ))

    return _let(farthest, judge)


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``statements`` and ``score``.

    A statement has a ``label``, its ``kind`` (see :data:`license_rules.CONFIDENCE`), the words
    from ``start`` up to ``until``, and ``kept``. The score is that of the most telling kind.
    """
    ordered = sorted(enumerate(license_rules() if rules is None else rules), key=lambda rule: rule[1].keyword)
    gates = [
        {"keyword": keyword, "rules": [rule._asdict() | {"place": place} for place, rule in group]}
        for keyword, group in groupby(ordered, key=lambda rule: rule[1].keyword)
    ]
    # One constant: a column for every field of every rule would take seconds to make.
    gated = F.from_json(F.lit(json.dumps(gates)), GATES)
    words = documents.select(documents[f"`{id_column}`"].alias("id"), spaced_words(documents[f"`{text_column}`"]).alias("words"))
    text = F.col("words")
    may_match = F.flatten(F.transform(F.filter(gated, lambda gate: F.contains(text, gate["keyword"])), lambda gate: gate["rules"]))
    # Sorted by start, then the farthest end, then priority and place among the rules.
    found = F.array_sort(
        F.transform(F.flatten(F.transform(may_match, lambda rule: _matches(text, rule))), lambda s: s.withField("until", -s["until"]))
    )
    found = F.transform(found, lambda s: s.withField("until", -s["until"])).cast(STATEMENTS)
    mentions = reduce(Column.__or__, [F.contains(text, F.lit(mention)) for mention in MENTIONS])
    statements = F.when(mentions, _let(found, _with_kept)).otherwise(F.array())
    scanned = words.select("id", (_spaces(text) - 1).cast("long").alias("n_words"), statements.alias("statements"))
    confidence = F.create_map(*[F.lit(x) for pair in CONFIDENCE.items() for x in pair])
    telling = F.array_max(F.transform(F.filter("statements", lambda s: s["kept"]), lambda s: F.get(F.map_values(F.map_filter(confidence, lambda kind, _: kind == s["kind"])), F.lit(0))))
    return scanned.select(F.col("id").alias(id_column), "n_words", "statements", F.coalesce(telling, F.lit(0.0)).alias("score"))
