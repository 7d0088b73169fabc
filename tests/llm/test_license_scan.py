"""License statements equal those that a plain search finds."""

import re

from hashtide.llm import license_scan
from hashtide.llm.license_rules import CONFIDENCE, LicenseRule, license_rules

# Texts made up for the test.
TEXTS = [
    None, "", "   ...", "mit", "MIT License", "the MIT license, mit license; MIT-License mit licenses",
    "Licensed under the Apache License, Version 2.0.", "This is released under GPL v3 or later. Copyright (c) 2020 A B. All rights reserved.",
    "GNU General Public License as published by the Free Software Foundation, version 2 of the License, or (at your option) any later version",
    "SPDX-License-Identifier: BSD-3-Clause", "see https://opensource.org/licenses/MIT and Apache 2.0", "Apache 2.0 server", "apache_license é license",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "CC BY-NC-SA 4.0 license. Creative Commons Attribution-ShareAlike License 3.0", "general public license " * 700, "general\x00public\nLICENSE 2", "\U0001f600 mit license \U0001f600",
    "The MITKLicense mit license",
] + ["Released under the MIT License."] * 3


def plainly(text, rules):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    joined = " " + "".join(f"{w} " for w in words)
    found = []
    if any(mention in joined for mention in ("licen", "copyright", "public domain", "hereby granted", "redistribution")):
        for place, rule in enumerate(rules):
            if rule.keyword in joined:
                for match in re.finditer(rule.pattern, joined):
                    start = joined.count(" ", 0, match.start())
                    found.append((start, start + match[0].count(" "), rule.priority, place, rule.label, rule.kind))
    statements = []
    for one in found:
        holders = [o for o in found if o != one and o[0] <= one[0] and o[1] >= one[1] and o[2] <= one[2] and (o[:2] != one[:2] or o[2:4] < one[2:4])]
        statements.append((one[4], one[5], one[0], one[1], not holders))
    return len(words), sorted(statements), max((CONFIDENCE[s[1]] for s in statements if s[4]), default=0.0)


def scanned(spark, texts, rules=None):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(r.n_words, sorted(map(tuple, r.statements)), r.score) for r in license_scan.scan_licenses(rows, rules).orderBy("doc_id").collect()]


def test_equals_a_plain_search(spark):
    found = scanned(spark, TEXTS)
    for text, result in zip(TEXTS, found, strict=True):
        assert result == plainly(text, license_rules()), text
    assert [s[0] for s in found[8][1] if s[4]] == ["gpl-2.0-or-later"]
    assert scanned(spark, []) == []


def test_a_higher_priority_is_not_suppressed(spark):
    rule = lambda label, priority, words: LicenseRule(label, "name", priority, words.split()[0], f" {words}(?= )")
    rules = [rule("short", 1, "b licence"), rule("long", 2, "a b licence c"), rule("twin", 2, "a b licence c"), rule("part", 3, "licence c")]
    found = scanned(spark, ["a b licence c d", "b licence c"], rules)
    assert found == [plainly("a b licence c d", rules), plainly("b licence c", rules)]
    assert [s[0] for s in found[0][1] if s[4]] == ["long", "short"] and [s[0] for s in found[1][1] if s[4]] == ["part", "short"]


def test_rules_are_many_and_told_apart():
    rules = license_rules()
    assert len(rules) > 300 and len({(r.kind, r.keyword, r.pattern) for r in rules}) == len(rules)
    assert [r.priority for r in rules] == sorted(r.priority for r in rules)
