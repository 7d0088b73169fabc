"""Signature rules of license statements, over texts of lower-case words with single spaces."""

from __future__ import annotations

import re
from itertools import product
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """``pattern`` starts at the space before a word and runs only on texts that hold ``keyword``,
    a part of every match.

    ``priority`` 1 is the highest; rules of one priority come in order.
    """

    label: str
    kind: str
    priority: int
    keyword: str
    pattern: str


# How much a kind of statement says about the license of a text.
CONFIDENCE = {"tag": 1.0, "text": 0.95, "grant": 0.9, "link": 0.9, "name": 0.6, "phrase": 0.5}
PRIORITY = {kind: priority for priority, kind in enumerate(CONFIDENCE, 1)}

# Phrases that name a family of licenses, whatever its version.
FAMILIES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# A text with none of these has no license statement: "apache 2 0" alone may be a server.
MENTIONS = ("licen", "copyright", "public domain", "hereby granted", "redistribution")

L = "licen[cs]e"
V = "(?:version |v ?)?"

# License, a keyword that its name always holds, and the ways to write the name.
NAMES = [
    ("0bsd", "bsd", f"(?:0bsd|(?:zero clause bsd|bsd zero clause)(?: {L})?)"),
    ("afl-3.0", "academic free", f"academic free {L} {V}3 0"),
    ("apache-1.1", "apache", f"apache (?:software )?(?:{L} )?{V}1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?(?:{L} )?{V}2(?: 0)?"),
    ("apsl-2.0", "apple public", f"apple public source {L} {V}2 0"),
    ("artistic-1.0", "artistic", f"artistic {L} {V}1 0"),
    ("artistic-2.0", "artistic", f"artistic {L} {V}2 0"),
    ("beerware", "beer", f"beer ?ware {L}"),
    ("bsd-2-clause", "bsd", f"(?:simplified bsd|free ?bsd|bsd 2 clause|2 clause bsd)(?: {L})?"),
    ("bsd-3-clause", "bsd", f"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: {L})?"),
    ("bsd-4-clause", "bsd", f"(?:original bsd|bsd 4 clause|4 clause bsd)(?: {L})?"),
    ("bsl-1.0", "boost", f"boost software {L}(?: {V}1 0)?"),
    ("busl-1.1", "business source", f"business source {L}(?: {V}1 1)?"),
    ("cc0-1.0", "cc0", f"cc0(?: {V}1 0)?(?: universal)?"),
    ("cddl-1.0", "common development", f"common development and distribution {L} {V}1 0"),
    ("cddl-1.1", "common development", f"common development and distribution {L} {V}1 1"),
    ("cecill-2.1", "cecill", f"cecill(?: free software)?(?: {L})? {V}2 1"),
    ("cecill-b", "cecill", f"cecill b(?: {L})?"),
    ("cpl-1.0", "common public", f"common public {L}(?: {V}1 0)?"),
    ("curl", "curl", f"curl {L}"),
    ("ecl-2.0", "educational community", f"educational community {L} {V}2 0"),
    ("elastic-2.0", "elastic", f"elastic {L}(?: {V}2 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {L} {V}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {L} {V}2 0"),
    ("eupl-1.1", "european union", f"european union public {L} {V}1 1"),
    ("eupl-1.2", "european union", f"european union public {L} {V}1 2"),
    ("gfdl-1.3", "free documentation", f"(?:gnu )?free documentation {L}(?: {V}1 3)?"),
    ("icu", "icu", f"icu {L}"),
    ("ijg", "jpeg group", f"independent jpeg group {L}"),
    ("isc", "isc", f"isc {L}"),
    ("json", "json", f"json {L}"),
    ("lppl-1.3c", "latex project", f"latex project public {L}(?: {V}1 3c)?"),
    ("mit", "mit", f"mit {L}"),
    ("mit-0", "mit", f"mit no attribution(?: {L})?"),
    ("mpl-1.1", "mozilla", f"mozilla public {L} {V}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {L} {V}2(?: 0)?"),
    ("ms-pl", "microsoft", f"microsoft public {L}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {L}"),
    ("mulanpsl-2.0", "mulan", f"mulan (?:psl|permissive software {L}) {V}2(?: 0)?"),
    ("ncsa", "ncsa", f"(?:university of illinois )?ncsa (?:open source )?{L}"),
    ("odbl-1.0", "open database", f"open database {L}(?: {V}1 0)?"),
    ("odc-by-1.0", "open data commons", f"open data commons attribution {L}(?: {V}1 0)?"),
    ("ofl-1.1", "open font", f"(?:sil )?open font {L}(?: {V}1 1)?"),
    ("openssl", "openssl", f"openssl {L}"),
    ("osl-3.0", "open software", f"open software {L} {V}3 0"),
    ("php-3.01", "php", f"php {L}(?: {V}3 01)?"),
    ("postgresql", "postgresql", f"postgresql {L}"),
    ("psf-2.0", "python", f"python (?:software foundation )?{L}(?: {V}2)?"),
    ("public-domain", "public domain", "(?:released|placed|dedicated) (?:in|to|into) the public domain"),
    ("ruby", "ruby", f"ruby {L}"),
    ("sleepycat", "sleepycat", f"sleepycat {L}"),
    ("sspl-1.0", "server side", f"server side public {L}(?: {V}1)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("upl-1.0", "universal permissive", f"universal permissive {L}(?: {V}1 0)?"),
    ("vim", "vim", f"vim {L}"),
    ("w3c", "w3c", f"w3c (?:software (?:notice and )?)?{L}"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", f"x11 {L}"),
    ("zlib", "zlib", f"zlib(?: libpng)? {L}"),
    ("zpl-2.1", "zope", f"zope public {L} {V}2 1"),
]

# Versions of the GNU licenses, by the word before "general public license".
GNU = {"gpl": ("", ["1", "2", "3"]), "lgpl": ("(?:lesser|library) ", ["2", "2 1", "3"]), "agpl": ("affero ", ["1", "3"])}
LATER = f"(?: of the {L})?(?: or(?: at your option)?(?: any)? later(?: version)?|\\+)"

# Creative Commons conditions and the words that spell them out.
CONDITIONS = {
    "by": "attribution", "by-sa": "attribution share ?alike", "by-nc": "attribution non ?commercial", "by-nd": "attribution no ?deriv(?:ative)?s?",
    "by-nc-sa": "attribution non ?commercial share ?alike", "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?",
}

# Sentences of license texts and file headers.
TEXTS = [
    ("all-rights-reserved", "all rights reserved", "copyright(?: \\S+){1,12} all rights reserved"),
    ("apache-2.0", "agreed to in writing", f"unless required by applicable law or agreed to in writing software distributed under the {L} is distributed on an as is basis"),
    ("bsd-2-clause", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse or promote", "neither the names? of(?: \\S+){1,20} may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this software must display"),
    ("bsl-1.0", "person or organization", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("cc0-1.0", "waived all copyright", "has waived all copyright and related or neighboring rights"),
    ("gpl", "this program is free software", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("isc", "with or without fee", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "this library is free software", "this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("mit", "hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "source code form", f"this source code form is subject to the terms of the mozilla public {L} v 2 0"),
    ("unlicense", "free and unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "plainly marked", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
]

GRANT = f"(?:{L}d|released|distributed|redistributed|published|available|provided|offered) under (?:the |an? )?(?:terms (?:and conditions )?of (?:the |an? )?)?"
LINK = "(?:opensource|spdx|apache|gnu|creativecommons|mozilla) org (?:licenses?|publicdomain|mpl) "


def _names() -> list[tuple[str, str, str]]:
    gnu = []
    for family, (word, versions) in GNU.items():
        for version in versions:
            number = version.replace(" ", ".") if " " in version else f"{version}.0"
            name = f"(?:(?:gnu )?{word}general public {L}(?: as published by the free software foundation)?(?: either)? {V}{version}(?: 0)?|{family} ?{V}{version}(?: 0)?)"
            gnu += [(f"{family}-{number}-or-later", "", name + LATER), (f"{family}-{number}", "", name)]
    commons = [
        (f"cc-{short}-{version}.0", "", f"(?:cc {short.replace('-', ' ')}|creative commons {words})(?: {L})? {V}{version} 0(?: international| unported)?")
        for (short, words), version in product(CONDITIONS.items(), (2, 3, 4))
    ]
    # Both families write their names in short and in full, so either keyword will do.
    spelled = [(label, keyword, name) for label, _, name in gnu for keyword in ("general public", "gpl")]
    spelled += [(label, keyword, name) for label, _, name in commons for keyword in ("creative commons", "cc by")]
    return NAMES + spelled


def license_rules() -> list[LicenseRule]:
    """Every license as tag, grant, link and plain name, besides license texts and phrases."""

    def rule(kind: str, label: str, keyword: str, pattern: str) -> LicenseRule:
        return LicenseRule(label, kind, PRIORITY[kind], keyword, f" (?:{pattern})(?= )")

    rules = [rule("text", *text) for text in TEXTS]
    for label, keyword, name in _names():
        words = re.sub("[^a-z0-9]+", " ", label)
        rules += [
            rule("tag", label, "license identifier", f"spdx license identifier {words}(?: only)?"),
            rule("grant", label, keyword, GRANT + name),
            rule("link", label, " org ", LINK + words.removeprefix("cc ")),
            rule("name", label, keyword, name),
        ]
    rules += [rule("phrase", label, phrase, phrase) for phrase, label in FAMILIES.items()]
    return sorted(dict.fromkeys(rules), key=lambda r: r.priority)
