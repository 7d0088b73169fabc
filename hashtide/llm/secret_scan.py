"""Credentials in texts, found through an inverted index of trigrams.

Every rule is a regular expression. From it a Boolean query is derived: which groups of three
letters any match must contain. Tasks index the texts they hold by those trigrams, intersect and
unite the postings as the query says, and run the expression only on texts that pass. A rule
without a mandatory trigram runs on every text.

Trigrams are compared in lower case over UTF-8 bytes, which may pass a text too many and never
one too few; the expression itself decides.

Nulls and odd input: a null text is an empty one and has no spans; repeated rows are scanned
each; texts of any length are scanned whole; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hashtide.llm.batches import text_slices, utf8_bytes

# Alternatives of a literal run that are told apart before a query gives up on them.
MAX_STRINGS = 64

SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)


@dataclass(frozen=True)
class SecretRule:
    """``group`` must have at least ``least`` characters (0: the whole match)."""

    kind: str
    pattern: str
    ignore_case: bool = False
    group: int = 0
    least: int = 1

    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


# Assignments of passwords and keys, cloud access ids, long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        ignore_case=True, group=2, least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]+", least=24),
)
# Formats with a fixed mark: private keys, service tokens, signed web tokens.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_service", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("maps_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("payment", r"sk_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
ALL_RULES = BASE_RULES + FORMAT_RULES

# A query is a list of clauses that all hold; a clause is a set of alternatives, each a set of
# trigrams that all occur. No clause: any text may match.
Query = list[frozenset[frozenset[bytes]]]


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that a text must hold for ``pattern`` to match in it."""
    clauses, strings = _required(re._parser.parse(pattern, re.ASCII))
    return clauses + _clause(strings)


def _clause(strings: set[str] | None) -> Query:
    if not strings:
        return []
    options = frozenset(frozenset(b[i : i + 3] for i in range(len(b) - 2)) for b in (s.lower().encode() for s in strings))
    return [] if frozenset() in options else [options]


def _required(nodes) -> tuple[Query, set[str] | None]:
    """Clauses of a sequence, and all strings that its last stretch of literals can be.

    When no clause was cut off before it, that stretch is the whole sequence.
    """
    clauses: Query = []
    run: set[str] = {""}
    for op, value in nodes:
        strings, inner = _strings(str(op), value)
        if strings is not None and len(run) * len(strings) <= MAX_STRINGS:
            run = {a + b for a, b in product(run, strings)}
        else:
            clauses += _clause(run) + (inner if strings is None else _clause(strings))
            run = {""}
            clauses.append(frozenset())  # a cut: what follows does not start the sequence
    whole = not clauses
    clauses = [c for c in clauses if c]
    return (clauses, run) if whole else (clauses + _clause(run), None)


def _strings(op: str, value) -> tuple[set[str] | None, Query]:
    """All strings that a node can match, or None and the clauses it requires."""
    if op == "LITERAL":
        return {chr(value)}, []
    if op == "AT":
        return {""}, []
    if op == "IN":
        if all(str(o) == "LITERAL" for o, _ in value):
            return {chr(v) for _, v in value}, []
        return None, []
    if op == "SUBPATTERN":
        clauses, run = _required(value[-1])
        return run, clauses
    if op == "BRANCH":
        parts = [_required(nodes) for nodes in value[1]]
        if all(run is not None for _, run in parts):
            return set().union(*(run for _, run in parts)), []
        # One clause that each branch implies: any of the branches' first clauses.
        firsts = [(clauses + _clause(run))[:1] for clauses, run in parts]
        return None, [frozenset().union(*(f[0] for f in firsts))] if all(firsts) else []
    if op in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        low, high, nodes = value
        clauses, run = _required(nodes)
        if run is not None and int(high) <= 1:
            return run | ({""} if low == 0 else set()), []
        return None, clauses + _clause(run) if low else []
    return None, []


class TrigramIndex:
    """Postings of chosen trigrams over the texts of one slice."""

    def __init__(self, texts: pa.Array, codes: np.ndarray, chosen: np.ndarray):
        """``codes``: sorted trigram codes; ``chosen``: a flag for each possible code."""
        data, ends = utf8_bytes(pc.ascii_lower(texts))
        self.rows, self.codes = len(texts), codes
        self.doc = self.slot = np.zeros(0, np.int64)
        if len(data) >= 3 and len(codes):
            grams = data[:-2].astype(np.uint32) << 16
            grams |= data[1:-1].astype(np.uint32) << 8
            grams |= data[2:]
            at = np.flatnonzero(chosen[grams])
            doc = np.searchsorted(ends, at, side="right") - 1
            inside = at + 3 <= ends[doc + 1]
            pairs = np.unique(np.searchsorted(codes, grams[at[inside]]) * self.rows + doc[inside])
            self.slot, self.doc = np.divmod(pairs, self.rows)

    def posting(self, trigram: bytes) -> np.ndarray:
        slot = np.searchsorted(self.codes, int.from_bytes(trigram, "big"))
        found = np.zeros(self.rows, bool)
        found[self.doc[np.searchsorted(self.slot, slot) : np.searchsorted(self.slot, slot, side="right")]] = True
        return found

    def candidates(self, query: Query) -> np.ndarray:
        passed = np.ones(self.rows, bool)
        for clause in query:
            passed &= np.logical_or.reduce([np.logical_and.reduce([self.posting(t) for t in option]) for option in clause])
        return np.flatnonzero(passed)


class Scanner:
    """Finds the spans of all rules in slices of texts."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = [(r, r.compiled(), trigram_query(r.pattern)) for r in rules]
        grams = {t for _, _, query in self.rules for clause in query for option in clause for t in option}
        self.codes = np.array(sorted(int.from_bytes(t, "big") for t in grams), np.int64)
        self.chosen = np.zeros(1 << 24, bool)
        self.chosen[self.codes] = True

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """For each text its spans in code points, end exclusive, by start and order of rules."""
        index = TrigramIndex(texts, self.codes, self.chosen)
        strings = texts.to_pylist()
        found: list[list] = [[] for _ in strings]
        for order, (rule, pattern, query) in enumerate(self.rules):
            for row in index.candidates(query):
                for m in pattern.finditer(strings[row]):
                    start, end = m.span(rule.group)
                    if end - start >= rule.least:
                        found[row].append((m.start(), order, m.end(), rule.kind))
        return [[(kind, start, end) for start, _, end, kind in sorted(spans)] for spans in found]


def scan_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = ALL_RULES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end)."""
    rules = tuple(rules)
    columns = documents.select(f"`{id_column}`", documents[f"`{text_column}`"].alias("scanned text"))
    schema = T.StructType([columns.schema[0], T.StructField("spans", SPANS)])
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for rows, texts in text_slices(batches, "scanned text"):
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in row] for row in scanner.spans(texts)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(spans, spans_type)], names=[id_column, "spans"])

    return columns.mapInArrow(scan, schema)


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = ALL_RULES, text_column: str = "text", mark: str = "[secret]"
) -> DataFrame:
    """The documents with every span replaced by ``mark``; overlapping spans are replaced as one.

    Texts without a span, null ones included, and all other columns stay as they are.
    """
    rules = tuple(rules)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for rows, texts in text_slices(batches, text_column):
            at = rows.schema.get_field_index(text_column)
            strings = rows.column(at).to_pylist()
            for row, spans in enumerate(scanner.spans(texts)):
                if spans:
                    strings[row] = _replaced(strings[row], spans, mark)
            yield rows.set_column(at, rows.schema.field(at), pa.array(strings, rows.schema.field(at).type))

    return documents.mapInArrow(redact, documents.schema)


def _replaced(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])
