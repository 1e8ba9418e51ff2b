"""Secret scanning with a trigram inverted index over each batch of texts.

Every rule is a regular expression. From its syntax tree follows a Boolean
query of trigrams that any match must contain: alternatives of sets that must
all be present. A batch of texts is indexed once for the trigrams that the rules
mention (postings: trigram -> rows), the postings are intersected per rule, and
only the candidate rows are searched with the expression itself. A rule without
a mandatory trigram is searched in every row.

The index lives as long as its batch: nothing is shuffled, a lost executor only
repeats its own batches, and a hot source or a very long text is one more row.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from re import _constants as C
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetdesk.llm.common import map_texts
from fleetdesk.llm.textarrays import lower_ascii, text_slices

#: Most literal strings followed through an expression before they are turned into trigrams.
MAX_STRINGS = 32

Query = frozenset  # alternatives, each a frozenset of trigrams; {frozenset()} accepts every text
ANYTHING: Query = frozenset([frozenset()])


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern and the length its match (or a group of it) must reach."""

    kind: str
    pattern: str
    flags: int = re.ASCII
    group: int = 0
    min_length: int = 1


_BREAK = r"(?:[ \t\r\n]|\\+[nrt])+"
#: A key from its first line to its last. Where the last is missing: headers, full lines of
#: base64 and a shorter one that stands alone. Line breaks may be written as \n.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*(?:-(?!----)[^-]*)*-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info):[^\r\n\\]*)*(?:{_BREAK}[A-Za-z0-9+/]{{40,}}={{0,2}})*"
    rf"(?:{_BREAK}[A-Za-z0-9+/]+={{0,2}}(?=[ \t]*(?:[\r\n\\\"']|\Z)))?)"
)

BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]+", min_length=24),
)
MORE_RULES = (
    Rule("private_key", _PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("service_key", r"AIza[A-Za-z0-9_-]+", min_length=39),
)


def _trigrams(text: str) -> frozenset[str]:
    """Trigrams of UTF-8 bytes, as the index holds them."""
    data = text.encode()
    return frozenset(data[i : i + 3] for i in range(len(data) - 2))


def _both(a: Query, b: Query) -> Query:
    joined = frozenset(x | y for x in a for y in b)
    return joined if len(joined) <= 4 * MAX_STRINGS else min(a, b, key=len)


def _strings(items, ignore_case: bool) -> tuple[set[str] | None, Query]:
    """The texts a sequence can match, where few, else None; and its trigram query."""
    query, run = ANYTHING, {""}
    exact = True
    for op, arg in items:
        found: set[str] | None = None
        inner = ANYTHING
        if op is C.LITERAL:
            found = {chr(arg).lower()} if arg < 128 or not ignore_case else None
        elif op is C.IN and all(kind is C.LITERAL for kind, _ in arg) and len(arg) <= 4:
            found = {chr(value).lower() for _, value in arg}
        elif op is C.SUBPATTERN:
            found, inner = _strings(arg[3], ignore_case)
        elif op is C.BRANCH:
            parts = [_strings(branch, ignore_case) for branch in arg[1]]
            if all(texts is not None for texts, _ in parts):
                found = set().union(*(texts for texts, _ in parts))
            else:
                inner = frozenset().union(*(q for _, q in parts))
        elif op in (C.MAX_REPEAT, C.MIN_REPEAT):
            low, high, body = arg
            texts, inner = _strings(body, ignore_case)
            if texts is not None and high == 1:
                found = texts | ({""} if low == 0 else set())
            if low == 0:
                inner = ANYTHING
        elif op is C.AT:
            found = {""}
        if found is not None and len(found) * len(run) <= MAX_STRINGS:
            run = {a + b for a in run for b in found}
            continue
        exact = False
        query = _both(query, frozenset(map(_trigrams, run)))
        query = _both(query, inner if found is None else frozenset(map(_trigrams, found)))
        run = {""}
    if exact:
        return run, frozenset(map(_trigrams, run))
    return None, _both(query, frozenset(map(_trigrams, run)))


def trigram_query(rule: Rule) -> Query:
    """Alternatives of trigram sets, one of which every match contains in full."""
    _, query = _strings(parser.parse(rule.pattern, rule.flags), bool(rule.flags & re.IGNORECASE))
    return frozenset(a for a in query if not any(b < a for b in query))


class TrigramIndex:
    """Postings of chosen trigrams over the rows of a slice, letters lower-cased."""

    def __init__(self, trigrams: list[bytes]):
        self.numbers = {t: i + 1 for i, t in enumerate(trigrams)}
        self.table = np.zeros(1 << 24, dtype=np.uint16)
        for trigram, number in self.numbers.items():
            self.table[int.from_bytes(trigram, "big")] = number

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> dict[int, np.ndarray]:
        if len(data) < 3:
            return {}
        b = lower_ascii(data).astype(np.uint32)
        found = self.table[(b[:-2] << 16) | (b[1:-1] << 8) | b[2:]]
        at = np.flatnonzero(found)
        rows = np.searchsorted(offsets, at, side="right") - 1
        inside = at + 3 <= offsets[rows + 1]
        pairs = np.unique(found[at[inside]].astype(np.int64) << 40 | rows[inside])
        numbers, rows = pairs >> 40, pairs & ((1 << 40) - 1)
        cuts = np.flatnonzero(np.diff(numbers)) + 1
        return {int(n[0]): r for n, r in zip(np.split(numbers, cuts), np.split(rows, cuts), strict=True) if len(n)}

    def rows(self, query: Query, postings: dict[int, np.ndarray], n_rows: int) -> np.ndarray:
        """Rows that satisfy the query: postings intersected, alternatives united."""
        hit = np.zeros(n_rows, dtype=bool)
        empty = np.zeros(0, np.int64)
        for needed in query:
            lists = sorted((postings.get(self.numbers[t], empty) for t in needed), key=len)
            if not lists:
                return np.arange(n_rows)
            left = lists[0]
            for other in lists[1:]:
                left = left[np.isin(left, other, assume_unique=True)]
            hit[left] = True
        return np.flatnonzero(hit)


Span = tuple[int, int, str]


def _scanner(rules: tuple[Rule, ...]) -> Callable[[pa.Array], Iterator[list[Span]]]:
    queries = [trigram_query(rule) for rule in rules]
    index = TrigramIndex(sorted({t for q in queries for alternative in q for t in alternative}))
    compiled = [re.compile(rule.pattern, rule.flags) for rule in rules]

    def scan(texts: pa.Array) -> Iterator[list[Span]]:
        for first, data, offsets in text_slices(texts):
            n = len(offsets) - 1
            postings = index.postings(data, offsets)
            spans: list[list[tuple[int, int, int]]] = [[] for _ in range(n)]
            rows = [set(index.rows(query, postings, n).tolist()) for query in queries]
            for row in range(n):
                wanted = [k for k in range(len(rules)) if row in rows[k]]
                text = texts[first + row].as_py() or "" if wanted else ""
                for k in wanted:
                    rule = rules[k]
                    for m in compiled[k].finditer(text):
                        if m.end(rule.group) - m.start(rule.group) >= rule.min_length:
                            spans[row].append((m.start(), k, m.end()))
            for found in spans:
                yield [(start, end, rules[k].kind) for start, k, end in sorted(found)]

    return scan


def _text(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Spans of every rule in every text: doc_id, n_<kind> for the base kinds,
    base_sha256 over their spans, and all spans as kind:start:end by start.

    Offsets count code points. Matches of one rule are leftmost and don't overlap;
    different rules may. A null or empty text has no spans. Repeated rows are
    scanned each; other columns are ignored."""
    base = [rule.kind for rule in BASE_RULES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = _scanner(rules)
        for batch in batches:
            found = list(scan(batch.column("text")))
            old = [_text([s for s in spans if s[2] in base]) for spans in found]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id")}
                | {f"n_{k}": pa.array([sum(s[2] == k for s in spans) for spans in found], pa.int64()) for k in base}
                | {
                    "base_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in old], pa.string()),
                    "spans": pa.array([_text(spans) for spans in found], pa.string()),
                }
            )

    counts = ", ".join(f"n_{k} long" for k in base)
    return map_texts(docs.select("doc_id", "text"), run, f"doc_id long, {counts}, base_sha256 string, spans string")


def redact_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, mark: str = "[secret]"
) -> DataFrame:
    """``docs`` with every found span replaced by ``mark``; overlapping spans become
    one mark. n_chars, where present, follows the new text. Texts without secrets
    and null texts stay as they are, and so do all other columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = _scanner(rules)
        for batch in batches:
            texts, changed = batch.column("text").to_pylist(), {}
            for row, spans in enumerate(scan(batch.column("text"))):
                if spans:
                    parts, at = [], 0
                    for start, end, _ in spans:
                        if start >= at:
                            parts += [texts[row][at:start], mark]
                        at = max(at, end)
                    changed[row] = "".join(parts) + texts[row][at:]
            columns = {name: batch.column(name) for name in batch.schema.names}
            if changed:
                columns["text"] = pa.array([changed.get(i, x) for i, x in enumerate(texts)], columns["text"].type)
                if "n_chars" in columns:
                    counts = columns["n_chars"].to_pylist()
                    counts = [len(changed[i]) if i in changed else n for i, n in enumerate(counts)]
                    columns["n_chars"] = pa.array(counts, columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)

    return map_texts(docs, run, docs.schema)
