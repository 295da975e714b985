"""Secrets in text, found through a trigram index.

Each rule's pattern is turned into a Boolean query over the trigrams that any
match must contain. Texts are indexed by batch: for every trigram that some
rule asks for, the texts that hold it. Intersecting and uniting these lists
gives a rule's candidates, and only they are searched with the pattern itself.
A pattern without mandatory trigrams is searched in every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Alternatives a pattern piece may stand for before it counts as "anything".
MAX_WORDS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like and how long its secret part has to be."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
        any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f]+", min_length=16),
)
#: Public formats of keys and tokens.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN (?:RSA |EC |DSA |OPENSSH |PGP )?PRIVATE KEY(?: BLOCK)?-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("login_url", r"[a-z][a-z0-9+]{1,15}://[^\s/:@]+:[^\s/:@]{3,}@[a-z0-9.-]+"),
)
RULES = BASE_RULES + MORE_RULES

#: A query is a set of alternatives, each a set of trigrams that must all be there; None asks for nothing.
Query = frozenset[frozenset[str]] | None


def _trigrams(word: str) -> frozenset[str]:
    return frozenset(word[i : i + 3] for i in range(len(word) - 2))


def _words(item) -> list[str] | None:
    """All strings, in lower case, that a pattern item can match, if they are few."""
    op, value = item
    if op is sre.LITERAL:
        return [chr(value).lower()] if value < 128 else None
    if op is sre.IN and all(o is sre.LITERAL and v < 128 for o, v in value):
        return sorted({chr(v).lower() for _, v in value})
    if op is sre.SUBPATTERN:
        return _joined(value[3])
    if op is sre.BRANCH:
        parts = [_joined(p) for p in value[1]]
        return None if any(p is None for p in parts) else sorted({w for p in parts for w in p})
    if op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[1] != sre.MAXREPEAT and value[1] <= 3:
        once = _joined(value[2])
        words = [] if once is not None else None
        for times in range(value[0], value[1] + 1) if once is not None else ():
            many = [""]
            for _ in range(times):
                many = [a + b for a in many for b in once]
            words += many
        return words if words is None or len(words) <= MAX_WORDS else None
    return None


def _joined(items) -> list[str] | None:
    words = [""]
    for item in items:
        part = _words(item)
        if part is None or len(words) * len(part) > MAX_WORDS:
            return None
        words = [a + b for a in words for b in part]
    return words


def _inner(item) -> Query:
    """Query for an item that stands for too many strings to list."""
    op, value = item
    if op is sre.SUBPATTERN:
        return _query(value[3])
    if op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[0] > 0:
        return _query(value[2])
    if op is sre.BRANCH:
        parts = [_query(p) for p in value[1]]
        return None if None in parts else frozenset().union(*parts)
    return None


def _query(items) -> Query:
    found: Query = None
    words = [""]

    def both(a: Query, b: Query) -> Query:
        if a is None or b is None:
            return b if a is None else a
        return frozenset(x | y for x in a for y in b) if len(a) * len(b) <= MAX_WORDS else min(a, b, key=len)

    def of(run: list[str]) -> Query:
        ways = set(map(_trigrams, run)) if all(len(w) >= 3 for w in run) else None
        return ways and frozenset(w for w in ways if not any(other < w for other in ways))

    for item in items:
        part = _words(item)
        if part is not None and len(words) * len(part) <= MAX_WORDS:
            words = [a + b for a in words for b in part]
            continue
        found = both(found, of(words))
        words = part if part is not None else [""]
        if part is None:
            found = both(found, _inner(item))
    return both(found, of(words))


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that a text must hold to match ``pattern``; None if there are none."""
    return _query(sre_parser.parse(pattern))


class TrigramIndex:
    """For each of the given trigrams, which texts hold it in either case."""

    def __init__(self, trigrams: list[str]):
        self.trigrams = {t: i + 1 for i, t in enumerate(sorted(trigrams))}
        self.known = np.zeros(1 << 21, dtype=np.uint16)
        for trigram, i in self.trigrams.items():
            a, b, c = trigram.encode("ascii")
            self.known[a << 14 | b << 7 | c] = i

    def postings(self, texts: list[bytes]) -> np.ndarray:
        """Rows per trigram (in order), columns per text."""
        held = np.zeros((len(self.trigrams) + 1, len(texts)), dtype=bool)
        for n, text in enumerate(texts):
            codes = np.frombuffer(text.lower(), dtype=np.uint8)
            for start in range(0, len(codes) - 2, 1 << 20):
                part = codes[start : start + (1 << 20) + 2].astype(np.int32)
                wide = part > 127
                part[wide] = 0
                hits = self.known[part[:-2] << 14 | part[1:-1] << 7 | part[2:]]
                held[hits, n] = True
        return held

    def candidates(self, query: Query, held: np.ndarray) -> np.ndarray:
        """Positions of the texts that satisfy ``query``."""
        if query is None:
            return np.arange(held.shape[1])
        ways = [held[[self.trigrams[t] for t in way]].all(axis=0) for way in query]
        return np.flatnonzero(np.logical_or.reduce(ways))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """All secrets of every whole text.

    Returns ``id_col`` and ``secrets``: structs of ``kind``, ``start`` and
    ``end`` (code points, end exclusive), by start and then in the order of
    ``rules``. Matches of one rule don't overlap, those of different rules
    may. Null and empty texts have none. Every row gives a row.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    asked = sorted({t for query in queries.values() for way in query or () for t in way})
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches):
        index, patterns = TrigramIndex(asked), [(n, rule, rule.compiled()) for n, rule in enumerate(rules)]
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                held = index.postings([t.encode() for t in texts])
                found: list[list] = [[] for _ in texts]
                for n, rule, pattern in patterns:
                    for at in index.candidates(queries[rule.kind], held):
                        for m in pattern.finditer(texts[at]):
                            if m.end(rule.group) - m.start(rule.group) >= rule.min_length:
                                found[at].append((m.start(), n, m.end()))
                rows = [[{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in sorted(f)] for f in found]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.list_(span))], ["id", "secrets"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, secrets array<struct<kind:string,start:long,end:long>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
