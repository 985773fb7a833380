"""Find secrets in texts: known token shapes, and literals assigned to names that sound secret.

Besides fixed patterns, source and configuration text is read as names with the literals assigned to
them; strings joined by a plus sign are one literal. Names that are set to other names take over
their literals, so a key is found where it is used under a plain name, and each literal is scored
by the names that it reaches and by how random it looks.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans that start together are listed, with the shortest match.
PATTERNS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile(r"[0-9a-f]+"), 24),
}
KINDS = [*PATTERNS, "literal"]
HEX = re.compile(r"[0-9a-f]{24,}")
#: Names and values have any length; possessive repeats keep the scan linear.
QUOTED = r"""(?:"(?:[^"\n\\]|\\.)++"|'(?:[^'\n\\]|\\.)++')"""
ASSIGNMENT = re.compile(
    r"""(?<![\w.$-])(?:(?:export|const|let|var|set)[ \t]++)?["']?(?P<name>[A-Za-z_$][\w.$-]*+)["']?(?P<sets>[ \t]*+(?::=|=>|[:=])[ \t]*+)"""
    rf"""(?:(?P<quoted>{QUOTED})|\$?\{{?(?P<bare>[A-Za-z0-9_$+/.=~-]++)\}}?(?P<call>\()?)""")
JOINED = re.compile(rf"[ \t]*+\+\s*+(?P<quoted>{QUOTED})")
#: Parts of names that point to a secret, with their weight.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9, "apikey": 1.0, "credential": 0.9,
             "privatekey": 1.0, "accesskey": 1.0, "auth": 0.6, "passphrase": 1.0, "signature": 0.5, "key": 0.4}
#: Score from which an assigned literal counts as a secret.
THRESHOLD = 1.0
#: Weight of names that hold nothing but secrets, so that a literal need not look like a key.
PLAIN_WORDS = 0.9


class Assigned(NamedTuple):
    """A name and what it is set to: the value, the spans of its parts, and how it is written."""

    name: str
    value: str
    spans: list[tuple[int, int]]
    bare: bool
    tight: bool

    def is_literal(self) -> bool:
        return len(self.value) >= 6 and not self.value.isspace()

    def looks_secret(self, weight: float) -> bool:
        """Keys have eight characters with a digit and no space. Passwords may be plain words, if they
        are quoted or follow their name without a space, as in configuration files."""
        key = len(self.value) >= 8 and " " not in self.value and any(c.isdigit() for c in self.value)
        return key or weight >= PLAIN_WORDS and (not self.bare or self.tight)


def randomness(literal: str) -> float:
    """Bits of entropy per character, over 4: about 1 for random letters and digits."""
    counts = Counter(literal).values()
    return -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts) / 4


def name_weight(name: str) -> float:
    plain = re.sub(r"[^a-z]", "", name.lower())
    return max((weight for part, weight in SENSITIVE.items() if part in plain), default=0.0)


def reached(starts: Iterable[str], links: dict[str, list[str]], seen: set[str]) -> Iterator[str]:
    """Names that ``links`` lead to from ``starts``, these included, but for those in ``seen``."""
    waiting = list(starts)
    while waiting:
        name = waiting.pop()
        if name not in seen:
            seen.add(name)
            yield name
            waiting += links.get(name, ())


def assignments(text: str) -> Iterator[Assigned]:
    """All names in ``text`` that are set to something, in order."""
    for m in ASSIGNMENT.finditer(text):
        if m["bare"]:
            yield Assigned(m["name"], m["bare"], [m.span("bare")], True, m["sets"] == "=" and not m["call"])
            continue
        spans, more = [], m
        while more:
            start, end = more.span("quoted")
            spans.append((start + 1, end - 1))
            more = JOINED.match(text, end)
        yield Assigned(m["name"], "".join(text[a:b] for a, b in spans), spans, False, False)


def assigned_literals(text: str) -> Iterator[tuple[int, int, float]]:
    """Spans of literals with a score: the weight of the most telling name that the literal
    reaches, directly or through other names, plus its randomness. Names may be used above the
    line that sets them."""
    found = list(assignments(text))
    names = {a.name for a in found}
    sources, users = defaultdict(list), defaultdict(list)
    for a in found:
        if a.bare and a.value in names:
            sources[a.name].append(a.value)
            users[a.value].append(a.name)
    # A value that is also a name, but one that no literal reaches, is a literal itself.
    filled = set(reached((a.name for a in found if not (a.bare and a.value in names) and a.is_literal()), users, set()))
    weights: dict[str, float] = {}
    seen: set[str] = set()
    for weight, name in sorted(((name_weight(name), name) for name in names), reverse=True):
        weights |= dict.fromkeys(reached([name], sources, seen), weight)
    for a in found:
        weight = weights[a.name]
        if weight and a.is_literal() and not (a.bare and a.value in filled) and a.looks_secret(weight):
            for start, end in a.spans:
                yield start, end, weight + randomness(a.value) / 2


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All secret spans (kind, start, end) in code points, end exclusive, by start and then kind.

    Pattern spans are leftmost and do not overlap within a kind. A literal that a pattern span
    covers is not listed again.
    """
    found = []
    for kind, (pattern, least) in PATTERNS.items():
        if kind == "hex":
            pattern = HEX  # shorter runs are dropped anyway
        group = pattern.groups
        found += [(kind, *m.span()) for m in pattern.finditer(text) if len(m[group]) >= least]
    if "=" in text or ":" in text:
        # The furthest end of all spans that start up to a place tells whether one covers a literal there.
        starts = sorted((start, end) for _, start, end in found)
        furthest = list(accumulate((end for _, end in starts), max))
        for start, end, score in assigned_literals(text):
            before = bisect_left(starts, (start + 1,))
            if score >= THRESHOLD and not (before and furthest[before - 1] >= end):
                found.append(("literal", start, end))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan(text: Column) -> Column:
    """Secrets of a text as a struct: spans (kind:start:end, comma-joined), n_assign, n_access and
    n_hex, the pattern spans' count by kind, and base_sha256, the digest of the pattern spans' list.
    NULL counts as empty; a text without secrets has an empty list."""
    counted = list(PATTERNS)

    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            spans = find_secrets(value.as_py() or "")
            base = [s for s in spans if s[0] in PATTERNS]
            rows.append({"spans": listed(spans), "base_sha256": hashlib.sha256(listed(base).encode()).hexdigest(),
                         **{f"n_{kind}": sum(s[0] == kind for s in base) for kind in counted}})
        return pa.array(rows, pa.struct([("spans", pa.string()), ("base_sha256", pa.string()),
                                         *((f"n_{kind}", pa.int64()) for kind in counted)]))
    return F.arrow_udf(run, "spans string, base_sha256 string, " + ", ".join(f"n_{k} long" for k in counted))(text)


def redact(text: Column, mark: str = "[secret]") -> Column:
    """The text with each secret replaced by ``mark``; spans that overlap become one mark. Texts
    without secrets stay as they are, NULL included."""
    def clean(value: str | None) -> str | None:
        parts, done = [], 0
        for _, start, end in find_secrets(value or ""):
            if start >= done:
                parts += [value[done:start], mark]
            done = max(done, end)
        return "".join(parts) + value[done:] if parts else value

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([clean(value.as_py()) for value in texts], pa.string())
    return F.arrow_udf(run, "string")(text)
