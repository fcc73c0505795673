"""Secret scan: credential patterns, and an assignment-aware lexer that finds more.

The lexer reads source code and configuration as pairs of a name and a value. Values are
literals, constants named earlier, or sums of both; constants are replaced by what they were
assigned, so ``k = "..."; db.password = k`` marks the literal where it stands. A literal is
reported if the name it ends up in and its own form together look like a secret."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

NAME = r"[A-Za-z_$][\w$.-]*+"
#: A name, an optional closing quote or bracket, an assignment sign, and the value's first character.
PAIR = re.compile(rf"""(?<![\w$.-])({NAME})["'\]]{{0,2}}[\x20\t]*(?::=|=>|=(?!=)|:(?!//))[\x20\t]*(?=["'\w$/+])""", re.A)
#: One term of a value: a quoted literal, or a name or bare word.
TERM = re.compile(r""""((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|([\w$./+=~!@%^&*-]+)""", re.A)
PLUS = re.compile(r"[\x20\t]*\+[\x20\t]*(?=[\"'\w$])")
WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

#: How much each part of a name says that its value is secret.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "passcode": 0.9, "secret": 0.9, "credential": 0.9, "credentials": 0.9, "token": 0.8,
    "apikey": 0.9, "private": 0.5, "auth": 0.5, "bearer": 0.7, "api": 0.3, "access": 0.3, "signing": 0.4, "encryption": 0.4, "key": 0.4, "pin": 0.4,
}
PLACEHOLDER = re.compile(r"(?i)(change_?me|example|placeholder|your[_-]|dummy|none|null|true|false|undefined|<.*>|\$\{.*\}|(.)\2*)$")
THRESHOLD = 1.3


def name_score(name: str) -> float:
    """Between 0 and 1: how surely a variable of this name holds a secret."""
    return min(1.0, sum(NAME_WEIGHTS.get(w.lower(), 0.0) for w in set(WORDS.findall(name))))


def literal_score(text: str, quoted: bool) -> float:
    """Between 0 and 1: how much a literal looks like a password or a generated key."""
    if len(text) < 6 or any(c.isspace() for c in text) or PLACEHOLDER.match(text):
        return 0.0
    entropy = -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
    mixed = any(c.isdigit() for c in text) and any(c.isalpha() for c in text)
    return min(1.0, 0.1 * entropy + 0.3 * mixed + 0.2 * quoted + 0.01 * len(text))


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name, in order, none twice."""
    constants: dict[str, list[tuple[str, int, int, bool]]] = {}
    found = set()
    for pair in PAIR.finditer(text):
        at, parts = pair.end(), []
        while term := TERM.match(text, at):
            group = term.lastindex
            if group is None:
                break
            known = constants.get(term[group]) if group == 3 else None
            parts += known or [(term[group], term.start(group), term.end(group), group < 3)]
            more = PLUS.match(text, term.end())
            if not more or len(parts) > 64:
                break
            at = more.end()
        name = pair[1]
        if parts:
            constants[name] = parts
            if (weight := name_score(name)) and weight + literal_score("".join(p[0] for p in parts), any(p[3] for p in parts)) >= THRESHOLD:
                found.update((a, b) for _, a, b, _ in parts if b > a)
    return sorted(found)


def uncovered(start: int, end: int, spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a stretch that no span covers; ``spans`` are sorted."""
    for a, b in spans:
        if a >= end:
            break
        if a > start:
            yield start, a
        start = max(start, b)
    if start < end:
        yield start, end


def secrets_in(text: str) -> list[tuple[int, int, str]]:
    """All spans (start, end, kind) of one text, in code points, by start and then kind."""
    spans = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        known = sorted((a, b) for a, b, _ in spans)
        spans += [(a, b, "literal") for literal in assigned_literals(text) for a, b in uncovered(*literal, known)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``(id_col, spans)``; a span has ``start``, ``end`` (exclusive, in code
    points) and ``kind``, one of :data:`KINDS`.

    Kinds may overlap each other; ``literal`` spans, which only the lexer finds, never do: of a
    literal that a pattern matches in part they are the rest, so all spans together cover it. A
    null or empty text has no spans, repeated rows are each returned, other columns ignored."""

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = [[{"start": a, "end": b, "kind": k} for a, b, k in secrets_in(t)] for t in frame["text"]]
            yield pd.DataFrame({"id": frame["id"], "spans": spans})

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.mapInPandas(scan, "id bigint, spans array<struct<start:int,end:int,kind:string>>").withColumnRenamed("id", id_col)
