"""Secrets in source code, configuration and prose.

Three patterns find secrets by their form: an assignment to a known name, an
access key, and a long hexadecimal string. A lexer then reads the assignments
of common languages and configuration formats into name and literal pairs,
follows names that are assigned to other names, and scores each literal by how
sensitive the names are that it reaches and by how random it looks.
"""

from __future__ import annotations

import math
import re
import sys
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: A declared type before the equals sign: ``: Optional[str]``, ``: &'static str``,
#: ``: string | null``, Go's ``string`` and ``[]byte``, SQL's ``varchar(40)``, Basic's ``As String``.
_TYPE = (
    r"""(?:[ \t]*+:[ \t]*+&?(?:'\w+[ \t]+)?[A-Za-z_][\w.:]*+(?:[\[<][^\n="'(){};]{0,60}[\]>])?(?:\[\])*[?!]?"""
    r"""(?:[ \t]*\|[ \t]*[\w.]+)*+"""
    r"""|[ \t]++(?:\*?string|\[\](?:byte|string)|(?i:n?(?:var)?char)\(\w+\)|(?i:as)[ \t]+[\w.]+))"""
    r"""(?=[ \t]*+=[ \t]*+["']|[ \t]++=[ \t])"""
)
#: ``name = value`` in code, ``name: value`` in YAML, ``"name": value`` in JSON,
#: ``name => value`` and ``name := value``; the value is quoted or a bare word.
#: An array mark and a type may follow the name.
_PAIR = re.compile(
    r"""(?<![\w.$-])(?P<name>[A-Za-z_$][\w.$-]*+)["'\]]{0,2}(?:\[\w*+\])*+(?:""" + _TYPE + r""")?[ \t]*+(?::=|=>|=(?![=~])|:(?![:/]))[ \t]*+"""
    r"""(?:"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'|(?P<bare>[^\s"'`,;(){}\[\]<>]++)(?!\())"""
)
_IDENTIFIER = re.compile(r"[A-Za-z_$][\w.$]*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
_PLACEHOLDER = re.compile(r"change.?me|example|placeholder|your[-_ ]|x{4,}|\*{3,}|dummy|todo|none|null|true|false", re.I)

#: How sensitive a part of a name makes what it is assigned.
NAME_WEIGHTS = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "credential": 3, "credentials": 3,
    "token": 2, "apikey": 3, "auth": 1, "private": 1, "access": 1, "api": 1, "key": 1, "signing": 1, "encryption": 1,
    "bearer": 2,
}


class Span(NamedTuple):
    """A finding; ``start`` and ``end`` count code points, ``end`` exclusive."""

    kind: str
    start: int
    end: int
    name: str
    score: float


def name_weight(name: str) -> int:
    """Summed weights of the different parts of a name such as ``db_authToken``."""
    return sum(NAME_WEIGHTS.get(p, 0) for p in {m.lower() for m in _NAME_PART.findall(name)})


def literal_strength(text: str) -> float:
    """0 to 3 for how much a literal looks like a secret: length, mixed kinds
    of characters, and entropy. Placeholders and references to settings get 0."""
    if len(text) < 6 or _PLACEHOLDER.search(text) or text.startswith(("$", "<", "{")) or " " in text.strip():
        return 0.0
    entropy = -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
    kinds = sum(any(f(c) for c in text) for f in (str.isdigit, str.isupper, str.islower)) + (not text.isalnum())
    return min(len(text) / 16, 1) + min(entropy / 4, 1) + (kinds - 1) / 3


def assigned_literals(text: str, min_score: float = 4.0) -> list[Span]:
    """Literals that reach a sensitive name, directly or through other names."""
    pairs: list[tuple[str, str, tuple[int, int, str]]] = []
    places: dict[str, list[int]] = {}
    for m in _PAIR.finditer(text):
        group = next(g for g in ("double", "single", "bare") if m[g] is not None)
        places.setdefault(m["name"], []).append(len(pairs))
        pairs.append((m["name"], group, (*m.span(group), m[group])))
    values: dict[int, tuple[int, int, str]] = {}
    found: dict[tuple[int, int], Span] = {}
    for i, (name, _, _) in enumerate(pairs):
        # Follow names to their last assignment before this one, or else the next after it.
        path, at = set(), i
        while at not in values and at not in path:
            path.add(at)
            _, group, value = pairs[at]
            known = places.get(value[2], []) if group == "bare" and _IDENTIFIER.fullmatch(value[2]) else []
            before = bisect_left(known, at)
            after = bisect_right(known, at)
            if before:
                at = known[before - 1]
            elif after < len(known):
                at = known[after]
            else:
                values[at] = value
        values.update(dict.fromkeys(path, values.get(at, pairs[at][2])))
        value, weight = values[i], name_weight(name)
        score = weight + literal_strength(value[2]) if weight >= 2 else 0
        if score >= min_score and literal_strength(value[2]) and score > getattr(found.get(value[:2]), "score", 0):
            found[value[:2]] = Span("literal", value[0], value[1], name, score)
    return list(found.values())


def secret_spans(text: str) -> list[Span]:
    """All findings of one text, by start and then by kind."""
    spans = [Span("assign", *m.span(), m[1], 0.0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [Span("access", *m.span(), "", 0.0) for m in _ACCESS.finditer(text)]
    spans += [Span("hex", *m.span(), "", 0.0) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        spans += assigned_literals(text)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Findings in every whole text.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    for each input row: ``doc_id`` and ``findings``, an array of ``kind``,
    ``start``, ``end``, ``name`` and ``score`` in order of start. Null and
    empty texts have none. An empty table gives none.
    """
    kind = pa.list_(
        pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string()), ("score", pa.float64())]
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [[s._asdict() for s in secret_spans(t.as_py() or "")] for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(rows, kind)], ["doc_id", "findings"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, findings array<struct<kind:string,start:long,end:long,name:string,score:double>>"
    )


def run_find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every row of ``documents``: counts of the three patterns, a
    digest of their spans, and all spans as ``kind:start:end``."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")

    base = listed(F.filter("findings", lambda s: s["kind"] != "literal"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(base, 256).alias("base_sha256"),
        listed("findings").alias("spans"),
    )
