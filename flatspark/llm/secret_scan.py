"""Finds credentials in text and in source or configuration lines quoted in it.

Three patterns find the common forms: a value after a telling name, access key
ids and long hexadecimal strings. Lines that assign something are also read as
name-literal pairs: ``name = "literal"``, ``"name": literal``, ``name => 'a' + b``.
A literal assigned to a harmless name counts under every sensitive name that
later refers to it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")
SPANS = "array<struct<kind:string,start:int,end:int,value_start:int>>"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_OPERATOR = re.compile("[:=]")
# A run of name characters that nothing is assigned to is passed over whole, not tried again from each letter.
_PAIR = re.compile(
    r"""[\d.-]*+(?P<name>[A-Za-z_][\w.-]*+(?:\[["']?[\w-]+["']?\])?)["']?[ \t]*(?::=|=>|[:=])[ \t]*(?P<value>"""
    r"""(?:"[^"\n]*"|'[^'\n]*'|[^\s"',;+()]+)(?:[ \t]*\+[ \t]*(?:"[^"\n]*"|'[^'\n]*'|[^\s"',;+()]+))*)|[\w.-]++""",
    re.ASCII,
)
_TERM = re.compile(r""""(?P<a>[^"\n]*)"|'(?P<b>[^'\n]*)'|(?P<c>[^\s"'+]+)""")
_PATH = re.compile(r"://|\.\.\.")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
# How strongly each word of a name says that its value is a credential.
NAME_WEIGHTS = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "token": 2, "credential": 3, "credentials": 3,
    "apikey": 3, "private": 1, "access": 1, "api": 1, "auth": 1, "key": 1, "signing": 1, "encryption": 1,
}


class Literal:
    """A literal joined from spans of the text and from earlier literals.

    Earlier ones are referred to, not copied, and characters are only counted,
    so a name that is joined to itself over and over stays small.
    """

    def __init__(self) -> None:
        self.parts: list[tuple[int, int] | Literal] = []
        self.counts: dict[str, float] = {}
        self.size = 0.0
        self.head = self.tail = ""  # two characters at most
        self.path = self.reported = False

    def add_text(self, start: int, text: str) -> None:
        self.parts.append((start, start + len(text)))
        self._join(Counter(text), len(text), text[:2], text[-2:], bool(_PATH.search(text)))

    def add(self, other: Literal) -> None:
        self.parts.append(other)
        self._join(other.counts, other.size, other.head, other.tail, other.path)

    def _join(self, counts: dict[str, float], size: float, head: str, tail: str, path: bool) -> None:
        self.path |= path or bool(_PATH.search(self.tail + head))
        self.head, self.tail = (self.head + head)[:2], (self.tail + tail)[-2:]
        for c, n in counts.items():
            self.counts[c] = self.counts.get(c, 0.0) + n
        self.size += size
        if self.size > 1e200:  # only the shares matter, and they must stay finite
            self.counts = {c: max(n / 1e200, 1.0) for c, n in self.counts.items()}
            self.size = sum(self.counts.values())

    def new_spans(self) -> Iterator[tuple[int, int]]:
        """Spans of all parts that no call has given yet."""
        waiting = [self]
        while waiting:
            part = waiting.pop()
            if isinstance(part, tuple):
                yield part
            elif not part.reported:
                part.reported = True
                waiting += part.parts


def literal_score(name: str, literal: Literal) -> float:
    """Points for a sensitive name times the literal's bits per character; 0 for words, paths and placeholders."""
    points = sum(NAME_WEIGHTS.get(w.lower(), 0) for w in _NAME_WORD.findall(name))
    if points < 2 or literal.size < 8 or literal.path:
        return 0.0
    used = "".join(literal.counts)
    kinds = sum(bool(re.search(p, used, re.ASCII)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w]"))
    if kinds < 2 or re.search(r"[\s<>{}$]", used):
        return 0.0
    shares = [n / literal.size for n in literal.counts.values()]
    return points * -sum(p * math.log2(p) for p in shares)


def assigned_literals(lines: list[tuple[int, str]], least: float) -> set[tuple[int, int]]:
    """Spans of the literals that reach ``least`` points under any name that they are given."""
    known: dict[str, Literal] = {}
    found = set()
    for start, line in lines:
        for pair in _PAIR.finditer(line):
            if not pair["name"]:
                continue
            literal = Literal()
            for term in _TERM.finditer(pair["value"]):
                group = term.lastgroup
                if group == "c" and term[group] in known:
                    literal.add(known[term[group]])
                else:
                    literal.add_text(start + pair.start("value") + term.start(group), term[group])
            known[pair["name"]] = literal
            if literal_score(pair["name"], literal) >= least:
                found.update((a, b) for a, b in literal.new_spans() if b > a)
    return found


def secret_spans(text: str, least: float = 6.0) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, value_start)`` of every secret, by start and then kind, in code points."""
    spans = [("access", m.start(), m.end(), m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [("hex", m.start(), m.end(), m.start()) for m in _HEX.finditer(text)]
    lines, end = [], -1
    for m in _OPERATOR.finditer(text):
        if m.start() > end:
            start = text.rfind("\n", 0, m.start()) + 1
            end = text.find("\n", m.start())
            end = len(text) if end < 0 else end
            lines.append((start, text[start:end]))
    for start, line in lines:
        spans += [
            ("assign", start + m.start(), start + m.end(), start + m.start(2))
            for m in _ASSIGN.finditer(line)
            if m.end(2) - m.start(2) >= 6
        ]
    spans += [("literal", a, b, a) for a, b in assigned_literals(lines, least)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _rows(spans: list[tuple[str, int, int, int]]) -> list[dict]:
    return [dict(zip(("kind", "start", "end", "value_start"), s)) for s in spans]


_SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32())])
)


def _find(text: pa.Array) -> pa.Array:
    return pa.array([_rows(secret_spans(t.as_py() or "")) for t in text], _SPAN_TYPE)


def _redact(text: pa.Array) -> pa.Array:
    out = []
    for t in text:
        t, end, parts = t.as_py(), 0, []
        for _, _, stop, start in sorted(secret_spans(t or ""), key=lambda s: (s[3], s[2])):
            if start >= end:
                parts += [t[end:start], "[SECRET]"]
            end = max(end, stop)
        out.append(t if not parts else "".join(parts) + t[end:])
    return pa.array(out, pa.string())


def redact_secrets(text: Column | str) -> Column:
    """The text with the value of every secret replaced by ``[SECRET]``; null stays null."""
    return F.arrow_udf(_redact, "string")(text)


def scan_documents(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, the spans found in the whole ``text``, to every row.

    Null and empty texts have none. An existing column of that name is replaced.
    """
    return docs.withColumn("secrets", F.arrow_udf(_find, SPANS)("text"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != "literal")
    return scan_documents(docs).select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
