"""Secret scan with multipart credential linking.

Strong secrets (a named assignment, a cloud access identifier, a long hex run)
are reported wherever they stand. Weak parts - a random-looking string with no
name, a login name, an endpoint - are everyday text on their own; they are
reported only when complementary parts stand in the same scope: the same
paragraph and at most ``reach`` characters apart. That is an interval join of
the parts of one text.

Whole blocks are searched for the few texts that can hold a secret; only those
are read with regular expressions.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

from bookmart.llm.textblocks import Block, blocks

KINDS = ("assign", "access", "hex", "linked_secret", "linked_id", "linked_endpoint")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,128}(?![A-Za-z0-9+/_=-])")
IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?"""
                        r"""([A-Za-z0-9@._-]{3,})""", re.IGNORECASE | re.ASCII)
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+"""
                      r"""|\b[a-z0-9-]{1,63}(?:\.[a-z0-9-]{1,63}){1,126}:\d{2,5}\b""")  # no host name has longer or more parts
PARAGRAPH = re.compile(r"\n\s*\n")

_HEX_BYTE = np.isin(np.arange(256), list(b"0123456789abcdef"))
_TOKEN_BYTE = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"))
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))

SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("base", pa.bool_())]))


def _runs(member: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of at least ``least`` members within one text."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], member, [False]]).view(np.int8)))
    # Texts touch in the buffer, so a run also ends, and the next begins, where a text does.
    inner = np.unique(offsets[1:-1])
    inner = inner[(inner > 0) & (inner < len(member))]
    inner = inner[member[inner - 1] & member[inner]]
    starts, ends = np.sort(np.concatenate([edge[::2], inner])), np.sort(np.concatenate([edge[1::2], inner]))
    long = ends - starts >= least
    return starts[long], ends[long]


def candidate_rows(block: Block) -> np.ndarray:
    """Rows that may hold a secret; a name that crosses into the next text only adds a row to look at."""
    found = []
    lowered = block.data.tobytes().lower()
    for name in (*NAMES, b"akia"):
        at = lowered.find(name)
        while at >= 0:
            found.append(at)
            at = lowered.find(name, at + 1)
    starts, ends = _runs(_TOKEN_BYTE[block.data], block.offsets, 20)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[block.data])])
    odd = digits[ends] > digits[starts]
    hex_starts, hex_ends = _runs(_HEX_BYTE[block.data], block.offsets, 24)
    spans = np.concatenate([found, starts[odd], hex_starts]).astype(np.int64)
    return np.unique(block.rows_of(spans))


def strong_spans(text: str) -> list[tuple[int, int, str]]:
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def _looks_random(value: str) -> bool:
    if not (re.search(r"\d", value) and re.search(r"[A-Za-z]", value)):
        return False
    counts = Counter(value)
    return -sum(c / len(value) * math.log2(c / len(value)) for c in counts.values()) >= 3.2


def linked_spans(text: str, strong: list[tuple[int, int, str]], reach: int) -> list[tuple[int, int, str]]:
    """Weak parts with a complementary part in their scope."""
    breaks = [m.start() for m in PARAGRAPH.finditer(text)]
    starts, ends = [], []  # of the stretches that strong spans cover, apart from each other
    for a, b, _ in sorted(strong):
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)

    def free(a: int, b: int) -> bool:
        before = bisect_left(starts, b)
        return not before or ends[before - 1] <= a

    parts = [(a, b, "id" if kind == "access" else "secret", "") for a, b, kind in strong]
    for pattern, role, kind in ((RANDOM, "secret", "linked_secret"), (IDENTIFIER, "id", "linked_id"),
                                (ENDPOINT, "endpoint", "linked_endpoint")):
        parts += [(*m.span(), role, kind) for m in pattern.finditer(text)
                  if free(*m.span()) and (role != "secret" or _looks_random(m[0]))]
    parts.sort()
    out = set()
    active: list[tuple[int, int, str, str]] = []
    for part in parts:
        scope = bisect_left(breaks, part[0])
        active = [p for p in active if part[0] - p[1] <= reach and bisect_left(breaks, p[0]) == scope]
        for other in active:
            # A secret completes an identifier or an endpoint, and the other way round.
            if part[2] != other[2] and "secret" in (part[2], other[2]):
                out |= {(a, b, kind) for a, b, _, kind in (part, other) if kind}
        active.append(part)
    return sorted(out)


def find_spans(text: str, reach: int) -> list[dict]:
    strong = strong_spans(text)
    every = [(a, KINDS.index(kind), b, True) for a, b, kind in strong]
    every += [(a, KINDS.index(kind), b, False) for a, b, kind in linked_spans(text, strong, reach)]
    return [{"kind": KINDS[k], "start": a, "end": b, "base": base} for a, k, b, base in sorted(every)]


def redact_text(text: str, spans: list[dict]) -> str:
    """The text with every run of overlapping spans replaced by one mark."""
    out, at = [], 0
    for s in spans:
        if s["start"] >= at:
            out += [text[at:s["start"]], "[SECRET]"]
        at = max(at, s["end"])
    return "".join(out) + text[at:]


def find_credentials(docs: DataFrame, text: str = "text", keep: list[str] | None = None, reach: int = 200,
                     redact: bool = False) -> DataFrame:
    """The columns ``keep`` of each row (default: all), then ``spans``: kind, start, end (code points), base.

    With ``redact``, the text column is kept and its spans are replaced by a mark. A null or empty text has no
    spans and stays as it is. Spans are ordered by start, then kind. Repeated rows are scanned each on its own;
    an empty table gives an empty result. A kept column named ``spans`` is replaced.
    """
    keep = [c for c in (keep if keep is not None else docs.columns) if c != "spans"]
    at = keep.index(text) if redact else None

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(keep))
            spans: list[list[dict]] = [[] for _ in range(len(column))]
            changed = {}
            for block in blocks(column):
                for row in candidate_rows(block):
                    value = column[block.first + int(row)].as_py() or ""
                    spans[block.first + row] = found = find_spans(value, reach)
                    if found and redact:
                        changed[block.first + int(row)] = redact_text(value, found)
            columns = batch.columns[:-1]
            if changed:
                mask = np.zeros(len(column), bool)
                mask[list(changed)] = True
                columns[at] = pa.compute.replace_with_mask(
                    columns[at], pa.array(mask), pa.array([changed[i] for i in sorted(changed)], columns[at].type))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, _SPANS_ARROW)], names=[*keep, "spans"])

    rows = docs.select(*[docs[c] for c in keep], docs[text].alias("_text"))
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]] + [f"spans {SPANS}"])
    return rows.mapInArrow(scan, fields)
