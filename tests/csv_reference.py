"""Plain-Python reading of the staged CSV format, used as a brute-force check.

It walks each file character by character, which is the most direct
statement of the format: records end at line feeds outside quotes, fields
at commas outside quotes.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

NULL_TOKENS = {"", "NULL", "null"}
_INT = re.compile(r"[+-]?[0-9]+")
_NUM = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")


def file_texts(lines):
    """{file_name: text} from (file_name, line_no, line) rows; copies read once."""
    files = defaultdict(dict)
    for f, n, line in lines:
        files[f][n] = line
    return {f: "".join(ls[n] + "\n" for n in sorted(ls)) for f, ls in files.items()}


def records(text):
    """[(first line_no, raw record)] of one file, header included, empty records skipped."""
    if text.startswith("﻿"):
        text = text[1:]
    out, cur, inq, line_no, start = [], [], False, 1, 1
    for ch in text:
        if ch == '"':
            inq = not inq
        if ch == "\n" and not inq:
            rec = "".join(cur)
            if rec.endswith("\r"):
                rec = rec[:-1]
            if rec != "":
                out.append((start, rec))
            cur = []
            line_no += 1
            start = line_no
            continue
        if ch == "\n":
            line_no += 1
        cur.append(ch)
    if cur:
        rec = "".join(cur)
        if rec.endswith("\r"):
            rec = rec[:-1]
        if rec:
            out.append((start, rec))
    return out


def fields(rec):
    out, cur, inq = [], [], False
    for ch in rec:
        if ch == '"':
            inq = not inq
        if ch == "," and not inq:
            out.append("".join(cur))
            cur = []
            continue
        cur.append(ch)
    out.append("".join(cur))
    vals = []
    for f in out:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        vals.append(None if f in NULL_TOKENS else f)
    return vals


def classify(vals):
    if len(vals) != 9:
        return "field_count"
    for i in (0, 1):
        v = vals[i]
        if v is not None and (not _INT.fullmatch(v) or not -(2**63) <= int(v) < 2**63):
            return "bad_value"
    for i in (3, 6):
        v = vals[i]
        if v is not None and (not _NUM.fullmatch(v) or not math.isfinite(float(v))):
            return "bad_value"
    return ""


def parse(lines):
    """[(file_name, line_no, record, fields, reason)] for all data records."""
    out = []
    for f, text in file_texts(lines).items():
        recs = records(text)
        for n, rec in recs[1:]:
            vals = fields(rec)
            out.append((f, n, rec, vals, classify(vals)))
    return out
