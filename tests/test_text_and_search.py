"""Sentiment, summaries and BM25 ranking against plain-Python computations."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from fractions import Fraction

import pytest
import regex
from pyspark.sql import functions as F

from bookmart.operators import text

TOKEN = regex.compile(r"[\p{L}\p{N}]+")


def py_sentiment(t, words, negs):
    toks = TOKEN.findall(t.lower())
    s = 0.0
    for i, tok in enumerate(toks):
        w = words.get(tok, 0.0)
        s += -w if i > 0 and toks[i - 1] in negs else w
    return s / math.sqrt(s * s + 15)


def test_sentiment_matches_python(spark, small_dir):
    books = spark.read.parquet(f"{small_dir}/book_records.parquet")
    lex = spark.read.parquet(f"{small_dir}/sentiment_lexicon.parquet")
    raw, negs = {}, set()
    for r in lex.collect():
        if r.kind == "word":
            raw.setdefault(r.term.strip().lower(), []).append(r.weight)
        else:
            negs.add(r.term.strip().lower())
    words = {k: sum(v) / len(v) for k, v in raw.items()}
    # Terms that no text has: a list of any size gives the same scores.
    many = lex.unionByName(spark.range(25_000).select(F.concat(F.lit("unused"), "id").alias("term"), F.lit(3).cast("long").alias("weight"), F.lit("word").alias("kind")))
    for lexicon in (lex, many):
        got = {r.description: r.ai_sentiment for r in text.text_sentiment(books, lexicon).collect()}
        assert got
        for d, score in got.items():
            assert abs(score - py_sentiment(d, words, negs)) < 1e-12
            assert -1 < score < 1


def test_sentiment_negation(spark):
    df = spark.createDataFrame([("Not good. good",), ("",), (None,), ("good GOOD not",)], "description string")
    lex = spark.createDataFrame([(" Good", 2, "word"), ("not", 0, "negator")], "term string, weight long, kind string")
    out = {r.description: r.ai_sentiment for r in text.text_sentiment(df, lex).collect()}
    assert out == {"Not good. good": 0.0, "": 0.0, "good GOOD not": pytest.approx(4 / math.sqrt(31))}


def py_summary(t, stop, n=2):
    parts = [x.strip() for x in re.findall(r"[^.!?\n]+[.!?]*", t)]
    parts = [x for x in parts if x]
    freq = Counter(TOKEN.findall(t.lower()))
    scores = []
    for i, part in enumerate(parts):
        content = [w for w in TOKEN.findall(part.lower()) if w not in stop]
        scores.append((-Fraction(sum(freq[w] for w in content), len(content) or 1), i))
    return " ".join(parts[i] for i in sorted(i for _, i in sorted(scores)[:n])) if parts else t.strip()


def test_summary_rules(spark):
    # Cats appears three times: the first and third sentences score highest.
    cats = "Cats purr. The dog barks loudly! Cats and cats nap?\nA a a."
    expected = {cats: "Cats purr. Cats and cats nap?", "   ...   ": "...", "  no end  ": "no end", "A. The. A!": "A. The.", "The a. Dog.": "The a. Dog.", "": ""}
    rows = spark.createDataFrame([(t,) for t in [*expected, None, cats]], "description string")
    stop = spark.createDataFrame([("the",), ("a",)], "term string")
    assert {r.description: r.ai_summary for r in text.text_summary(rows, stop).collect()} == expected


def test_summaries_equal_a_computation_text_by_text(spark, small_dir):
    books = spark.read.parquet(f"{small_dir}/book_records.parquet")
    terms = spark.read.parquet(f"{small_dir}/stop_terms.parquet")
    stop = {r.term for r in terms.collect()}
    for listed in (terms, terms.unionByName(spark.range(25_000).select(F.concat(F.lit("unused"), "id").alias("term")))):
        found = text.text_summary(books, listed).collect()
        assert found
        assert all(r.ai_summary == py_summary(r.description, stop) for r in found)


def py_bm25(docs, query, k):
    n = len(docs)
    lens = {d: len(toks) for d, toks in docs.items()}
    avg = sum(lens.values()) / n
    terms = set(TOKEN.findall(query.lower()))
    df = {t: sum(1 for toks in docs.values() if t in toks) for t in terms}
    scores = {}
    for d, toks in docs.items():
        s = 0
        for t in terms:
            tf = toks.count(t)
            if tf:
                idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                s += round(idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * lens[d] / avg)) * 1e6)
        if s:
            scores[d] = s
    return sorted(scores.items(), key=lambda kv: -kv[1])[:k]
