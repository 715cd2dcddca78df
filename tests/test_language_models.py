"""Summaries and searches with the small ready-trained models; hand-written texts are made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from bookmart.operators import abstracts

FANTASY = ["wizard", "magic", "witch", "spell", "dragon", "fantasy", "elves", "enchanted", "quest", "prophecy"]


def best_path(decoder: abstracts.Decoder, cues: np.ndarray, max_words: int) -> tuple[float, str]:
    """The best summary among all paths without a repeated word."""
    inner = [i for i in range(len(decoder.words)) if i not in (decoder.start, decoder.end)]
    found = []
    for n in range(max_words + 1):
        for path in itertools.permutations(inner, n):
            steps = [decoder.start, *path, decoder.end]
            score = sum(decoder.steps[a, b] + cues[b] for a, b in itertools.pairwise(steps))
            if np.isfinite(score):
                found.append((score, " ".join(decoder.words[w] for w in path)))
    return max(found, default=(-np.inf, ""))


def test_a_wide_beam_equals_exhaustive_search():
    rng = np.random.default_rng(2)
    for _ in range(20):
        words = ["<s>", "a", "b", "c", "d", "e", "</s>"]
        pairs = [(x, y, int(rng.integers(0, 500))) for x in words[:-1] for y in words[1:] if x != y and rng.random() < 0.5]
        decoder = abstracts.Decoder(pairs)
        cues = rng.normal(0, 2, (4, len(decoder.words)))
        exact = [best_path(decoder, c, 5) for c in cues]
        assert decoder.summaries(cues, beam=500, max_words=5) == [text for _, text in exact]


def test_summaries_follow_the_model_and_the_text(spark, data_root):
    folder = data_root / "sf0.001"
    bigrams, cues = (spark.read.parquet(str(folder / f"{t}.parquet")) for t in ("summary_bigrams", "summary_cues"))
    texts = ["The wizard and the witch hunt a dragon in an enchanted castle.", "Soldiers of the army fight a war; a bloody battle.", "  ", "xyzzy", None]
    rows = spark.createDataFrame([(t,) for t in texts * 2], "description string")
    found = {r.description: r.ai_summary for r in abstracts.abstractive_summaries(rows, bigrams, cues).collect()}
    assert set(found) == set(texts) - {None}
    assert found["  "] is None
    allowed = {(r.word, r.next_word) for r in bigrams.collect()}
    for summary in filter(None, found.values()):
        words = ["<s>", *summary[:-1].lower().split(), "</s>"]
        assert summary.endswith(".") and len(words) <= abstracts.MAX_WORDS + 2
        assert set(itertools.pairwise(words)) <= allowed
    assert "fable" in found[texts[0]] and "epic" in found[texts[1]]
