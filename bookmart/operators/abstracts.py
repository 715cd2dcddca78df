"""Short fluent summaries written by a small language model, word by word.

The model is two tables. ``bigrams`` (word, next_word, weight) says which word may follow which, from the start
``<s>`` to the end ``</s>``; ``cues`` (source_word, word, weight) says which summary words a word of the text calls
for. A summary is a path from start to end; its score sums the weights of its steps and, for each word, the mean cue
of the text's words. Beam search keeps the best partial summaries at each step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookmart.functions import tokens
from bookmart.operators.joins import broadcast_if_small
from bookmart.operators.text import distinct_texts

START, END = "<s>", "</s>"
BEAM, MAX_WORDS = 8, 12
CUE_WEIGHT = 0.12  # of a unit of cue, against the logarithm of a step's share
MODEL_ROWS = 100_000  # bigrams that the tasks may hold as a matrix


class Decoder:
    """Beam search over the bigrams, for many texts at once."""

    def __init__(self, bigrams: list[tuple[str, str, int]]):
        self.words = sorted({w for a, b, _ in bigrams for w in (a, b)} | {START, END})
        number = {w: i for i, w in enumerate(self.words)}
        self.steps = np.zeros((len(self.words),) * 2)
        for word, following, weight in bigrams:
            self.steps[number[word], number[following]] = max(weight, 0) + 1
        with np.errstate(divide="ignore", invalid="ignore"):
            self.steps = np.nan_to_num(np.log(self.steps / self.steps.sum(axis=1, keepdims=True)), nan=-np.inf, neginf=-np.inf)
        self.start, self.end = number[START], number[END]

    def cue_matrix(self, cues: pd.Series) -> np.ndarray:
        """(texts, words) from one {word: cue} per text; words that no text word calls for have a cue of 0."""
        return np.array([[c.get(w, 0.0) for w in self.words] for c in ({} if c is None else dict(c) for c in cues)]).reshape(-1, len(self.words))

    def summaries(self, cues: np.ndarray, beam: int = BEAM, max_words: int = MAX_WORDS) -> list[str]:
        """The best summary found for each row of cues; of equal scores the one whose words sort first.

        No word is used twice. A row has no summary ('') if no path reaches the end within ``max_words``.
        """
        texts, size = len(cues), len(self.words)
        paths = np.full((texts, 1, 1), self.start)
        scores = np.zeros((texts, 1))
        best, chosen = np.full(texts, -np.inf), [""] * texts
        for _ in range(max_words + 1):
            following = scores[:, :, None] + self.steps[paths[:, :, -1]] + cues[:, None, :]
            np.put_along_axis(following, paths, -np.inf, axis=2)  # words already used
            ended = following[:, :, self.end]
            for text in np.flatnonzero(ended.max(axis=1) > best):
                path = paths[text, ended[text].argmax()]
                best[text], chosen[text] = ended[text].max(), " ".join(self.words[w] for w in path[1:])
            following[:, :, self.end] = -np.inf
            flat = following.reshape(texts, -1)
            top = np.argsort(-flat, axis=1, kind="stable")[:, :beam]
            scores = np.take_along_axis(flat, top, axis=1)
            if not np.isfinite(scores).any():
                break
            paths = np.concatenate([np.take_along_axis(paths, (top // size)[:, :, None], axis=1), (top % size)[:, :, None]], axis=2)
        return chosen


def text_cues(texts: DataFrame, cues: DataFrame) -> DataFrame:
    """(description, cues map<word, score>) for (text_id, text): the mean cue of the text's distinct words that the model knows.

    The texts are dealt out by their id, so their words are looked up and summed where the text is and never moved.
    """
    words = texts.select("text_id", F.explode_outer(F.array_distinct(tokens(F.col("text")))).alias("source_word"))
    known = words.join(broadcast_if_small(cues.select("source_word").distinct()), "source_word", "left_semi").groupBy("text_id").agg(F.count("*").alias("known"))
    called = words.join(broadcast_if_small(cues), "source_word").groupBy("text_id", "word").agg(F.sum("weight").alias("weight")).join(known, "text_id").groupBy("text_id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", F.col("weight") * F.lit(CUE_WEIGHT) / F.col("known")))).alias("cues"))
    return texts.join(called, "text_id", "left").select(F.col("text").alias("description"), "cues")


def abstractive_summaries(descriptions: DataFrame, bigrams: DataFrame, cues: DataFrame) -> DataFrame:
    """(description, ai_summary) for every distinct non-NULL description: a sentence such as 'A dark story of revolt at sea.'

    Texts without a word that the model knows get the summary that the bigrams alone favour; a blank text gets none
    (NULL). The bigrams must be few enough for every task to hold them, which is checked.
    """
    model = [tuple(r) for r in bigrams.select("word", "next_word", "weight").limit(MODEL_ROWS + 1).collect()]
    if len(model) > MODEL_ROWS:
        raise ValueError(f"the model has over {MODEL_ROWS} bigrams")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = Decoder(model)
        for batch in batches:
            summaries = decoder.summaries(decoder.cue_matrix(batch["cues"]))
            written = [f"{s[0].upper()}{s[1:]}." if s and d.strip() else None for s, d in zip(summaries, batch["description"], strict=True)]
            yield pd.DataFrame({"description": batch["description"], "ai_summary": written})

    return text_cues(distinct_texts(descriptions), cues).mapInPandas(write, "description string, ai_summary string")
