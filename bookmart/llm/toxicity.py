"""Toxicity scores from gradient-boosted trees over dense features.

The lexicon is learned: words and word beginnings that mark toxic training
documents, each weighted by its log-odds. A text's features are the densities
of these entries, their nearness to second-person words, and its rates of
capitals, punctuation and obfuscated spellings. The trees' margins become
probabilities through an isotonic fit.

Training documents take their lexicon features from the other half of the
sample, so the trees see such features as they will be on new texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookmart.llm.batches import add_text_columns, labelled_sample
from bookmart.llm.boosting import BoostedTrees, Isotonic
from bookmart.llm.textblocks import IS_CHAR, Block, Words, mix

# Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = ("you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch "
                 "euer tú ti usted ustedes vosotros vuestro").split()
PREFIXES = (4, 5, 6, 8)  # bytes of a word's beginning; 0 stands for the whole word
NEAR = 5  # words


@dataclass(frozen=True)
class Settings:
    sample_rows: int = 20_000
    lexicon_size: int = 4096
    min_documents: int = 4
    min_log_odds: float = 3.0


def _table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


UPPER, DIGIT = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("0123456789")
LETTER = UPPER | _table("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 0x80)
MARKS, SHOUT = _table(".,;:!?'\"()-"), _table("!?")
NOISE = _table("#*$%&@|<>0123456789_~^+=")


def word_keys(block: Block, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """(word indices, keys) for each prefix length, and for whole words."""
    hasher = block.hasher(lower=True)
    out = []
    for size in (*PREFIXES, 0):
        at = np.flatnonzero(words.ends - words.starts >= max(size, 3))
        ends = words.starts[at] + size if size else words.ends[at]
        out.append((at, mix(hasher(words.starts[at], ends) + np.uint64(size))))
    return out


def _address_keys() -> np.ndarray:
    import pyarrow as pa

    from bookmart.llm.textblocks import blocks

    block = next(blocks(pa.array(SECOND_PERSON)))
    words = block.words()
    return np.sort(block.hasher(lower=True)(words.starts, words.ends))


def _within(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(is in the sorted table, place there)."""
    if not len(table):
        return np.zeros(len(keys), bool), np.zeros(len(keys), int)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, at


class Features:
    """Dense features of texts under a lexicon of sorted keys and their weights."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.weights, self.address = keys[order], weights[order], _address_keys()

    def __call__(self, block: Block) -> np.ndarray:
        n, words = block.n, block.words()
        count = np.bincount(words.rows, minlength=n)
        per_word = 1 / np.maximum(count, 1)
        weight = np.zeros(len(words.rows))
        for at, keys in word_keys(block, words):
            known, place = _within(keys, self.keys)
            np.maximum.at(weight, at[known], self.weights[place[known]])
        hit = np.flatnonzero(weight)
        rows = words.rows[hit]
        hits, summed = np.bincount(rows, minlength=n), np.bincount(rows, weight[hit], n)
        strongest = np.zeros(n)
        np.maximum.at(strongest, rows, weight[hit])
        address, _ = _within(block.hasher(lower=True)(words.starts, words.ends), self.address)
        before = np.concatenate([[0], np.cumsum(address)])
        near = before[np.minimum(hit + NEAR + 1, len(address))] > before[np.maximum(hit - NEAR, 0)]
        noisy = [np.concatenate([[0], np.cumsum(t[block.data])]) for t in (LETTER, NOISE)]
        inside = [c[words.ends] > c[words.starts] for c in noisy]
        chars = np.maximum(block.count(IS_CHAR), 1)
        return np.stack([
            hits, hits * per_word, summed, summed * per_word, strongest, np.bincount(rows[near], minlength=n),
            np.bincount(words.rows[address], minlength=n) * per_word, block.count(UPPER) / chars, block.count(MARKS) / chars,
            block.count(SHOUT) / chars, np.bincount(words.rows[inside[0] & inside[1]], minlength=n) * per_word,
            block.count(DIGIT) / chars, np.log1p(count)], 1)


class Scorer:
    def __init__(self, features: Features, trees: BoostedTrees, calibration: Isotonic):
        self.features, self.trees, self.calibration = features, trees, calibration

    def score(self, block: Block) -> np.ndarray:
        return self.calibration(self.trees.margin(self.features(block)))


def _key_counts(block: Block, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a block and, per key, in how many texts of each of four groups they stand."""
    words = block.words()
    pairs = np.concatenate([np.stack([keys, words.rows[at].astype(np.uint64)], 1) for at, keys in word_keys(block, words)])
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    pairs = pairs[order]
    new = np.ones(len(pairs), bool)
    new[1:] = (pairs[1:] != pairs[:-1]).any(1)
    pairs = pairs[new]
    keys, which = np.unique(pairs[:, 0], return_inverse=True)
    counts = np.bincount(which * 4 + group[pairs[:, 1].astype(int)], minlength=4 * len(keys)).reshape(-1, 4)
    return keys, counts


def learn_lexicon(sample: DataFrame, s: Settings) -> tuple[np.ndarray, np.ndarray]:
    """(keys, log-odds by half 0, by half 1 and by both) of the strongest marks of toxic texts.

    Document counts are summed per block, then per key over all blocks.
    """
    import pyarrow as pa

    from bookmart.llm.textblocks import blocks

    def count(batches):
        for batch in batches:
            groups = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                keys, counts = _key_counts(block, groups[block.first:block.first + block.n])
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *[pa.array(c) for c in counts.T]],
                                                 names=["key", "c0", "c1", "c2", "c3"])

    grouped = sample.select((F.col("label") + 2 * F.col("half")).alias("g"), "text")
    totals = {r.g: r["count"] for r in grouped.groupBy("g").count().collect()}
    n = [totals.get(g, 0) for g in range(4)]
    sums = grouped.mapInArrow(count, "key long, c0 long, c1 long, c2 long, c3 long").groupBy("key").agg(
        *[F.sum(f"c{g}").alias(f"c{g}") for g in range(4)])

    def odds(positive, negative, n_positive: int, n_negative: int):
        return F.log((positive + 0.5) / (n_positive + 1.0)) - F.log((negative + 0.5) / (n_negative + 1.0))

    c = [F.col(f"c{g}") for g in range(4)]
    both = odds(c[1] + c[3], c[0] + c[2], n[1] + n[3], n[0] + n[2])
    best = (sums.where(c[1] + c[3] >= s.min_documents).select(
        "key", odds(c[1], c[0], n[1], n[0]).alias("first"), odds(c[3], c[2], n[3], n[2]).alias("second"), both.alias("both"),
        F.when(c[1] >= s.min_documents / 2, 1).otherwise(0).alias("in_first"),
        F.when(c[3] >= s.min_documents / 2, 1).otherwise(0).alias("in_second"),
        (both * F.sqrt(c[1] + c[3])).alias("strength"))
        .where(F.col("both") >= s.min_log_odds).orderBy(F.desc("strength"), "key").limit(s.lexicon_size).collect())
    keys = np.array([r.key for r in best], np.int64).view(np.uint64)
    weights = np.array([[r.first * r.in_first, r.second * r.in_second, r.both] for r in best]).reshape(-1, 3)
    return keys, np.where(weights >= s.min_log_odds, weights, 0)


def fit(docs: DataFrame, labels: DataFrame, label: str, settings: Settings = Settings(), text: str = "text") -> Scorer:
    """Learn from at most ``settings.sample_rows`` whole labelled documents."""
    sample = labelled_sample(docs, labels, label, settings.sample_rows, text).withColumn(
        "half", F.pmod(F.xxhash64(F.col("doc_id"), F.lit("half")), F.lit(2)).cast("int"))
    keys, weights = learn_lexicon(sample, settings)
    lexicons = [Features(keys[weights[:, i] > 0], weights[weights[:, i] > 0, i]) for i in range(3)]

    def measured(lexicon: Features):
        return lambda: lambda block: {"x": list(lexicon(block))}

    data = []
    for half in (0, 1):  # each half is described by the lexicon of the other
        rows = add_text_columns(sample.where(F.col("half") == half), "text", ["doc_id", "label"], "x array<double>",
                                measured(lexicons[1 - half])).toPandas().sort_values("doc_id")
        data.append((rows["x"].tolist(), rows["label"].to_numpy(float)))
    width = max((len(x) for rows, _ in data for x in rows), default=1)
    data = [(np.array(x, float).reshape(-1, width), y) for x, y in data]
    held_out = [BoostedTrees().fit(*data[1 - i]).margin(data[i][0]) for i in (0, 1)]
    calibration = Isotonic(np.concatenate(held_out), np.concatenate([y for _, y in data]))
    trees = BoostedTrees().fit(np.concatenate([x for x, _ in data]), np.concatenate([y for _, y in data]))
    return Scorer(lexicons[2], trees, calibration)


def score_toxicity(docs: DataFrame, model: Scorer, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all but the text), then ``score`` (double): the probability of a toxic text.

    A null or empty text is scored by its all-zero features. Rows are scored one by one; an empty table gives
    an empty result. A kept column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # lexicon and trees have a bounded size
    keep = keep if keep is not None else [c for c in docs.columns if c != text]
    return add_text_columns(docs, text, keep, "score double", lambda: lambda block: {"score": shared.value.score(block)})
