"""Text classifier on learned subword embeddings.

Each character n-gram, word and word pair of a text is hashed to a bucket that
holds a small vector. The vectors of each feature group are averaged over the
document, the averages are summed and a softmax layer gives the class
probabilities. Vectors and output layer are learned together by stochastic
gradient descent in numpy, on a bounded sample of labelled documents.

For two classes the score is linear in the averaged vectors, so scoring needs
one number per bucket, and whole texts are scored in numpy on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from bookmart.llm.batches import add_text_columns, labelled_sample
from bookmart.llm.textblocks import Block, mix

GROUPS = 4  # three-byte and four-byte n-grams, words, word pairs


@dataclass(frozen=True)
class Settings:
    bits: int = 17
    dimensions: int = 8
    sample_rows: int = 4000
    epochs: int = 6
    least_steps: int = 1200
    batch: int = 32
    rate: float = 0.5
    seed: int = 7


def _bucket(hashes: np.ndarray, group: int, bits: int) -> np.ndarray:
    return (mix(hashes + np.uint64(group + 1)) >> np.uint64(64 - bits)).astype(np.int64)


def features(block: Block, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per feature group, the (rows, buckets) of every feature of the block.

    A word that repeats the one before it makes the same pair feature whatever the word is, so that
    stuttering is one pattern.
    """
    out = []
    data = block.data.astype(np.uint64)
    ends = np.repeat(block.offsets[1:], np.diff(block.offsets))
    row = np.repeat(np.arange(block.n), np.diff(block.offsets))
    for size in (3, 4):
        n = max(len(data) - size + 1, 0)
        grams = np.zeros(n, np.uint64)
        for k in range(size):
            grams = (grams << np.uint64(8)) | data[k:n + k]
        inside = np.arange(n) + size <= ends[:n]
        out.append((row[:n][inside], _bucket(grams[inside], size, bits)))
    words = block.words()
    hashes = block.hasher()(words.starts, words.ends)
    out.append((words.rows, _bucket(hashes, 5, bits)))
    at = words.windows(2)
    pairs = np.where(hashes[at] == hashes[at + 1], np.uint64(0), hashes[at] * np.uint64(3) + hashes[at + 1])
    return [*out, (words.rows[at], _bucket(pairs, 6, bits))]


class Classifier:
    """The trained model: one logit per bucket and a bias."""

    def __init__(self, logits: np.ndarray, bias: float, bits: int):
        self.logits, self.bias, self.bits = logits.astype(np.float32), float(bias), bits

    def score(self, block: Block) -> np.ndarray:
        total = np.full(block.n, self.bias)
        for rows, buckets in features(block, self.bits):
            total += np.bincount(rows, self.logits[buckets], block.n) / np.maximum(np.bincount(rows, minlength=block.n), 1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _sparse(block: Block, bits: int) -> dict[str, np.ndarray]:
    """Each text as its distinct buckets and their weights: 1 / group size for each occurrence."""
    keys, weights = [], []
    for rows, buckets in features(block, bits):
        keys.append((rows << bits) | buckets)
        weights.append(1 / np.maximum(np.bincount(rows, minlength=block.n), 1)[rows])
    keys, which = np.unique(np.concatenate(keys), return_inverse=True)
    weights = np.bincount(which, np.concatenate(weights), len(keys)).astype(np.float32)
    cuts = np.searchsorted(keys >> bits, np.arange(1, block.n))
    buckets = (keys & ((1 << bits) - 1)).astype(np.int32)
    return {"buckets": [b.tobytes() for b in np.split(buckets, cuts)],
            "weights": [w.tobytes() for w in np.split(weights, cuts)]}


def train(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, s: Settings) -> Classifier:
    """Stochastic gradient descent over (buckets, weights) documents."""
    rng = np.random.default_rng(s.seed)
    vectors = rng.uniform(-1, 1, (1 << s.bits, s.dimensions)).astype(np.float32) / s.dimensions
    output = np.zeros((s.dimensions, 2), np.float32)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    bias = np.log(np.array([1 - share, share], np.float32))
    per_epoch = max(1, -(-len(labels) // s.batch))
    epochs = max(s.epochs, -(-s.least_steps // per_epoch)) if len(labels) else 0
    steps, step, columns = epochs * per_epoch, 0, np.arange(s.dimensions)
    for _ in range(epochs):
        for chosen in np.split(order := rng.permutation(len(labels)), range(s.batch, len(order), s.batch)):
            rate = s.rate * (1 - step / steps)
            step += 1
            sizes = np.array([len(documents[i][0]) for i in chosen])
            buckets = np.concatenate([documents[i][0] for i in chosen])
            weights = np.concatenate([documents[i][1] for i in chosen])[:, None]
            filled = np.flatnonzero(sizes)
            hidden = np.zeros((len(chosen), s.dimensions), np.float32)
            if len(filled):
                hidden[filled] = np.add.reduceat(vectors[buckets] * weights, (np.cumsum(sizes) - sizes)[filled])
            z = hidden @ output + bias
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(chosen)), labels[chosen]] -= 1
            slope = p @ output.T
            output -= rate * hidden.T @ p / len(chosen)
            bias -= rate * p.mean(0)
            change = -rate * weights * np.repeat(slope, sizes, 0)
            np.add.at(vectors.ravel(), (buckets[:, None] * s.dimensions + columns).ravel(), change.astype(np.float32).ravel())
    return Classifier(vectors @ (output[:, 1] - output[:, 0]), bias[1] - bias[0], s.bits)


def fit(docs: DataFrame, labels: DataFrame, label: str, settings: Settings = Settings(), text: str = "text") -> Classifier:
    """Learn from at most ``settings.sample_rows`` whole labelled documents; their features are made on the executors."""
    sample = labelled_sample(docs, labels, label, settings.sample_rows, text)
    bits = settings.bits
    rows = add_text_columns(sample, "text", ["doc_id", "label"], "buckets binary, weights binary",
                            lambda: lambda block: _sparse(block, bits)).toPandas().sort_values(["doc_id", "buckets"])
    documents = [(np.frombuffer(b, np.int32), np.frombuffer(w, np.float32))
                 for b, w in zip(rows["buckets"], rows["weights"], strict=True)]
    return train(documents, rows["label"].to_numpy(int), settings)


def classify(docs: DataFrame, model: Classifier, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all but the text), then ``score`` (double): the probability of label 1.

    A null or empty text gets the score of the label's share in training. Rows are scored one by one; an
    empty table gives an empty result. A kept column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number per bucket: a fixed size
    keep = keep if keep is not None else [c for c in docs.columns if c != text]
    return add_text_columns(docs, text, keep, "score double", lambda: lambda block: {"score": shared.value.score(block)})
