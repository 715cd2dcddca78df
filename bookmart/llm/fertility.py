"""Quality rules from tokenizer fertility.

A public vocabulary breaks ordinary writing into few, varied pieces. Shouting,
symbol noise and stuttering show up as short pieces, as bytes outside the
vocabulary or as a token distribution with little entropy. Each text is
measured on all its words and compared with the bands of its main script.

The tokenizer sees each distinct word of a block once; its words never span
white space, so this equals encoding the text word by word. No step shuffles.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from bookmart.llm.batches import add_text_columns
from bookmart.llm.textblocks import IS_CHAR, Block, mix, window_hash

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class Band:
    """What a script's ordinary texts keep to.

    Token entropy rises with length, so its floor is a line through (log2 of the token count, bits) points.
    Texts shorter than the first point are not judged by entropy.
    """

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    entropy_floor: tuple[tuple[float, float], ...]


# Measured with a 32k-piece vocabulary; scripts other than Latin break into characters and bytes more often.
BANDS = {
    "latin": Band(1.1, 9.0, 0.05, ((6, 4.3), (7, 5.2), (8, 5.75), (9, 6.08), (10, 6.28), (11, 6.38), (12, 6.42))),
    "other": Band(0.3, 9.0, 0.60, ((6, 3.0), (8, 4.0), (12, 5.0))),
}

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_tokens long, chars_per_token double, byte_share double, token_entropy double, script string, "
          "base_failed boolean, kept boolean")


class PieceCounter:
    """Pieces of words under a sentencepiece vocabulary, loaded once per worker."""

    _models: dict[str, PieceCounter] = {}

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])

    @classmethod
    def of(cls, key: str, model: bytes) -> PieceCounter:
        if key not in cls._models:
            cls._models[key] = cls(model)
        return cls._models[key]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(piece ids of all words in a row, number of pieces of each word)."""
        ids = self.model.encode(words, num_threads=1)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for word in ids for i in word), np.int64, int(sizes.sum())), sizes


def repeated_window_words(hashes: np.ndarray, words, k: int, n: int) -> np.ndarray:
    """Per text, the words that lie in a k-word window found twice or more in that text."""
    at = words.windows(k)
    keys = window_hash(hashes, at, tuple(range(k))) ^ mix(words.rows[at].astype(np.uint64))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(n, np.int64)
    found = at[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
    edge = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edge, found, 1)
    np.add.at(edge, found + k, -1)
    return np.bincount(words.rows[np.cumsum(edge[:-1]) > 0], minlength=n)


def repeated_lines(block: Block, words) -> np.ndarray:
    """Per text, its lines that hold a word and equal an earlier line."""
    size = len(block.data)
    breaks = np.flatnonzero(block.data == 10)
    starts = np.union1d(block.offsets[:-1], breaks + 1)
    starts = starts[starts < size]
    if not len(starts):
        return np.zeros(block.n, np.int64)
    ends = np.append(starts[1:], size)
    ends = ends - ((block.data[ends - 1] == 10) & (ends > starts))
    has_word = np.diff(np.searchsorted(words.starts, np.append(starts, size))) > 0
    starts, ends = starts[has_word], ends[has_word]
    rows = block.rows_of(starts)
    keys = block.hasher()(starts, ends) ^ mix(rows.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(rows, minlength=block.n) - np.bincount(rows[first], minlength=block.n)


def measure(block: Block, pieces: PieceCounter) -> dict[str, np.ndarray]:
    """All measures of a block's texts, as one array per column."""
    n, words = block.n, block.words()
    hashes = block.hasher()(words.starts, words.ends)
    chars_before = np.concatenate([[0], np.cumsum(IS_CHAR[block.data])])
    word_chars = chars_before[words.ends] - chars_before[words.starts]

    def sums(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.rows, values, n).astype(np.int64)

    distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    ids, sizes = pieces.encode([block.text(a, b).decode("utf-8", "replace")
                                for a, b in zip(words.starts[first], words.ends[first], strict=True)])
    offset = np.cumsum(sizes) - sizes
    byte_pieces = np.bincount(np.repeat(np.arange(len(sizes)), sizes), pieces.is_byte[ids], len(sizes))
    n_tokens, n_bytes = sums(sizes[which]), sums(byte_pieces[which])
    # Every token of the block as (text, piece), counted for the entropy.
    per_word = sizes[which]
    inner = np.arange(per_word.sum()) - np.repeat(np.cumsum(per_word) - per_word, per_word)
    tokens = ids[np.repeat(offset[which], per_word) + inner]
    keys, counts = np.unique(np.repeat(words.rows, per_word) * len(pieces.is_byte) + tokens, return_counts=True)
    total = np.maximum(n_tokens, 1)
    entropy = np.log2(total) - np.bincount(keys // len(pieces.is_byte), counts * np.log2(counts), n) / total
    letters = block.count(np.arange(256) >= 0x80)
    return {
        "n_words": np.bincount(words.rows, minlength=n), "word_chars": sums(word_chars),
        "n_symbols": block.count(SYMBOLS), "n_dup_lines": repeated_lines(block, words),
        "n_repeat_words": repeated_window_words(hashes, words, 5, n), "n_tokens": n_tokens,
        "chars_per_token": sums(word_chars) / total, "byte_share": n_bytes / total,
        "token_entropy": entropy,
        "script": np.where(letters > 0.6 * np.diff(block.offsets), "other", "latin"),
    }


def judge(m: dict[str, np.ndarray], bands: dict[str, Band]) -> dict[str, np.ndarray]:
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    good = np.zeros(len(failed), bool)
    length = np.log2(np.maximum(m["n_tokens"], 1))
    for script, band in bands.items():
        at, floor = zip(*band.entropy_floor, strict=True)
        good |= ((m["script"] == script)
                 & (m["chars_per_token"] >= band.min_chars_per_token)
                 & (m["chars_per_token"] <= band.max_chars_per_token)
                 & (m["byte_share"] <= band.max_byte_share)
                 & ((m["token_entropy"] >= np.interp(length, at, floor)) | (length < at[0])))
    return m | {"base_failed": failed, "kept": ~failed & good}


def fertility_rules(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None,
                    bands: dict[str, Band] | None = None) -> DataFrame:
    """The columns ``keep`` of each row (default: all but the text), then its measures and verdict.

    ``vocabulary`` is the path of a sentencepiece model; the driver reads it and sends it with the tasks.
    A null or empty text has no words, zero measures and fails the base rules. Rows are judged one by one, so
    repeated rows and ties need no rule; an empty table gives an empty result. Measures replace columns of
    ``keep`` that have the same name.
    """
    bands = bands or BANDS
    keep = keep if keep is not None else [c for c in docs.columns if c != text]
    with open(vocabulary, "rb") as f:
        model = f.read()
    key = f"{os.path.basename(vocabulary)}:{len(model)}"

    def start():
        pieces = PieceCounter.of(key, model)
        return lambda block: judge(measure(block, pieces), bands)

    return add_text_columns(docs, text, keep, SCHEMA, start)
