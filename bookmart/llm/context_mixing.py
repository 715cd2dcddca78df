"""Text likelihood by logistic mixing of hashed-context bit predictors.

A text is read as its lower-cased words, one blank between them, and an end. Every
byte is spelled in a few bits, fewer for common bytes, and predicted bit by bit. Each
predictor looks the bit up under a hash of what stands before it: the last few bytes,
whatever words they belong to, or the current word so far. What a predictor
says about counts such as "three ones, no zero" is what followed such counts in the
training texts. The opinions, as log-odds, are added with weights chosen by a gate: how
often the current word has gone this way before. After every few bytes a text's
weights move towards what would have predicted them better, so the model adapts to each
text as it goes. The product over all bits is the probability of the text and its end.

All statistics are counted over every byte of every training text.

A plain word-count score is given next to it. It needs the count of each text's
distinct words, which are joined with the table of words; only the most common
words, a fixed number, are sent to the tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookmart.llm.textblocks import IS_SPACE, LOWER, Block, blocks
from bookmart.session import checkpoint_root

WORD = 0  # the context of the current word so far
CONTEXTS = (2, 3, 4, 6, WORD)  # bytes of context of each predictor
BITS = 21  # of each predictor's table
GATES = (1, 16)  # a gate opens when the word has gone this way so often
# What a text starts with, by gate: new words lean on short contexts, common ones on long ones.
WEIGHTS = np.array([[.4, .4, .4, .2, .3], [.3, .3, .4, .3, .3], [.1, .2, .4, .4, .2]], np.float32)
STEP, RATE = 256, 0.002  # bits between two changes of a text's weights; how far they move
FEW = 40  # counts below this are judged by what followed equal counts
SCALE = 12.7  # log-odds up to 10 are kept as whole numbers up to 127
BLANK, END = 0x20, 0xFF  # the end closes each text; no UTF-8 text holds this byte
WINDOW = 1 << 19  # bytes looked up at once
TOGETHER = 256  # texts whose weights move in one call
PIECES = 64  # a table is summed in so many parts
COMMON_WORDS = 1_000_000  # words with at least this part of all tokens; there can be no more of them

_LAST = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)  # masks of the last k bytes


class Spelling:
    """A prefix code of bytes: byte b has the bits ``bit[first[b]:first[b] + size[b]]``, each with a code for those before it."""

    def __init__(self, frequency: np.ndarray):
        heap = [(int(n) + 1, b, [b]) for b, n in enumerate(frequency)]
        heapq.heapify(heap)
        spelled = [""] * 256
        for number in range(256, 511):
            (n, _, zero), (m, _, one) = heapq.heappop(heap), heapq.heappop(heap)
            for b in zero:
                spelled[b] = "0" + spelled[b]
            for b in one:
                spelled[b] = "1" + spelled[b]
            heapq.heappush(heap, (n + m, number, zero + one))
        self.size = np.array([len(s) for s in spelled])
        self.first = np.cumsum(self.size) - self.size
        self.bit = np.array([int(c) for s in spelled for c in s], np.int8)
        # Up to four bits in a row differ in the last four bits of their slots only, so that their counts lie side by side.
        before = [(s[:k // 4 * 4], int("1" + s[k // 4 * 4:k], 2)) for s in spelled for k in range(len(s))]
        lines = {start: k for k, start in enumerate(dict.fromkeys(start for start, _ in before))}
        line = np.random.default_rng(11).permutation(1 << BITS - 4)
        self.known = np.array([line[lines[start]] << 4 | rest for start, rest in before])


def symbols(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased words of all texts, with a blank between two words and ``END`` after each text; and each text's length."""
    data = np.insert(LOWER[block.data], block.offsets[1:], END)
    space = IS_SPACE[data]
    data[space] = BLANK
    keep = ~space
    keep[1:] |= ~space[:-1] & (data[:-1] != END)
    data = data[keep]
    keep = np.append((data[:-1] != BLANK) | (data[1:] != END), True)[:len(data)]
    data = data[keep]
    return data, np.diff(np.flatnonzero(data == END), prepend=-1)


def contexts(data: np.ndarray, lo: int, hi: int) -> Iterator[np.ndarray]:
    """Per predictor, the hashed context of the bytes lo .. hi - 1; contexts end at the start of the text."""
    skip = min(lo, 8)
    near = data[lo - skip:hi]
    at = np.arange(len(near))
    # The eight bytes before each place, read as one number whose lowest byte is the last of them.
    past = np.ndarray(len(near), ">u8", np.concatenate([np.zeros(8, np.uint8), near]), strides=(1,)).astype(np.uint64)

    def since(mark: np.ndarray) -> np.ndarray:
        start = np.zeros(len(near), np.int64)
        start[1:] = np.where(mark[:-1], at[1:], 0)
        return _LAST[np.minimum(at - np.maximum.accumulate(start), 8)]

    ended = near == END
    past &= since(ended)
    word = past & since(ended | (near == BLANK))
    for k, length in enumerate(CONTEXTS):
        context = (word if length == WORD else past & _LAST[length])[skip:]
        context = ((context ^ context >> np.uint64(29)) + np.uint64(k + 1)) * np.uint64(0x9E3779B97F4A7C15)
        yield (context >> np.uint64(64 - BITS)).view(np.int64)


def opinions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per slot of each predictor (zeros seen, ones seen), its scaled log-odds; and the gate of each slot of the last one."""
    out = np.empty(counts.shape[:2], np.int8)
    n = np.arange(FEW)
    plain = np.log((n + 0.3) / (n[:, None] + 0.3))
    for k, seen in enumerate(counts):
        zero, one = seen.T.astype(np.int64)
        few = (zero < FEW) & (one < FEW)
        slots = np.bincount(zero[few] * FEW + one[few], minlength=FEW * FEW).reshape(FEW, FEW)
        # A slot of (z, o + 1) met a one o + 1 times when its other counts were (z, o); likewise for zeros.
        ones, zeros = np.zeros((2, FEW, FEW))
        ones[:, :-1], zeros[:-1] = slots[:, 1:] * n[1:], slots[1:] * n[1:, None]
        p = 1 / (1 + np.exp(-plain))
        judged = np.log((ones + 4 * p) / (zeros + 4 * (1 - p)))
        judged[-1], judged[:, -1] = plain[-1], plain[:, -1]
        value = np.log((one + 0.3) / (zero + 0.3))
        value[few] = judged[zero[few], one[few]]
        out[k] = np.rint(value.clip(-10, 10) * SCALE)
    return out, np.searchsorted(GATES, counts[-1].sum(1, dtype=np.int64), "right").astype(np.int8)


class Mixer:
    """Reads texts with trained predictors."""

    def __init__(self, spelling: Spelling, opinion: np.ndarray, gate: np.ndarray):
        self.spelling, self.opinion, self.gate = spelling, opinion, gate

    def read(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Per text of the block: the log10 probability of its words and end, and its length in bytes as read."""
        data, size = symbols(block)
        ends, total, row = np.cumsum(size), np.zeros(block.n), 0
        while row < block.n:
            lo = ends[row] - size[row]
            last = max(row + 1, int(np.searchsorted(ends, lo + WINDOW, "right")))
            weights = np.tile(WEIGHTS, (last - row, 1, 1))
            if last > row + 1:
                total[row:last] = self._advance(data, lo, size[row:last], weights)
            else:  # a long text is read in parts
                for a in range(lo, ends[row], WINDOW):
                    total[row] += self._advance(data, a, np.array([min(WINDOW, ends[row] - a)]), weights)[0]
            row = last
        return total, size

    def _advance(self, data: np.ndarray, lo: int, size: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Log10 probabilities of adjoining stretches of the data from ``lo`` on, one per text; moves the texts' weights."""
        code, part = self.spelling, data[lo:lo + size.sum()]
        ends = np.cumsum(size)
        # Each text's bits are filled up to whole steps by repeats of its last byte's, which then count for nothing.
        length = code.size[part]
        bits = np.add.reduceat(length, ends - size)
        spare = -bits % STEP
        length[ends - 1] += spare
        owner = np.repeat(np.arange(len(part)), length)  # the byte of each bit
        number = np.arange(len(owner)) + (code.first[part] - np.cumsum(length) + length).take(owner)
        filler = np.repeat(np.cumsum(bits + spare) - np.cumsum(spare), spare) + np.arange(spare.sum())
        number[filler] = 0
        known, sign = code.known.take(number), (2 * code.bit - 1).take(number)
        sign[filler] = 0
        sign = sign.reshape(-1, STEP)
        x = np.empty((len(sign), len(CONTEXTS), STEP), np.int8)
        for k, context in enumerate(contexts(data, lo, lo + len(part))):
            slots = context.take(owner)
            slots ^= known
            x[:, k] = self.opinion[k].take(slots).reshape(-1, STEP)
        gate = self.gate.take(slots).reshape(-1, STEP)
        # All texts advance together, the longest first, so that those still going are the first ones.
        steps = (bits + spare) // STEP
        order = np.argsort(-steps, kind="stable")
        first, own, cost = (np.cumsum(steps) - steps)[order], weights[order], np.zeros(len(size))
        gates = np.arange(len(WEIGHTS), dtype=np.int8)[:, None]
        going = np.searchsorted(-steps[order], -np.arange(steps.max()), "left")
        for step, n in enumerate(going):
            for a in range(0, n, TOGETHER):
                some = slice(a, min(n, a + TOGETHER))
                at = first[some] + step
                opinion, truth = x[at].astype(np.float32), sign[at].astype(np.float32)
                chosen = (gate[at][:, None] == gates).astype(np.float32)
                z = own[some] @ opinion
                z *= chosen
                z = z.sum(1) * truth
                z *= np.float32(-1 / SCALE)
                odds = np.exp(np.clip(z, -15, 15, out=z), out=z) + 1  # against the true bit, plus one
                cost[some] += np.log(odds).sum(1, dtype=np.float64)
                error = truth * (z / odds)
                chosen *= error[:, None]
                own[some] += np.float32(RATE / SCALE) * (chosen @ opinion.transpose(0, 2, 1))
        weights[order] = own
        total = np.empty(len(size))
        total[order] = cost
        return (spare * np.log(2) - total) / np.log(10)


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(byte, count) of a task's texts, with the end of each."""
    total = np.zeros(256, np.int64)
    for batch in batches:
        for block in blocks(batch.column(0)):
            total += np.bincount(LOWER[block.data], minlength=256)
            total[END] += block.n
    yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int64()), pa.array(total)], names=["byte", "n"])


def add_counts(counts: np.ndarray, spelling: Spelling, block: Block) -> None:
    """Add the bits of all texts of a block to the counts (predictor, slot, bit)."""
    data, _ = symbols(block)
    for lo in range(0, len(data), 2 * WINDOW):
        hi = min(lo + 2 * WINDOW, len(data))
        for k, context in enumerate(contexts(data, lo, hi)):
            # Equal bytes in equal contexts are counted first, then added once.
            pairs = context.astype(np.int32) << 8 | data[lo:hi]
            pairs.sort()
            new = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
            times, pairs = np.diff(np.append(new, len(pairs))), pairs[new]
            byte = pairs & 255
            length = spelling.size[byte]
            owner = np.repeat(np.arange(len(pairs)), length)  # the pair of each bit
            number = np.arange(len(owner)) + (spelling.first[byte] - np.cumsum(length) + length).take(owner)
            slots = (pairs >> 8).take(owner) ^ spelling.known.take(number)
            np.add.at(counts[k].reshape(-1), slots << 1 | spelling.bit.take(number), times.astype(np.uint32).take(owner))


def _context_counts(spelling: Spelling) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's table of bits seen per slot, in pieces that can be summed apart."""
        counts = np.zeros((len(CONTEXTS), 1 << BITS, 2), np.uint32)
        for batch in batches:
            for block in blocks(batch.column(0)):
                add_counts(counts, spelling, block)
        for number, piece in enumerate(np.split(counts.reshape(-1), PIECES)):
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([piece.tobytes()])], names=["piece", "counts"])
    return run


def _sum_pieces(table: pa.Table) -> pa.Table:
    """The sum of one piece over all tasks; a pair of counts too large for 16 bits is scaled down together."""
    total = sum(np.frombuffer(c.as_buffer(), np.uint32).astype(np.float64) for c in table.column("counts")).reshape(-1, 2)
    total /= np.maximum(total.max(1, keepdims=True) / 65535, 1)
    return pa.table({"piece": table.column("piece")[:1], "counts": pa.array([np.ceil(total).astype(np.uint16).tobytes()])})


def train_mixer(texts: DataFrame, frequency: np.ndarray) -> tuple[Spelling, np.ndarray, np.ndarray]:
    """What ``Mixer`` takes, learned from every byte of all texts (one column); ``frequency`` is that of each byte."""
    spelling = Spelling(frequency)
    # A task's table has a fixed size, so as many tasks as there are cores keep what is summed small.
    rows = (texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
            .mapInArrow(_context_counts(spelling), "piece long, counts binary")
            .groupBy("piece").applyInArrow(_sum_pieces, "piece long, counts binary").collect())
    counts = np.zeros((len(CONTEXTS), 1 << BITS, 2), np.uint16)
    for r in rows:
        np.split(counts.reshape(-1), PIECES)[r.piece][:] = np.frombuffer(r.counts, np.uint16)
    return spelling, *opinions(counts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, count) of the distinct words of each block."""
    for batch in batches:
        for block in blocks(batch.column(0)):
            words = block.words()
            keys, counts = np.unique(block.hasher(lower=True)(words.starts, words.ends), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])


def word_score(times: np.ndarray, n: np.ndarray, tokens: int, types: int) -> np.ndarray:
    """Per (text, word): its part of the log10 score by word counts."""
    return times * np.log10((n + 1) / (tokens + types + 1))


def _document_scores(shared, counted) -> Callable:
    """Rows (row, doc_id, key, times, length, known, base, score, size): one per rare word of a text, and one for all the rest.

    The latter has ``times`` 0, the text's score, sums over the common words and the text's end, and its own number as key.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Mixer(*shared.value)
        common, n, tokens, types, texts = counted.value
        for batch in batches:
            for block in blocks(batch.column(2)):
                words = block.words()
                keys = block.hasher(lower=True)(words.starts, words.ends)
                order = np.lexsort((keys, words.rows))
                keys, rows = keys[order], words.rows[order]
                new = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1]))[:len(keys)])
                times = np.diff(np.append(new, len(keys)))
                keys, rows = keys[new], rows[new]
                known, at = np.zeros(len(keys), bool), np.zeros(len(keys), int)
                if len(common):
                    at = np.minimum(np.searchsorted(common, keys), len(common) - 1)
                    known = common[at] == keys
                base = word_score(times[known], n[at[known]], tokens, types)
                length = np.bincount(words.rows, minlength=block.n) + 1
                sums = [np.bincount(rows[known], v, block.n) for v in (times[known], base)]
                number, ids = batch.column(0).slice(block.first, block.n), batch.column(1).slice(block.first, block.n)
                zero = pa.array(np.zeros(block.n, np.int64))
                names = ["row", "doc_id", "key", "times", "length", "known", "base", "score", "size"]
                score, size = model.read(block)
                yield pa.RecordBatch.from_arrays(
                    [number, ids, number, zero, pa.array(length), pa.array(sums[0].astype(np.int64) + (texts > 0)),
                     pa.array(sums[1] + word_score(1, texts, tokens, types)), pa.array(score), pa.array(size)], names=names)
                rare = np.flatnonzero(~known)
                zero, none = pa.array(np.zeros(len(rare), np.int64)), pa.array(np.zeros(len(rare)))
                yield pa.RecordBatch.from_arrays(
                    [number.take(pa.array(rows[rare])), pa.nulls(len(rare), ids.type), pa.array(keys[rare].view(np.int64)),
                     pa.array(times[rare]), zero, zero, none, none, zero], names=names)
    return run


def text_likelihood(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score and bits_per_byte.

    ``training`` says which rows to learn from; null counts as no. ``score`` is the log10 probability of the text's
    lower-cased words in their order, and ``bits_per_byte`` its cost; ``base_score`` is that of word counts with one
    added to each. A null or empty text is its end alone. Repeated rows are scored each on its own. Without a
    training text every bit is as likely as not; an empty table gives an empty result. Only the id and the text are read.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    learned = docs.where(F.coalesce(training, F.lit(False))).select(docs[text].alias("text"))
    words = learned.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).checkpoint()
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("types")).first()
    frequency = np.zeros(256, np.int64)
    for r in learned.mapInArrow(_count_bytes, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        frequency[r.byte] = r.n
    texts = int(frequency[END])
    tokens, types = total.n + texts, total.types + (texts > 0)
    top = words.where(F.col("n") * COMMON_WORDS >= max(tokens, 1)).toPandas()
    keys = top["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    common = spark.sparkContext.broadcast((keys[order], top["n"].to_numpy()[order], tokens, types, texts))
    model = spark.sparkContext.broadcast(train_mixer(learned, frequency))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", docs[text].alias("text"))
    parts = rows.mapInArrow(_document_scores(model, common),
                            "row long, doc_id long, key long, times long, length long, known long, base double, score double, size long")
    n, rare = F.coalesce("n", F.lit(0)), F.col("times") > 0
    return (parts.join(words, "key", "left")
            .groupBy("row").agg(
                F.max("doc_id").alias("doc_id"), F.sum("length").alias("n_tokens"),
                F.sum(F.when(rare, F.when(n > 0, F.col("times")).otherwise(0)).otherwise(F.col("known"))).alias("n_known"),
                F.sum(F.when(rare, F.col("times") * F.log10((n + 1) / F.lit(float(tokens + types + 1)))).otherwise(F.col("base"))).alias("base_score"),
                F.sum("score").alias("score"), F.sum("size").alias("size"))
            .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score",
                    (F.col("score") / F.col("size") * F.lit(-float(np.log2(10)))).alias("bits_per_byte")))
