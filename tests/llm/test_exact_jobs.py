"""Jobs with an exact answer against brute force; all texts and credentials are made up for the tests."""

from __future__ import annotations

import os
import random
import time
from collections import Counter

import numpy as np
import pytest

from bookmart.llm import context_mixing, credentials, decontamination, fertility, near_duplicates, packing, pseudonyms, repeats, textblocks, toxicity
from bookmart.llm.cutting_stock import solve
from bookmart.llm.run_index import RunIndex

SCHEMA = "doc_id long, text string, spans string, score double"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeiounstr") for _ in range(rng.randint(1, 8)))
    base = [" ".join(word() for _ in range(rng.randint(30, 160))) for _ in range(12)]
    rows: list[str | None] = [None, "", " \n ", "one", "Two words", "é ü 漢字 " * 12, "ab " * 200, "x" * 3000, *base, base[0], base[0].upper()]
    for text in base[:6]:
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        rows += [" ".join(words), text[:len(text) // 2] + " " + base[7]]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Two columns have names that the jobs also make.
    return spark.createDataFrame([(i, t, "own", 1.0) for i, t in texts.items()], SCHEMA).repartition(3).cache()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = [x.lower() for x in words_of(text)]
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("group_bytes", [repeats.GROUP_BYTES, 300])
def test_repeated_passages_equal_a_scan_of_all_strings(docs, texts, group_bytes):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            gone[k:k + 100] |= data[k:k + 100] in seen
            seen.add(data[k:k + 100])
        expected[i] = (int(gone.sum()), int((np.diff(np.append(0, gone)) == 1).sum()) if len(data) else 0,
                       bytes(np.frombuffer(data, np.uint8)[~gone]))
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs, group_bytes=group_bytes).collect()} == expected


def test_repeated_passages_of_odd_rows(spark, texts):
    passage = texts[8][:150]
    rows = [(1, passage), (1, passage), (None, passage), (2, "new " + passage), (3, None)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # Equal rows are one document, and a row without an id stays whole.
    assert sorted((r.doc_id or 0, r.n_removed, bytes(r.kept)) for r in found) == [
        (0, 0, passage.encode()), (1, 0, passage.encode()), (1, 0, passage.encode()), (2, 150, b"new "), (3, 0, b"")]


def test_run_index_matches_neighbouring_suffixes():
    rng = np.random.default_rng(3)
    data = b"\x00".join([bytes(rng.integers(97, 99, 60, np.uint8))] * 3 + [b"abab" * 20]) + b"\x00"
    index = RunIndex(np.frombuffer(data, np.uint8))
    assert [data[i:] for i in index.order] == sorted(data[i:] for i in range(len(data)))
    for found, a, b in zip(index.matches()[1:], index.order[1:], index.order[:-1], strict=True):
        assert found == len(os.path.commonprefix([data[a:], data[b:]]))


def test_base_likelihood_equals_word_counts(docs, texts):
    from pyspark.sql import functions as F

    learned = {i for i in texts if i % 3}
    counts = Counter(w for i in learned for w in [*(x.lower() for x in words_of(texts[i])), None])
    total = sum(counts.values())
    for r in context_mixing.text_likelihood(docs, F.col("doc_id") % 3 != 0).collect():
        tokens = [*(x.lower() for x in words_of(texts[r.doc_id])), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens))
        assert np.isfinite(r.score) and r.score < 0


def test_likelihood_equals_a_bit_by_bit_reading(texts):
    import pyarrow as pa

    from bookmart.llm.textblocks import blocks

    m = context_mixing
    column = pa.array(texts.values())
    [block] = blocks(column)
    spelling = m.Spelling(np.bincount(block.data, minlength=256))
    counts = np.zeros((len(m.CONTEXTS), 1 << m.BITS, 2), np.uint32)
    m.add_counts(counts, spelling, block)
    model = m.Mixer(spelling, *m.opinions(counts))
    scores, sizes = model.read(block)

    seen = np.zeros_like(counts)
    for text, score, size in zip(texts.values(), scores, sizes, strict=True):
        data = b" ".join(words_of(text)).lower() + b"\xff"
        assert size == len(data)
        weights, steps, total = m.WEIGHTS.astype(float), np.zeros(m.WEIGHTS.shape), 0.0
        n = 0
        for i, byte in enumerate(data):
            word = data[:i].rpartition(b" ")[2]
            slots = []
            for k, length in enumerate(m.CONTEXTS):
                past = int.from_bytes((word[-8:] if length == m.WORD else data[max(i - length, 0):i]), "big")
                slots.append((((past ^ past >> 29) + k + 1) * 0x9E3779B97F4A7C15 % 2**64) >> 64 - m.BITS)
            for at in range(spelling.first[byte], spelling.first[byte] + spelling.size[byte]):
                bit, here = spelling.bit[at], [s ^ spelling.known[at] for s in slots]
                for k, s in enumerate(here):
                    seen[k, s, bit] += 1
                x = np.array([model.opinion[k, s] for k, s in enumerate(here)]) / m.SCALE
                gate = model.gate[here[-1]]
                p = 1 / (1 + np.exp(-np.clip(weights[gate] @ x, -15, 15)))
                total += np.log10(p if bit else 1 - p)
                steps[gate] += (bit - p) * x
                n += 1
                if n % m.STEP == 0:
                    weights, steps = weights + m.RATE * steps, np.zeros(steps.shape)
        assert score == pytest.approx(total, rel=1e-3)
    assert (seen == counts).all()


def test_long_texts_are_read_in_parts(monkeypatch, texts):
    import pyarrow as pa

    from bookmart.llm.textblocks import blocks

    [block] = blocks(pa.array(texts.values()))
    spelling = context_mixing.Spelling(np.full(256, 1))  # eight bits a byte, so that parts end with a step
    whole, parts = (np.zeros((len(context_mixing.CONTEXTS), 1 << context_mixing.BITS, 2), np.uint32) for _ in range(2))
    context_mixing.add_counts(whole, spelling, block)
    model = context_mixing.Mixer(spelling, *context_mixing.opinions(whole))
    expected = model.read(block)[0]
    monkeypatch.setattr(context_mixing, "WINDOW", 64)
    context_mixing.add_counts(parts, spelling, block)
    assert (whole == parts).all()
    assert model.read(block)[0] == pytest.approx(expected, rel=1e-5)


def test_likelihood_depends_on_the_order_of_words(spark, texts):
    from pyspark.sql import functions as F

    text = texts[8]
    rows = [(1, text), (2, " ".join(reversed(text.split(" ")))), (3, text)]
    found = {r.doc_id: r for r in context_mixing.text_likelihood(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 1).collect()}
    assert found[1].base_score == pytest.approx(found[2].base_score)
    assert found[1].score == pytest.approx(found[3].score)
    assert found[1].score > found[2].score + 10


def test_pieces_hold_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, capacity=64, keep=["doc_id"], with_ids=True).collect()
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [t for p in pieces for t in p.ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64


def test_cutting_stock_meets_demand():
    demand = {3: 50, 5: 41, 7: 30, 10: 9}
    plan = solve(demand, 10)
    assert all(sum(p) <= 10 for p in plan)
    assert {k: sum(n * p.count(k) for p, n in plan.items()) for k in demand} == demand
    assert solve({}, 10) == {}


def test_weak_credentials_need_a_partner():
    strange = "q8Zr2LmX0vTn4KcY7bWd1HsJ"
    assert credentials.find_spans(f"id {strange} end", 200) == []
    assert [s["kind"] for s in credentials.find_spans(f"see https://db.invalid/x with {strange}", 200)] == ["linked_endpoint", "linked_secret"]
    assert credentials.find_spans(f"see https://db.invalid/x\n\n{strange}", 200) == []
    key = "AKIA" + "Q7" * 8
    assert [(s["kind"], s["start"], s["end"]) for s in credentials.find_spans(f"é {key}", 200)] == [("access", 2, 22)]


def test_secrets_are_found_and_redacted(spark):
    rows = [(1, "é password=abc123 x"), (2, None), (3, "password=abc"), (4, "a" * 24)]
    found = {r.doc_id: r for r in credentials.find_credentials(spark.createDataFrame(rows, "doc_id long, text string"), redact=True).collect()}
    assert [found[i].text for i in (1, 2, 3, 4)] == ["é [SECRET] x", None, "password=abc", "[SECRET]"]


def test_adjacent_texts_of_one_secret_are_all_redacted(spark):
    key = "0123456789abcdef" * 2  # made up
    rows = [(i, t) for i, t in enumerate([key, key, key, "", key, None, key[:20], key[:20], key])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r for r in credentials.find_credentials(docs, redact=True).collect()}
    assert [found[i].text for i, _ in rows] == ["[SECRET]" if t == key else t for _, t in rows]
    assert [len(found[i].spans) for i, _ in rows] == [int(t == key) for _, t in rows]


def test_pseudonyms_keep_formats_and_links(spark):
    rows = [(1, "4111 1111 1111 1111 on 2020-02-29"), (2, "x 4111111111111111, a.b1@x.invalid 10.0.0.1"), (3, None), (4, ""), (5, "4111111111111112 1.2.3.400")]
    out = {r.doc_id: r for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    card = out[2].text.split()[1].strip(",")
    assert out[1].text[:19].replace(" ", "") == card != "4111111111111111"
    digits = [int(c) for c in card[::-1]]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert (out[3].text, out[4].text, out[5].text, out[5].n_replaced) == (None, "", rows[4][1], 0)


def test_personal_data_next_to_other_numbers_is_replaced(spark):
    card, phone = "4111 1111 1111 1111", "555-123-4567"  # made up, like the address
    texts = ["write to ann.lee@mail.invalid", card, f"{card} 12/27", f"{card} 123", f"2024 12 {card} 123 12/27", f"{card} {card}", f"{card} {phone}",
             f"123 {phone}", f"{phone} {phone}", "378282246310005 1227", "4111 111111 111111"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r.text for r in pseudonyms.pseudonymize(docs, "key").orderBy("doc_id").collect()]
    new_card, new_phone = out[1], out[8].split(" ")[0]
    assert new_card != card and new_phone != phone
    assert out[0].endswith("@mail.invalid") and "ann.lee" not in out[0]
    assert out[1:9] == [t.replace(card, new_card).replace(phone, new_phone) for t in texts[1:9]]
    assert out[9].endswith(" 1227") and out[9] != texts[9]
    assert out[10].replace(" ", "") == new_card.replace(" ", "")


def test_long_runs_of_numbers_and_long_domains(spark):
    cards = ["4111 1111 1111 1111", "378282246310005", "5555-5555-5555-4444"]  # made up, like the address
    many = "12 " + " ".join(cards[i % 3] for i in range(60))
    texts = ["4111 1111 1111 1111", "378282246310005", "5555-5555-5555-4444", many, many + "x", "a.b@x" + ".y" * 20_000, "7 " * 20_000 + cards[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r.text for r in pseudonyms.pseudonymize(docs, "key").orderBy("doc_id").collect()]
    new = many
    for old, renewed in zip(cards, out[:3], strict=True):
        assert old != renewed
        new = new.replace(old, renewed)
    assert out[3] == new
    assert out[4].startswith(new[:1000])
    assert out[5].endswith("@x" + ".y" * 20_000) and not out[5].startswith("a.b@")
    assert out[6].endswith(out[0])


def test_long_white_space_and_hyphens_do_not_stop_a_job(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {1: " " * 1_000_000 + "x", 2: "a\n\n" + "\n" * 300_000, 3: " " * 9_999 + "x"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = packing.pack_documents(docs, path, keep=["doc_id"], with_ids=True).collect()
    for i, text in texts.items():
        ids = [t for p in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start) for t in p.ids]
        assert ids == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 0]
    started = time.time()
    assert credentials.find_spans("a1-" * 200_000 + " a.b-c.invalid:80 q8Zr2LmX0vTn4KcY7bWd1HsJ", 200)[0]["kind"] == "linked_endpoint"
    assert credentials.find_spans("password=abcdef " * 20_000 + "q8Zr2LmX0vTn4KcY7bWd1HsJ " * 20_000, 200)
    assert time.time() - started < 60


def test_toxicity_without_labels_scores_every_text(spark, docs, texts):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, "toxic")
    assert {r.doc_id for r in toxicity.score_toxicity(docs, model, keep=["doc_id"]).where("score between 0 and 1").collect()} == set(texts)
    one_half = toxicity.fit(docs, spark.createDataFrame([(9, 1)], labels.schema), "toxic")
    assert toxicity.score_toxicity(docs, one_half, keep=["doc_id"]).where("score between 0 and 1").count() == len(texts)


def test_changed_benchmark_passage_is_found(spark, texts):
    item = texts[8].split(" ")[:30]
    leak = [w if k % 9 else "other" for k, w in enumerate(item)]
    docs = spark.createDataFrame([(1, "before " + " ".join(leak) + " after"), (2, texts[9]), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(docs, benchmark).collect()] == [(1, 7)]
    assert decontamination.benchmark_overlaps(docs.limit(0), benchmark).count() == 0


def test_quotes_and_short_benchmark_texts_are_found(spark):
    item = [f"word{k}" for k in range(200)]
    texts = {1: "so " + " ".join(item[70:130]) + " it says", 2: " ".join(item[70:80]), 3: "he said: Never mind that.", 4: "never say that", 5: "six of one and half"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "never mind that"), (9, "one"), (10, "six of one and half dozen")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start_word, r.end_word, r.n_equal) for r in decontamination.benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(1, 7): (1, 61, 60), (3, 8): (2, 5, 3), (5, 9): (2, 3, 1)}


def test_repetition_measures_equal_a_count(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for r in fertility.fertility_rules(docs, path, keep=["doc_id"]).collect():
        words = words_of(texts[r.doc_id])
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
        assert not (r.base_failed and r.kept)


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert credentials.find_credentials(none).count() == 0


def test_hashing_short_texts_takes_little_memory(monkeypatch):
    monkeypatch.setattr(textblocks, "_powers", {})
    hashed = textblocks.SpanHash(np.frombuffer(b"sea storm sea", np.uint8))(np.array([0, 4, 10]), np.array([3, 9, 13]))
    assert hashed[0] == hashed[2] != hashed[1]
    assert sum(table.nbytes for table in textblocks._powers.values()) < 1000
