"""Periodic runs, manifest proofs and page verdicts against brute force; all texts and addresses are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookmart.llm import host_trust
from bookmart.llm.merkle_manifest import append_log, fold, log_position, proof_hash, prove_records, record_hash, siblings
from bookmart.llm.periodic_runs import periodic_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 3 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + period
                smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
                if i > start and length >= max(24, 3 * period) and not smaller:
                    found.append((start, length, period))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_a_scan_of_all_periods(spark):
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n ", "one", "la " * 30, "é ü " * 15, "ab " * 5000 + "end", "Yes yes " * 12]
    for _ in range(150):
        words: list[str] = []
        for _ in range(rng.randint(1, 5)):
            words += [rng.choice("abc") for _ in range(rng.randint(1, 9))] * rng.randint(1, 12) + [rng.choice("abcdef") for _ in range(rng.randint(0, 6))]
        texts.append(rng.choice(["", " "]) + rng.choice([" ", "\n", " \t "]).join(words))
    rows = [(i, t, ["kept"]) for i, t in enumerate(texts)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs array<string>").repartition(3)).collect()
    assert len(found) == len(texts)
    total = 0
    for row in found:
        words = (texts[row.doc_id] or "").split()
        runs = all_runs(words) if len(words) < 1000 else [(0, 5000, 1)]
        total += len(runs)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert total > 100
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def whole_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and per leaf its siblings joined level by level, by plain loops over whole levels."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            first = k // 16 * 16
            proofs[i].append("".join(nodes[first:k] + nodes[k + 1:first + 16]))
            at[i] = k // 16
        nodes = [digest("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], proofs


@pytest.mark.parametrize(("leaves", "levels"), [(1, 0), (2, 1), (16, 1), (17, 2), (32, 2), (255, 2), (256, 2), (1, 2)])
def test_log_positions_address_every_node(leaves, levels):
    nodes = [[digest(str(i)) for i in range(leaves)]]
    for _ in range(levels):
        nodes.append([digest("".join(nodes[-1][k:k + 16])) for k in range(0, len(nodes[-1]), 16)])
    log = append_log(nodes[0], levels)
    assert sorted(log) == sorted(n for level in nodes for n in level)
    assert all(log[log_position(k, i, leaves)] == node for k, level in enumerate(nodes) for i, node in enumerate(level))
    assert len(list(siblings(log, leaves, levels))) == leaves


def test_proofs_equal_whole_trees_and_detect_changes(spark):
    rows = [(i, "large", f"text {i}") for i in range(4500)] + [(i, f"small {i % 40}", "x" * i) for i in range(60)]
    rows += [(7, None, None), (None, None, "no id"), (5, "twice", "same"), (5, "twice", "same"), (1, "ünï", "é")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    values = [F.col("doc_id"), F.col("source")]
    records = docs.select("doc_id", "source", record_hash(*values, F.col("text")).alias("leaf"),
                          record_hash(*values, F.upper("text")).alias("changed"))
    found = prove_records(records, "source", "doc_id").withColumns({
        "folded": fold(F.col("leaf"), F.col("proof")), "other": fold(F.col("changed"), F.col("proof")), "siblings": proof_hash(F.col("proof"))}).collect()

    def leaf(row: tuple) -> str:
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups: dict[str | None, list[tuple]] = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: whole_tree([leaf(r) for r in groups[s]]) for s in names}
    root, above = whole_tree([trees[s][0] for s in names])
    expected = sorted((leaf(r), trees[s][0], root, digest("".join(p + above[k])))
                      for k, s in enumerate(names) for r, p in zip(groups[s], trees[s][1], strict=True))
    assert sorted((r.leaf, r.subroot, r.root, r.siblings) for r in found) == expected
    assert all(r.folded == r.root and (r.other == r.root) == (r.changed == r.leaf) for r in found)
    assert prove_records(records.limit(0), "source", "doc_id").count() == 0


RULES = {"com/": "allow", "bad.com/x/": "block", "evil.org/": "block"}


def page(number: int, url: str | None, *links: str) -> tuple:
    return number, url, "".join(f'<p><A class="l" HREF = "{link}">go</a>' for link in links), "own"


def test_pages_are_judged_by_the_longest_rule_then_by_their_host(spark):
    rows = [
        page(1, "http://Good.com/a?x#y", "https://friend.net/1", "/local"), page(2, "https://bad.com/x/1"), page(3, "https://www.bad.com/y"),
        page(4, "https://friend.net/"), page(5, "http://evil.org"), page(6, "http://evil.org/in"), page(7, "http://farm.net/1", "//EVIL.org/in", "http://evil.org/2"),
        page(8, None), page(9, "no address"), page(10, "http://alone.net/?q=://"), page(11, "http://notevil.org/a"), (12, "http://farm.net/2", None, "own"), page(12, "http://farm.net/2"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in host_trust.judge_pages(pages, RULES, threshold=0.2).collect())
    assert found == [
        (1, "good.com", "/a", "com/", "allow"), (2, "bad.com", "/x/1", "bad.com/x/", "block"), (3, "www.bad.com", "/y", "com/", "allow"),
        (4, "friend.net", "/", None, "allow"), (5, "evil.org", "", None, "block"), (6, "evil.org", "/in", "evil.org/", "block"),
        (7, "farm.net", "/1", None, "block"), (8, "", "", None, "allow"), (9, "", "", None, "allow"), (10, "alone.net", "/", None, "allow"),
        (11, "notevil.org", "/a", None, "allow"), (12, "farm.net", "/2", None, "block"), (12, "farm.net", "/2", None, "block")]
    assert host_trust.judge_pages(pages.limit(0), RULES).count() == 0


@pytest.mark.parametrize("slice_edges", [host_trust.EDGES_PER_SLICE, 3])
def test_scores_equal_a_dense_solution(spark, monkeypatch, slice_edges):
    monkeypatch.setattr(host_trust, "EDGES_PER_SLICE", slice_edges)
    rng, n = np.random.default_rng(4), 12
    weight = rng.integers(1, 5, (n, n)) * (rng.random((n, n)) < 0.4) * (1 - np.eye(n))
    weight[0, 1:] = 1  # a host that links to all others
    seeds = np.round(rng.random((n, 2)) * (rng.random((n, 2)) < 0.4), 3)
    edges = spark.createDataFrame([(str(i), str(j), float(weight[i, j])) for i in range(n) for j in range(n) if weight[i, j]], "source string, target string, weight double")
    frame = spark.createDataFrame([(str(i), *map(float, s)) for i, s in enumerate(seeds)], "host string, trust double, distrust double")
    found = {r.host: (r.trust, r.distrust) for r in host_trust.spread(frame, edges, tolerance=1e-4).collect()}
    out, into = (weight / np.maximum(weight.sum(axis, keepdims=True), 1) for axis in (1, 0))
    exact = np.column_stack([np.linalg.solve(np.eye(n) - host_trust.DAMPING * m, s) for m, s in ((out.T, seeds[:, 0]), (into, seeds[:, 1]))])
    assert np.allclose([found.get(str(i), (0, 0)) for i in range(n)], exact, atol=1e-2)
