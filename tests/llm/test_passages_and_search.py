"""Periodic runs, benchmark passages and ranked search against plain searches over small made-up rows."""

import math
import random
import re

import numpy as np
import pytest

from tests.llm.rows import ROWS, documents, empty
from wattlane.llm import benchmark_passages, periodic_runs, ranked_search
from wattlane.llm.words import mix

TERM = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _all_runs(words, least=6, repeats=4):
    """Every stretch of equal words q apart, for every q in turn."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        at = q
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - at + q >= max(least, repeats * q):
                found.setdefault((at - q, end - at + q), q)
            at = max(end, at + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_equal_a_search_for_every_period():
    chance = random.Random(3)
    for _ in range(1500):
        texts = []
        for _ in range(chance.randrange(1, 4)):
            units = [[chance.randrange(chance.choice([1, 2, 3, 5])) for _ in range(chance.randrange(1, 9))] for _ in range(chance.randrange(4))]
            texts.append([word for unit in units for word in (unit * 8)[: chance.randrange(1, 60)]])
        hashes = mix(np.array([w for t in texts for w in t], np.uint64) + np.uint64(1))
        rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        begins = np.cumsum([0, *map(len, texts)])
        expected = [(s + b, n, q) for t, b in zip(texts, begins) for s, n, q in _all_runs(t)]
        assert [tuple(r) for r in periodic_runs.periodic_runs(hashes, rows).tolist()] == expected


def test_runs_are_cut_to_their_first_period(spark):
    texts = ["a b a b a b a b x", "go go\tgo go go\n go", "one two three", " ", "", None, "ä " * 70_000]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(0, texts[0], "y")], "doc_id long, text string, runs string")
    found = periodic_runs.find_runs(rows).collect()
    assert len(found) == len(texts) + 1
    by_id = {r.doc_id: r for r in found}
    assert [by_id[k].collapsed for k in range(7)] == ["a b x", "go", "one two three", "", "", "", "ä"]
    assert [[tuple(r) for r in by_id[k].runs] for k in range(7)] == [[(0, 8, 2)], [(0, 6, 1)], [], [], [], [], [(0, 70_000, 1)]]
    assert periodic_runs.find_runs(empty(spark)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs(np.zeros(1, np.uint64), np.zeros(1, np.int64), min_repeats=2)


def _texts(chance, count, longest, vocabulary):
    """Made-up texts over few words, so that passages and ties are common."""
    return [" ".join(chance.choice(vocabulary) for _ in range(chance.randrange(longest))) for _ in range(count)]


@pytest.mark.parametrize("at_once", [1 << 18, 20])
def test_passages_equal_a_search_at_every_word(spark, monkeypatch, at_once):
    monkeypatch.setattr(benchmark_passages, "PATTERNS_AT_ONCE", at_once)
    monkeypatch.setattr(benchmark_passages, "STRETCH", 5)
    chance = random.Random(5)
    items = [(k, t) for k, t in enumerate(_texts(chance, 12, 9, ["a", "B", "é"]))]
    items += [(12, "The quick brown fox, and the LAZY dog"), (13, None), (14, "..."), (14, "river"), (None, "brown"), (15, "river")]
    texts = [(100 + k, t) for k, t in enumerate(_texts(chance, 40, 30, ["a", "b", "É", "é"]))] + [(r[0], r[1]) for r in ROWS]
    rows = spark.createDataFrame([(k, t, "clash", "clash") for k, t in texts], "doc_id long, text string, spans string, items string")
    found = benchmark_passages.find_passages(rows, spark.createDataFrame(items, "item_id long, text string"), window=4)
    got = sorted((r.doc_id, r.n_words, [k for s in r.spans for k in range(s.start, s.stop)], r["items"]) for r in found.collect())
    expected = []
    for key, text in texts:
        words, hit, named = TERM.findall(_lower(text)), set(), set()
        for item, other in items:
            own = TERM.findall(_lower(other))
            size = min(4, len(own))
            for window in {tuple(own[a : a + size]) for a in range(len(own) - size + 1)} if own and item is not None else ():
                for at in range(len(words) - size + 1):
                    if tuple(words[at : at + size]) == window:
                        hit |= set(range(at, at + size))
                        named.add(str(item))
        expected.append((key, len(words), sorted(hit), sorted(named)))
    assert got == sorted(expected)
    assert sum(bool(e[2]) for e in expected) > 20


def test_passages_without_rows(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_passages.find_passages(empty(spark), nothing).count() == 0
    found = benchmark_passages.find_passages(documents(spark), nothing).collect()
    assert len(found) == len(ROWS) and not any(r.spans or r["items"] for r in found)


def _ranked(texts, items, best):
    """Every document scored for every item."""
    terms = [(key, TERM.findall(_lower(text))) for key, text in texts]
    n, total = sum(bool(t) for _, t in terms), sum(len(t) for _, t in terms)
    found = []
    for item, text in items:
        scores = []
        for key, own in terms:
            score = 0
            for term in set(TERM.findall(_lower(text))):
                if tf := own.count(term):
                    holding = sum(term in t for _, t in terms)
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 20 * (50 + 50 * len(own) * n // total)))
            if score > 0:
                scores.append((-score, key is None, key or 0))
        found += [(item, rank, None if unnamed else key, -score) for rank, (score, unnamed, key) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("at_once,best", [(1 << 16, 5), (7, 3), (1 << 16, 1000)])
def test_search_equals_scoring_every_document(spark, monkeypatch, at_once, best):
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", at_once)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 600)
    chance = random.Random(6)
    words = [f"w{k}" for k in range(90)]
    texts = [(k, t) for k, t in enumerate(_texts(chance, 150, 25, words) + ["w1 w2 W1"] * 20 + [None, "", "w1"])] + [(None, "w1 w2"), (3, "w3 w4")]
    items = [(k, t) for k, t in enumerate(_texts(chance, 6, 12, words))] + [(6, " ".join(words)), (7, "w1"), (8, None), (9, "unseen"), (10, "")]
    rows = spark.createDataFrame([(k, t, 1) for k, t in texts], "doc_id long, text string, score int").repartition(5)
    found = ranked_search.search(rows, spark.createDataFrame(items, "item_id long, text string"), best=best)
    assert sorted((tuple(r) for r in found.collect()), key=str) == _ranked(texts, items, best)


def test_search_without_rows(spark):
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert ranked_search.search(empty(spark), items).count() == 0
    assert ranked_search.search(documents(spark), items.where("false")).count() == 0
