"""Operators that look at many rows together, against brute force over small made-up rows."""

import math
import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
import xxhash

from tests.llm.rows import ROWS, documents, empty
from wattlane.llm import components, language_model, mixing, near_vectors, simhash, url_filters


def _smallest(nodes, linked):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_components_of_paths_and_stars(spark):
    chance = random.Random(2)
    links = [(k, k + 1) for k in range(30)] + [(100, 100 + k) for k in range(1, 20)] + [(chance.randrange(200, 260), chance.randrange(200, 260)) for _ in range(40)] + [(5, 5)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    real = [x for x in links if x[0] != x[1]]
    assert found == _smallest({n for x in real for n in x}, real)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_links_all_fingerprints_in_reach(spark):
    chance, prints = random.Random(3), [0]
    for _ in range(40):
        base = chance.getrandbits(64)
        prints += [base ^ sum(1 << b for b in chance.sample(range(64), k)) for k in (0, 2, 4, 5, 7)]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4)
    found = dict(components.connected_components(links).collect())
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    assert {k: found.get(k, k) for k in signed} == _smallest(signed, near)


def test_near_copies_of_texts(spark):
    text = ROWS[3][1]
    words = text.split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(len(words) - 3)]
    assert simhash.fingerprint(text.upper().encode()) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    found = {r.doc_id: r.component for r in simhash.near_duplicates(documents(spark)).collect()}
    assert [found[k] for k in (1, 2, 3, 4, 5, 6, 10)] == [1, 1, 1, 4, 4, 6, 10]
    kept = simhash.drop_near_duplicates(documents(spark))
    assert kept.columns == documents(spark).columns and sorted({r.doc_id for r in kept.collect()}) == [1, 4, 6, 7, 8, 9, 10]
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_vector_links_equal_all_pairs(spark):
    chance = np.random.default_rng(4)
    rows = []
    for label in (0, 1):
        for _ in range(12):
            base = chance.normal(size=64)
            rows += [((base + chance.normal(size=64) * s) * 3, label) for s in (0, 0.05, 0.1, 0.25, 0.4)]
    rows += [(rows[0][0], 0), (rows[0][0], None), (np.zeros(64), 0), (np.full(64, np.nan), 0), (None, 1)]
    table = [(k, None if v is None else v.tolist(), label) for k, (v, label) in enumerate(rows)]
    found = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")).collect()}
    usable = {k: v / np.linalg.norm(v) for k, (v, label) in enumerate(rows) if v is not None and np.isfinite(v).all() and v.any() and label is not None}
    near = [(a, b) for a in usable for b in usable if a < b and rows[a][1] == rows[b][1] and usable[a] @ usable[b] >= 0.93]
    degree, low = Counter(n for x in near for n in x), _smallest(range(len(rows)), near)
    assert near and {k: (r.n_links, r.component) for k, r in found.items()} == {k: (degree[k], low[k]) for k in range(len(rows))}


@pytest.mark.parametrize("spread", ["even", "half empty", "falling", "short"])
def test_near_vectors_share_a_filter(spread):
    """Also where a vector's length lies in few of its dimensions, as after a principal component analysis."""
    chance = np.random.default_rng(5)
    scale = {"even": np.ones(64), "half empty": np.repeat([1, 0], 32), "falling": 1 / np.arange(1, 65), "short": np.ones(3)}[spread]
    one = chance.normal(size=(2000, len(scale))) * scale
    two = one + chance.normal(size=one.shape) * scale * 0.33
    one, two = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (one, two))
    near = np.flatnonzero(((one * two).sum(1) >= 0.93) & ((one * two).sum(1) < 0.96))
    met = [len(np.intersect1d(near_vectors.matching_filters(one[k]), near_vectors.matching_filters(two[k]))) > 0 for k in near]
    assert len(near) > 100 and np.mean(met) >= 0.99


def test_vectors_without_rows_or_partners(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 0, 5), (2, [1.0], 0, 5), (3, [], 0, 5)], "vec_id long, embedding array<double>, label int, n_links int")
    assert {(r.vec_id, r.n_links, r.component) for r in near_vectors.near_vectors(table).collect()} == {(1, 0, 1), (2, 0, 2), (3, 0, 3)}
    assert near_vectors.near_vectors(table.where("false")).count() == 0


def test_targets_share_the_excess():
    sources = mixing.set_targets([(None, 100, 1), ("b", 1000, 9), ("a", 10, 1), ("c", 0, 2)])
    assert [(s.source, s.target) for s in sources] == [("a", 30), ("b", 780), ("c", 0), (None, 300)]


def test_mix_meets_targets_and_repeats_itself(spark):
    chance = random.Random(6)
    rows = [(k, "w " * chance.randint(0, 60), chance.choice(["a", "b", "b", "b", None])) for k in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (sorted(mixing.mix_sources(t).collect()) for t in (table, table.repartition(7)))
    assert first == again and len(first) == len(rows)
    taken, target = Counter(), {}
    for row in first:
        taken[row.source_size] += row["size"] * row.copies
        target[row.source_size] = row.target
        assert 0 <= row.copies <= 3
    assert all(abs(taken[k] - target[k]) <= 0.01 * target[k] for k in target)
    assert mixing.mix_sources(empty(spark)).count() == 0 and mixing.take_mix(documents(spark)).columns == documents(spark).columns


def test_language_model_counts_and_gain(spark):
    chance = random.Random(7)
    verbs = {"cats": "purr loudly", "dogs": "bark often", "birds": "sing early"}
    texts = [" ".join(f"{n} {verbs[n]}" for n in chance.choices(list(verbs), k=12)) for _ in range(6000)] + [None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.fit_language_model(table.where("doc_id % 4 > 0"))
    rows = language_model.score_texts(table, model).collect()
    tokens = [(t or "").split() + [None] for t in texts]
    seen = Counter(w for k, words in enumerate(tokens) if k % 4 for w in words)
    total = sum(seen.values())
    for row in rows:
        words = tokens[row.doc_id]
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in seen for w in words), total)
        assert row.base_score == pytest.approx(base)
    held = [r for r in rows if r.doc_id % 4 == 0]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    # Over all words of a group with one unknown word, probabilities add up to one.
    inside = Counter()
    for row in language_model.count_words(table.where("doc_id % 4 > 0")).collect():
        inside[row.group] += row.n + 1
    assert all(math.log10(n + 1) == pytest.approx(model.inner[k]) for k, n in inside.items())
    assert language_model.score_texts(empty(spark), language_model.fit_language_model(empty(spark))).count() == 0


def test_lists_apply_as_of_the_fetch_time(spark):
    def day(month, number=1):
        return datetime(2024, month, number)

    changes = spark.createDataFrame(
        [("Bad.org", "add", day(2)), ("bad.org", "add", day(3)), ("bad.org", "remove", day(5)), ("good.org/ads", "add", day(1)), (None, "add", day(1))],
        "entry string, action string, changed_at timestamp",
    )
    captures = spark.createDataFrame(
        [(1, "http://www.BAD.org:80/x", day(1, 31)), (2, "http://www.BAD.org:80/x", day(2)), (3, "https://u@bad.org?q=/", day(4, 30)),
         (4, "https://bad.org/", day(5)), (5, "http://good.org/ads/1", day(8)), (6, "http://good.org/ads", day(8)), (7, None, day(3)),
         (8, "not an address", day(3)), (9, "http://notbad.org/", day(3)), (2, "http://www.BAD.org:80/x", day(2))],
        "page_id int, url string, fetched_at timestamp",
    )
    found = url_filters.filter_captures(captures, changes).collect()
    assert sorted(r.page_id for r in found if r.blocked) == [2, 2, 3, 5] and len(found) == 10
    assert {r.blocked_since for r in found if r.page_id == 3} == {day(2)}
    assert url_filters.filter_captures(captures.where("false"), changes).count() == 0
    assert url_filters.filter_captures(captures, changes.where("false")).where("blocked").count() == 0


def test_lists_equal_a_search_through_all_changes(spark):
    """Random changes of hosts, parent domains, folders and a top-level domain; input columns may have taken names."""
    chance = random.Random(12)
    entries = ["a.org", "b.a.org", "c.net", "c.net/x", "net", "d.io"]
    changes = [(chance.choice(entries), chance.choice(["add", "remove"]), datetime(2024, 1, chance.randint(1, 28))) for _ in range(40)]
    captures = [(k, f"http://{chance.choice(['a.org', 'b.a.org', 'z.b.a.org', 'c.net', 'w.c.net', 'd.io', 'e.io'])}/{chance.choice(['', 'x/1', 'y/1'])}",
                 datetime(2024, 1, chance.randint(1, 28)), "own", "own") for k in range(300)]
    found = url_filters.filter_captures(
        spark.createDataFrame(captures, "page_id int, url string, fetched_at timestamp, blocked string, entry string"),
        spark.createDataFrame(changes, "entry string, action string, changed_at timestamp"),
    ).collect()

    def covers(entry, url):
        host, folder = url[7:].split("/", 1)
        return f"{host}/{folder}".startswith(entry + "/") if "/" in entry else host == entry or host.endswith("." + entry)

    def listed(entry, at):
        past = [(when, action) for e, action, when in changes if e == entry and when <= at]
        return bool(past) and max(past)[1] == "add"

    for row in found:
        active = sorted((-len(e), e) for e in entries if covers(e, row.url) and listed(e, row.fetched_at))
        assert (row.blocked, row.blocked_by) == (bool(active), active[0][1] if active else None) and row.entry == "own"
    assert len(found) == 300 and 0 < sum(r.blocked for r in found) < 300
