import random

import numpy as np
import pyarrow as pa

from logtape.llm import near_duplicates
from logtape.llm.components import components
from logtape.llm.near_duplicates import Idf, near_duplicate_classes, samples, weighted_shingles

SCHEMA = "doc_id long, text string, source string"
WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "r", "st")]


def made_up_text(seed, words=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words))


def edited(text, seed, edits):
    """Replace some words, each in a place of its own."""
    words, rng = text.split(), random.Random(seed)
    for at in rng.sample(range(0, len(words), 5), edits):
        words[at] = "changed" + str(rng.randrange(10 ** 6))
    return " ".join(words)


def classes(df):
    return {r.doc_id: r.class_id for r in df.collect()}


def similarity(a, b):
    """Weighted Jaccard similarity of five-word shingles, all words equally rare."""
    sides = []
    for text in (a, b):
        words = text.split()
        runs = [tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))] if words else []
        sides.append({r: runs.count(r) for r in set(runs)})
    keys = set(sides[0]) | set(sides[1])
    return sum(min(s.get(k, 0) for s in sides) for k in keys) / sum(max(s.get(k, 0) for s in sides) for k in keys)


def test_classes_equal_those_of_all_pairs(rows):
    texts = {}
    for base in range(25):
        text = made_up_text(base)
        for copy in range(6):
            texts[base * 10 + copy] = edited(text, base * 100 + copy, copy)
    ids = sorted(texts)
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    near = 0
    for i in ids:
        for j in ids:
            if i < j:
                s = similarity(texts[i], texts[j])
                near += 0.75 < s < 0.82
                if s >= 0.8:
                    a, b = sorted((top(i), top(j)))
                    parent[b] = a
    assert near
    found = classes(near_duplicate_classes(rows([(i, t, None) for i, t in texts.items()], SCHEMA)))
    assert sum(found[i] == top(i) for i in ids) >= 0.97 * len(ids)
    assert all(found[i] // 10 == i // 10 for i in ids)


def test_samples_agree_as_often_as_the_weights_overlap():
    shingles = np.arange(1, 401, dtype=np.uint64)
    a, b = np.ones(300) * 2.0, np.ones(300) * 2.0
    b[:50] = 1.0
    agree = trials = 0
    for shift in range(40):
        moved = shingles + np.uint64(shift * 1000)
        both = samples(np.concatenate([moved[:300], moved[:300]]), np.concatenate([a, b]), np.array([0, 300]))
        agree += (both[0] == both[1]).sum()
        trials += both.shape[1]
    assert abs(agree / trials - 550 / 600) < 0.03


def test_odd_rows(rows):
    long_text = made_up_text(7, 60_000)
    found = near_duplicate_classes(rows([
        (1, None, "a"), (2, None, "a"), (3, "", "a"), (4, "", None), (5, " \n", None), (6, "one two", None), (7, "one two", None),
        (None, "one two", None), (8, long_text, None), (9, long_text + " end", None), (10, "three", None), (10, "three", None)], SCHEMA))
    assert found.count() == 12
    assert [classes(found)[i] for i in range(1, 11)] == [1, 2, 3, 3, 5, 6, 6, 8, 8, 10]
    kept = [r.doc_id for r in found.where("keep").collect()]
    assert sorted(kept) == [1, 2, 3, 5, 6, 8, 10, 10]


def test_empty_table_and_clashing_columns(rows):
    assert near_duplicate_classes(rows([], SCHEMA)).count() == 0
    docs = rows([(1, "a b c d e f", 5), (2, "a b c d e f", 6)], "doc_id long, text string, key int").selectExpr("*", "1 as class", "2 as bucket")
    assert classes(near_duplicate_classes(docs)) == {1: 1, 2: 1}


def test_large_group_of_different_copies(rows):
    text = made_up_text(3, 200)
    docs = rows([(i, edited(text, i, 1), None) for i in range(300)] + [(1000 + i, made_up_text(50 + i), None) for i in range(50)], SCHEMA)
    found = classes(near_duplicate_classes(docs))
    assert {found[i] for i in range(300)} == {0}
    assert all(found[1000 + i] == 1000 + i for i in range(50))


def test_pairs_of_large_buckets_need_no_second_bucket(rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    docs = [(10_000 + i, made_up_text(20_000 + i, 100), None) for i in range(200)]
    # The first two texts of each seed are similar and share one bucket only, in which the third text is, too.
    seeds = (268, 734, 3306, 3316, 5655)
    for i, seed in enumerate(seeds):
        text = made_up_text(seed, 200)
        docs += [(i * 10, text, None), (i * 10 + 1, edited(text, seed, 4), None), (i * 10 + 2, edited(text, seed + 1, 9), None)]
    found = classes(near_duplicate_classes(rows(docs, SCHEMA)))
    assert [found[i * 10 + 1] for i in range(len(seeds))] == [i * 10 for i in range(len(seeds))]


def test_weights_count_occurrences():
    idf = Idf(np.zeros(0, np.uint64), np.zeros(0))
    _, weights, owner = weighted_shingles(pa.array(["a a a a a a a", "x"], pa.large_string()), idf)
    assert owner.tolist() == [0, 1] and abs(weights[0] / weights[1] - 3) < 1e-6


def test_components_of_a_long_chain(rows):
    links = rows([(i, i + 1) for i in range(1, 60)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert len({found[i] for i in range(1, 61)}) == 1 and found[100] == found[101] != found[1]
