import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from logtape.llm.merkle import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, digest string, tree int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def top(nodes):
    """A tree's top, and for each node the groups of 16 on its way there."""
    ways = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for way, place in zip(ways, places):
            way.append((runs[place // 16], place % 16))
        nodes, places = [digest("".join(run)) for run in runs], [place // 16 for place in places]
    return nodes[0], ways


def expected(data):
    """The manifest from plain lists."""
    key = lambda row: (row[1] is not None, (row[1] or "").encode())
    ordered = sorted(data, key=lambda row: (key(row), row[0] is not None, row[0] or 0, leaf(row)))
    trees = [(list(group), top([leaf(row) for row in group])) for group in [list(g) for _, g in groupby(ordered, key)] for group in [group]]
    root, upper = top([subroot for _, (subroot, _) in trees])
    for (group, (subroot, ways)), above in zip(trees, upper):
        for row, way in zip(group, ways):
            siblings = "".join(node for run, place in way + above for k, node in enumerate(run) if k != place)
            yield row[0], leaf(row), subroot, root, digest(siblings)


@pytest.fixture(scope="module")
def data():
    sizes = {"big": 700, "b": 257, "é": 17, "z": 16, None: 3, "": 1, "one": 1} | {f"s{i}": 1 for i in range(20)}
    rows = [(i * 7 % 701, source, "en" if i % 3 else None, i, f"Text {i}" if i % 11 else None, "own", 1)
            for source, size in sizes.items() for i in range(size)]
    return rows + [rows[0], (None, "b", None, None, "", None, None), (5000, "b", "de", 1, "Long " * 100_000, None, None)]


def test_manifest_equals_one_from_lists(rows, data):
    found = manifest(rows(data, SCHEMA)).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(expected(data), key=str)
    assert all(r.folded_root == r.root for r in found)


def test_a_changed_text_does_not_fit_the_root(rows, data):
    found = manifest(rows(data, SCHEMA), now=F.lower("text"), proofs=True).collect()
    texts = {(row[0], leaf(row)): row[4] for row in data}
    for r in found:
        text = texts[r.doc_id, r.leaf]
        assert (r.folded_root == r.root) == (text is None or text == text.lower())
        own = r.leaf
        for step in r.proof:
            own = digest(step.before + own + step.after)
        assert own == r.root


def test_the_smallest_tables(rows):
    assert manifest(rows([], SCHEMA)).count() == 0
    row = (1, "s", None, 0, "", None, None)
    only = manifest(rows([row], SCHEMA)).first()
    assert (only.leaf, only.subroot, only.root, only.proof_sha256) == (leaf(row), leaf(row), leaf(row), digest(""))
