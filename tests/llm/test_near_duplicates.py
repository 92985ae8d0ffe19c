"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from recordflow.llm import near_duplicates as nd
from recordflow.llm.components import components

from .rows import odd_documents, sentence, with_clashing_columns


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size=5, percent=80):
    """component_id of each row position, from every pair of documents."""
    sets = [shingle_set(t, size) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(range(len(rows)), 2):
        common = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * common >= percent * len(sets[a] | sets[b]):
            root[find(a)] = find(b)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(doc_id)
    least = {g: min((d for d in ids if d is not None), default=None) for g, ids in groups.items()}
    return [least[find(i)] for i in range(len(rows))]


def copies(count):
    """Documents of which each was changed from an earlier one in a few words."""
    draw, texts = random.Random(1), [sentence(90, 0).split()]
    for k in range(1, count):
        text = list(draw.choice(texts)) if k % 9 else sentence(60, k).split()
        for _ in range(draw.randint(0, 3)):
            text[draw.randrange(len(text))] = f"w{draw.random()}"
        texts.append(text)
    return [(k, " ".join(t)) for k, t in enumerate(texts)]


@pytest.mark.parametrize("block", [1000, 20])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_ROWS", block)  # small blocks cut the large group into pairs of blocks
    rows = copies(160)
    random.Random(2).shuffle(rows)
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(zip([d for d, _ in rows], brute_force(rows)))
    assert {r.doc_id: r.n_shingles for r in found} == {d: len(shingle_set(t, 5)) for d, t in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = nd.near_duplicates(docs).collect()
    key = lambda x: tuple((v is None, v) for v in x)
    want = [(d, c) for (d, _), c in zip(rows, brute_force(rows))]
    assert sorted(((r.doc_id, r.component_id) for r in found), key=key) == sorted(want, key=key)
    groups = {}
    for r in found:
        if r.n_shingles:
            groups.setdefault(r.component_id, []).append(r.kept)
    assert all(sum(kept) == 1 for kept in groups.values())
    assert all(r.kept for r in found if not r.n_shingles)


def test_dropping_keeps_columns_and_one_row_of_each_group(spark):
    docs = with_clashing_columns(odd_documents(spark))
    left = nd.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    texts = [r.text for r in left.collect()]
    assert texts.count("same row") == 1 and texts.count("one") == 1 and texts.count(None) == 2
    assert nd.drop_near_duplicates(docs.where("false")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(40)]
    star = [(1000 + k, 999) for k in range(50)]
    links = spark.createDataFrame(chain + star + [(5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 999 for k in range(999, 1050)}
