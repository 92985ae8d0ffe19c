"""Source mixtures and the vector index."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import mixing
from recordflow.llm.mixing import mix_sources, source_weights
from recordflow.llm.vector_index import nearest_vectors

from .rows import odd_documents, with_clashing_columns

SIZES = {"big": 600, "mid": 200, "low": 60, None: 20}


def documents(spark):
    rows = [(n, f"text {n}", s, 1 + n % 7) for s, c in SIZES.items() for n in range(c)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")


def entropy(weights):
    return -sum(w * math.log(w) for w in weights if w)


def test_exponent_meets_entropy_and_repetition(spark):
    shares = [0.7, 0.2, 0.07, 0.03]
    totals = spark.createDataFrame([(str(k), s) for k, s in enumerate(shares)], "source string, share double")
    found = source_weights(totals, entropy=0.9).collect()
    assert entropy([r.weight for r in found]) == pytest.approx(0.9 * math.log(4), abs=1e-4)
    found = source_weights(totals, repetition=3.0).collect()
    uses = [r.weight / r.share for r in found]
    assert max(uses) / min(uses) == pytest.approx(3, abs=1e-4) and sum(r.weight for r in found) == pytest.approx(1)
    assert {r.exponent for r in source_weights(totals, entropy=0.01).collect()} == {1.0}
    assert source_weights(totals, entropy=1.0).first().exponent == pytest.approx(0, abs=1e-5)


@pytest.mark.parametrize("block", [1 << 20, 64])
def test_mixture_uses_every_document_and_meets_its_weights(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", block)
    docs = documents(spark)
    found = mix_sources(docs, entropy=None, repetition=5.0, tokens=F.col("size")).toPandas()
    total = docs.toPandas().groupby("source", dropna=False)["size"].sum()
    uses = found.groupby("source", dropna=False)["size"].sum() / total
    assert uses["big"] == 1 and uses.max() == pytest.approx(5, abs=0.15)
    assert not found.duplicated(["doc_id", "source", "mix_pass"]).any() and len(found.drop_duplicates(["doc_id", "source"])) == sum(SIZES.values())
    assert found["mix_order"].between(0, 1).all()
    half = found[found["mix_order"] < 0.5].groupby("source", dropna=False)["size"].sum() / found.groupby("source", dropna=False)["size"].sum()
    assert half["big"] == pytest.approx(0.5, abs=0.15)


def test_large_sources_keep_their_last_document(spark):
    totals = {"a": 2011577095747, "b": 1100998021128}  # their weights round down
    docs = spark.createDataFrame([(k, s, size) for s, total in totals.items() for k, size in enumerate((total - 5, 5))],
                                 "doc_id long, source string, size long")
    found = mix_sources(docs, entropy=None, repetition=None, tokens=F.col("size")).collect()
    assert sorted((r.source, r.doc_id) for r in found) == [("a", 0), ("a", 1), ("b", 0), ("b", 1)]


def test_budget_cuts_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 64)
    docs = documents(spark)
    every = docs.agg(F.sum("size")).first()[0]
    found = mix_sources(docs, entropy=None, repetition=None, budget=every // 2, tokens=F.col("size")).toPandas()
    assert every // 2 - 40 <= found["size"].sum() <= every // 2 and set(found["mix_pass"]) == {0}


def test_mixing_odd_rows(spark):
    docs = with_clashing_columns(odd_documents(spark))
    found = mix_sources(docs)
    assert found.columns == [*docs.columns, "mix_pass", "mix_order"] and found.count() >= docs.count()
    assert mix_sources(docs.where("false")).count() == 0


def brute_force(rows, queries, count):
    out = {}
    for q, a in queries:
        best = sorted((-float(np.dot(a, b)), v) for v, b in rows if v != q)[:count]
        out[q] = [(v, -s) for s, v in best]
    return out


@pytest.mark.parametrize("spread", [0.0, 0.7])  # how much the lengths of the vectors vary
def test_neighbours_reach_wanted_recall(spark, monkeypatch, spread):
    from recordflow.llm import vector_index
    monkeypatch.setattr(vector_index, "BLOCK_ROWS", 1500)
    draw = np.random.default_rng(0)
    values = draw.normal(size=(4000, 32)) * np.exp(spread * draw.normal(size=(4000, 1)))
    rows = list(enumerate(values.tolist()))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 40 = 0")).toPandas()
    want = brute_force(rows, [r for r in rows if r[0] % 40 == 0], 20)
    hits = sum(len(set(found[found.query_id == q].vec_id) & {v for v, _ in best}) for q, best in want.items())
    assert hits >= 0.9 * 20 * len(want) and len(found) == 20 * len(want)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]),
            (7, [1.0, None]), (8, [float("inf"), 1.0]), (None, [1.0, 1.0]), (9, [-1.0, 2.0]), (9, [-1.0, 2.0]), (10, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rows", F.lit("mine"))
    found = nearest_vectors(table, table, 3).orderBy("query_id", "rank").collect()
    usable = [(v, [*e, 0.0][:2]) for v, e in rows if v in (0, 1, 2, 3, 9)]
    got = {}
    for r in found:
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert {q: got[q] for q in (0, 1, 2, 3)} == {q: b for q, b in brute_force(usable, usable, 3).items() if q != 9}
    assert nearest_vectors(table.where("false"), table, 3).count() == 0 == nearest_vectors(table, table.where("false"), 3).count()
