"""Importance resampling against a plain recount of every feature."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from recordflow.llm.queries import resampled_documents
from recordflow.llm.resampling import features, resample

from .rows import SCHEMA, odd_documents, sentence, with_clashing_columns

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def plain_features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]


def expected(docs, target, share, seed=7, buckets=10_000):
    """(doc_id, n_features, weight, score, rank) of every document, sorted."""
    def bucket(feature):
        return crc32(feature.encode()) % buckets

    here = Counter(bucket(f) for _, text in docs for f in plain_features(text))
    there = Counter(bucket(f) for text in target for f in plain_features(text))
    s, t = here.total() + buckets, there.total() + buckets
    rows, long_enough = [], []
    for doc_id, text in docs:
        found = plain_features(text)
        gains = [math.floor(1000 * math.log((there[b] + 1) * s / ((here[b] + 1) * t))) for b in map(bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        rows.append((doc_id, len(found), weight, score))
        if len(WORD.findall((text or "").translate(LOWER))) >= 20:
            long_enough.append((-score, doc_id))
    ranks = {doc_id: k + 1 for k, (_, doc_id) in enumerate(sorted(long_enough)[: len(long_enough) * share // 100])}
    return sorted(((*row, ranks.get(row[0])) for row in rows), key=str)


@pytest.mark.parametrize("share", [0, 25, 100])
def test_draw_equals_a_plain_recount(spark, share):
    docs = [(k, sentence(3 + 7 * k % 60, k, "abcdeXY") + (" É-é 12" if k % 3 else "")) for k in range(120)]
    target = [sentence(30, k, "abc") for k in range(20)] + [None, ""]
    found = resample(spark.createDataFrame([(*d, None, None, None) for d in docs], SCHEMA),
                     spark.createDataFrame([(t,) for t in target], "text string"), share)
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs, target, share)


def test_long_texts_are_counted_in_stretches_without_loss():
    texts = [sentence(400, 1), "", "x" * 5000 + " y", "one", sentence(300, 2) + "\n-\n" + "z" * 700, "-" * 900]
    whole = Counter((k, crc32(f.encode())) for k, text in enumerate(texts) for f in plain_features(text))
    for block in (16, 200, 1 << 20):
        found = Counter()
        for text, codes in features([t.encode() for t in texts], block):
            found.update(zip(text.tolist(), codes.tolist()))
        assert found == whole


def test_odd_rows_and_clashing_columns(spark):
    docs = odd_documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = resample(with_clashing_columns(docs), docs.where("doc_id = 7"), 50)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, [t for k, t in rows if k == 7], 50)


def test_repeated_long_rows_are_ranked_one_by_one(spark):
    rows = [(k // 3, sentence(25, k // 3), None, None, None) for k in range(30)]
    found = resample(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], "text string"), 50).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 16))


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert resample(nothing, nothing).columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert resample(nothing, nothing).count() == 0


def test_query_returns_every_document_of_a_folder(spark, sf0001):
    def texts(name, *columns):
        return [tuple(r) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").select(*columns).collect()]

    found = resampled_documents(spark, sf0001)
    assert found.dtypes == [("doc_id", "bigint"), ("n_features", "bigint"), ("weight", "bigint"), ("score", "bigint"), ("rank", "bigint")]
    wanted = expected(texts("documents", "doc_id", "text"), [t for t, in texts("benchmark", "text")], 25)
    assert sorted(map(tuple, found.collect()), key=str) == wanted
