"""Toxicity, quality, lines, licences and languages on small made-up texts."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import line_quality
from recordflow.llm.cotraining import learn_quality
from recordflow.llm.language import ORDER, SYMBOLS, LanguageModel, context_tree, learn_languages
from recordflow.llm.licences import evaluate, licence_notices
from recordflow.llm.line_quality import LineModel, learn_lines, line_report
from recordflow.llm.samples import labelled_sample
from recordflow.llm.toxicity import ToxicityModel, learn_toxicity

from .rows import SCHEMA, odd_documents, sentence, with_clashing_columns

NONE = "doc_id long, toxic int, quality int"


def score(spark, column, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "k long, text string")
    return [r.found for r in rows.select("k", column.alias("found")).orderBy("k").collect()]


# toxicity ------------------------------------------------------------------

def test_folded_insults_count_and_exceptions_do_not(spark):
    model = ToxicityModel()
    # spelled with digits, signs and letters of other scripts, as made-up examples
    toxic = ["you idiot moron", "you 1d10t m0r0n", "you іdіоt mоrоn", "YOU ÍDIOT!! MORON", "trash cannot read, trash cannot write, trash cannot think"]
    clean = ["put it in the trash can near the clown fish", "trash cans, trash bags.", "patriotic idiom", "", None, sentence(40, 1)]
    found = score(spark, model.score(F.col("text")), toxic + clean)
    assert min(found[:5]) > 0.5 > 0.2 > max(found[5:]) and len(set(np.round(found[:3], 6))) == 1


def test_length_lowers_toxicity():
    model = ToxicityModel()
    short, long = (model.weigh("idiot " + sentence(n, 3), model.automaton()) for n in (5, 2000))
    assert short[0] == long[0] and short[1] > long[1]


def test_learned_terms_generalise(spark):
    # "zorgl" stands for an insult that the first lexicon does not know
    texts = [(k, sentence(60, k) + (f" zorgl{sentence(1, k)} " if k % 5 == 0 else " ") + sentence(20, -k)) for k in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 5 = 0 as int) as toxic")
    model = learn_toxicity(docs.where("doc_id < 450"), labels)
    found = docs.where("doc_id >= 450").select("doc_id", model.score(F.col("text")).alias("score")).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in found)


# samples ---------------------------------------------------------------------

def test_sample_is_bounded_and_leaves_out_contradictions(spark):
    docs = spark.range(100).selectExpr("id as doc_id", "'x' as text", "'mine' as target")
    labels = spark.createDataFrame([(k % 100, None, k % 2 if k < 190 else 1 - k % 2) for k in range(200)] + [(None, None, 1), (5, None, None)], NONE)
    sample = labelled_sample(docs, labels, "quality", (10, 1000)).collect()
    assert [sum(r.target == k for r in sample) for k in (0, 1)] == [10, 45]
    assert all(r.target == r.doc_id % 2 and r.doc_id < 90 for r in sample)


# lines -----------------------------------------------------------------------

def test_viterbi_equals_trying_every_sequence():
    draw = np.random.default_rng(1)
    for _ in range(20):
        model = LineModel(draw.normal(size=12), draw.normal(size=(2, 2)))
        features = draw.normal(size=(6, 11))
        speaks = features @ model.weight[:-1] + model.weight[-1]
        total = lambda s: sum(v * x for v, x in zip(speaks, s)) + sum(model.change[a, b] for a, b in zip(s, s[1:]))
        assert tuple(model.content(features).astype(int)) == max(product((0, 1), repeat=6), key=total)


def poor(k):
    return "\n".join(w.upper() + "!! | ### $$$ " + w for w in sentence(30, k).split())


def labelled_documents(spark, count=240):
    good_line = lambda k: sentence(12, -k).capitalize() + ".\n"
    rows = [(k, good_line(k) * (k % 8 == 0) + poor(k) if k % 4 == 0 else ".\n".join(sentence(12, 100 * k + n).capitalize() for n in range(8)), "en", f"s{k % 3}", 100)
            for k in range(count)]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs, docs.selectExpr("doc_id", "cast(doc_id % 4 > 0 as int) as quality")


def test_boilerplate_lines_are_found(spark):
    docs, labels = labelled_documents(spark)
    model = learn_lines(docs, labels)
    mixed = sentence(30, 7).capitalize() + ".\n" + poor(9)
    found = score(spark, line_report(F.col("text"), model), [sentence(30, 5) + ".", poor(8), mixed, None, "a b a\na b a\n \n \n a#b"])
    assert found[0].content == 1 and found[1].content == 0
    assert 0 not in found[2].boilerplate and len(found[2].boilerplate) >= 28
    assert (found[3].n_words, found[3].content) == (0, 0.0)
    assert tuple(found[4])[:5] == (7, 9, 1, 1, 6)


def test_a_long_text_leaves_room_for_other_documents(spark, monkeypatch):
    monkeypatch.setattr(line_quality, "STRETCHES", 40)
    docs, labels = labelled_documents(spark)
    long = spark.createDataFrame([(1001, ".\n".join(sentence(12, k).capitalize() for k in range(40 * 32)), "en", "s", 100)], SCHEMA)
    model = learn_lines(long.union(docs), labels.union(spark.createDataFrame([(1001, 1)], "doc_id long, quality int")))
    found = score(spark, line_report(F.col("text"), model), [sentence(30, 5) + ".", poor(8)])
    assert [r.content for r in found] == [1, 0]


def test_lines_without_labels_are_content(spark):
    model = learn_lines(odd_documents(spark), spark.createDataFrame([], NONE))
    assert odd_documents(spark).select(line_report(F.col("text"), model).alias("x")).where("x.n_words > 0 and x.content < 1").count() == 0


# quality ---------------------------------------------------------------------

def test_quality_of_held_out_documents(spark):
    docs, labels = labelled_documents(spark)
    model = learn_quality(docs, labels.where("doc_id < 160"))
    arguments = [F.col(c) for c in ("text", "source", "lang", "n_chars")]
    found = docs.where("doc_id >= 160").select("doc_id", model.score(*arguments).alias("score")).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 > 0) for r in found)
    odd = with_clashing_columns(odd_documents(spark))
    assert all(0 <= r[0] <= 1 for r in odd.select(model.score(*arguments)).collect())


def test_quality_without_labels_or_documents(spark):
    docs, arguments = odd_documents(spark), [F.col(c) for c in ("text", "source", "lang", "n_chars")]
    for table in (docs, docs.where("false")):
        model = learn_quality(table, spark.createDataFrame([], NONE))
        assert {r[0] for r in docs.select(model.score(*arguments)).collect()} == {0.5}


def test_toxicity_without_labels(spark):
    model = learn_toxicity(odd_documents(spark).where("false"), spark.createDataFrame([], NONE))
    assert all(0 <= r[0] < 0.3 for r in odd_documents(spark).select(model.score(F.col("text"))).collect())


# licences --------------------------------------------------------------------

@pytest.mark.parametrize("expression, demand, labels", [
    ("MIT", 0.1, ["mit"]),
    ("GPL-3.0-only OR MIT", 0.1, ["gpl", "mit"]),
    ("GPL-3.0-only AND MIT", 0.6, ["gpl", "mit"]),
    ("GPL-2.0 WITH Classpath-exception-2.0", 0.4, ["gpl"]),
    ("MIT OR GPL-2.0 AND CC-BY-NC-4.0", 0.1, ["mit", "gpl", "cc-by-nc"]),
    ("(MIT OR GPL-2.0) AND CC-BY-NC-4.0", 0.8, ["mit", "gpl", "cc-by-nc"]),
    ("Own-1.0", 0.9, ["own-1.0"]),
    ("", 0.9, []),
    (") AND (", 0.9, []),
    ("MIT */ more text", 0.1, ["mit"]),
])
def test_expressions(expression, demand, labels):
    value, found = evaluate(expression)
    assert value == pytest.approx(demand) and found == labels


def test_notices_and_places(spark):
    texts = ["Under CC-BY or cc  by; all RIGHTS reserved.", "GNU General Public License", None, "ccby all rights, reserve",
             "// SPDX-License-Identifier: Apache-2.0 OR GPL-2.0\ncode"]
    found = score(spark, licence_notices(F.col("text")), texts)
    assert tuple(found[0])[:6] == (9, 3, 1, 6, ["cc-by", "reserved"], ["cc-by", "reserved"])
    assert found[1].labels == ["gpl"] and found[1].first_word == 1
    assert tuple(found[2])[:4] == (0, 0, None, None) and found[3].n_places == 0
    assert found[4].labels == ["apache", "gpl"] and found[4].demand == pytest.approx(0.1) and found[4].expressions == ["Apache-2.0 OR GPL-2.0"]


# languages -------------------------------------------------------------------

def test_code_lengths_are_those_of_a_distribution():
    draw = np.random.default_rng(0)
    node, bits = context_tree([draw.choice([1, 2, 3, 9], 500, p=[0.5, 0.3, 0.1, 0.1]) for _ in range(3)])
    assert len(node) == SYMBOLS**ORDER and np.allclose(np.exp2(-bits.astype(float)).sum(axis=1), 1, atol=1e-4)


def test_code_length_adds_up_over_blocks():
    model = LanguageModel({"a": [sentence(2000, 1)], "b": [sentence(2000, 2, "fghijklmno")]})
    text = sentence(30_000, 3)
    cut = [model.bits(text[:50_000]), model.bits(text)]
    assert len(text) > 1 << 16 and (cut[1] > cut[0]).all() and model.predict(text)[0] == "a"


def test_languages_of_held_out_documents(spark):
    letters = {"aa": "abcdefgh", "bb": "defghijk", "cc": "éèabcdmn"}
    rows = [(k, sentence(25, k, list(letters.values())[k % 3]), list(letters)[k % 3], "s", 1) for k in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = learn_languages(docs.where("doc_id < 200"))
    found = docs.where("doc_id >= 200").select("lang", model.identify(F.col("text")).alias("x")).collect()
    assert sum(r.lang == r.x.language for r in found) >= 0.97 * len(found)
    assert [tuple(x) for x in score(spark, model.identify(F.col("text")), [None, "", "12 ; 3"])] == [("und", 0.0)] * 3
    assert learn_languages(docs.where("false")).predict("text") == ("und", 0.0)
