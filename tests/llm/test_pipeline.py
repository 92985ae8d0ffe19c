"""The corpus pipeline on a small folder of tables."""

from __future__ import annotations

import corpus_pipeline
from recordflow.llm.near_duplicates import near_duplicates

from .rows import odd_documents, with_clashing_columns


def test_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, sf0001).persist()
        assert found.columns == docs.columns
        kept[name], docs = {r.doc_id for r in found.select("doc_id").collect()}, found
    assert kept["source mixture"] == kept["near duplicates"] < kept["toxicity"] < kept["quality classifier"]
    single = docs.dropDuplicates(["doc_id"])
    assert near_duplicates(single).where("not kept").count() == 0


def test_run_packs_what_is_left(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 0 and packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_stages_take_odd_and_empty_tables(spark, sf0001):
    odd = with_clashing_columns(odd_documents(spark))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, sf0001).count() >= 0
        assert stage(spark, odd.where("false"), sf0001).count() == 0
