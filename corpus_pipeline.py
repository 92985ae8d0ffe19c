"""Prepare a document table for training: filter, deduplicate, mix and pack.

Each stage takes the documents that the stage before it kept, in the columns of the
``documents`` table, and every stage's result is written as Parquet and read again.  The
last stage returns the packed pieces.

    import corpus_pipeline
    packed = corpus_pipeline.run(spark, "/data/landing")

The folder holds ``documents`` and ``labels`` as Parquet tables, and the environment
variable TOKENIZER_DIR names the folder of the tokenizer file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.cotraining import learn_quality
from recordflow.llm.mixing import mix_sources
from recordflow.llm.near_duplicates import drop_near_duplicates
from recordflow.llm.packing import cut_documents, pack
from recordflow.llm.queries import TOXIC, tokenizer_path
from recordflow.llm.toxicity import learn_toxicity
from recordflow.sources.tables import read_table
from recordflow.workspace import run_dir

GOOD = 0.5  # score from which a document counts as good
REPETITION = 1.5  # most uses of a document from a small source for one from the largest


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(*map(F.col, ("text", "source", "lang", "n_chars"))) >= GOOD)


def civil_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) < TOXIC)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once; those of small sources up to REPETITION times on average."""
    return mix_sources(docs, entropy=None, repetition=REPETITION).select(*[f"`{c}`" for c in docs.columns])


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its sequence of 2048 tokens and its place there."""
    return pack(cut_documents(docs, tokenizer_path()).selectExpr("row", "doc_id", "piece", "start", "length", "crc32(ids) as ids_crc32"))


STAGES = [
    ("quality classifier", good_documents),
    ("toxicity", civil_documents),
    ("near duplicates", distinct_documents),
    ("source mixture", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
