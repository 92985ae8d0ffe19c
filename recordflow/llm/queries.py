"""Each operator applied to its whole table, for use as a named query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..workspace import run_dir
from .cotraining import learn_quality
from .language import learn_languages
from .lexical_packing import pack_related
from .licences import licence_notices
from .line_quality import LEAST_CONTENT, learn_lines, line_report
from .mixing import mix_sources
from .near_duplicates import near_duplicates
from .packing import cut_documents, pack
from .resampling import resample
from .token_files import read_token_files, write_token_files
from .toxicity import learn_toxicity
from .vector_index import nearest_vectors

# A quarter of the documents, chosen by their id, never teaches a model.
HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 4 = 2, false)"
TOXIC = 0.3  # score from which a document counts as toxic


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file, by default the byte-level one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, folder, "documents")
    model = learn_toxicity(docs.where(f"not {HELD_OUT}"), read_table(spark, folder, "labels"))
    return (docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in sequences of 2048 tokens."""
    pieces = cut_documents(read_table(spark, folder, "documents"), tokenizer_path())
    return pack(pieces.selectExpr("doc_id", "piece", "start", "length", "crc32(ids) as ids_crc32"))


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document and what they ask of a user."""
    found = read_table(spark, folder, "documents").select("doc_id", licence_notices(F.col("text")).alias("found"))
    return found.selectExpr(
        "doc_id", "found.n_words", "found.n_places as n_base", "found.first_word", "found.last_word",
        "array_join(found.phrase_labels, ',') as base_labels", "array_join(found.labels, ',') as labels", "found.demand as score")


def line_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether rules and lines keep it."""
    docs = read_table(spark, folder, "documents")
    model = learn_lines(docs, read_table(spark, folder, "labels"))
    return (docs.select("doc_id", line_report(F.col("text"), model).alias("found"))
            .selectExpr("doc_id", "found.n_words", "found.word_chars", "found.n_symbols", "found.n_dup_lines", "found.n_repeat_words",
                        "found.n_words < 50 or 100 * found.n_repeat_words > 50 * found.n_words as base_failed", "found.content")
            .withColumn("kept", ~F.col("base_failed") & (F.col("content") >= LEAST_CONTENT)))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(f"not {HELD_OUT}"))
    return (docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), model.identify(F.col("text")).alias("found"))
            .selectExpr("doc_id", "held_out", "found.language as lang_pred", "found.score"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, on four-word shingles."""
    found = near_duplicates(read_table(spark, folder, "documents"), words=4)
    return found.selectExpr("doc_id", "n_shingles", "component_id", "doc_id <=> component_id as kept")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of every document in a mixture with flatter source weights."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "source", "mix_pass", "mix_order")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text and its metadata."""
    docs = read_table(spark, folder, "documents")
    model = learn_quality(docs, read_table(spark, folder, "labels"))
    return (docs.select("doc_id", model.score(*map(F.col, ("text", "source", "lang", "n_chars"))).alias("score"))
            .withColumn("kept", F.col("score") >= 0.5))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and return their digests."""
    target = run_dir(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), target, tokenizer_path())
    return read_token_files(spark, target).selectExpr("doc_id", "start", "n_tokens", "crc32(ids) as ids_crc32")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the longer documents so that they resemble the benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), share=25, seed=7)


def related_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in full sequences of 4096 tokens, related documents together."""
    return (pack_related(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), length=4096, end_id=2)
            .selectExpr("doc_id", "start", "length", "crc32(ids) as ids_crc32", "doc_tokens", "sequence_id", "offset"))
