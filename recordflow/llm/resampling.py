"""Draw documents that resemble a target collection, by importance resampling.

Features are all runs of one or two consecutive words, hashed into buckets.  A bucket's
gain says how much more frequent it is in the target than in the corpus, and a
document's weight is the mean gain over its features.  Weights with Gumbel noise added
are drawn from the top, which equals drawing without replacement in proportion to the
exponentiated weights.

Texts are handled a batch at a time: they are joined with a separator that no word
contains, one pass of a pattern finds the words of all of them, and the place of each
word among the texts' ends tells which text it belongs to.  Pairs of words from two
texts are masked before the counting.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import run_dir
from .words import lower_ascii

BUCKETS = 10_000
SCALE = 1000  # gains, weights and scores are whole thousandths
BLOCK = 1 << 18  # bytes of text joined at once
LEAST_WORDS = 20

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
_IN_WORD = np.array([bool(_WORD.match(bytes([value]))) for value in range(256)])


def _parts(text: bytes, block: int) -> Iterator[bytes]:
    """Stretches of about ``block`` bytes; each begins with the last word of the one before."""
    start = 0
    while (gap := _GAP.search(text, start + block)) and (word := _WORD.search(text, gap.end())):
        yield text[start : word.end()]
        start = word.start()
    yield text[start:]


def _joined(parts: list[bytes], text: list[int], goes_on: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    data = b"\n".join(parts)
    words = _WORD.findall(data)
    starts = np.flatnonzero(np.diff(_IN_WORD[np.frombuffer(data, np.uint8)], prepend=False, append=False))[::2]
    part = np.searchsorted(np.cumsum([len(part) + 1 for part in parts]), starts, "right")
    single = list(map(crc32, words))
    double = np.fromiter(map(crc32, words[1:], map(crc32, repeat(b" "), single)), np.int64, max(len(words) - 1, 0))
    inside = part[1:] == part[:-1]
    fresh = np.zeros(len(words), bool)
    fresh[1:] = inside
    fresh |= ~np.array(goes_on, bool)[part]  # the first word of a later stretch was counted before
    text = np.array(text, np.int64)[part]
    return np.concatenate([text[fresh], text[1:][inside]]), np.concatenate([np.array(single, np.int64)[fresh], double[inside]])


def features(texts: Iterable[bytes], block: int = BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Number of the text and CRC-32 of every feature, for one block of texts after the other.

    Words are runs of digits, letters a to z and characters beyond ASCII, with A to Z
    lowered.  The CRC-32 is that of the words joined by one space.
    """
    held: tuple[list, list, list] = ([], [], [])
    size = 0
    for number, text in enumerate(texts):
        for later, part in enumerate(_parts(lower_ascii(text), block)):
            if size and size + len(part) > block:
                yield _joined(*held)
                held, size = ([], [], []), 0
            for column, value in zip(held, (part, number, later > 0)):
                column.append(value)
            size += len(part) + 1
    if size:
        yield _joined(*held)


def _bytes(texts: pa.Array) -> Iterator[bytes]:
    return (value.as_buffer().to_pybytes() if value.is_valid else b"" for value in texts)


def feature_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often the features of all texts fall into each bucket.  Null texts have none."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, codes in features(_bytes(batch["text"])):
                total += np.bincount(codes % buckets, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = (texts.select(F.col("text").cast("string").alias("text")).mapInArrow(counted, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(buckets, np.int64)
    for row in rows:
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target,
    with one added to every count."""
    here, there = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(SCALE * math.log((t + 1) * here / ((s + 1) * there)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(text: Column, gains: np.ndarray) -> Column:
    """Struct of ``n_features`` and ``weight``, the mean gain rounded down; 0 without features."""

    @F.arrow_udf("n_features long, weight long")
    def weighed(texts: pa.Array) -> pa.Array:
        count, total = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for owner, codes in features(_bytes(texts)):
            count += np.bincount(owner, minlength=len(texts))
            total += np.bincount(owner, gains[codes % len(gains)], len(texts))
        weight = total.astype(np.int64) // np.maximum(count, 1)
        return pa.StructArray.from_arrays([pa.array(count), pa.array(weight)], ["n_features", "weight"])

    return weighed(text.cast("string"))


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on ``seed`` and ``key`` alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    share = (drawn.cast("double") + 0.5) / float(1 << 32)
    return F.floor(-float(SCALE) * F.log(-F.log(share))).cast("long")


def _ranked(scored: DataFrame, fits: Column, share: int) -> DataFrame:
    """Add ``rank`` to the ``share`` percent of the fitting rows with the highest scores.

    Scores are whole numbers of a bounded range (about 120,000 values), so their counts
    give each score its first rank, and only rows of equal score are sorted together.
    """
    counts = scored.where(fits).groupBy("score").count().orderBy(F.desc("score")).collect()
    wanted, before, first = sum(row["count"] for row in counts) * share // 100, 0, []
    for row in counts:
        if before >= wanted:
            break
        first.append((row.score, before))
        before += row["count"]
    if not first:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    high = fits & (F.col("score") >= first[-1][0])
    ranks = scored.sparkSession.createDataFrame(first, "score long, before long")
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    drawn = (scored.where(high).join(F.broadcast(ranks), "score")
             .withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
             .select(*scored.columns, "rank"))
    return drawn.unionByName(scored.where(~high).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, share: int = 25, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``share`` percent of the documents so that they resemble ``target``.

    ``docs`` needs doc_id and text, ``target`` needs text; other columns are ignored.
    Returns one row per document: doc_id, ``n_features``, ``weight``, ``score`` (weight and
    noise) and ``rank``, from 1 for the highest score, null if not drawn.  Equal scores go
    to the smaller doc_id.  Documents with fewer than LEAST_WORDS words, among them null and
    empty ones, are never drawn and do not count towards the share.  Repeated rows are
    separate documents that get the same noise.  An empty target weighs every document
    by how rare its words are; an empty ``docs`` gives an empty table.
    """
    gains = bucket_gains(feature_counts(docs, buckets), feature_counts(target, buckets))
    folder = run_dir(docs.sparkSession, "resampling")
    (docs.select("doc_id", weigh(F.col("text"), gains).alias("found")).select("doc_id", "found.*")
     .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).write.parquet(folder))
    # n words make n single features and n - 1 pairs
    return _ranked(docs.sparkSession.read.parquet(folder), F.col("n_features") >= 2 * LEAST_WORDS - 1, share)
