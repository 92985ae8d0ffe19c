"""Near-duplicate documents: minhash banding, verification, connected components.

Each document becomes the set of its distinct word shingles.  Equal sets are one
class from the start.  Every class gets many universal-hash minima; classes that
agree in all minima of a band share a bucket, and each bucket links its members
to its smallest one, so a bucket of n members gives n links and never n * n
pairs.  The components of these links are candidate groups: two documents whose
sets are similar enough fall into one group, except with probability
(1 - similarity ** rows) ** bands (5e-8 at 0.8 with 32 bands of 4 rows).

Inside a candidate group links are confirmed on the full sets.  A search walks
from document to document and compares each with those not reached yet:
signatures first, then the sets.  Groups above ``BLOCK_ROWS`` rows are cut into
blocks, and each pair of blocks is searched on its own, so no task holds more
than two blocks.  The components of the confirmed links are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from ..workspace import run_dir
from .components import components
from .runs import runs
from .words import SPACE, lower_ascii, mix, shingles, word_hashes, word_table

BLOCK_ROWS = 1000
SIGNATURE_MARGIN = 0.25  # seven standard deviations of a 128-value signature at 0.8


class Signer:
    """Minima of ``bands * rows`` universal hash functions over a shingle set."""

    def __init__(self, bands: int, rows: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.factor = (random.integers(0, 2**63, bands * rows, np.uint64) << np.uint64(1) | np.uint64(1))[:, None]
        self.shift = random.integers(0, 2**64, bands * rows, np.uint64)[:, None]

    def minima(self, items: np.ndarray) -> np.ndarray:
        low = np.full(self.bands * self.rows, np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(items), 512):  # stays in the processor's cache
            part = (items[None, at : at + 512] >> np.uint64(32)) * self.factor
            part += self.shift
            np.minimum(low, part.min(axis=1), out=low)
        return low >> np.uint64(32)

    def buckets(self, minima: np.ndarray) -> np.ndarray:
        """One 64-bit bucket number for each band, different between bands."""
        out = np.arange(1, self.bands + 1, dtype=np.uint64)
        for column in minima.reshape(self.bands, self.rows).T:
            out = mix(out * np.uint64(0x9E3779B97F4A7C55) + column)
        return out.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch], words: int, signer: Signer) -> Iterator[pa.RecordBatch]:
    is_word = word_table(SPACE)
    for batch in batches:
        count, set_id, signature, buckets = [], [], [], []
        for text in batch["doc"].field("text"):
            value = text.as_buffer()
            items = shingles(word_hashes(lower_ascii(value.to_pybytes()), is_word), words) if value else []
            count.append(len(items))
            if not len(items):
                for column in (set_id, signature, buckets):
                    column.append(None)
                continue
            set_id.append(np.array([items.sum(), mix(items).sum()], np.uint64).tobytes())
            minima = signer.minima(items)
            signature.append(minima.astype(np.uint8).tobytes())
            buckets.append(signer.buckets(minima))
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc"], pa.array(count, pa.int64()), pa.array(set_id, pa.binary()),
             pa.array(signature, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
            ["row", "doc", "n_shingles", "set_id", "signature", "buckets"])


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets are similar enough."""
    common = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
    return 100 * common >= percent * (len(a) + len(b) - common)


def _search(rows: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (row, earlier row) that join what is connected among these documents."""
    least = signatures.shape[1] * (percent / 100 - SIGNATURE_MARGIN)
    left, links = np.arange(len(rows)), []
    while len(left):
        start, left = left[0], left[1:]
        ahead = [start]
        while ahead and len(left):
            at = ahead.pop()
            near = np.flatnonzero((signatures[left] == signatures[at]).sum(axis=1) >= least)
            found = [i for i in near if _similar(sets[at], sets[left[i]], percent)]
            links += [(int(rows[left[i]]), int(rows[start])) for i in found]
            ahead += list(left[found])
            left = np.delete(left, found)
    return links


def _confirmed(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    is_word = word_table(SPACE)
    for group in runs(batches, ["part"]):
        rows = group["row"].to_numpy()
        signatures = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint8).reshape(len(rows), -1)
        sets = [shingles(word_hashes(lower_ascii(t.as_buffer().to_pybytes()), is_word), words) for t in group["text"]]
        links = _search(rows, signatures, sets, percent)
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def _sign(docs: DataFrame, folder: str, words: int, signer: Signer) -> DataFrame:
    """Write every row, numbered, with its set's size, identity, signature and buckets."""
    columns = [F.col(f"`{c}`").cast({"doc_id": "long", "text": "string"}.get(c, kind)).alias(c) for c, kind in docs.dtypes]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*columns).alias("doc"))
    schema = (StructType([*rows.schema.fields]).add("n_shingles", "long").add("set_id", "binary")
              .add("signature", "binary").add("buckets", ArrayType(LongType())))
    rows.mapInArrow(lambda x: _signed(x, words, signer), schema).write.parquet(f"{folder}/signed")
    return docs.sparkSession.read.parquet(f"{folder}/signed")


def _group(signed: DataFrame, folder: str, words: int, percent: int) -> DataFrame:
    """Columns row, doc_id, n_shingles, component_id and kept for every signed row."""
    spark = signed.sparkSession
    signed = signed.withColumn("doc_id", F.col("doc.doc_id"))
    classes = (signed.where("set_id is not null").groupBy("set_id")
               .agg(F.min("row").alias("row"), F.min("doc_id").alias("least_id")))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    members = signed.select("row", "buckets").join(classes.select("row"), "row").select("row", F.explode("buckets").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.min("row").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = components(members.join(hubs, "bucket").where("row <> b").select(F.col("row").alias("a"), "b").distinct())

    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    placed = (groups.join(blocks, "root")
              .withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select(F.col("node").alias("row"),
                      F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("part")))
    # a merge join at every size, so that small runs show the plan of large ones
    links = (signed.select("row", "signature", "doc.text").join(placed.hint("merge"), "row")
             .repartition("part").sortWithinPartitions("part", "row")
             .mapInArrow(lambda x: _confirmed(x, words, percent), "a long, b long"))
    roots = components(links)

    named = classes.join(roots, classes.row == roots.node, "left").select(
        "set_id", "least_id", F.coalesce("root", "row").alias("root"))
    names = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = named.drop("least_id").join(names, "root")
    out = (signed.select("row", "doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
           .withColumn("root", F.coalesce("root", "row"))
           .withColumn("component_id", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))))
    first = (out.where("doc_id <=> component_id").groupBy("root").agg(F.min("row").alias("row"))
             .select("row", F.lit(True).alias("kept")))
    return out.join(first, "row", "left").select(
        "row", "doc_id", "n_shingles", "component_id", F.coalesce("kept", F.lit(False)).alias("kept"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 32, rows: int = 4) -> DataFrame:
    """Group documents whose word shingle sets are similar.

    Words are runs between ASCII white space with A to Z lowered.  Two documents
    are linked when 100 * common shingles >= ``percent`` * all their shingles.

    ``docs`` needs doc_id (long) and text; other columns are ignored.  Returns one
    row per input row: ``row`` (number of the input row), ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest doc_id reachable over links, itself included) and
    ``kept`` (true for exactly one row of each group, one with the smallest doc_id).
    Texts that are null, empty or only white space have no shingles and stay
    alone; so their component_id is their own doc_id and they are kept.  A text of
    fewer words than ``words`` counts as one shingle.  Repeated rows and repeated
    doc_ids are separate documents.  A null doc_id never is a component's name
    unless no member has another.
    """
    folder = run_dir(docs.sparkSession, "near_duplicates")
    signed = _sign(docs.select("doc_id", "text"), folder, words, Signer(bands, rows))
    return _group(signed, folder, words, percent)


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 32, rows: int = 4) -> DataFrame:
    """``docs`` with one row of each group that ``near_duplicates`` finds, all columns kept."""
    folder = run_dir(docs.sparkSession, "near_duplicates")
    signed = _sign(docs, folder, words, Signer(bands, rows))
    dropped = _group(signed, folder, words, percent).where("not kept").select("row")
    return signed.select("row", "doc").join(dropped, "row", "left_anti").select("doc.*")
