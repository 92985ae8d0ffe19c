"""Approximate nearest neighbours by a permutation index.

A vector is represented by the pivots nearest to it, in order of nearness.  Vectors
that see the pivots in a similar order lie close together.  For this order every vector
gets one more component, which makes all of them equally long, so that the nearest
direction is also that of the largest inner product.  For every pivot an inverted
file holds the vectors that have it among their nearest, with its place in their order.

Vectors are dealt over blocks, and each block has inverted files of its own.  A query
reads the files of its own nearest pivots, which gives its footrule distance to every
vector of the block: the sum over pivots of the difference in place, where a pivot that
is not among the nearest stands behind them all.  The vectors of smallest distance are
compared exactly, and the best of all blocks are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import run_dir

PIVOTS = 256
NEAREST = 64  # pivots that represent a vector
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
COMPARED = 0.3  # share of a block that is compared exactly
SLICE = 64  # queries handled at once


def usable_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows (vec_id, vector) that can be compared: no null id, and a vector without
    null or non-finite components that is not all zero."""
    value = F.col(vector).cast("array<double>")
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("vector"))
            .where(F.col("vec_id").isNotNull() & fine & F.exists("vector", lambda x: x != 0)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for k, row in enumerate(column):
        row = row.values.to_numpy(zero_copy_only=False)
        out[k, : len(row)] = row
    return out


def levelled(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with a last component that makes each of them ``length`` long."""
    rest = np.sqrt(np.maximum(length**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.column_stack([vectors, rest])


def places(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """Weight of each pivot for each vector: ``nearest`` for the nearest one, then one
    less for each place, and 0 behind them."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :nearest]
    out = np.zeros((len(vectors), len(pivots)), np.int16)
    np.put_along_axis(out, order, np.arange(nearest, nearest - order.shape[1], -1, dtype=np.int16)[None, :], axis=1)
    return out


class Block:
    """Inverted files over the vectors of one block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, nearest: int, longest: float):
        order = np.argsort(ids, kind="stable")  # equal distances and products go to the smaller id
        self.ids, self.vectors = ids[order], vectors[order]
        weight = places(levelled(self.vectors, longest), pivots, nearest)
        self.files = [(rows := np.flatnonzero(column), column[rows].astype(np.int32)) for column in weight.T]
        self.total = weight.sum(axis=1, dtype=np.int32)

    def footrule(self, query: np.ndarray) -> np.ndarray:
        """Distance of a query, given as pivot weights, to every vector."""
        distance = self.total + int(query.sum())
        for pivot in np.flatnonzero(query):
            rows, weight = self.files[pivot]
            # |q - x| is q + x - 2 min(q, x)
            distance[rows] -= 2 * np.minimum(weight, int(query[pivot]))
        return distance

    def search(self, ids: np.ndarray, queries: np.ndarray, weight: np.ndarray, count: int, compared: float) -> Iterator[tuple]:
        """(query id, found id, inner product) for the best ``count`` of each query."""
        size = min(len(self.ids), max(4 * count, int(compared * len(self.ids))))
        for query_id, query, seen in zip(ids.tolist(), queries, weight):
            distance = self.footrule(seen)
            near = np.arange(len(distance)) if size == len(distance) else np.sort(
                np.argpartition(distance.astype(np.int64) * len(distance) + np.arange(len(distance)), size - 1)[:size])
            near = near[self.ids[near] != query_id]
            product = self.vectors[near] @ query
            best = np.lexsort((self.ids[near], -product))[:count]
            yield from ((query_id, int(self.ids[near[k]]), float(product[k])) for k in best)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20, vector: str = "embedding",
                    pivots: int = PIVOTS, nearest: int = NEAREST, compared: float = COMPARED) -> DataFrame:
    """The ``count`` vectors with the largest inner product found for each query.

    Both tables have vec_id and ``vector``, an array of numbers; rows that
    ``usable_vectors`` leaves out take no part.  A query never finds rows with its own
    vec_id.  Shorter vectors count as padded with zeros.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the product in double precision; equal scores go
    to the smaller vec_id.  Rows with equal vec_ids are all candidates.  If there are
    fewer candidates than ``count``, all are returned.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "vector_index")
    usable = usable_vectors(vectors, vector)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, rows, longest = usable.agg(F.max(F.size("vector")), F.count("*"), F.sqrt(F.max(square))).first()
    asked = usable_vectors(queries, vector)
    query_width, query_rows = asked.agg(F.max(F.size("vector")), F.count("*")).first()
    width = max(width or 1, query_width or 1)
    sample = usable.orderBy(F.xxhash64("vec_id", "vector"), "vec_id").limit(pivots).select("vector").toArrow()["vector"].combine_chunks()
    chosen = levelled(_matrix(sample, width), longest or 0.0)
    nearest = min(nearest, max(len(chosen), 1))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["block"], pa.array([v.tobytes() for v in _matrix(batch["vector"], width)], pa.binary())],
                ["vec_id", "block", "vector"])

    def blocks(table: DataFrame, size: int, total: int) -> DataFrame:
        return (table.withColumn("block", F.pmod(F.xxhash64("vec_id", "vector", F.lit(3)), F.lit(-(-total // size) or 1)))
                .mapInArrow(packed, "vec_id long, block long, vector binary")
                .groupBy("block").agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows")))

    def searched(pair: pa.Table) -> pa.Table:
        found: list[tuple] = []
        sides = []
        for name in ("rows", "asked"):
            items = pair[name].combine_chunks().flatten()
            sides.append((items.field("vec_id").to_numpy(), np.frombuffer(b"".join(items.field("vector").to_pylist())).reshape(-1, width)))
        (ids, values), (query_ids, wanted) = sides
        block = Block(ids, values, chosen, nearest, longest)
        seen = places(np.column_stack([wanted, np.zeros(len(wanted))]), chosen, nearest)  # a query has no share in the last component
        found.extend(block.search(query_ids, wanted, seen, count, compared))
        return pa.table([pa.array([x[k] for x in found], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    index_blocks = -(-rows // BLOCK_ROWS) or 1
    pairs = (blocks(asked, QUERY_ROWS, query_rows).select(F.col("block").alias("query_block"), F.col("rows").alias("asked"))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(index_blocks - 1).cast("long"))))
             .join(blocks(usable, BLOCK_ROWS, rows), "block"))
    (pairs.groupBy("block", "query_block").applyInArrow(searched, "query_id long, vec_id long, score double")
     .write.parquet(f"{folder}/found"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.parquet(f"{folder}/found").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
