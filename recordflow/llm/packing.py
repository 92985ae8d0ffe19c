"""Best-fit packing of documents into token sequences of a fixed length.

Documents become pieces of at most ``length`` tokens.  Packing sees only the size
of each piece, never its ids.  It works in rounds.  Each round deals the open
items over blocks of ``BLOCK_ITEMS`` and packs every block on its own: largest
item first, into the fullest bin that still has room.  Bins that are nearly full
are final.  The others become the items of the next round, which has fewer blocks,
so underfull bins meet in ever larger parts of the corpus.  The last round has one
block, or closes hardly any bins because what is left does not fit together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import run_dir
from .tokens import ID_BYTES, encoder, flushed, read_tokenizer

BLOCK_ITEMS = 20_000
NEARLY_FULL = 1 / 256  # share of a final bin that may stay free

_PIECES = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()),
                     ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])


def _cut(batches: Iterator[pa.RecordBatch], definition: str, length: int, end: bytes) -> Iterator[pa.RecordBatch]:
    encode = encoder(definition).encode

    def pieces() -> Iterator[tuple]:
        for batch in batches:
            for row, doc_id, text in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                total, start, piece = len(ids) // ID_BYTES, 0, 0
                stop = total % length or min(total, length)
                while start < total:
                    yield row, doc_id, piece, start, stop - start, ids[ID_BYTES * start : ID_BYTES * stop]
                    start, stop, piece = stop, stop + length, piece + 1

    return flushed(pieces(), _PIECES, 5)


def cut_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize documents and cut them into pieces of at most ``length`` tokens.

    ``docs`` needs doc_id (long) and text; other columns are ignored.  Every text
    gets ``end_id`` behind it; a null text is empty, so its one piece is that id.
    Only longer documents are cut; their first piece takes the odd length and the
    others are full.  Returns ``row`` (number of the input row, which tells repeated
    doc_ids apart), ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``
    (little-endian unsigned 32-bit integers).
    """
    definition, end = read_tokenizer(tokenizer), int(end_id).to_bytes(ID_BYTES, "little")
    return (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
            .mapInArrow(lambda x: _cut(x, definition, length, end),
                        "row long, doc_id long, piece int, start long, length long, ids binary"))


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number of each item, and tokens used in each bin.

    Bit n of ``rooms`` says that some bin has n tokens free, so the fullest bin
    that takes an item is found by one shift.
    """
    bins, used = np.empty(len(sizes), np.int64), []
    free: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            bin_ = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room, bin_ = length, len(used)
            used.append(0)
        bins[item] = bin_
        used[bin_] += size
        free[room - size].append(bin_)
        rooms |= 1 << (room - size)
    return bins, np.array(used, np.int64)


def _pack(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []

    def packed() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        members = table["members"].chunk(0)
        bins, used = best_fit(table["size"].to_numpy(), length)
        order = np.argsort(bins, kind="stable")
        counts = np.diff(members.offsets.to_numpy())[order]
        ends = np.cumsum(counts)[np.cumsum(np.bincount(bins, minlength=len(used))) - 1]
        merged = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), members.take(pa.array(order)).flatten())
        return pa.RecordBatch.from_arrays([pa.array(used), merged.cast(members.type)], ["size", "members"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK_ITEMS:
            yield packed()
            held = []
    if held:
        yield packed()


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Place pieces in as few sequences of at most ``length`` tokens as it can.

    ``pieces`` needs a column ``length`` from 1 to ``length``.  Returns all its
    columns with ``sequence_id`` and ``offset``, the place in that sequence; columns
    of these names are replaced.  Leave out the ids: they are not needed here.  An
    empty table gives an empty table.
    """
    spark = pieces.sparkSession
    folder = run_dir(spark, "packing")
    keep = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    items = pieces.select(F.col("length").cast("long").alias("size"), F.array(F.struct(*keep)).alias("members"))
    items.write.parquet(f"{folder}/0")
    step, blocks, before = 0, None, None
    final = length - int(length * NEARLY_FULL)
    while True:
        items = spark.read.parquet(f"{folder}/{step}")
        if step:
            items = items.where(F.col("size") < final)
        count = items.count()
        if blocks == 1 or before is not None and count > 0.99 * before:
            break
        blocks = min(max(1, -(-count // BLOCK_ITEMS)), blocks - 1 if blocks else count + 1)
        step, before = step + 1, count
        (items.repartition(blocks).mapInArrow(lambda x: _pack(x, length), items.schema)
         .write.parquet(f"{folder}/{step}"))
    closed = [spark.read.parquet(f"{folder}/{k}").where(F.col("size") >= final) for k in range(1, step)]
    bins = spark.read.parquet(f"{folder}/{step}")
    for part in closed:
        bins = bins.unionByName(part)
    place = F.expr("""transform(members, (m, i) -> struct(m as member,
        aggregate(slice(members, 1, i), 0L, (total, x) -> total + x.length) as offset))""")
    return (bins.withColumn("sequence_id", F.monotonically_increasing_id())
            .select("sequence_id", F.explode(place).alias("placed"))
            .select("placed.member.*", "sequence_id", "placed.offset"))


def sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """Join the ids of ``pieces`` (row, piece, ids) to their places: one row per
    sequence with ``sequence_id``, ``length`` and the joined ``ids``."""
    parts = places.select("row", "piece", "sequence_id", "offset", "length").join(
        pieces.select("row", "piece", "ids"), ["row", "piece"])
    return (parts.groupBy("sequence_id")
            .agg(F.sum("length").alias("length"), F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", "length",
                    F.expr("aggregate(parts.ids, X'', (all, part) -> concat(all, part))").alias("ids")))
