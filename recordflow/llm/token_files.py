"""Token id files with a shared compression dictionary.

A folder of token files holds shards in ascending order of doc_id:

    data/NAME.tokens    one zstandard frame per document: its ids as little-endian
                        unsigned 32-bit integers, the end id included
    data/NAME.index     per document 32 bytes, little-endian: doc_id, position of
                        its frame, bytes of its frame, number of ids
    dictionary          the zstandard dictionary that all frames share
    manifest/           Parquet, one row per shard: name, place in the order,
                        number of documents and ids, hash of the dictionary

Each document can be read alone by its index entry.  A task writes under a new
name and the manifest lists only the names of tasks that ended well, so a repeated
task or a lost executor leaves at most a file that nothing reads.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tokens import ID_BYTES, encoder, flushed, read_tokenizer

SAMPLE_DOCUMENTS = 1000  # for the dictionary
SAMPLE_CHARACTERS = 8000  # of each sampled document
DICTIONARY_BYTES = 64 << 10
NO_ID = -(2**63)  # stands for a null doc_id in an index
ENTRY = np.dtype([("doc_id", "<i8"), ("at", "<i8"), ("size", "<i8"), ("n_tokens", "<i8")])

_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
_SHARDS = pa.schema([("name", pa.string()), ("place", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for these serialized id arrays.  Too few or too uniform samples
    to train on are used as they are; without any, the dictionary is empty."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if len(data) >= 8 else None


def _write(batches: Iterator[pa.RecordBatch], folder: str, definition: str, dictionary: bytes,
           end: bytes) -> Iterator[pa.RecordBatch]:
    encode, place = encoder(definition).encode, TaskContext.get().partitionId()
    squeeze = zstandard.ZstdCompressor(level=1, dict_data=_dictionary(dictionary)).compress
    files, base = _open(folder)
    name, at, entries = uuid.uuid4().hex, 0, []
    batches = (b for b in batches if b.num_rows)
    first = next(batches, None)
    if first is None:
        return
    with files.open_output_stream(f"{base}/data/{name}.tokens") as out:
        while first is not None:
            for doc_id, text in zip(first["doc_id"].to_pylist(), first["text"]):
                ids = encode(text.as_py() or "") + end
                frame = squeeze(ids)
                out.write(frame)
                entries.append((NO_ID if doc_id is None else doc_id, at, len(frame), len(ids) // ID_BYTES))
                at += len(frame)
            first = next(batches, None)
    index = np.array(entries, ENTRY)
    with files.open_output_stream(f"{base}/data/{name}.index") as out:
        out.write(index.tobytes())
    yield pa.RecordBatch.from_arrays(
        [pa.array([x], t) for x, t in zip([name, place, len(index), int(index["n_tokens"].sum())], _SHARDS.types)], schema=_SHARDS)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Tokenize every document and write token files to the new folder ``folder``.

    ``docs`` needs doc_id (long) and text; other columns are ignored.  ``folder`` is
    a path or URI that all executors reach.  A null text is empty, so only its end id
    is stored.  Null doc_ids come first; rows with equal doc_ids are all stored, next
    to each other.  The dictionary is trained on at most SAMPLE_DOCUMENTS documents.
    """
    definition, end = read_tokenizer(tokenizer), int(end_id).to_bytes(ID_BYTES, "little")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def serialized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([encode(t) for t in batch["text"].to_pylist()], pa.binary())], ["ids"])

    count = docs.count()
    share = min(1.0, 1.2 * SAMPLE_DOCUMENTS / max(count, 1))
    sample = (docs.where("text <> ''").sample(share, 1).limit(SAMPLE_DOCUMENTS)
              .select(F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")).mapInArrow(serialized, "ids binary"))
    dictionary = train_dictionary([bytes(x.ids) for x in sample.collect()])

    files, base = _open(folder)
    files.create_dir(f"{base}/data")
    with files.open_output_stream(f"{base}/dictionary") as out:
        out.write(dictionary)
    (docs.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
     .mapInArrow(lambda x: _write(x, folder, definition, dictionary, end), "name string, place long, n_docs long, n_tokens long")
     .withColumn("dictionary", F.lit(hashlib.sha256(dictionary).hexdigest()))
     .write.parquet(f"{folder}/manifest"))


def _read(batches: Iterator[pa.RecordBatch], folder: str, dictionary: bytes, wanted: list[int] | None) -> Iterator[pa.RecordBatch]:
    expand = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary)).decompress
    files, base = _open(folder)

    def documents() -> Iterator[tuple]:
        for batch in batches:
            for name, start in zip(batch["name"].to_pylist(), batch["start"].to_pylist()):
                with files.open_input_stream(f"{base}/data/{name}.index") as file:
                    index = np.frombuffer(file.read(), ENTRY)
                starts = start + np.cumsum(index["n_tokens"]) - index["n_tokens"]
                chosen = range(len(index)) if wanted is None else np.flatnonzero(np.isin(index["doc_id"], wanted)).tolist()
                with files.open_input_file(f"{base}/data/{name}.tokens") as file:
                    for k in chosen:
                        doc_id, at, size, n_tokens = index[k].tolist()
                        file.seek(at)
                        yield None if doc_id == NO_ID else doc_id, int(starts[k]), n_tokens, expand(file.read(size))

    return flushed(documents(), _DOCUMENTS, 3)


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Read token files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids``.  With ``doc_ids`` only the frames of these documents are
    read.  A dictionary that is not the one the files were written with is an error.
    """
    files, base = _open(folder)
    with files.open_input_stream(f"{base}/dictionary") as file:
        dictionary = file.read()
    shards = spark.read.parquet(f"{folder}/manifest")
    foreign = shards.where(F.col("dictionary") != hashlib.sha256(dictionary).hexdigest()).limit(1).count()
    if foreign:
        raise ValueError(f"{folder} was written with another dictionary")
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)  # over shards, not documents
    shards = shards.select("name", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("long")).alias("start"))
    return (shards.repartition(max(1, shards.count()))
            .mapInArrow(lambda x: _read(x, folder, dictionary, doc_ids), "doc_id long, start long, n_tokens long, ids binary"))
