"""Pack documents with others that share their words, leaving no room unused.

Every document is encoded once, and the number of documents that hold each token says how
telling it is.  A document is then known by its most telling tokens, weighted by BM25.
Sorted by the first two of these, related documents lie near each other, and every stretch
of SHARD_TOKENS tokens becomes one shard with an inverted index of its own.

In a shard the first unused document is the seed of a window.  The index returns the unused
documents that score best for the seed's tokens, and they fill the window in that order.
The last one is cut where the window ends, and its rest is the next seed.  What does not
fill a window moves on to the next shard.  At the end of a task it is cut into sequences
whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import re
import sys
import types
from array import array
from bisect import bisect
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..workspace import run_dir
from .tokens import byte_letters, flushed, read_tokenizer

SHARD_TOKENS = 1 << 21
TELLING = 32  # tokens by which a document is found
SATURATION, LENGTH_SHARE = 1.2, 0.75  # BM25's k1 and b
REMEMBERED = 300_000  # words in each of two generations an encoder keeps
SAMPLED = 100  # documents for each task that say where its range of keys ends

_ENCODED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("ids", pa.binary())])
_PIECES = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class _WordIds(dict):
    """Ids of words by word, for tokenizers that drop white space and lower the case.

    Ids take two bytes each if the vocabulary allows it."""

    parts = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")  # letters, then symbols other than an apostrophe

    def __init__(self, definition: str):
        self.tokenizer, self.letters = Tokenizer.from_str(definition), byte_letters()
        self.code = np.dtype(id_kind(self.tokenizer)).char
        self.model, self.older = self.tokenizer.model, {}
        self[""] = b""

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            known = self.parts.fullmatch(word)
            if known and known[1] and known[2]:  # the tokenizer always parts them
                ids = self[known[1]] + self[known[2]]
            elif known and known[1]:  # one piece for the tokenizer, so its model can take the letters as they are
                spelled = word.lower().encode().decode("latin-1").translate(self.letters)
                ids = array(self.code, [t.id for t in self.model.tokenize(spelled)]).tobytes()
            else:
                ids = array(self.code, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def id_kind(tokenizer: Tokenizer) -> str:
    """Type of an id: the narrower of two that holds the whole vocabulary."""
    return "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def word_encoder(definition: str) -> _WordIds:
    """The encoder for a tokenizer file's text, kept for later tasks of this process."""
    kept = sys.modules.setdefault("recordflow_kept_word_ids", types.ModuleType("recordflow_kept_word_ids"))
    if getattr(kept, "definition", None) != definition:
        kept.definition, kept.encoder = definition, _WordIds(definition)
    return kept.encoder


def _ids(value: pa.Scalar, kind: str) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


class Telling(NamedTuple):
    """What BM25 needs to know of the corpus."""

    rarity: np.ndarray  # of each token; 0 if it occurs in one document only
    documents: int
    tokens: float  # in a document, on average

    def of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A document's TELLING heaviest tokens and their weights, heaviest first."""
        tokens, count = np.unique(ids, return_counts=True)
        weight = self.rarity[tokens] * count * (SATURATION + 1) / (
            count + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * len(ids) / self.tokens))
        best = np.argsort(-weight, kind="stable")[:TELLING]
        best = best[weight[best] > 0]
        return tokens[best], weight[best]


def _telling(encoded: DataFrame, size: int, kind: str) -> Telling:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)  # documents, then tokens, behind the counts of all ids
        for batch in batches:
            for value in batch["ids"]:
                ids = _ids(value, kind)
                total[np.unique(ids)] += 1
                total[size:] += (1, len(ids))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    total = np.zeros(size + 2)
    for row in encoded.select("ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        total[row.id] = row.n
    held, (documents, tokens) = total[:size], total[size:]
    rarity = np.where(held > 1, np.log1p((documents - held + 0.5) / (held + 0.5)), 0)
    return Telling(rarity, int(documents), tokens / max(documents, 1))


def _range_ends(table: DataFrame, known: Column, tasks: int, documents: int) -> list[tuple[int, int]]:
    """Keys and rows that split the documents into about equal ranges, from a sample.

    Spark's own range partitioning would find the keys of all documents twice."""
    sample = table.sample(min(1.0, SAMPLED * tasks / max(documents, 1)), 7)
    found = sorted((row.key, row.row) for row in sample.select("row", known).select("row", "known.key").collect())
    return [found[len(found) * task // tasks] for task in range(1, tasks)] if found else []


class Part(NamedTuple):
    """Tokens of a document from ``start`` on that are not packed yet."""

    row: int
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int
    tokens: np.ndarray
    weights: np.ndarray

    def cut(self, at: int) -> tuple[Part, Part]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Index:
    """An inverted index over the telling tokens of a shard's documents."""

    def __init__(self, parts: list[Part]):
        self.parts, self.unused = parts, np.ones(len(parts), bool)
        tokens = np.concatenate([p.tokens for p in parts])
        order = np.argsort(tokens, kind="stable")
        self.document = np.repeat(np.arange(len(parts)), [len(p.tokens) for p in parts])[order]
        self.weight = np.concatenate([p.weights for p in parts])[order]
        self.token, starts = np.unique(tokens[order], return_index=True)
        self.bounds = np.append(starts, len(order))

    def first(self) -> Part | None:
        """Take the first unused document."""
        at = int(self.unused.argmax())
        taken, self.unused[at] = bool(self.unused[at]), False
        return self.parts[at] if taken else None

    def neighbours(self, tokens: np.ndarray) -> Iterator[Part]:
        """Take unused documents one by one: those with the best scores for these tokens,
        then those that share none of them."""
        score = np.zeros(len(self.parts))
        for at in np.searchsorted(self.token, tokens).tolist():
            postings = slice(self.bounds[at], self.bounds[at + 1])
            score[self.document[postings]] += self.weight[postings]
        left = np.flatnonzero(self.unused)
        for at in left[np.argsort(-score[left], kind="stable")].tolist():
            self.unused[at] = False
            yield self.parts[at]


def fill_windows(parts: list[Part], length: int) -> tuple[list[list[Part]], list[Part]]:
    """Full windows of related documents, and the parts that do not fill another one."""
    index, full = Index(parts), []
    seed = index.first()
    while seed:
        window, room, rest = [], length, None
        for part in chain([seed], index.neighbours(seed.tokens)):
            if len(part.ids) >= room:
                part, rest = part.cut(room)
                full.append([*window, part])
                break
            window.append(part)
            room -= len(part.ids)
        else:
            return full, window
        seed = rest if len(rest.ids) else index.first()
    return full, []


def powers_of_two(parts: list[Part]) -> list[list[Part]]:
    """Sequences of falling length, each a power of two, that hold all these parts."""
    left, total, out = parts[::-1], sum(len(p.ids) for p in parts), []
    while total:
        room = 1 << total.bit_length() - 1
        total -= room
        out.append([])
        while room:
            part, rest = left.pop().cut(room)
            if len(rest.ids):
                left.append(rest)
            out[-1].append(part)
            room -= len(part.ids)
    return out


def _pack(batches: Iterator[pa.RecordBatch], kind: str, length: int, shard_tokens: int) -> Iterator[pa.RecordBatch]:
    def windows() -> Iterator[list[Part]]:
        parts, held = [], 0
        for batch in batches:
            for row, doc_id, ids, tokens, weights in zip(*(batch[c] for c in ("row", "doc_id", "ids", "tokens", "weights"))):
                ids = _ids(ids, kind)
                parts.append(Part(row.as_py(), doc_id.as_py(), 0, ids, len(ids), tokens.values.to_numpy(), weights.values.to_numpy()))
                held += len(ids)
                if held >= shard_tokens:
                    full, parts = fill_windows(parts, length)
                    yield from full
                    held = sum(len(p.ids) for p in parts)
        full, parts = fill_windows(parts, length) if parts else ([], [])
        yield from full
        yield from powers_of_two(parts)

    def pieces() -> Iterator[tuple]:
        for number, window in enumerate(windows(), TaskContext.get().partitionId() << 33):
            offset = 0
            for part in window:
                yield part.row, part.doc_id, part.start, len(part.ids), part.ids.astype("<u4").tobytes(), part.doc_tokens, number, offset
                offset += len(part.ids)

    return flushed(pieces(), _PIECES, 4)


def pack_related(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Cut and place all documents in sequences of ``length`` tokens, related ones together.

    ``docs`` needs doc_id (long) and text; other columns are ignored.  ``tokenizer`` is the
    path of a tokenizer file that drops white space and lowers the case.  Each text is
    followed by ``end_id``, and a null text is empty.  Returns one row per piece: ``row``
    (number of the input row), ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (of the whole document),
    ``sequence_id`` and ``offset``, its place there.

    Every sequence is full or, for the last few of a task, as long as a power of two.
    Repeated rows are separate documents.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "lexical_packing")
    definition = read_tokenizer(tokenizer)
    plain = Tokenizer.from_str(definition)
    kind, size = id_kind(plain), max(plain.get_vocab_size(), end_id + 1)
    end = np.array([end_id], kind).tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(definition).encode
        return flushed(((row, doc_id, encode(text.as_py() or "") + end) for batch in batches
                        for row, doc_id, text in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"])), _ENCODED, 2)

    (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .mapInArrow(encoded, "row long, doc_id long, ids binary").write.option("compression", "zstd").parquet(folder))
    table = spark.read.parquet(folder)
    telling = _telling(table, size, kind)

    def known_by(range_ends: list[tuple[int, int]]) -> Column:
        """A document's sort key, the task whose range it falls into, and its telling tokens."""

        @F.arrow_udf("key long, task int, tokens array<int>, weights array<float>")
        def known(ids: pa.Array, rows: pa.Array) -> pa.Array:
            found = [telling.of(_ids(value, kind)) for value in ids]
            keys = [(int(t[0]) << 32) + int(t[min(1, len(t) - 1)]) if len(t) else -1 for t, _ in found]
            tasks = [bisect(range_ends, place) for place in zip(keys, rows.to_pylist())]
            ends = np.cumsum([0, *(len(t) for t, _ in found)])
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([f[k] for f in found]) if found else [], kind))
                     for k, kind in enumerate((pa.int32(), pa.float32()))]
            return pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(tasks, pa.int32()), *lists], ["key", "task", "tokens", "weights"])

        return known("ids", "row").alias("known")

    # as many tasks as the session wants, but none with less than a shard
    tasks = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), int(telling.documents * telling.tokens) // shard_tokens))
    ends = _range_ends(table, known_by([]), tasks, telling.documents)
    return (table.select("row", "doc_id", "ids", known_by(ends)).select("row", "doc_id", "ids", "known.*")
            .repartitionById(tasks, "task").sortWithinPartitions("key", "row")
            .mapInArrow(lambda x: _pack(x, kind, length, shard_tokens),
                        "row long, doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))
