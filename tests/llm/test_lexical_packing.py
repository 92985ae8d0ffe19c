"""Packing of related documents: every id in its place, nothing padded, relatives together."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from recordflow.llm.lexical_packing import Part, fill_windows, pack_related, powers_of_two, word_encoder
from recordflow.llm.queries import related_documents, tokenizer_path
from recordflow.llm.tokens import read_tokenizer

from .rows import ODD_TEXTS, SCHEMA, odd_documents, sentence, with_clashing_columns


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain_ids(path):
    """Ids as the tokenizers library gives them for a whole text, with the end id."""
    tokenizer = Tokenizer.from_file(path)
    return lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def test_word_by_word_ids_equal_those_of_whole_texts(path, plain_ids):
    texts = [*ODD_TEXTS, "It's, they'LL. go!\nNext\tline\n\nlast \n", "ÄRGER É. ÿ Ÿ, İx, ΣΑΣ Σ. ª º², ½!! é, äb ́x", "a b c\x85d",
             "<|endoftext|>, a<|startoftext|>b", "'s 't' don't' Don'T.", "12,5%?! x1 1x", "Une&&& a_b a_ _ é$$$. x<|y z~' (w) [v]"]
    for text in texts * 2:
        assert word_encoder(read_tokenizer(path)).encode(text or "") == plain_ids(text)[:-1].astype("<u2").tobytes(), text


def check_pieces(rows, lengths):
    """Every document whole, every sequence without a gap; returns the sequences' sizes."""
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {d: p[0][2] for d, p in pieces.items()} == lengths
    for parts, whole in [*((p, lengths[d]) for d, p in pieces.items()), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length, *_ in sorted(parts):
            assert start == at and length > 0
            at += length
        assert whole in (None, at)
    return [sum(length for _, length in s) for s in sequences.values()]


def test_every_id_is_packed_once_and_nothing_is_padded(spark, path, plain_ids):
    texts = {k: sentence(1 + 37 * k % 400, k % 40) for k in range(150)} | {999: sentence(3000, 5), 1000: None, 1001: ""}
    docs = spark.createDataFrame([(k, t, None, None, None) for k, t in texts.items()], SCHEMA)
    rows = pack_related(docs, path, 256, shard_tokens=5000).collect()
    sizes = check_pieces(rows, {k: len(plain_ids(t)) for k, t in texts.items()})
    assert all(size == 256 or size < 256 and size & (size - 1) == 0 for size in sizes)
    ids = {k: plain_ids(t) for k, t in texts.items()}
    assert all(r.ids == ids[r.doc_id][r.start : r.start + r.length].tobytes() for r in rows)


def test_related_documents_meet(spark, path):
    letters = ["abcde", "fghij", "klmno", "pqrst"]
    draws = [(k, " ".join(sentence(40, (k * j) % 12 + 100 * (k % 4), letters[k % 4]) for j in range(2))) for k in range(200)]
    rows = pack_related(spark.createDataFrame([(*d, None, None, None) for d in draws], SCHEMA), path, 1024).collect()
    kinds = {}
    for r in rows:
        kinds.setdefault(r.sequence_id, set()).add(r.doc_id % 4)
    assert np.mean([len(k) for k in kinds.values()]) < 2


def test_a_window_takes_the_best_neighbours_of_its_seed_first():
    def part(row, tokens, size):
        return Part(row, row, 0, np.zeros(size, np.uint32), size, np.array(tokens, np.int32), np.ones(len(tokens), np.float32))

    parts = [part(0, [1, 2, 3], 4), part(1, [9], 4), part(2, [3], 4), part(3, [1, 2], 4), part(4, [], 4)]
    full, rest = fill_windows(parts, 10)
    assert [[(p.row, p.start, len(p.ids)) for p in w] for w in full] == [[(0, 0, 4), (3, 0, 4), (2, 0, 2)], [(2, 2, 2), (1, 0, 4), (4, 0, 4)]]
    assert rest == []
    assert [[(p.row, p.start, len(p.ids)) for p in w] for w in powers_of_two(parts[:2] + [part(5, [], 3)])] == [
        [(0, 0, 4), (1, 0, 4)], [(5, 0, 2)], [(5, 2, 1)]]


def test_odd_rows_and_clashing_columns(spark, path, plain_ids):
    docs = odd_documents(spark)
    rows = pack_related(with_clashing_columns(docs), path, 64).collect()
    whole = {}
    for r in sorted(rows, key=lambda r: (r.row, r.start)):
        whole.setdefault((r.row, r.doc_id), []).append(r.ids)
    found = sorted((str(doc_id), b"".join(parts)) for (_, doc_id), parts in whole.items())
    assert found == sorted((str(r.doc_id), plain_ids(r.text).tobytes()) for r in docs.collect())
    assert pack_related(docs.limit(0), path).count() == 0


def test_query_returns_every_document_of_a_folder(spark, sf0001, plain_ids):
    found = related_documents(spark, sf0001)
    assert found.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    ids = {r.doc_id: plain_ids(r.text) for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    rows = found.collect()
    check_pieces(rows, {k: len(v) for k, v in ids.items()})
    assert all(r.ids_crc32 == crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) for r in rows)
