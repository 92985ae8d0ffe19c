"""Streaming ingest: micro-batches equal one batch, restarts resume exactly."""

from __future__ import annotations

import base64
import json
import os
import time
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from recordflow.operators.layout import Layout
from recordflow.sinks import keyed_table
from recordflow.sinks.publish import merge_bodies, publish
from recordflow.sources.messages import MESSAGE_SCHEMA, consumer_options, read_message_files
from recordflow.streaming import AVAILABLE_NOW, start_delivery, start_ingest, stored_records

LAYOUT = Layout(columns=("a", "b", "c", "d"), family="CF1", key_positions=(0, 1, 2))
ENVELOPE = "topic string, partition int, offset long, value binary"


def _msg(topic, partition, offset, payload):
    value = None if payload is None else bytearray(payload.encode())
    return (topic, partition, offset, None, None, value)


# Made-up records: three landing files, with a redelivered copy, a later
# correction of a key, a shorter rewrite that blanks a cell, and bad payloads.
FILES = [
    [_msg("t1", 0, 0, "k1,d,x,1"), _msg("t1", 0, 1, "k2,d,x,2"), _msg("t1", 0, 2, None), _msg("t2", 0, 5, "k3,d,x,3")],
    [_msg("t1", 0, 3, "k1,d,x,9"), _msg("t1", 0, 4, ",,,"), _msg("t1", 0, 1, "k2,d,x,2"), _msg("t2", 0, 7, "k3,d,x")],
    [_msg("t1", 1, 0, "k4,d,x,4"), _msg("t1", 0, 2, None), _msg("t2", 0, 9, "short")],
]


@pytest.fixture()
def landing(spark, tmp_path):
    folder = tmp_path / "landing"
    start = time.time() - 100
    for i, rows in enumerate(FILES):
        target = str(tmp_path / f"f{i}")
        spark.createDataFrame([(*r[:3], None, None, r[5]) for r in rows], MESSAGE_SCHEMA).coalesce(1).write.parquet(target)
        part = [p for p in os.listdir(target) if p.endswith(".parquet")][0]
        folder.mkdir(exist_ok=True)
        os.replace(os.path.join(target, part), folder / f"part-{i}.parquet")
        os.utime(folder / f"part-{i}.parquet", (start + i, start + i))
    return str(folder)


def _all(spark):
    rows = [r for f in FILES for r in f]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _tables(spark, root):
    """Write the tables that follow from the records at ``root`` and read them."""
    target = f"{root}/tables-{uuid.uuid4().hex}"
    keyed_table.write_tables(keyed_table.read_records(spark, root), target)
    return (
        sorted(map(tuple, keyed_table.read_table(spark, target, LAYOUT).collect())),
        *(sorted(map(tuple, spark.read.parquet(f"{target}/{t}").collect())) for t in ("failed", "commits", "ranges")),
    )


def _ingest(spark, landing, root, files=1):
    query = start_ingest(read_message_files(spark, landing, max_files_per_trigger=files), LAYOUT, root, AVAILABLE_NOW)
    query.awaitTermination()
    return [p.batchId for p in query.recentProgress]


def test_stream_equals_batch(spark, landing, tmp_path):
    batch_root, stream_root = str(tmp_path / "batch"), str(tmp_path / "stream")
    keyed_table.write_records(_all(spark), LAYOUT, batch_root)
    assert _ingest(spark, landing, stream_root) == [0, 1, 2]
    table, failed, commits, ranges = _tables(spark, stream_root)
    assert (table, failed, commits, ranges) == _tables(spark, batch_root)
    assert table == [("k1-d-x", "k1", "d", "x", "9"), ("k2-d-x", "k2", "d", "x", "2"),
                     ("k3-d-x", "k3", "d", "x", ""), ("k4-d-x", "k4", "d", "x", "4")]
    assert [(r[2], r[3]) for r in failed] == [(2, "null_payload"), (4, "missing_key_field"), (9, "missing_key_field")]
    assert commits == [("t1", 0, 4, 2), ("t1", 1, 1, None), ("t2", 0, 8, 9)]
    assert ranges == [("t1", 0, 0, 5, 5), ("t1", 1, 0, 1, 1), ("t2", 0, 5, 10, 3)]


def test_restart_between_write_and_checkpoint(spark, landing, tmp_path):
    root, clean = tmp_path / "table", str(tmp_path / "clean")
    last = os.path.join(landing, "part-2.parquet")
    os.rename(last, tmp_path / "later.parquet")
    assert _ingest(spark, landing, str(root)) == [0, 1]
    for name in ("1", ".1.crc"):  # as if the ingest had died after writing micro-batch 1
        os.remove(root / "checkpoint" / "commits" / name)
    os.rename(tmp_path / "later.parquet", last)
    assert _ingest(spark, landing, str(root))[0] == 1
    _ingest(spark, landing, clean)
    assert _tables(spark, str(root)) == _tables(spark, clean)
    assert keyed_table.read_records(spark, str(root)).count() == sum(map(len, FILES))


def test_files_of_an_unfinished_micro_batch_are_not_read(spark, landing, tmp_path):
    root = str(tmp_path / "t")
    _ingest(spark, landing, root)
    before = _tables(spark, root)
    lost = spark.createDataFrame([_msg("t1", 0, 99, "k1,d,x,lost")], MESSAGE_SCHEMA)
    keyed_table.parsed(lost, LAYOUT).write.mode("append").parquet(f"{root}/other")
    part = next(p for p in os.listdir(f"{root}/other") if p.endswith(".parquet"))
    os.rename(f"{root}/other/{part}", f"{root}/records/{part}")
    assert _tables(spark, root) == before


def test_repeated_and_empty_batches_change_nothing(spark, tmp_path):
    root = str(tmp_path / "t")
    keyed_table.write_records(_all(spark), LAYOUT, root)
    once = _tables(spark, root)
    keyed_table.write_records(_all(spark), LAYOUT, root)
    keyed_table.write_records(_all(spark).limit(0), LAYOUT, root)
    assert _tables(spark, root) == once


def test_upsert_replaces_whole_rows_and_keeps_others(spark, tmp_path):
    old = [_msg("t", 0, 0, "1,2,3,4"), _msg("t", 0, 5, "5,6,7,8"), _msg("t", 0, 9, "9,9,9,new")]
    later = [_msg("t", 0, 6, "1,2,3"), _msg("t", 0, 1, "9,9,9,old"), _msg("t", 0, 7, None)]
    keyed_table.write_records(spark.createDataFrame(old, MESSAGE_SCHEMA), LAYOUT, str(tmp_path / "t"))
    keyed_table.write_tables(keyed_table.read_records(spark, str(tmp_path / "t")), str(tmp_path / "0"))
    for step in range(2):  # the second merge brings the same messages again
        keyed_table.upsert(spark.read.parquet(str(tmp_path / f"{step}/rows")), spark.createDataFrame(later, MESSAGE_SCHEMA),
                           LAYOUT, str(tmp_path / f"{step + 1}"))
        assert sorted(map(tuple, keyed_table.read_table(spark, str(tmp_path / f"{step + 1}"), LAYOUT).collect())) == [
            ("1-2-3", "1", "2", "3", ""), ("5-6-7", "5", "6", "7", "8"), ("9-9-9", "9", "9", "9", "new")]


def test_commit_position_passes_failures(spark, tmp_path):
    root = str(tmp_path / "t")
    rows = [_msg("t", 0, 10, "1,2,3"), _msg("t", 0, 11, "1"), _msg("t", 0, 12, "1,2,4"), _msg("t", 0, 13, None),
            _msg("t", 1, 0, None)]
    keyed_table.write_records(spark.createDataFrame(rows, MESSAGE_SCHEMA), LAYOUT, root)
    _, _, commits, ranges = _tables(spark, root)
    assert commits == [("t", 0, 13, 11), ("t", 1, None, 0)]
    assert ranges == [("t", 0, 10, 14, 4), ("t", 1, 0, 1, 1)]


def test_publish_in_chunks(spark, tmp_path):
    out = tmp_path / "sent"
    out.mkdir()
    target = str(out)

    def send(chunk):
        with open(os.path.join(target, uuid.uuid4().hex + ".json"), "w") as fh:
            fh.write(merge_bodies(chunk))

    table = spark.createDataFrame(
        [("k1", "a", "", "c", "é"), ("k2", "x", "y", "z", "w"), ("k3", "1", "2", "3", "4")],
        "row_key string, a string, b string, c string, d string")
    publish(table.repartition(2), LAYOUT, send, batch_size=1)
    sent = [json.loads(open(out / p).read()) for p in os.listdir(out)]
    assert len(sent) == 3 and all(len(doc["Row"]) == 1 for doc in sent)
    rows = {base64.b64decode(doc["Row"][0]["key"]).decode(): doc["Row"][0]["Cell"] for doc in sent}
    assert [base64.b64decode(c["$"]).decode() for c in rows["k1"]] == ["a", "", "c", "é"]
    assert [base64.b64decode(c["column"]).decode() for c in rows["k1"]] == ["CF1:a", "CF1:b", "CF1:c", "CF1:d"]


def test_payloads_leave_out_nulls_and_need_no_interpreted_step(spark):
    from recordflow.operators.keyed import row_payloads

    table = spark.createDataFrame([("k", "é" * 99, None, "", "d")], "row_key string, a string, b string, c string, d string")
    payloads = row_payloads(table, LAYOUT)
    row = json.loads(payloads.first().body)["Row"][0]
    assert [base64.b64decode(c["$"]).decode() if "$" in c else None for c in row["Cell"]] == ["é" * 99, None, "", "d"]
    # lambdas run row by row without generated code
    assert "lambda" not in payloads._jdf.queryExecution().optimizedPlan().toString()


def test_consumer_options():
    settings = {
        "bootstrap.servers": "broker:9092",
        "group.id": "cdr-ingest;",
        "enable.auto.commit": "false",
        "session.timeout.ms": "30000",
        "key.deserializer": "x",
        "value.deserializer": "y",
        "security.protocol": "SASL_PLAINTEXT",
        "sasl.kerberos.service.name": "kafka",
        "auto.offset.reset": "latest",
        "max.poll.records": "5000",
        "auto.commit.interval.ms": "1000",
    }
    assert consumer_options(settings) == {
        "kafka.bootstrap.servers": "broker:9092",
        "groupIdPrefix": "cdr-ingest",
        "kafka.session.timeout.ms": "30000",
        "kafka.security.protocol": "SASL_PLAINTEXT",
        "kafka.sasl.kerberos.service.name": "kafka",
        "startingOffsets": "latest",
        "kafka.max.poll.records": "5000",
    }


def _sender(target):
    def send(chunk):
        with open(os.path.join(target, uuid.uuid4().hex + ".json"), "w") as fh:
            fh.write(merge_bodies(chunk))
    return send


def _sent(folder):
    """Row key and decoded cells of every row in the delivered chunks."""
    text = lambda value: base64.b64decode(value).decode()
    rows = [r for p in os.listdir(folder) for r in json.loads(open(os.path.join(folder, p)).read())["Row"]]
    return sorted((text(r["key"]), *(text(c["$"]) for c in r["Cell"])) for r in rows)


def _by_batch(folder):
    """A sender for each micro-batch, with a folder of its own."""
    def sender(batch_id):
        os.makedirs(f"{folder}/{batch_id}", exist_ok=True)
        return _sender(f"{folder}/{batch_id}")
    return sender


def test_delivery_sends_current_rows_once_per_micro_batch(spark, tmp_path):
    # made-up records: the second micro-batch brings an older write of k1, a newer one of k2 and a new key
    files = [[_msg("t", 0, 5, "k1,d,x,new"), _msg("t", 0, 6, "k2,d,x,old"), _msg("t", 0, 7, "bad")],
             [_msg("t", 0, 1, "k1,d,x,old"), _msg("t", 0, 8, "k2,d,x,mid"), _msg("t", 0, 9, "k2,d,x,new"), _msg("t", 0, 2, "k3,d,x,1")]]
    root, store = str(tmp_path / "t"), tmp_path / "store"
    for number, rows in enumerate(files):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        _ingest(spark, str(tmp_path / "landing"), root)
        start_delivery(stored_records(spark, root), LAYOUT, _by_batch(store), str(tmp_path / "c"), AVAILABLE_NOW).awaitTermination()
    assert _sent(store / "0") == [("k1-d-x", "k1", "d", "x", "new"), ("k2-d-x", "k2", "d", "x", "old")]
    assert _sent(store / "1") == [("k1-d-x", "k1", "d", "x", "new"), ("k2-d-x", "k2", "d", "x", "new"), ("k3-d-x", "k3", "d", "x", "1")]


def test_failed_delivery_is_sent_again(spark, landing, tmp_path):
    root = str(tmp_path / "t")
    _ingest(spark, landing, root, files=3)

    def broken(batch_id):
        def send(chunk):
            raise ConnectionError("the store is away")
        return send

    with pytest.raises(StreamingQueryException):
        start_delivery(stored_records(spark, root), LAYOUT, broken, str(tmp_path / "c"), AVAILABLE_NOW).awaitTermination()
    start_delivery(stored_records(spark, root), LAYOUT, _by_batch(tmp_path / "s"), str(tmp_path / "c"), AVAILABLE_NOW).awaitTermination()
    assert _sent(tmp_path / "s" / "0") == _tables(spark, root)[0]


def test_job_delivers_rows(spark, tmp_path, sf0001):
    from recordflow.plans import record_jobs
    (tmp_path / "job").mkdir()
    bodies = record_jobs.row_payloads(spark, sf0001, send=_sender(str(tmp_path / "job"))).count()
    table = sorted(map(tuple, record_jobs.ingest_batch(spark, sf0001).collect()))
    assert _sent(tmp_path / "job") == table and bodies == len(table)


def test_reconcile_counts_and_detects_loss(spark, tmp_path):
    root = str(tmp_path / "t")
    df = _all(spark)
    keyed_table.write_records(df, LAYOUT, root)
    records = keyed_table.read_records(spark, root)
    keyed_table.write_tables(records, root)
    assert keyed_table.reconcile(records, root, df) == {"messages": 9, "accepted": 6, "failed": 3}
    extra = spark.createDataFrame([_msg("t9", 0, 0, "z,z,z")], MESSAGE_SCHEMA)
    with pytest.raises(ValueError):
        keyed_table.reconcile(records, root, df.unionByName(extra))


def test_explicit_start_goes_first(monkeypatch):
    from recordflow.sources import messages

    class Reader:
        def __init__(self):
            self.options = {}

        def format(self, _):
            return self

        def option(self, key, value):
            self.options[key] = value
            return self

        def load(self):
            raise StopIteration

    def start(*args, **settings):
        reader = Reader()
        with pytest.raises(StopIteration):
            messages.read_topics(type("Session", (), {"readStream": reader}), "broker:9092", ["a"], *args, **settings)
        return reader.options["startingOffsets"]

    settings = consumer_options({"auto.offset.reset": "earliest"})
    assert (start("latest", **settings), start(**settings), start()) == ("latest", "earliest", "latest")
