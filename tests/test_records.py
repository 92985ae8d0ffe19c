"""Call-record jobs against the plain-Python model and hand-built cases."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from recordflow.operators import records as rec
from recordflow.operators.layout import Layout
from recordflow.plans import record_jobs as jobs
from tests.record_model import Model, fields_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, Model(folder)


def test_row_keys(spark, case):
    folder, model = case
    got = {(r.topic, r.partition, r.offset): (r.row_key, r.reason) for r in jobs.row_keys(spark, folder).collect()}
    assert got == {mid: (p[0], p[1]) for mid, p in model.parsed.items()}


def test_parse(spark, case):
    folder, model = case
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in jobs.parse(spark, folder).collect()}
    assert got == {mid: p[2] for mid, p in model.parsed.items() if p[2] is not None}


def test_decode(spark, case):
    folder, model = case
    got = {(r[0], r[1], r[2]): r[3] for r in jobs.decode(spark, folder).collect()}
    want = {mid: (None if m["value"] is None else m["value"].decode("utf-8", "replace"))
            for mid, m in model.messages.items()}
    assert got == want


def test_ingest_batch_table(spark, case):
    folder, model = case
    got = {r[0]: list(r[1:]) for r in jobs.ingest_batch(spark, folder).collect()}
    assert got == model.table()


def test_upsert_equals_single_ingest(spark, case):
    folder, model = case
    got = {r[0]: list(r[1:]) for r in jobs.upsert_after_cutoff(spark, folder).collect()}
    assert got == model.table()


def test_failed(spark, case):
    folder, model = case
    got = {(r.topic, r.partition, r.offset): (r.reason, None if r.payload is None else bytes(r.payload))
           for r in jobs.failed(spark, folder).collect()}
    want = {mid: (p[1], model.messages[mid]["value"]) for mid, p in model.parsed.items() if p[0] is None}
    assert got == want


def test_audits(spark, case):
    folder, model = case
    audit = {(r.topic, r.partition): r for r in jobs.partition_audit(spark, folder).collect()}
    commits = {(r.topic, r.partition): r for r in jobs.commit_offsets(spark, folder).collect()}
    ranges = {(r.topic, r.partition): r for r in jobs.offset_ranges(spark, folder).collect()}
    parts = model.partitions()
    assert set(audit) == set(parts) == set(commits) == set(ranges)
    for tp, entries in parts.items():
        ok = [o for o, good in entries if good]
        bad = [o for o, good in entries if not good]
        a = audit[tp]
        commit = max(ok) + 1 if ok else None
        first_failed = min(bad) if bad else None
        assert (a.messages, a.accepted, a.failed) == (len(entries), len(ok), len(bad))
        assert (a.from_offset, a.until_offset) == (min(o for o, _ in entries), max(o for o, _ in entries) + 1)
        assert (a.commit_position, a.first_failed_offset) == (commit, first_failed)
        assert a.lag == (None if commit is None else a.until_offset - commit)
        assert (commits[tp].commit_position, commits[tp].first_failed_offset) == (commit, first_failed)
        assert (ranges[tp].from_offset, ranges[tp].until_offset, ranges[tp].messages) == (
            a.from_offset, a.until_offset, a.messages)


def test_outcomes(spark, case):
    folder, model = case
    got = {(r.topic, r.partition, r.from_offset): (r.until_offset, r.ok) for r in jobs.outcomes(spark, folder).collect()}
    assert got == {mid: (mid[2] + 1, p[0] is not None) for mid, p in model.parsed.items()}


def test_duplicates_and_gaps(spark, case):
    folder, model = case
    copies = Counter((m["topic"], m["partition"], m["offset"]) for m in model.raw)
    got = {(r.topic, r.partition, r.offset): r.copies for r in jobs.duplicate_deliveries(spark, folder).collect()}
    assert got == {k: v for k, v in copies.items() if v > 1}
    want = set()
    for (t, p), entries in model.partitions().items():
        offs = sorted(o for o, _ in entries)
        for a, b in zip(offs, offs[1:]):
            if b - a > 1:
                want.add((t, p, a + 1, b, b - a - 1))
    got = {tuple(r) for r in jobs.offset_gaps(spark, folder).collect()}
    assert got == want


def test_gaps_across_ranges(spark):
    rows = [("t", 0, o) for o in (0, 1, 5, 70000, 70001, 70003, 200000)] + [("t", 1, 9)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    from recordflow.operators.offsets import offset_gaps
    got = sorted(tuple(r) for r in offset_gaps(df, bucket_span=1 << 16).collect())
    assert got == [("t", 0, 2, 5, 3), ("t", 0, 6, 70000, 69994), ("t", 0, 70002, 70003, 1),
                   ("t", 0, 70004, 200000, 129996)]


def test_versions_top_keys_and_fill(spark, case):
    folder, model = case
    by_key = defaultdict(list)
    for mid, (key, _, _) in model.accepted().items():
        by_key[key].append(mid)
    want = {}
    for key, mids in by_key.items():
        mids.sort()
        for i, mid in enumerate(mids, 1):
            want[mid] = (key, i, i == len(mids))
    got = {(r.topic, r.partition, r.offset): (r.row_key, r.version, r.is_current)
           for r in jobs.row_versions(spark, folder).collect()}
    assert got == want

    ranked = sorted(((-len(m), k) for k, m in by_key.items()))[:20]
    got_top = [(r.row_key, r.writes, r.rank) for r in jobs.top_keys(spark, folder).collect()]
    assert sorted(got_top, key=lambda r: r[2]) == [(k, -n, i) for i, (n, k) in enumerate(ranked, 1)]

    table = model.table()
    fill = {r.column_name: r for r in jobs.fill_rates(spark, folder).collect()}
    for i, c in enumerate(model.columns):
        filled = sum(1 for cells in table.values() if cells[i] != "")
        assert (fill[c].position, fill[c].filled, fill[c].rows) == (i, filled, len(table))


def test_versions_split_runs(spark):
    # Writes of one hot key spread over several offset ranges still number exactly.
    offsets = [1, 2, 5, 70000, 140000, 140001, 300000]
    rows = [("t", 0, o, "k", None) for o in offsets] + [("t", 1, 0, "k", None), ("s", 3, 99, "k", None)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, row_key string, reason string")
    from recordflow.operators.keyed import row_versions
    got = sorted((r.topic, r.partition, r.offset, r.version, r.is_current)
                 for r in row_versions(df, bucket_span=1 << 16).collect())
    order = sorted([("t", 0, o) for o in offsets] + [("t", 1, 0), ("s", 3, 99)])
    want = sorted((t, p, o, i, i == len(order)) for i, (t, p, o) in enumerate(order, 1))
    assert got == want


def test_blanked_cells(spark, case):
    folder, model = case
    history = defaultdict(list)
    for mid, (key, _, cells) in model.accepted().items():
        history[key].append((mid, cells))
    want = {}
    for key, writes in history.items():
        writes.sort()
        current = writes[-1][1]
        for i, c in enumerate(model.columns):
            if current[i] == "":
                earlier = [(mid, cells[i]) for mid, cells in writes[:-1] if cells[i] != ""]
                if earlier:
                    mid, value = earlier[-1]
                    want[(key, c)] = (value, mid[2])
    got = {(r.row_key, r.column_name): (r.lost_value, r.lost_offset) for r in jobs.blanked_cells(spark, folder).collect()}
    assert got == want


def test_distinct_keys_approx(spark, case):
    folder, model = case
    exact = defaultdict(set)
    for (t, _, _), (key, _, _) in model.accepted().items():
        exact[t].add(key)
    got = {r.topic: r.approx_keys for r in jobs.distinct_keys_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for t, keys in exact.items():
        assert abs(got[t] - len(keys)) <= 0.05 * len(keys)


def test_cells(spark, case):
    folder, model = case
    rows = jobs.cells(spark, folder).collect()
    accepted = model.accepted()
    assert len(rows) == 47 * len(accepted)
    for r in rows:
        mid = (r.topic, r.partition, r.offset)
        key, _, cells = accepted[mid]
        assert r.row_key == key and r.family == "CF1"
        assert r.value == cells[model.columns.index(r.qualifier)]


def test_row_payloads_decode_back(spark, case):
    import base64
    import json
    folder, model = case
    table = model.table()
    rows = jobs.row_payloads(spark, folder).collect()
    assert len(rows) == len(table)
    for r in rows:
        body = json.loads(r.body)["Row"][0]
        assert base64.b64decode(body["key"]).decode() == r.row_key
        cols = [base64.b64decode(c["column"]).decode() for c in body["Cell"]]
        vals = [base64.b64decode(c["$"]).decode() for c in body["Cell"]]
        assert cols == [f"CF1:{c}" for c in model.columns]
        assert vals == table[r.row_key]


LAYOUT4 = Layout(columns=("a", "b", "c", "d"), family="CF1", key_positions=(0, 1, 2))

# Made-up payloads for the tests, each with its expected key and cells.
PARSING_CASES = [
    ("1,2,3,4", "1-2-3", ["1", "2", "3", "4"]),
    ("1,2,3", "1-2-3", ["1", "2", "3", ""]),
    ("1,2,3,4,5", "1-2-3", ["1", "2", "3", "4"]),
    (" 1,2 ,3,\t4\r", " 1-2 -3", ["1", "2", "3", "4"]),
    ("1,2,3, 4", "1-2-3", ["1", "2", "3", " 4"]),
    ("1,,3,4", "1--3", ["1", "", "3", "4"]),
    ("1,2,,4", "1-2-", ["1", "2", "", "4"]),
    ("1,2, ,", "1-2- ", ["1", "2", "", ""]),
    ('1,"x,y",3', '1-"x-y"', ["1", '"x', 'y"', "3"]),
    ("a-b,c,d", "a-b-c-d", ["a-b", "c", "d", ""]),
    ("a,b-c,d", "a-b-c-d", ["a", "b-c", "d", ""]),
    ("1,2,,", None, None),
    (",,,", None, None),
    ("", None, None),
    (None, None, None),
]


def test_parsing_cases(spark):
    rows = [("t", 0, i, None if p is None else bytearray(p.encode())) for i, (p, _, _) in enumerate(PARSING_CASES)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    got = {r.offset: r for r in rec.keyed_records(df, LAYOUT4).collect()}
    for i, (payload, key, cells) in enumerate(PARSING_CASES):
        r = got[i]
        assert r.row_key == key, payload
        if key is not None:
            assert r.cells == cells, payload
        else:
            assert r.reason == ("null_payload" if payload is None else "missing_key_field")


def test_layout_validation():
    with pytest.raises(ValueError):
        Layout(columns=("a", "a"), family="CF1", key_positions=(0,))
    with pytest.raises(ValueError):
        Layout(columns=("a", "b"), family="CF1", key_positions=(0, 5))


@pytest.mark.parametrize("job, sql", [
    (jobs.commit_offsets, jobs.COMMIT_OFFSETS_SQL),
    (jobs.offset_ranges, jobs.OFFSET_RANGES_SQL),
    (jobs.partition_audit, jobs.PARTITION_AUDIT_SQL),
    (jobs.duplicate_deliveries, jobs.DUPLICATE_DELIVERIES_SQL),
    (jobs.offset_gaps, jobs.OFFSET_GAPS_SQL),
])
def test_audits_match_expected_sql(spark, case, job, sql):
    from tests.helpers import assert_same_rows, duck
    folder, _ = case
    assert_same_rows(job(spark, folder), duck(folder, sql, ["cdr_messages"]))


def test_blanked_cells_hand_case(spark):
    from recordflow.operators.keyed import blanked_cells
    # Made-up messages for the test.
    rows = [
        ("t", 0, 0, "1,2,3,4"), ("t", 0, 1, "1,2,3,5"), ("t", 0, 2, "1,2,3"),   # d blanked, lost '5'
        ("t", 1, 0, "a,b,c"), ("t", 1, 5, "a,b,c,x"),                           # refilled, nothing lost
        ("s", 0, 9, "z,y,x,w"), ("t", 0, 3, "z,y,x"),                           # topic order decides
        ("t", 0, 4, "q,r,s,"), ("t", 0, 6, None),                               # single write, a failure
    ]
    df = spark.createDataFrame([(t, p, o, None if v is None else bytearray(v.encode())) for t, p, o, v in rows],
                               "topic string, partition int, offset long, value binary")
    got = sorted(tuple(r) for r in blanked_cells(rec.keyed_records(df, LAYOUT4), LAYOUT4).collect())
    assert got == [("1-2-3", "d", "5", 1), ("z-y-x", "d", "w", 9)]


def test_late_arrivals_and_subscriber_load(spark, case):
    import datetime as dt
    folder, model = case
    late = defaultdict(lambda: [0, 0, None])
    load = defaultdict(lambda: [0, set(), set()])
    for mid, (key, _, cells) in model.accepted().items():
        entry = late[(mid[0], mid[1])]
        entry[0] += 1
        try:
            start = dt.datetime.strptime(cells[10] + cells[11], "%Y%m%d%H%M%S") if len(cells[10] + cells[11]) == 14 else None
        except ValueError:
            start = None
        if start is not None:
            hours = (model.messages[mid]["timestamp"] - start).total_seconds() / 3600
            entry[1] += hours > 24
            entry[2] = hours if entry[2] is None else max(entry[2], hours)
        sub = load[cells[0]]
        sub[0] += 1
        sub[1].add(key)
        sub[2].add(mid[0])
    got = {(r.topic, r.partition): (r.accepted, r.late, r.max_delay_hours) for r in jobs.late_arrivals(spark, folder).collect()}
    assert set(got) == set(late)
    for k, (n, n_late, worst) in late.items():
        assert got[k][:2] == (n, n_late)
        assert (got[k][2] is None and worst is None) or abs(got[k][2] - worst) < 1e-6
    subs = {r.subscriber: (r.messages, r.row_keys, r.first_topic, r.last_topic) for r in jobs.subscriber_load(spark, folder).collect()}
    assert subs == {s: (n, len(keys), min(topics), max(topics)) for s, (n, keys, topics) in load.items()}


def test_key_variant_with_underscore_and_trim(spark):
    rows = [("t", 0, 0, bytearray(b" 1,2,3 ,4")), ("t", 0, 1, bytearray(b"1,2"))]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    got = {r.offset: (r.row_key, r.reason) for r in rec.row_keys(df, LAYOUT4, sep="_", trim=True).collect()}
    assert got == {0: ("1_2_3", None), 1: (None, "missing_key_field")}


def test_gaps_and_versions_with_huge_offsets(spark):
    from recordflow.operators.keyed import row_versions
    from recordflow.operators.offsets import offset_gaps
    base = 1 << 60
    offs = [base + 1, base + 2, base + 9, base + (1 << 20) + 3]
    df = spark.createDataFrame([("t", 0, o) for o in offs], "topic string, partition int, offset long")
    got = sorted(tuple(r) for r in offset_gaps(df).collect())
    assert got == [("t", 0, base + 3, base + 9, 6), ("t", 0, base + 10, base + (1 << 20) + 3, (1 << 20) - 7)]
    keyed_rows = df.withColumn("row_key", F.lit("k")).withColumn("reason", F.lit(None).cast("string"))
    versions = sorted((r.offset, r.version) for r in row_versions(keyed_rows).collect())
    assert versions == [(o, i) for i, o in enumerate(offs, 1)]


def test_key_collisions(spark, case):
    folder, model = case
    parts = defaultdict(Counter)
    for mid, (key, _, _) in model.accepted().items():
        fields = fields_of(model.messages[mid]["value"])
        parts[key][tuple(fields[p] for p in model.keys)] += 1
    want = {k: (len(v), sum(v.values())) for k, v in parts.items() if len(v) > 1}
    got = {r.row_key: (r.variants, r.messages) for r in jobs.key_collisions(spark, folder).collect()}
    assert got == want


def test_key_collisions_hand_case(spark):
    from recordflow.operators.keyed import key_collisions
    # Made-up payloads: two different key-field combinations give 'a-b-c-d'.
    rows = [("t", 0, 0, "a-b,c,d"), ("t", 0, 1, "a,b-c,d"), ("t", 0, 2, "a,b-c,d"), ("t", 0, 3, "x,y,z")]
    df = spark.createDataFrame([(t, p, o, bytearray(v.encode())) for t, p, o, v in rows],
                               "topic string, partition int, offset long, value binary")
    got = [tuple(r) for r in key_collisions(rec.keyed_records(df, LAYOUT4, with_key_parts=True)).collect()]
    assert got == [("a-b-c-d", 2, 3)]


def test_topic_stream_delivers_every_envelope(spark, case):
    from recordflow.plans import stream_jobs
    folder, model = case
    names = ("topic", "partition", "offset", "timestamp", "key", "value")
    want = Counter(tuple(m[n] for n in names) for m in model.raw)
    got = Counter((*r[:4], *(None if x is None else bytes(x) for x in r[4:])) for r in stream_jobs.topic_stream(spark, folder).collect())
    assert got == want


def test_amounts_end_with_the_number(spark):
    from recordflow.functions import money_amount
    texts = ["12.50", "$12.50", "12.50\r", "12.50\n", "-3", "1,200.00"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string").select("k", money_amount(F.col("t")).alias("a")).orderBy("k")
    assert [None if r.a is None else float(r.a) for r in rows.collect()] == [12.5, 12.5, None, None, -3.0, None]
