"""Traffic reports and the live traffic table against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from recordflow.operators.layout import Layout
from recordflow.operators.traffic import exact_date, exact_time, peak_calls
from recordflow.plans import record_jobs, workbook_jobs
from recordflow.sinks.keyed_table import write_records
from recordflow.sources.messages import MESSAGE_SCHEMA
from recordflow.streaming import AVAILABLE_NOW, read_traffic, start_traffic, stored_records
from tests.record_model import Model
from tests.xlsx_builder import b, n, row, s, workbook


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, Model(folder)


def parse(date, time="000000"):
    if not (date.isascii() and date.isdigit() and len(date) == 8 and time.isascii() and time.isdigit() and len(time) == 6):
        return None
    try:
        return dt.datetime.strptime(date + time, "%Y%m%d%H%M%S")
    except ValueError:
        return None


def events(model):
    return [dict(zip(model.columns, cells)) for cells in model.table().values()]


def test_exact_dates_and_times(spark):
    texts = ["20260228", "20260229", "2026022", "202602288", "20261301", "", "2026022８", " 20260228"]
    times = ["000000", "235959", "240000", "236000", "235960", "12345", ""]
    rows = spark.createDataFrame([(d, t) for d in texts for t in times], "d string, t string")
    for r in rows.select("d", "t", exact_date(F.col("d")).alias("day"), exact_time(F.col("d"), F.col("t")).alias("at")).collect():
        day = parse(r.d)
        assert r.day == (day.date() if day else None) and r["at"] == parse(r.d, r.t), (r.d, r.t)


def test_daily_usage(spark, case):
    folder, model = case
    want = defaultdict(lambda: [0, 0])
    for e in events(model):
        day, length = parse(e["event_start_date"]), e["event_duration"]
        kind = "".join(c.upper() if "a" <= c <= "z" else c for c in e["event_type_key"])
        total = want[e["subscriber_msisdn"], day.date() if day else None, kind]
        total[0] += 1
        total[1] += int(length) if length.isascii() and length.isdigit() and len(length) <= 9 else 0
    assert {tuple(r)[:3]: list(r)[3:] for r in record_jobs.daily_usage(spark, folder).collect()} == want


def most_at_once(calls):
    """Calls, most in progress and the first second of it, by trying every start."""
    best = max(((sum(a <= at < b for a, b in calls), at) for at, _ in calls), key=lambda x: (x[0], -x[1].timestamp()))
    return len(calls), *best


def test_peak_calls(spark, case):
    folder, model = case
    calls = defaultdict(list)
    for e in events(model):
        start, end = (parse(e[f"event_{x}_date"], e[f"event_{x}_time"]) for x in ("start", "end"))
        if e["type_of_service"] == "VOICE" and start and end and start < end:
            calls[e["msc_id"]].append((start, end))
    assert {r[0]: tuple(r)[1:] for r in record_jobs.peak_calls(spark, folder).collect()} == {m: most_at_once(c) for m, c in calls.items()}


def test_peak_across_days(spark):
    names = ("event_start_date", "event_start_time", "event_end_date", "event_end_time", "type_of_service", "msc_id")
    layout = Layout(columns=names, family="CF1", key_positions=(0,))
    spans = [("20260101", "230000", "20260103", "010000"), ("20260101", "235959", "20260102", "000001"),
             ("20260102", "000001", "20260102", "000002"), ("20260102", "120000", "20260102", "130000"),
             ("20260102", "120000", "20260102", "120001")]
    rows = spark.createDataFrame([(str(k), [*s, "VOICE", "M"]) for k, s in enumerate(spans)], "row_key string, cells array<string>")
    assert [tuple(r) for r in peak_calls(rows, layout).collect()] == [("M", 5, 3, dt.datetime(2026, 1, 2, 12))]


def test_live_traffic_table(spark, case, tmp_path):
    folder, model = case
    want = defaultdict(lambda: [0, set()])
    for (topic, _, _), (key, _, cells) in model.accepted().items():
        e = dict(zip(model.columns, cells))
        start = parse(e["event_start_date"], e["event_start_time"])
        total = want[topic, start.replace(minute=0, second=0) if start else None]
        total[0] += 1
        total[1].add(key)
    messages, layout = record_jobs.messages(spark, folder), record_jobs.layout(spark, folder)
    part = F.pmod(F.xxhash64("offset", "timestamp"), F.lit(3))
    root = str(tmp_path / "t")
    for batch in (messages.where(part != 0), messages.where(part != 1)):  # they share messages
        write_records(batch, layout, root)
        start_traffic(stored_records(spark, root), layout, f"{root}/traffic", AVAILABLE_NOW).awaitTermination()
    for name in ("1", ".1.crc"):  # as if it had died after writing the second micro-batch
        os.remove(f"{root}/traffic/checkpoint/commits/{name}")
    start_traffic(stored_records(spark, root), layout, f"{root}/traffic", AVAILABLE_NOW).awaitTermination()
    got = {(r.topic, r.hour): (r.messages, r.calls) for r in read_traffic(spark, f"{root}/traffic").collect()}
    assert got == {k: (n, len(keys)) for k, (n, keys) in want.items()}


def test_live_traffic_reads_its_records_once(spark, tmp_path):
    layout = Layout(columns=("event_start_date", "event_start_time"), family="CF1", key_positions=(0,))
    write_records(spark.createDataFrame([("t", 0, 0, None, None, bytearray(b"20260301,120000"))], MESSAGE_SCHEMA), layout, str(tmp_path))
    query = start_traffic(stored_records(spark, str(tmp_path)), layout, f"{tmp_path}/traffic", AVAILABLE_NOW)
    query.awaitTermination()
    [batch] = [p for p in query.recentProgress if p.numInputRows]
    assert batch.numInputRows == 1  # a second scan would count it again
    assert [s.operatorName for s in batch.stateOperators].count("dedupe") == 1
    assert [tuple(r) for r in read_traffic(spark, f"{tmp_path}/traffic").collect()] == [("t", dt.datetime(2026, 3, 1, 12), 1, 1)]


def test_numeric_area_codes_match_as_text(spark, sf0001, tmp_path):
    # a made-up tracker whose area codes are all numbers
    lac = next(e["first_lac"] for e in events(Model(sf0001)) if e["first_lac"].isdigit())
    header = row(1, *[s(f"{chr(65 + i)}1", name) for i, name in enumerate(workbook_jobs.SITE_HEADER)])
    site = row(2, n("A2", 1), s("B2", "Yard"), s("C2", "EAST"), n("D2", 4), b("E2", True), n("F2", 44003, 1), n("G2", int(lac)))
    files = [("/a.xlsx", dt.datetime(2026, 1, 1), 1, bytearray(workbook([("test", [header, site])])))]
    spark.createDataFrame(files, "path string, modificationTime timestamp, length long, content binary").write.parquet(f"{tmp_path}/workbook_files.parquet")
    for name in ("cdr_messages", "cdr_layout"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    [found] = [r for r in workbook_jobs.area_load(spark, str(tmp_path)).collect() if r.sites]
    assert (found.lac, found.sites, found.active_sites, found.capacity) == (lac, 1, 1, 4.0) and found.events > 0


def test_site_register_and_area_load(spark, case):
    folder, model = case
    table = workbook_jobs.table_scan(spark, folder).collect()
    times = {r.path: r.modificationTime for r in workbook_jobs.files(spark, folder).collect()}
    sites = defaultdict(list)
    for r in table:
        if r.site_id is not None:
            sites[r.site_id].append(r)
    current = {s: max(rows, key=lambda r: (times[r.path], r.path.encode(), r.row)) for s, rows in sites.items()}
    register = workbook_jobs.site_register(spark, folder).collect()
    assert {r.site_id: (r.site_name, r.capacity, r.active, r.lac, r.path, r.row, r.workbooks) for r in register} == {
        s: (r.site_name, r.capacity, r.active, r.lac, r.path, r.row, len({x.path for x in sites[s]})) for s, r in current.items()}

    load = defaultdict(lambda: [0, 0, 0, []])
    for e in events(model):
        load[e["first_lac"]][0] += 1
    for r in current.values():
        load[r.lac][1] += 1
        load[r.lac][2] += r.active is True
        load[r.lac][3] += [r.capacity] if r.active and r.capacity is not None else []
    for left_out in (None, "", "n/a"):
        load.pop(left_out, None)
    got = {r.lac: r for r in workbook_jobs.area_load(spark, folder).collect()}
    assert {k: (r.events, r.sites, r.active_sites) for k, r in got.items()} == {k: tuple(v[:3]) for k, v in load.items()}
    for lac, (count, _, _, capacity) in load.items():
        assert got[lac].capacity == (pytest.approx(sum(capacity)) if capacity else None)
        assert got[lac].events_per_capacity == (pytest.approx(count / sum(capacity)) if capacity and sum(capacity) else None)
