"""The typed payroll table and its cost report against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from recordflow.operators import payroll_load as pl
from recordflow.operators.payroll import PAYROLL_FIELDS
from recordflow.plans import payroll_jobs

UNREADABLE = object()


def read(name, text):
    if name in pl.AMOUNTS:
        text = text.replace("$", " ").replace(",", "").strip(" ")
        if text in pl.MISSING:
            return None
        return Decimal(text) if re.fullmatch(r"[+-]?[0-9]{1,16}(\.[0-9]{1,2})?", text) else UNREADABLE
    if name == pl.START_DATE:
        if text in pl.MISSING:
            return None
        try:
            return dt.datetime.strptime(text, "%m/%d/%Y").date() if re.fullmatch("[0-9]{2}/[0-9]{2}/[0-9]{4}", text) else UNREADABLE
        except ValueError:
            return UNREADABLE
    if name == pl.YEAR:
        return int(text) if re.fullmatch("[0-9]{4}", text) else UNREADABLE
    return text


def model(rows):
    """(loaded rows by place, places set aside) of (source_file, line_no, value) rows."""
    loaded, aside, seen = {}, [], set()
    for file, number, value in sorted(rows):
        line = value[:-1] if value.endswith("\r") else value
        parts = line.split(",", 15)
        if parts[0] == pl.YEAR:
            continue
        fields = [read(n, p) for n, p in zip(PAYROLL_FIELDS, parts)]
        if len(parts) < 16 or UNREADABLE in fields:
            aside.append((file, number))
        elif line not in seen:
            seen.add(line)
            loaded[file, number] = tuple(fields)
    return loaded, aside


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_load_and_cost_report(spark, data_root, which):
    folder = os.path.join(data_root, which)
    rows = [tuple(r.values()) for r in pq.read_table(f"{folder}/payroll_lines.parquet", columns=["source_file", "line_no", "value"]).to_pylist()]
    loaded, aside = model(rows)
    assert {(r[0], r[1]): tuple(r[2:]) for r in payroll_jobs.load(spark, folder).collect()} == loaded
    lines = pl.classify(payroll_jobs.payroll_lines(spark, folder))
    assert sorted((r.source_file, r.line_no) for r in pl.quarantined(lines).collect()) == aside

    want = defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0)])
    for fields in loaded.values():
        row = dict(zip(PAYROLL_FIELDS, fields))
        for key in (("agency", row["Fiscal_Year"], row["Agency"]), ("year", row["Fiscal_Year"], None), ("all", None, None)):
            want[key][0] += 1
            for k, name in enumerate(("Regular_Gross_Paid", "Total_OT_Paid", "Total_Other_Pay"), 1):
                want[key][k] += row[name] or 0
    got = {tuple(r[:3]): list(r[3:]) for r in payroll_jobs.cost_report(spark, folder).collect()}
    assert got == {k: [*v, sum(v[1:])] for k, v in want.items()}


def test_made_up_lines(spark):
    good = "2020,A,B,C,D,01/31/2020,E,F,G,$1,H,2,$ 3.5,N/A,,1,234.50"
    lines = ["2020,short", good, good + "\r", good.replace("01/31", "02/31"), good.replace("$1,", "- 12.50,"), "Fiscal_Year,x", "", good.replace("2020,A", "20,A")]
    table = spark.createDataFrame([("f", k, v) for k, v in enumerate(lines)], "source_file string, line_no long, value string")
    classified = pl.classify(table)
    assert [r.reason for r in classified.orderBy("line_no").collect()] == [
        "short_line", None, None, "unreadable_Agency_Start_Date", "unreadable_Base_Salary", "header", "short_line", "unreadable_Fiscal_Year"]
    [row] = pl.loaded(classified).collect()
    assert (row.line_no, row.copies, row.Regular_Gross_Paid, row.OT_Hours, row.Total_Other_Pay) == (1, 2, Decimal("3.50"), None, Decimal("1234.50"))
