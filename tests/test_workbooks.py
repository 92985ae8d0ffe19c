"""Workbook decoding and sheet tables on hand-built workbooks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from recordflow.operators import spreadsheets as ss
from recordflow.plans import workbook_jobs as jobs
from recordflow.sinks.csv import read_csv, write_csv
from recordflow.sources.workbooks import decode_workbooks, number_text
from tests.xlsx_builder import b, e, f, n, row, s, shared, workbook

HEADER = jobs.SITE_HEADER


def header_row(r=1):
    return row(r, *[shared(f"{chr(65 + i)}{r}", i) for i in range(7)])


def site_row(r, site_id, name, circle, capacity, active, serial, lac):
    cells = [n(f"A{r}", site_id), s(f"B{r}", name), s(f"C{r}", circle)]
    if capacity is not None:
        cells.append(capacity if isinstance(capacity, str) else n(f"D{r}", capacity, 3))
    cells += [b(f"E{r}", active), n(f"F{r}", serial, 2), lac if isinstance(lac, str) and lac.startswith("<") else s(f"G{r}", lac)]
    return row(r, *cells)


@pytest.fixture(scope="module")
def files(spark):
    # Every workbook here is made up for the tests: invented sites and values.
    good = workbook(
        [("notes", [row(1, s("A1", "made up for the test"))]),
         ("test", [header_row(),
                   site_row(2, 101, " Fort 1 ", "NORTH", 12.5, True, 44003, "n/a"),
                   site_row(4, 102, "Café", "", f("D4", "1+1", 2), False, 41679, n("G4", 1190)),
                   site_row(5, 103, "", "SOUTH", e("D5"), True, 45147, n("G5", 7)),
                   row(6, s("AB6", "remark only"))])],
        shared_strings=HEADER,
    )
    second = workbook(
        [("test", [header_row(), site_row(2, 201, "Yard", "EAST", None, True, 0, n("G2", 1))])],
        shared_strings=HEADER, date1904=True,
    )
    header_only = workbook([("test", [header_row()])], shared_strings=HEADER)
    renamed = workbook([("test", [row(1, *[s(f"{chr(65 + i)}1", h) for i, h in enumerate(HEADER[:3] + ["capacity_erl"] + HEADER[4:])]),
                                  site_row(2, 1, "x", "y", 1, True, 1, "z")])])
    repeated = workbook([("test", [row(1, *[s(f"{chr(65 + i)}1", h) for i, h in enumerate(HEADER + ["capacity"])])])])
    no_sheet = workbook([("Sheet1", [row(1, s("A1", "x"))]), ("empty", [])])
    corrupt = good[: len(good) // 2]  # deliberately truncated for the test
    legacy = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1" + b"\x00" * 64  # made-up bytes shaped like an .xls header
    rows = [("/d/good.xlsx", good), ("/d/second.xlsx", second), ("/d/header_only.xlsx", header_only),
            ("/d/renamed.xlsx", renamed), ("/d/repeated.xlsx", repeated), ("/d/no_sheet.xlsx", no_sheet),
            ("/d/corrupt.xlsx", corrupt), ("/d/legacy.xls", legacy)]
    return spark.createDataFrame([(p, bytearray(c)) for p, c in rows], "path string, content binary")


@pytest.fixture(scope="module")
def decoded(files):
    return decode_workbooks(files, partitions=3).cache()


def test_number_text(spark):
    want = {122094.0: "122094", 341.48: "341.48", 1e20: "100000000000000000000", 1.5e-7: "0.00000015", -0.0: "0", 0.1 + 0.2: "0.30000000000000004",
            -2.5: "-2.5", 12345678.25: "12345678.25", -1e7: "-10000000", 0.001: "0.001", -1.25e-4: "-0.000125", 916000000042.0: "916000000042", 10.0: "10"}
    rows = spark.createDataFrame([(x,) for x in want], "x double").select("x", number_text(F.col("x")).alias("text")).collect()
    assert {r.x: r.text for r in rows} == want


def test_cells(decoded):
    got = {(r.path, r.sheet_index, r.row, r.col): r for r in ss.cell_table(decoded).collect()}
    notes = got[("/d/good.xlsx", 0, 1, 1)]
    assert notes.sheet == "notes" and notes.kind == "string"
    assert got[("/d/good.xlsx", 1, 2, 2)].text == " Fort 1 "
    assert got[("/d/good.xlsx", 1, 4, 4)].kind == "number" and got[("/d/good.xlsx", 1, 4, 4)].number == 2.0
    assert got[("/d/good.xlsx", 1, 5, 4)].kind == "error" and got[("/d/good.xlsx", 1, 5, 4)].text == "#N/A"
    assert got[("/d/good.xlsx", 1, 2, 6)].date == dt.datetime(2020, 6, 21)
    assert got[("/d/second.xlsx", 0, 2, 6)].date == dt.datetime(1904, 1, 1)
    assert got[("/d/good.xlsx", 1, 6, 28)].text == "remark only"
    assert got[("/d/good.xlsx", 1, 5, 2)].text == ""
    assert not any(k[0] in ("/d/corrupt.xlsx", "/d/legacy.xls") for k in got)


def test_sheet_list(decoded):
    got = {(r.path, r.sheet_index): (r.sheet_name, r.rows, r.cells) for r in ss.sheet_list(decoded).collect()}
    assert got[("/d/good.xlsx", 0)] == ("notes", 1, 1)
    assert got[("/d/good.xlsx", 1)] == ("test", 5, 29)
    assert got[("/d/no_sheet.xlsx", 1)] == ("empty", 0, 0)
    assert not any(p in ("/d/corrupt.xlsx", "/d/legacy.xls") for p, _ in got)


def test_headers_and_rows(decoded):
    cells = ss.named_sheet_cells(decoded, "test")
    hdr = {r.path: (list(r.header), r.matches) for r in ss.headers(cells, HEADER).collect()}
    assert hdr["/d/good.xlsx"] == (HEADER, True)
    assert hdr["/d/repeated.xlsx"] == (HEADER + ["capacity"], False)
    assert hdr["/d/renamed.xlsx"][1] is False
    rows = {(r.path, r.row): r for r in ss.header_rows(cells, HEADER).collect()}
    assert sorted(rows) == [("/d/good.xlsx", 2), ("/d/good.xlsx", 4), ("/d/good.xlsx", 5), ("/d/good.xlsx", 6),
                            ("/d/second.xlsx", 2)]
    assert rows[("/d/good.xlsx", 2)].site_id == "101" and rows[("/d/good.xlsx", 2)].commissioned == "2020-06-21"
    assert rows[("/d/good.xlsx", 4)].capacity == "2" and rows[("/d/good.xlsx", 4)].circle == ""
    assert rows[("/d/good.xlsx", 5)].capacity == "#N/A" and rows[("/d/good.xlsx", 5)].site_name == ""
    assert rows[("/d/good.xlsx", 6)].site_id is None
    assert rows[("/d/second.xlsx", 2)].capacity is None
    nulls = {(r.path, r.row): r for r in ss.empty_as_null(ss.header_rows(cells, HEADER), HEADER).collect()}
    assert nulls[("/d/good.xlsx", 4)].circle is None and nulls[("/d/good.xlsx", 2)].site_name == " Fort 1 "


def test_types_and_table(spark, decoded, tmp_path):
    data = ss.data_cells(ss.named_sheet_cells(decoded, "test"), HEADER)
    types = {r.column_name: r.data_type for r in ss.infer_types(data, HEADER).collect()}
    assert types == {"site_id": "double", "site_name": "string", "circle": "string", "capacity": "double",
                     "active": "boolean", "commissioned": "timestamp", "lac": "string"}
    rows = {(r.path, r.row): r for r in ss.typed_rows(data, types).collect()}
    assert rows[("/d/good.xlsx", 5)].capacity is None and rows[("/d/good.xlsx", 5)].site_name is None
    assert rows[("/d/good.xlsx", 4)].lac == "1190" and rows[("/d/good.xlsx", 2)].lac == "n/a"
    assert rows[("/d/good.xlsx", 2)].commissioned == dt.datetime(2020, 6, 21)

    typed = ss.typed_rows(data, types).select("path", "row", *[F.col(c) for c in HEADER])
    target = str(tmp_path / "csv")
    write_csv(typed, target, num_files=1, order_by=["path", "row"], columns=HEADER)
    schema = typed.select(*HEADER).schema
    back = read_csv(spark, target, schema).collect()
    want = typed.orderBy("path", "row").select(*HEADER).collect()
    assert back == want
    # a second, smaller export replaces the first
    write_csv(typed.limit(2), target, num_files=1, order_by=["path", "row"], columns=HEADER)
    assert read_csv(spark, target, schema).count() == 2
    assert [sum(p.endswith(".csv") for p in os.listdir(os.path.join(target, e))) for e in os.listdir(target)] == [1, 1]


def test_bad_files(files, decoded):
    got = {r.path: r.reason for r in ss.bad_files(files, decoded, "test", HEADER).collect()}
    assert got == {"/d/header_only.xlsx": "no_data", "/d/renamed.xlsx": "header_mismatch",
                   "/d/repeated.xlsx": "header_mismatch", "/d/no_sheet.xlsx": "missing_sheet",
                   "/d/corrupt.xlsx": "unreadable", "/d/legacy.xls": "unreadable"}


def test_jobs_on_tables(spark, odd, sf001):
    for folder in (odd, sf001):
        table = jobs.table_scan(spark, folder)
        header_rows = jobs.header_rows(spark, folder)
        assert table.count() == header_rows.count()
        bad = {r.path for r in jobs.bad_files(spark, folder).collect()}
        good = {r.path for r in table.select("path").distinct().collect()}
        everything = {r.path for r in jobs.files(spark, folder).select("path").collect()}
        assert bad | good == everything and not (bad & good)
        csv_rows = jobs.to_csv(spark, folder).collect()
        assert csv_rows == table.orderBy("path", "row").drop("path", "row").collect()


def test_jobs_on_made_up_workbooks(spark, files, tmp_path):
    files.withColumn("modificationTime", F.current_timestamp()).withColumn("length", F.length("content")).write.parquet(
        str(tmp_path / "workbook_files.parquet"))
    first = {(r.path, r.row, r.col): (r.sheet, r.text if r.kind == "string" else r.number)
             for r in jobs.first_sheet_cells(spark, str(tmp_path)).collect()}
    header = {(c, HEADER[c - 1]) for c in range(1, 8)}
    assert first[("/d/good.xlsx", 1, 1)] == ("notes", "made up for the test")
    assert first[("/d/no_sheet.xlsx", 1, 1)] == ("Sheet1", "x")
    assert {(c, v[1]) for (p, r, c), v in first.items() if p == "/d/header_only.xlsx"} == header
    assert first[("/d/second.xlsx", 2, 1)] == ("test", 201.0) and first[("/d/second.xlsx", 2, 7)] == ("test", 1.0)
    assert sum(p == "/d/good.xlsx" for p, _, _ in first) == 1 and not any("corrupt" in p or "legacy" in p for p, _, _ in first)
    found = {r.path: (list(r.header), r.matches) for r in jobs.header_check(spark, str(tmp_path)).collect()}
    assert found == {
        "/d/good.xlsx": (HEADER, True), "/d/second.xlsx": (HEADER, True), "/d/header_only.xlsx": (HEADER, True),
        "/d/renamed.xlsx": (HEADER[:3] + ["capacity_erl"] + HEADER[4:], False), "/d/repeated.xlsx": (HEADER + ["capacity"], False)}


def test_site_conflicts(spark):
    rows = [("/a", 2, "1", "X", "N", "5"), ("/b", 2, "1", "Y", "N", "5"), ("/b", 3, "1", "Y", "N", "5"),
            ("/a", 3, "2", "Z", "N", "1"), ("/b", 4, "2", "Z", "N", None), ("/c", 2, "3", "W", "S", "1"),
            ("/c", 3, "3", "V", "S", "1"), ("/a", 4, None, "Q", "Q", "Q")]
    df = spark.createDataFrame(rows, "path string, row int, site_id string, site_name string, circle string, capacity string")
    got = [tuple(r) for r in ss.site_conflicts(df, "site_id", ["site_name", "circle", "capacity"]).collect()]
    assert got == [("1", 2, 2, 1, 1)]


def test_decoder_edge_cells(spark):
    rows = [row(1, '<c r="A1"><v></v></c>', n("B1", 1e12, 1), n("C1", 61, 1), f("D1", "A1", 3.5),
                '<c r="E1" t="str"><f>x</f><v>text result</v></c>', s("F1", ""))]
    content = workbook([("only", rows)])
    df = spark.createDataFrame([("/d/edge.xlsx", bytearray(content))], "path string, content binary")
    got = {r.col: (r.kind, r.text, r.number, r.date) for r in ss.cell_table(decode_workbooks(df)).collect()}
    assert 1 not in got
    assert got[2][0] == "number" and got[2][2] == 1e12
    assert got[3] == ("date", None, None, dt.datetime(1900, 3, 1))
    assert got[4] == ("number", None, 3.5, None)
    assert got[5] == ("string", "text result", None, None)
    assert got[6] == ("string", "", None, None)


def test_iso_dates_and_wanted_sheets(spark):
    iso = '<c r="A1" t="d"><v>2021-03-04T05:06:07</v></c>'
    content = workbook([("one", [row(1, iso)]), ("two", [row(1, n("A1", 2))])])
    df = spark.createDataFrame([("/d/iso.xlsx", bytearray(content))], "path string, content binary")
    assert [(r.sheet, r.date, r.number) for r in ss.cell_table(decode_workbooks(df)).orderBy("sheet").collect()] == [
        ("one", dt.datetime(2021, 3, 4, 5, 6, 7), None), ("two", None, 2.0)]
    only = decode_workbooks(df, sheets=["two"])
    assert [r.sheet for r in ss.cell_table(only).collect()] == ["two"] and ss.sheet_list(only).count() == 2


def test_damaged_workbooks_give_no_cells(spark):
    # made-up damage: a value that is no number, a row that is no XML, an unknown shared string, a lost end
    rows = [row(i, n(f"A{i}", i), n(f"B{i}", i)) for i in range(1, 9001)]
    broken = {"value": row(9001, n("A9001", "x")), "xml": '<row r="9001"><c r="A9001"><v>1</c></row>', "string": row(9001, shared("A9001", 0)),
              "end": '<row r="9001"><c></row></sheetData></worksheet>junk'}
    contents = {"good": workbook([("big", rows)])} | {k: workbook([("other", [row(1, n("A1", 1))]), ("big", [*rows, bad])]) for k, bad in broken.items()}
    decoded = decode_workbooks(spark.createDataFrame([(k, bytearray(v)) for k, v in contents.items()], "path string, content binary"))
    assert {r.path: r["count"] for r in ss.cells(decoded).groupBy("path").count().collect()} == {"good": 18_000}
    assert {r.path for r in ss.unreadable(decoded).collect()} == set(broken) and ss.sheet_list(decoded).count() == 1


def test_cells_without_references_and_text_runs(spark):
    cells = ['<row><c><v>1</v></c><c r="D1"><v> 2 </v></c><c t="inlineStr"><is><r><t>a </t></r><r><t xml:space="preserve"> b&amp;</t></r><rPh sb="0"><t>x</t></rPh></is></c></row>',
             '<row r="7"/>', '<row><c t="b"><v>1</v></c><c t="inlineStr"/><c t="str"><v/></c></row>']
    df = spark.createDataFrame([("a", bytearray(workbook([("one", cells)])))], "path string, content binary")
    assert sorted((r.row, r.col, r.value_text) for r in ss.cells(decode_workbooks(df)).collect()) == [
        (1, 1, "1"), (1, 4, "2"), (1, 5, "a  b&"), (8, 1, "true"), (8, 3, "")]


def test_read_excel_schema_and_left_out_files(spark, tmp_path, caplog):
    from pyspark.sql.types import IntegerType, StringType, StructType

    from recordflow.sources.excel import read_excel
    content = workbook([("data", [row(1, s("A1", "id"), s("B1", "name")), row(2, n("A2", 7), s("B2", "x"))])])
    df = spark.createDataFrame([("/d/a.xlsx", bytearray(content)), ("/d/b.xlsx", bytearray(b"no workbook"))], "path string, content binary")
    schema = StructType().add("number", IntegerType()).add("label", StringType())
    table = read_excel(spark, df, schema=schema)
    assert table.schema == schema and [tuple(r) for r in table.collect()] == [(7, "x")]
    [message] = [r.getMessage() for r in caplog.records if "left out" in r.getMessage()]
    assert [r.path for r in spark.read.parquet(message.rsplit(" ", 1)[-1]).collect()] == ["/d/b.xlsx"]


def test_read_excel_from_files(spark, tmp_path):
    from recordflow.sources.excel import excel_to_csv, read_cells, read_excel
    folder = tmp_path / "drop"
    folder.mkdir()
    # Made-up workbooks for the test: same header, one with a blank and a repeated name.
    hdr = row(1, s("A1", "id"), s("B1", "name"), s("C1", ""), s("D1", "name"))
    (folder / "a.xlsx").write_bytes(workbook([("data", [hdr, row(2, n("A2", 1), s("B2", "x"), s("C2", ""), n("D2", 5)),
                                                        row(3, n("A3", 2), e("B3"), b("C3", True), s("D3", "7"))])]))
    (folder / "b.xlsx").write_bytes(workbook([("other", [row(1, s("A1", "junk"))]),
                                              ("data", [hdr, row(4, n("A4", 3), s("B4", ""), b("C4", False))])]))
    path = str(folder / "*.xlsx")
    table = read_excel(spark, path, sheet="data", keep_position=True)
    assert [(f.name, f.dataType.simpleString()) for f in table.schema.fields] == [
        ("path", "string"), ("row", "int"), ("id", "double"), ("name", "string"), ("_c2", "boolean"),
        ("name_3", "string")]
    got = sorted((os.path.basename(r.path), r.row, r.id, r.name, r._c2, r.name_3) for r in table.collect())
    assert got == [("a.xlsx", 2, 1.0, "x", None, "5"), ("a.xlsx", 3, 2.0, None, True, "7"),
                   ("b.xlsx", 4, 3.0, None, False, None)]
    kept = {r.id: r.name for r in read_excel(spark, path, sheet="data", empty_as_null=False).collect()}
    assert kept == {1.0: "x", 2.0: "#N/A", 3.0: ""}
    plain = read_excel(spark, path, sheet="data", header=False, infer_schema=False)
    assert plain.columns == ["_c0", "_c1", "_c2", "_c3"] and plain.count() == 5
    assert read_cells(spark, path, sheet=0).select("sheet").distinct().count() == 2
    with pytest.raises(ValueError):
        read_excel(spark, path, sheet=0)
    back = excel_to_csv(spark, path, str(tmp_path / "csv"), sheet="data")
    assert [tuple(r) for r in back.collect()] == [(1.0, "x", None, "5"), (2.0, None, True, "7"), (3.0, None, False, None)]
