"""Workbook files decoded into one long table of cells.

Input is a DataFrame of files with ``path`` and ``content`` (the schema of Spark's
``binaryFile`` source).  Python only opens the ``.xlsx`` packages: it cuts each sheet into
its rows and the shared strings into their items, as XML text, and writes them as a table.
Spark parses that text, so the rows of a large workbook are spread over many tasks, and
joins it with the workbook's sheets, styles and shared strings.

Output, one row per entry:

- ``entry='cell'``: a cell element holding a value, with ``kind`` one of
  ``string`` (shared or inline text, or a formula's text), ``number`` (plain
  or a formula's cached number), ``boolean``, ``date`` (a number styled as a
  date) or ``error``; ``text`` holds strings and errors, ``number``, ``flag``
  and ``date`` the others, and ``value_text`` the cell's text form;
- ``entry='sheet'``: one row per sheet, so that empty sheets are listed;
- ``entry='unreadable'``: one row for a file that is not a readable package
  (truncated files, legacy ``.xls`` files and anything else), with the reason.
  A file that cannot be read in full gives no cells.

Rows and columns are 1-based sheet positions; sheets are numbered 0, 1, ...
in the workbook's own sheet order.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.workspace import run_dir

CELLS_SCHEMA = (
    "path string, entry string, sheet string, sheet_index int, row int, col int, kind string, "
    "text string, number double, flag boolean, date timestamp_ntz, value_text string, detail string"
)
PARTS_SCHEMA = "path string, part string, place int, xml string"

BOOK, LINKS, STYLES, STRINGS = "xl/workbook.xml", "xl/_rels/workbook.xml.rels", "xl/styles.xml", "xl/sharedStrings.xml"
UNREADABLE = "unreadable"  # stands for the part in a row that says why a file cannot be read
READ_BYTES = BATCH_BYTES = 1 << 20

# Built-in number formats that display dates or times (ECMA-376, part 1, 18.8.30).
_BUILTIN_DATE_FORMATS = [14, 15, 16, 17, 18, 19, 20, 21, 22, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36,
                         45, 46, 47, 50, 51, 52, 53, 54, 55, 56, 57, 58]

# Day zero of the two serial date systems a workbook may use.
_EPOCH_1900 = dt.datetime(1899, 12, 30)
_EPOCH_1904 = dt.datetime(1904, 1, 1)

_XML = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false"}
_TEXT = "t string, r array<struct<t string>>"
_ROW = f"c array<struct<_r: string, _t: string, _s: int, v: string, `is`: struct<{_TEXT}>>>, _corrupt_record string"
_BOOK = "workbookPr struct<_date1904: string>, sheets struct<sheet: array<struct<_name: string, _id: string>>>"
_LINKS = "Relationship array<struct<_Id: string, _Target: string>>"
_STYLES = ("numFmts struct<numFmt: array<struct<_numFmtId: int, _formatCode: string>>>, "
           "cellXfs struct<xf: array<struct<_numFmtId: int>>>")


def _elements(file, root: bytes, tag: bytes) -> Iterator[str]:
    """XML text of the elements named ``tag``, read piece by piece."""
    whole = re.compile(rb"<((?:\w+:)?" + tag + rb")(?:\s[^>]*?)?(?:/>|(?<!/)>.*?</\1\s*>)", re.S)
    held = b""
    while piece := file.read(READ_BYTES):
        held, end = held + piece, 0
        for found in whole.finditer(held):
            yield found[0].decode()
            end = found.end()
        held = held[end:]
    if not re.search(rb"(</(\w+:)?" + root + rb"\s*>|<(\w+:)?" + root + rb"\s[^>]*/>)\s*\Z", held):
        raise ValueError(f"{root.decode()} has no end")


def _parts(path: str, content: bytes | None) -> Iterator[tuple]:
    """Rows of PARTS_SCHEMA for one file: single parts whole, sheets by row (after one
    without XML that says the part is there), shared strings by item."""
    package = zipfile.ZipFile(io.BytesIO(content or b""))
    names = package.namelist()
    if BOOK not in names:
        raise ValueError("no workbook part")
    for name in names:
        if name in (BOOK, LINKS, STYLES):
            yield path, name, 0, package.read(name).decode("utf-8-sig")
        elif name == STRINGS:
            for place, item in enumerate(_elements(package.open(name), b"sst", b"si")):
                yield path, name, place, item
        elif name.endswith(".xml") and re.search(rb"<(\w+:)?worksheet[\s>]", package.open(name).read(2048)):
            yield path, name, 0, None
            number = 0
            for row in _elements(package.open(name), b"worksheet", b"row"):
                given = re.match(r"<[^>]*?\sr=[\"'](\d+)[\"']", row)
                number = int(given[1]) if given else number + 1
                yield path, name, number, row


def _unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                try:
                    yield from _parts(path, content.as_py())
                except Exception as error:  # whatever a damaged file raises, the others go on
                    yield path, UNREADABLE, 0, f"{type(error).__name__}: {error}"

    def batch() -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*held), (pa.string(), pa.string(), pa.int32(), pa.string()))]
        return pa.RecordBatch.from_arrays(columns, ["path", "part", "place", "xml"])

    held, size = [], 0
    for row in rows():
        held.append(row)
        size += len(row[3] or "") + 64
        if size >= BATCH_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def number_text(number: Column) -> Column:
    """Shortest decimal form of a number, without exponent or a trailing '.0'."""
    text = number.cast("string")
    digits = F.regexp_replace(F.translate(F.substring_index(text, "E", 1), "-.", ""), r"(?<=.)0+\z", "")
    power = F.substring_index(text, "E", -1).cast("int")
    plain = (F.when(power >= F.length(digits) - 1, F.rpad(digits, power + 1, F.lit("0")))
             .when(power >= 0, F.concat(F.substr(digits, F.lit(1), power + 1), F.lit("."), F.substr(digits, power + 2)))
             .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)))
    return (F.when(number == 0, "0").when(text.contains("E"), F.concat(F.when(number < 0, "-").otherwise(""), plain))
            .otherwise(F.regexp_replace(text, r"\.0\z", "")))


def _text(item: Column) -> Column:
    """Text of a string item: its own and that of its runs, without phonetic hints."""
    return F.concat(F.coalesce(item["t"], F.lit("")), F.coalesce(F.array_join(item["r"]["t"], ""), F.lit("")))


def _sheets(parts: DataFrame) -> DataFrame:
    """One row per sheet: path, sheet, sheet_index, part, whether dates count from 1904, and
    for each cell style whether it shows a date; ``part`` is null if the package lacks it."""
    book = F.from_xml("book", _BOOK, _XML)
    whole = parts.where(F.col("part").isin(BOOK, LINKS, STYLES)).groupBy("path").agg(
        *[F.max(F.when(F.col("part") == part, F.col("xml"))).alias(name) for name, part in (("book", BOOK), ("links", LINKS), ("styles", STYLES))])
    read = whole.select("path", book.alias("book"), F.from_xml("links", _LINKS, _XML)["Relationship"].alias("links"),
                        F.from_xml("styles", _STYLES, _XML).alias("styles"))
    dated = lambda f: F.split_part(F.regexp_replace(f["_formatCode"], r'"[^"]*"|\\.|\[[^\]]*\]|_.|\*.', ""), F.lit(";"), F.lit(1)).rlike("[dmyhsDMYHS]")
    custom = F.transform(F.filter("styles.numFmts.numFmt", dated), lambda f: f["_numFmtId"])
    formats = F.concat(F.array(*map(F.lit, _BUILTIN_DATE_FORMATS)), F.coalesce(custom, F.array().cast("array<int>")))
    target = lambda link: F.regexp_replace(F.when(link["_Target"].startswith("/"), F.ltrim(link["_Target"], F.lit("/")))
                                           .otherwise(F.concat(F.lit("xl/"), link["_Target"])), r"[^/]+/\.\./", "")
    listed = read.select(
        "path", F.lower("book.workbookPr._date1904").isin("1", "true").alias("from_1904"),
        F.transform("styles.cellXfs.xf", lambda x: F.array_contains(formats, x["_numFmtId"])).alias("dated"),
        "links", F.posexplode_outer("book.sheets.sheet").alias("sheet_index", "item"))
    named = listed.select("path", "from_1904", "dated", "sheet_index", F.col("item._name").alias("sheet"),
                          F.get(F.transform(F.filter("links", lambda x: x["_Id"] == F.col("item._id")), target), F.lit(0)).alias("part"))
    present = parts.where("xml is null").select("path", "part", F.lit(True).alias("present"))
    return named.join(present, ["path", "part"], "left")


def _column_number(reference: Column) -> Column:
    letters = F.lpad(F.upper(F.regexp_extract(reference, "([A-Za-z]{1,3})", 1)), 3, "@")  # '@' comes before 'A'
    first, second, third = (F.ascii(F.substr(letters, F.lit(k), F.lit(1))) - 64 for k in (1, 2, 3))
    return (first * 26 + second) * 26 + third


def _cells(rows: DataFrame, strings: DataFrame) -> DataFrame:
    """Typed cells of sheet rows (``xml`` with the columns of ``_sheets``)."""
    parsed = rows.withColumn("r", F.from_xml("xml", _ROW, _XML)).withColumn("c", F.col("r.c"))
    # a cell without a reference stands right of the one before it
    places = F.aggregate("c", F.array().cast("array<int>"), lambda before, c: F.array_append(
        before, F.coalesce(_column_number(c["_r"]), F.coalesce(F.try_element_at(before, F.lit(-1)), F.lit(0)) + 1)))
    places = F.when(F.exists("c", lambda c: c["_r"].isNull()), places).otherwise(F.transform("c", lambda c: _column_number(c["_r"])))
    each = parsed.select("path", "sheet", "sheet_index", "from_1904", "dated", F.col("place").alias("row"),
                         F.col("r._corrupt_record").alias("corrupt"), F.explode_outer(F.arrays_zip(places.alias("col"), F.col("c").alias("c"))).alias("x"))
    kind, value = F.coalesce("x.c._t", F.lit("n")), F.col("x.c.v")
    each = each.select("path", "sheet", "sheet_index", "row", F.col("x.col").alias("col"), "corrupt", "from_1904",
                       F.coalesce(F.get("dated", F.coalesce("x.c._s", F.lit(0))), F.lit(False)).alias("dated"),
                       kind.alias("t"), value.alias("v"), F.when(F.col("x.c.is").isNotNull(), _text(F.col("x.c.is"))).alias("inline"))
    text_kinds = ["s", "str", "b", "e"]
    each = each.where(F.when(F.col("t") == "inlineStr", F.col("inline").isNotNull())
                      .otherwise(F.col("v").isNotNull() & (F.col("t").isin(text_kinds) | (F.trim("v") != ""))) | F.col("corrupt").isNotNull())

    # other cells get numbers that no shared string has, so that they are spread when joined
    number = F.when(F.col("t") == "s", F.col("v").try_cast("int")).otherwise(-1 - F.pmod(F.hash("row", "col"), F.lit(1 << 16)))
    each = each.withColumn("item", number).join(strings, ["path", "item"], "left")
    serial = F.when(~F.col("t").isin(*text_kinds, "d", "inlineStr"), F.col("v").try_cast("double"))

    def day(epoch: dt.datetime) -> Column:
        first, last = (dt.datetime(1, 1, 1) - epoch).days, (dt.datetime(9999, 12, 31) - epoch).days
        micros = F.round((F.col("serial") - F.floor("serial")) * 86_400_000_000).cast("long")
        start = F.lit(epoch.isoformat(sep=" ")).cast("timestamp_ntz")
        inside = F.col("serial").between(first, last)  # a serial beyond the calendar stays a number
        return F.when(inside, F.timestamp_add("MICROSECOND", micros, F.timestamp_add("DAY", F.floor("serial").cast("int"), start)))

    when = (F.when(F.col("t") == "d", F.trim("v").try_cast("timestamp_ntz"))
            .when(F.col("dated") & F.col("from_1904"), day(_EPOCH_1904)).when(F.col("dated"), day(_EPOCH_1900)))
    each = each.withColumn("serial", serial).withColumn("date", when)
    name = (F.when(F.col("t").isin("s", "str", "inlineStr"), "string").when(F.col("t") == "b", "boolean").when(F.col("t") == "e", "error")
            .when(F.col("date").isNotNull(), "date").otherwise("number"))
    text = F.when(F.col("t") == "s", F.col("shared")).when(F.col("t") == "inlineStr", F.col("inline")).when(F.col("t").isin("str", "e"), F.col("v"))
    flag = F.when(F.col("t") == "b", F.trim("v").isin("1", "true"))
    each = each.select("path", "sheet", "sheet_index", "row", "col", name.alias("kind"), text.alias("text"),
                       F.when(F.col("date").isNull(), F.col("serial")).alias("number"), flag.alias("flag"), "date", "corrupt", "v")
    form = F.coalesce("text", F.col("flag").cast("string"), F.date_format("date", "yyyy-MM-dd"), number_text(F.col("number")))
    wrong = F.when(F.col("corrupt").isNotNull(), F.concat(F.lit("no well-formed row: "), F.col("row").cast("string"))).when(
        form.isNull(), F.concat(F.lit("no value of its kind in row "), F.col("row").cast("string"), F.lit(": "), F.col("v")))
    return each.withColumn("value_text", form).withColumn("detail", wrong).withColumn(
        "entry", F.when(F.col("detail").isNull(), "cell").otherwise(UNREADABLE))


def decode_workbooks(files: DataFrame, partitions: int | None = None, sheets: list[str] | None = None) -> DataFrame:
    """Decode workbook files (``path``, ``content``) into the long cell table.

    The unzipped parts and the cells are written under the shared checkpoint folder once,
    and the result reads them.  ``partitions`` spreads the files over that many tasks
    first, which pays off when a few input splits hold many files.  ``sheets`` decodes only
    the cells of sheets with these names; the others are still listed.
    """
    # Ship this module's code with the task, so executors need only the
    # standard library and pyarrow, not this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark, base = files.sparkSession, run_dir(files.sparkSession, "workbook_cells")
    source = files.select("path", "content")
    if partitions:
        source = source.repartition(partitions, "path")
    source.mapInArrow(_unzip, PARTS_SCHEMA).write.parquet(f"{base}/parts")
    parts = spark.read.parquet(f"{base}/parts")

    listed = _sheets(parts)
    wanted = listed if sheets is None else listed.where(F.col("sheet").isin(sheets))
    strings = parts.where(F.col("part") == STRINGS).select(
        "path", F.col("place").alias("item"), _text(F.from_xml("xml", _TEXT, _XML)).alias("shared"))
    # moving a row's text costs less than parsing it, so the rows of one workbook are dealt to all tasks
    rows = parts.where(F.col("xml").isNotNull()).join(wanted, ["path", "part"]).repartition("path", "part", "place")
    cells = _cells(rows, strings)
    failed = parts.where(F.col("part") == UNREADABLE).select("path", F.lit(UNREADABLE).alias("entry"), F.col("xml").alias("detail"))
    lacking = F.when(F.col("present").isNull(), F.concat(F.lit("missing sheet "), F.coalesce("sheet", F.lit(""))))
    names = listed.select("path", F.when(lacking.isNull(), "sheet").otherwise(UNREADABLE).alias("entry"), "sheet", "sheet_index", lacking.alias("detail"))
    every = cells.unionByName(failed, allowMissingColumns=True).unionByName(names, allowMissingColumns=True)
    columns = [part.split()[0] for part in CELLS_SCHEMA.split(", ")]
    every.select(columns).write.parquet(f"{base}/entries")

    entries = spark.read.schema(CELLS_SCHEMA).parquet(f"{base}/entries")
    reasons = entries.where(F.col("entry") == UNREADABLE).groupBy("path").agg(F.min("detail").alias("detail"))
    readable = entries.where(F.col("entry") != UNREADABLE).join(reasons, "path", "left_anti")
    return readable.unionByName(reasons.withColumn("entry", F.lit(UNREADABLE)), allowMissingColumns=True)


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """List and read workbook files (``.xlsx`` and others) under ``path``."""
    return spark.read.format("binaryFile").load(path)
