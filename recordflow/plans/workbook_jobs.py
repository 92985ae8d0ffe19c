"""Site-tracker workbook jobs over ``workbook_files`` (path, modificationTime,
length, content), the schema of Spark's ``binaryFile`` source.

Workbooks are decoded once per job into a cell table under the shared
checkpoint folder; every later step reads that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import spreadsheets as ss
from recordflow.operators import traffic
from recordflow.plans.record_jobs import latest_rows
from recordflow.sinks.csv import read_csv, write_csv
from recordflow.sources import read_table
from recordflow.sources.excel import report_left_out
from recordflow.sources.workbooks import decode_workbooks
from recordflow.workspace import run_dir

# The site-tracker sheet and its expected header, in column order.
SHEET = "test"
SITE_HEADER = ["site_id", "site_name", "circle", "capacity", "active", "commissioned", "lac"]


def files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored workbook files (binaryFile schema)."""
    return read_table(spark, folder, "workbook_files")


def decoded(spark: SparkSession, folder: str, sheets: list[str] | None = None) -> DataFrame:
    """All workbooks as one cell table; ``sheets`` names the sheets whose cells are needed."""
    return decode_workbooks(files(spark, folder), sheets=sheets)


def cell_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every valued cell of every sheet of every readable workbook."""
    return ss.cell_table(decoded(spark, folder))


def first_sheet_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of each workbook's first sheet; unreadable files are reported beside."""
    base = run_dir(spark, "first_sheet_cells")
    cells = decoded(spark, folder)
    report_left_out(ss.unreadable(cells).withColumn("reason", F.lit("unreadable")), f"{base}/left_out")
    return ss.first_sheet_cells(cells)


def sheet_list(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets of every readable workbook with their positions and sizes."""
    return ss.sheet_list(decoded(spark, folder))


def header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Header of each readable workbook's 'test' sheet and whether it matches."""
    cells = decoded(spark, folder, sheets=[SHEET])
    with_sheet = cells.filter((F.col("entry") == "sheet") & (F.col("sheet") == SHEET)).select("path").distinct()
    hdr = ss.headers(ss.named_sheet_cells(cells, SHEET), SITE_HEADER)
    joined = with_sheet.join(hdr, "path", "left")
    return joined.select(
        "path",
        F.coalesce("header", F.array().cast("array<string>")).alias("header"),
        F.coalesce("matches", F.lit(False)).alias("matches"),
    )


def _sheet_cells(spark: SparkSession, folder: str) -> DataFrame:
    return ss.named_sheet_cells(decoded(spark, folder, sheets=[SHEET]), SHEET)


def header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of matching 'test' sheets as header-named text values."""
    return ss.header_rows(_sheet_cells(spark, folder), SITE_HEADER)


def empty_as_null(spark: SparkSession, folder: str) -> DataFrame:
    """Header-named rows with empty cells turned into null."""
    return ss.empty_as_null(header_rows(spark, folder), SITE_HEADER)


def site_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Sites listed in several workbooks with differing name, circle or capacity."""
    return ss.site_conflicts(header_rows(spark, folder), "site_id", ["site_name", "circle", "capacity"])


def infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """One type per header column, chosen from the cells' kinds."""
    return ss.infer_types(ss.data_cells(_sheet_cells(spark, folder), SITE_HEADER), SITE_HEADER)


def bad_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that give no data row, with the first reason that applies."""
    return ss.bad_files(files(spark, folder), decoded(spark, folder, sheets=[SHEET]), SHEET, SITE_HEADER)


def _typed(spark: SparkSession, folder: str, base: str, texts: tuple[str, ...] = ()) -> DataFrame:
    """Data rows of all 'test' sheets, each column in its inferred type or, for those in
    ``texts``, as text."""
    cells = decoded(spark, folder, sheets=[SHEET])
    report_left_out(ss.bad_files(files(spark, folder), cells, SHEET, SITE_HEADER), f"{base}/left_out")
    data = ss.data_cells(ss.named_sheet_cells(cells, SHEET), SITE_HEADER)
    # One type per header column: a handful of rows, needed to build the plan.
    inferred = {r["column_name"]: r["data_type"] for r in ss.infer_types(data, SITE_HEADER).collect()}
    return ss.typed_rows(data, {name: "string" if name in texts else inferred[name] for name in SITE_HEADER})


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The 'test' sheets of all workbooks as one typed table (path, row, columns)."""
    return _typed(spark, folder, run_dir(spark, "excel_table"))


def to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed table, in file and sheet-row order, as one CSV file with
    a header; return it read back with the inferred schema."""
    base = run_dir(spark, "excel_csv")
    typed = _typed(spark, folder, base)
    write_csv(typed, f"{base}/csv", num_files=1, order_by=["path", "row"], columns=SITE_HEADER)
    return read_csv(spark, f"{base}/csv", typed.select(*SITE_HEADER).schema)


def site_register(spark: SparkSession, folder: str, texts: tuple[str, ...] = ()) -> DataFrame:
    """One current row per site over all workbooks, written as a table and read back.

    The row of the newest workbook replaces older ones whole.  Columns in ``texts`` are
    kept as text, whatever their cells hold.
    """
    base = run_dir(spark, "site_register")
    ss.current_sites(_typed(spark, folder, base, texts), files(spark, folder), SITE_HEADER).write.parquet(f"{base}/register")
    return spark.read.parquet(f"{base}/register")


def site_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each site's data with the period in which it held, written as a
    table and read back."""
    base = run_dir(spark, "site_history")
    typed = _typed(spark, folder, base, texts=("site_name", "circle", "commissioned", "lac"))
    ss.site_versions(typed, files(spark, folder), SITE_HEADER).write.parquet(f"{base}/history")
    return spark.read.parquet(f"{base}/history")


def area_load(spark: SparkSession, folder: str) -> DataFrame:
    """Call traffic per location area beside the sites and capacity registered there."""
    return traffic.area_load(*latest_rows(spark, folder, traffic.AREA_CELLS), site_register(spark, folder, texts=("lac",)))
