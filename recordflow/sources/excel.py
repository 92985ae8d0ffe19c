"""Workbooks as tables: the general reader behind the site-tracker jobs.

``read_excel`` reads one sheet of every workbook under a path (or of a
DataFrame of files) as one table: the sheet's first row holding cells names
the columns, later rows are data, empty cells can become null and column
types are inferred from the cells.  ``read_cells`` gives the long cell table
and ``excel_to_csv`` converts straight to CSV.  Workbooks are decoded once,
on the executors, into a cell table written under the shared checkpoint
folder; only the header and the inferred types (a handful of values) reach
the Spark driver.  Files that cannot be read are listed with the reason in a table
beside the cells, whose path is logged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DatetimeType, NumericType, StructType

from recordflow.operators import spreadsheets as ss
from recordflow.sinks.csv import read_csv, write_csv
from recordflow.sources.workbooks import decode_workbooks, read_workbook_files
from recordflow.workspace import run_dir

log = logging.getLogger(__name__)


def _files(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    return read_workbook_files(spark, source) if isinstance(source, str) else source


def report_left_out(left_out: DataFrame, target: str) -> None:
    """Write files left out (path and reason) as a table and log where it is."""
    left_out.write.parquet(target)
    count = left_out.sparkSession.read.parquet(target).count()
    if count:
        log.warning("%d workbook files left out; they are listed with reasons in %s", count, target)


def _decoded(spark: SparkSession, source: str | DataFrame, sheet: str | int | None, partitions: int | None) -> DataFrame:
    base = run_dir(spark, "excel")
    sheets = [sheet] if isinstance(sheet, str) else None
    decoded = decode_workbooks(_files(spark, source), partitions, sheets)
    report_left_out(ss.unreadable(decoded).withColumnRenamed("detail", "reason"), f"{base}/left_out")
    return decoded


def read_cells(
    spark: SparkSession, source: str | DataFrame, sheet: str | int | None = 0, partitions: int | None = None
) -> DataFrame:
    """Every valued cell of one sheet (by name or position) or, with
    ``sheet=None``, of all sheets: path, sheet, sheet_index, row, col, kind,
    text, number, flag, date."""
    cells = ss.cell_table(_decoded(spark, source, sheet, partitions))
    if sheet is None:
        return cells
    if isinstance(sheet, int):
        return cells.filter(F.col("sheet_index") == sheet)
    return cells.filter(F.col("sheet") == sheet)


def _kind(data_type: DataType) -> str:
    """The cell type from which a column of ``data_type`` is cast."""
    if isinstance(data_type, NumericType):
        return "double"
    if isinstance(data_type, BooleanType):
        return "boolean"
    return "timestamp" if isinstance(data_type, DatetimeType) else "string"


def read_excel(
    spark: SparkSession,
    source: str | DataFrame,
    sheet: str | int = 0,
    header: bool = True,
    empty_as_null: bool = True,
    infer_schema: bool = True,
    schema: StructType | None = None,
    keep_position: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """One sheet of every workbook as one table.

    ``source`` is a path or glob of workbook files, or a DataFrame with
    ``path`` and ``content``.  With ``header``, the first row holding cells
    names the columns (blank names become ``_c<i>``, repeated ones get their
    position appended) and every workbook must have the same header; without
    it, columns are ``_c0``, ``_c1``, ... by sheet column.  With
    ``infer_schema``, a column whose non-empty, non-error cells are all of one
    kind takes its type (number: double, boolean, date: timestamp, text:
    string) and mixed columns are strings; otherwise, or for strings, cells
    are their text forms and error cells become null.  ``schema`` gives the columns,
    from left to right, its names and types instead.  ``keep_position`` adds path and
    row.  ``partitions`` decodes the files in that many tasks.
    """
    cells = ss.cells(_decoded(spark, source, sheet, partitions))
    cells = cells.filter((F.col("sheet_index") == sheet) if isinstance(sheet, int) else (F.col("sheet") == sheet))
    if header:
        headers = ss.header_table(cells)
        distinct = [list(r["header"]) for r in headers.select("header").distinct().limit(2).collect()]
        if len(distinct) > 1:
            raise ValueError("workbooks read together must have the same header")
        names = ss.unique_names(distinct[0]) if distinct else []
        data = ss.named_data_cells(cells, headers, names)
    else:
        top = cells.agg(F.max("col").alias("m")).first()["m"] or 0
        names = [f"_c{i}" for i in range(top)]
        data = cells.withColumn("name", F.concat(F.lit("_c"), (F.col("col") - 1).cast("string")))
    if schema is not None:
        if len(schema.fields) != len(names):
            raise ValueError(f"the schema has {len(schema.fields)} columns and the sheet {len(names)}")
        types = {n: _kind(f.dataType) for n, f in zip(names, schema.fields)}
    elif infer_schema:
        types = {r["column_name"]: r["data_type"] for r in ss.infer_types(data, names).orderBy("position").collect()}
    else:
        types = dict.fromkeys(names, "string")
    typed = ss.typed_rows(data, types, empty_as_null)
    if schema is not None:
        typed = typed.toDF("path", "row", *schema.fieldNames()).select(
            "path", "row", *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
    return typed if keep_position else typed.drop("path", "row")


def excel_to_csv(
    spark: SparkSession, source: str | DataFrame, target: str, sheet: str | int = 0, num_files: int | None = 1
) -> DataFrame:
    """Convert one sheet of every workbook to CSV in file and row order; return
    the CSV read back with the inferred schema."""
    table = read_excel(spark, source, sheet, keep_position=True)
    columns = [c for c in table.columns if c not in ("path", "row")]
    write_csv(table, target, num_files=num_files, order_by=["path", "row"], columns=columns)
    return read_csv(spark, target, table.select(*columns).schema)
