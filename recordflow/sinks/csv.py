"""CSV export that reads back unchanged.

Spark's CSV defaults lose information on a round trip: the writer trims
values, and both an empty string and a null can come back as null.  The
options below keep outer spaces, write '' as a quoted empty field, write null
as an unquoted empty field, and escape quotes by doubling them, so that every
value, including text with commas, quotes or line breaks, reads back as written.

Every export is a new folder ``export=TIME-ID`` under the given path.  It replaces the
earlier ones for :func:`read_csv`, which takes the newest complete export; nothing is
deleted, and a reader that has begun on an older export can finish.  Other programs should
read the newest folder only: reading the whole path returns the rows of every export.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# Written: null as an unquoted empty field, '' as a quoted one.
_WRITE = {**_COMMON, "nullValue": "", "emptyValue": '""'}

# Read: the parser hands an unquoted empty field over as ``nullValue``, so a marker
# that is not in the data (:func:`read_csv` draws one) maps it to null while a quoted
# empty field stays ''.
_READ = {**_COMMON, "emptyValue": ""}


def write_csv(
    df: DataFrame,
    path: str,
    num_files: int | None = 1,
    order_by: list[str] | None = None,
    columns: list[str] | None = None,
) -> None:
    """Write ``df`` as CSV with a header under ``path``, replacing earlier exports there.

    ``num_files=1`` gives exactly one part file (all rows pass through one
    writer task, as a single file requires); ``None`` keeps the upstream
    partitioning and writes in parallel, which is what large tables need.
    ``order_by`` sorts rows first; with one file the order is kept in the file.
    ``columns`` selects what is written, after sorting (sort keys may be left out).
    """
    out = df if num_files is None else df.repartition(num_files)
    if order_by:
        # one file: one partition, sorted in place; several: ranges in order
        out = df.orderBy(*order_by) if num_files != 1 else out.sortWithinPartitions(*order_by)
    if columns is not None:
        out = out.select(*columns)
    started = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    out.write.options(**_WRITE).csv(f"{path}/export={started}-{uuid.uuid4().hex[:8]}")


def newest_export(spark: SparkSession, path: str) -> str:
    """Folder of the newest complete export under ``path``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/export=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = sorted(status.getPath().getParent().toString() for status in found or [])
    if not folders:
        raise FileNotFoundError(f"no complete CSV export under {path}")
    return folders[-1]


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the newest export that :func:`write_csv` wrote under ``path``.

    Even a single file is read by many tasks, unless some value in it holds a line break.
    """
    export, marker = newest_export(spark, path), uuid.uuid4().hex
    # Quotes come in pairs, so a value that runs over several lines leaves an odd number in its first.
    # In a table of one column, a line by itself may look blank and would be left out.
    broken = spark.read.text(export, lineSep="\n").where("(length(value) - length(replace(value, '\"', ''))) % 2 = 1")
    lines = {"lineSep": "\n"} if len(schema) > 1 and broken.isEmpty() else {"multiLine": "true"}
    return spark.read.options(**_READ, **lines, nullValue=marker).schema(schema).csv(export)
