"""Decoded workbook cells to sheet tables.

These operators work on the long cell table of
:func:`recordflow.sources.workbooks.decode_workbooks`.  A sheet's first row
holding cells is its header; later rows holding cells are data rows.  Values
are addressed by (path, row, col), so every step is a join or an aggregation
keyed by file and row, and no sheet is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILE = "path"
KIND_TYPES = {"number": "double", "string": "string", "boolean": "boolean", "date": "timestamp"}
_VALUE_OF_KIND = {"double": "number", "boolean": "flag", "timestamp": "date"}


def cells(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("entry") == "cell")


def cell_table(decoded: DataFrame) -> DataFrame:
    """Every valued cell: path, sheet, sheet_index, row, col, kind, text, number, flag, date."""
    return cells(decoded).select("path", "sheet", "sheet_index", "row", "col", "kind", "text", "number", "flag", "date")


def first_sheet_cells(decoded: DataFrame) -> DataFrame:
    """Cells of the sheet at position 0 of each workbook, whatever its name."""
    return cell_table(decoded).filter(F.col("sheet_index") == 0)


def unreadable(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("entry") == "unreadable").select(FILE, "detail")


def sheet_list(decoded: DataFrame) -> DataFrame:
    """Sheets of every readable workbook with distinct valued rows and valued cells."""
    sheets = decoded.filter(F.col("entry") == "sheet").select(FILE, "sheet_index", F.col("sheet").alias("sheet_name"))
    sizes = cells(decoded).groupBy(FILE, "sheet_index").agg(
        F.count_distinct("row").cast("int").alias("rows"), F.count(F.lit(1)).alias("cells")
    )
    joined = sheets.join(sizes, [FILE, "sheet_index"], "left")
    return joined.select(
        FILE, "sheet_index", "sheet_name",
        F.coalesce("rows", F.lit(0)).cast("int").alias("rows"),
        F.coalesce("cells", F.lit(0)).cast("long").alias("cells"),
    )


def named_sheet_cells(decoded: DataFrame, sheet: str) -> DataFrame:
    """Cells of the sheet named exactly ``sheet``."""
    return cells(decoded).filter(F.col("sheet") == F.lit(sheet))


def _header_table(sheet_cells: DataFrame, expected: list[str]) -> DataFrame:
    """One row per file: header_row, header texts and their columns (in column
    order) and whether the texts equal ``expected``."""
    first = sheet_cells.groupBy(FILE).agg(F.min("row").alias("header_row"))
    row_cells = sheet_cells.join(first, FILE).filter(F.col("row") == F.col("header_row"))
    grouped = row_cells.groupBy(FILE, "header_row").agg(
        F.sort_array(F.collect_list(F.struct("col", "value_text"))).alias("_h")
    )
    header = F.transform("_h", lambda c: c["value_text"])
    return grouped.select(
        FILE,
        "header_row",
        header.alias("header"),
        F.transform("_h", lambda c: c["col"]).alias("header_cols"),
        (header == F.array(*[F.lit(n) for n in expected])).alias("matches"),
    )


def headers(sheet_cells: DataFrame, expected: list[str]) -> DataFrame:
    """Header row of each file's sheet: path, header_row, header (text forms in
    column order) and matches (header equals ``expected``)."""
    return _header_table(sheet_cells, expected).select(FILE, "header_row", "header", "matches")


def data_cells(sheet_cells: DataFrame, expected: list[str]) -> DataFrame:
    """Cells of data rows of matching files, each with its header name (null
    for a column without one), so rows whose cells all sit outside the header
    columns remain rows.  The per-file header table has one row per file, so
    Spark can broadcast it when its measured size allows."""
    hdr = _header_table(sheet_cells, expected).filter("matches")
    data = sheet_cells.join(hdr, FILE).filter(F.col("row") > F.col("header_row"))
    name = F.element_at("header", F.array_position("header_cols", F.col("col")).cast("int"))
    return data.withColumn("name", F.when(F.array_contains("header_cols", F.col("col")), name)).drop(
        "header_row", "header", "header_cols", "matches"
    )


def _pivot(data: DataFrame, names: list[str], value: Column) -> DataFrame:
    return data.groupBy(FILE, "row").agg(
        *[F.max(F.when(F.col("name") == F.lit(n), value)).alias(n) for n in names]
    )


def header_rows(sheet_cells: DataFrame, expected: list[str]) -> DataFrame:
    """One row per data row: path, row and the header columns as text forms;
    an absent cell is null and an empty string ''."""
    return _pivot(data_cells(sheet_cells, expected), expected, F.col("value_text"))


def empty_as_null(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Turn cells whose text is exactly '' into null (whitespace stays)."""
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in columns else F.col(c) for c in rows.columns])


def _counted(data: DataFrame) -> DataFrame:
    """Cells that decide a column's type: not '' and not an error."""
    return data.filter((F.col("kind") != "error") & ~((F.col("kind") == "string") & (F.col("text") == "")))


def infer_types(data: DataFrame, expected: list[str]) -> DataFrame:
    """One type per header column: one kind of counted cell gives its type
    (number→double, string→string, boolean→boolean, date→timestamp);
    mixed kinds or none give string."""
    kinds = (
        _counted(data).filter(F.col("name").isNotNull())
        .groupBy("name").agg(*[F.max(F.col("kind") == k).alias(k) for k in KIND_TYPES])
    )
    present = [F.when(F.col(k), F.lit(k)) for k in KIND_TYPES]
    kind_list = F.filter(F.array(*present), lambda x: x.isNotNull())
    single = F.when(F.size(kind_list) == 1, kind_list[0])
    mapping = F.create_map(*[item for k, t in KIND_TYPES.items() for item in (F.lit(k), F.lit(t))])
    typed = kinds.select("name", F.coalesce(mapping[single], F.lit("string")).alias("data_type"))
    # The header is a fixed list of names; columns without counted cells are strings.
    header = data.sparkSession.createDataFrame(list(enumerate(expected)), "position int, column_name string")
    out = header.join(typed, header["column_name"] == typed["name"], "left")
    return out.select("position", "column_name", F.coalesce("data_type", F.lit("string")).alias("data_type"))


def typed_value(data_type: str, empty_as_null: bool = True) -> Column:
    """A cell's value for a column of ``data_type``; '' and errors become null, or
    keep their text in string columns unless ``empty_as_null``."""
    if data_type in _VALUE_OF_KIND:
        return F.col(_VALUE_OF_KIND[data_type])
    if not empty_as_null:
        return F.col("value_text")
    usable = (F.col("kind") != "error") & ~((F.col("kind") == "string") & (F.col("text") == ""))
    return F.when(usable, F.col("value_text"))


def typed_rows(data: DataFrame, types: dict[str, str], empty_as_null: bool = True) -> DataFrame:
    """One typed row per data row: path, row and each column in its type (double,
    string, boolean or timestamp without zone)."""
    return data.groupBy(FILE, "row").agg(
        *[F.max(F.when(F.col("name") == F.lit(n), typed_value(t, empty_as_null))).alias(n) for n, t in types.items()]
    )


def bad_files(files: DataFrame, decoded: DataFrame, sheet: str, expected: list[str]) -> DataFrame:
    """Files that give no data row, with the first reason that applies:
    unreadable, missing_sheet, header_mismatch or no_data."""
    sheet_cells = named_sheet_cells(decoded, sheet)
    status = decoded.groupBy(FILE).agg(
        F.max(F.col("entry") == "unreadable").alias("_unreadable"),
        F.max((F.col("entry") == "sheet") & (F.col("sheet") == F.lit(sheet))).alias("_has_sheet"),
    )
    hdr = headers(sheet_cells, expected).select(FILE, "matches")
    rows = data_cells(sheet_cells, expected).groupBy(FILE).agg(F.count_distinct("row").alias("_rows"))
    joined = (files.select(FILE).distinct().join(status, FILE, "left")
              .join(hdr, FILE, "left").join(rows, FILE, "left"))
    reason = (
        F.when(F.coalesce("_unreadable", F.lit(True)), F.lit("unreadable"))
        .when(~F.col("_has_sheet"), F.lit("missing_sheet"))
        .when(~F.coalesce("matches", F.lit(False)), F.lit("header_mismatch"))
        .when(F.coalesce("_rows", F.lit(0)) == 0, F.lit("no_data"))
    )
    return joined.select(FILE, reason.alias("reason")).filter(F.col("reason").isNotNull())


def site_conflicts(rows: DataFrame, key: str, compared: list[str]) -> DataFrame:
    """Keys that appear in more than one file with differing values.

    ``rows`` are header-named text rows (path, row, columns).  For each value
    of ``key`` the result counts the files it appears in and the distinct
    non-null values of each ``compared`` column; a key is reported when it
    spans several files and any compared column holds more than one value.
    Counting runs as two aggregation steps, so a key repeated everywhere is
    reduced on every task first.
    """
    per_file = rows.filter(F.col(key).isNotNull()).select(key, FILE, *compared).distinct()
    counts = per_file.groupBy(key).agg(
        F.count_distinct(FILE).alias("workbooks"),
        *[F.count_distinct(c).alias(f"{c}_values") for c in compared],
    )
    differs = None
    for c in compared:
        cond = F.col(f"{c}_values") > 1
        differs = cond if differs is None else differs | cond
    return counts.filter((F.col("workbooks") > 1) & differs)


def header_table(sheet_cells: DataFrame) -> DataFrame:
    """Per file: header_row, header texts and their columns, in column order."""
    return _header_table(sheet_cells, []).drop("matches")


def unique_names(header: list[str]) -> list[str]:
    """Column names from header texts: a blank name becomes ``_c<i>`` and a
    repeated one gets its position appended (``name_<i>``)."""
    names: list[str] = []
    seen: set[str] = set()
    for i, text in enumerate(header):
        name = text if text.strip() else f"_c{i}"
        if name in seen:
            name = f"{name}_{i}"
        seen.add(name)
        names.append(name)
    return names


def named_data_cells(sheet_cells: DataFrame, headers: DataFrame, names: list[str]) -> DataFrame:
    """Data-row cells named by position in each file's own header row.

    ``headers`` is :func:`header_table`; every file's header has len(names)
    cells, and the i-th header cell's column gets ``names[i]``.
    """
    data = sheet_cells.join(headers, FILE).filter(F.col("row") > F.col("header_row"))
    position = F.array_position("header_cols", F.col("col")).cast("int")
    name = F.when(position > 0, F.element_at(F.array(*[F.lit(n) for n in names]), position))
    return data.withColumn("name", name).drop("header_row", "header", "header_cols")


def current_sites(typed: DataFrame, files: DataFrame, header: list[str]) -> DataFrame:
    """One row per site (first header column): the row of the newest workbook, with its
    path and row, and ``workbooks``, how many list the site.  Ties go to the greatest
    path, then to the highest row number of the sheet."""
    site, *others = header
    dated = typed.where(F.col(site).isNotNull()).join(files.select(FILE, "modificationTime"), FILE)
    newest = F.max(F.struct("modificationTime", FILE, "row", *others)).alias("_c")
    return (dated.groupBy(site).agg(newest, F.count_distinct(FILE).alias("workbooks"))
            .select(site, *[F.col(f"_c.{c}").alias(c) for c in (*others, FILE, "row")], "workbooks"))


def site_versions(typed: DataFrame, files: DataFrame, header: list[str]) -> DataFrame:
    """Versions of each site (first header column) with valid_from, valid_to and the path of
    the workbook that brought them.

    Workbooks are taken in order of their time.  One that repeats a site's data continues the
    version; any other data begins a new one, and the last version has no end.  Of several
    rows for a site at one time, that of the greatest path, then the highest row, counts.
    """
    site, *others = header
    time = F.col("modificationTime").cast("timestamp_ntz").alias("valid_from")
    dated = typed.where(F.col(site).isNotNull()).join(files.select(FILE, time), FILE)
    state = F.struct(*others)
    rows = (dated.groupBy(site, "valid_from").agg(F.max(F.struct(FILE, "row", state.alias("state"))).alias("r"))
            .select(site, "valid_from", "r.state", f"r.{FILE}"))
    order = Window.partitionBy(site).orderBy("valid_from")
    begins = rows.withColumn("_same", F.lag("state").over(order).eqNullSafe(F.col("state"))).where("not _same")
    return begins.select(site, "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "state.*", FILE)
