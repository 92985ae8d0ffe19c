"""Payroll jobs over ``payroll_lines`` (source_file, line_no, value).

Each job reads the stored export lines, parses them once and runs one
aggregate or filter.  Expected-result SQL for DuckDB, stating what each job
returns, sits beside the job as a constant; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from recordflow.operators import payroll as pay
from recordflow.operators import payroll_load as pl
from recordflow.sinks.csv import read_csv, write_csv
from recordflow.sources import read_table
from recordflow.workspace import run_dir

IDS = ["source_file", "line_no"]
REPORTED_PAY_BASIS = "per Hour"


def payroll_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The stored export lines: source_file, line_no, value."""
    return read_table(spark, folder, "payroll_lines")


def parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines as source_file, line_no and the 16 fields."""
    return pay.parse_payroll(payroll_lines(spark, folder).select(*IDS, "value"), keep=IDS)


def short_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: lines with fewer than 16 fields, with their field count."""
    return pay.short_lines(payroll_lines(spark, folder)).select(*IDS, "value", "fields")


def filter_basis(spark: SparkSession, folder: str, pay_basis: str = REPORTED_PAY_BASIS) -> DataFrame:
    """Parsed lines of one pay basis (exact text), all 16 fields."""
    return pay.filter_pay_basis(parsed(spark, folder), pay_basis)


def clean_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Salary with '$' replaced by a space, a borough copy, pay basis and numeric amount."""
    return pay.clean_salary(parsed(spark, folder), keep=IDS)


def unparsable_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines whose base salary does not read as a number."""
    return pay.unparsable_salaries(parsed(spark, folder), keep=IDS)


def max_salary_text(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest base salary per work borough, compared as text, over all pay bases."""
    return pay.max_salary_text(parsed(spark, folder))


def salary_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Exact numeric salary total per work borough."""
    return pay.salary_sum(parsed(spark, folder))


def salary_sum_by_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Line count and exact salary total per work borough and pay basis."""
    return pay.salary_sum_by_basis(parsed(spark, folder))


def salary_stats(spark: SparkSession, folder: str, pay_basis: str = REPORTED_PAY_BASIS) -> DataFrame:
    """Numeric highest and average salary per borough for one pay basis."""
    return pay.salary_stats(parsed(spark, folder), pay_basis)


def pair_salary_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Right-side salary sums per borough and pay basis over the borough self-join."""
    return pay.pair_salary_sum(parsed(spark, folder))


def salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of annual salaries per borough."""
    return pay.salary_quantiles(parsed(spark, folder), "per Annum")


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts that occur more than once, with copies and first occurrence."""
    return pay.duplicate_lines(payroll_lines(spark, folder))


def load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports into a typed table and set unreadable lines aside.

    Both tables are written and the loaded one is read back.  Loaded, repeated,
    header and quarantined lines must add up to all lines.
    """
    base = run_dir(spark, "payroll_load")
    pl.classify(payroll_lines(spark, folder)).write.parquet(f"{base}/classified")  # parsed once for all that follows
    lines = spark.read.parquet(f"{base}/classified")
    pl.loaded(lines).write.parquet(f"{base}/loaded")
    pl.quarantined(lines).write.parquet(f"{base}/quarantined")
    loaded = spark.read.parquet(f"{base}/loaded")
    counts = lines.agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason") == "header").alias("headers")).first()
    kept = loaded.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]  # repeats included
    aside = spark.read.parquet(f"{base}/quarantined").count()
    if counts.lines != kept + aside + counts.headers:
        raise ValueError(f"{counts.lines} lines gave {kept} readable, {aside} quarantined and {counts.headers} header lines")
    return loaded.drop("copies")


def cost_report(spark: SparkSession, folder: str) -> DataFrame:
    """Payroll cost per fiscal year and agency, with yearly totals and a grand total."""
    return pl.cost_report(load(spark, folder))


def peer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each base salary beside the median of the same title, year and pay basis."""
    return pl.peer_comparison(load(spark, folder))


PARSED_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("line_no", LongType())]
    + [StructField(name, StringType()) for name in pay.PAYROLL_FIELDS]
)


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the parsed table as one CSV file with a header and read it back."""
    target = run_dir(spark, "payroll_csv")
    write_csv(parsed(spark, folder), target, num_files=1)
    return read_csv(spark, target, PARSED_SCHEMA)


# Expected-result SQL (DuckDB) over the view payroll_lines.  DuckDB lists start at 1;
# the 16th field is re-joined from the remaining parts.
PARSED_SQL = """
WITH l AS (
  SELECT source_file, line_no,
         CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
  FROM payroll_lines
), s AS (
  SELECT source_file, line_no, string_split(line, ',') AS p FROM l
)
SELECT source_file, line_no,
  p[1] AS Fiscal_Year, p[2] AS Agency, p[3] AS Last_Name, p[4] AS First_Name, p[5] AS Mid_Init,
  p[6] AS Agency_Start_Date, p[7] AS Work_Location_Borough, p[8] AS Title_Description,
  p[9] AS Leave_Status_as_of_June_30, p[10] AS Base_Salary, p[11] AS Pay_Basis,
  p[12] AS Regular_Hours, p[13] AS Regular_Gross_Paid, p[14] AS OT_Hours, p[15] AS Total_OT_Paid,
  array_to_string(p[16:], ',') AS Total_Other_Pay
FROM s WHERE len(p) >= 16
"""

AMOUNT_SQL = (
    "CASE WHEN regexp_full_match(trim(replace(Base_Salary, '$', ' ')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
    "THEN TRY_CAST(trim(replace(Base_Salary, '$', ' ')) AS DECIMAL(18,2)) END"
)

MAX_SALARY_TEXT_SQL = f"""
WITH p AS ({PARSED_SQL})
SELECT Work_Location_Borough, max(Base_Salary COLLATE "binary") AS max_salary FROM p GROUP BY 1
"""

SALARY_SUM_SQL = f"""
WITH p AS ({PARSED_SQL})
SELECT Work_Location_Borough, CAST(sum({AMOUNT_SQL}) AS DECIMAL(28,2)) AS salary_sum FROM p GROUP BY 1
"""

SALARY_SUM_BY_BASIS_SQL = f"""
WITH p AS ({PARSED_SQL})
SELECT Work_Location_Borough, Pay_Basis, count(*) AS lines,
       CAST(sum({AMOUNT_SQL}) AS DECIMAL(28,2)) AS salary_sum
FROM p GROUP BY 1, 2
"""

SALARY_STATS_SQL = f"""
WITH p AS ({PARSED_SQL}), a AS (SELECT Work_Location_Borough, {AMOUNT_SQL} AS amount FROM p WHERE Pay_Basis = 'per Hour')
SELECT Work_Location_Borough, CAST(max(amount) AS DECIMAL(18,2)) AS max_amount,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount
FROM a GROUP BY 1
"""

PAIR_SALARY_SUM_SQL = f"""
WITH p AS ({PARSED_SQL}), a AS (SELECT Work_Location_Borough, Pay_Basis, {AMOUNT_SQL} AS amount FROM p)
SELECT r.Work_Location_Borough, r.Pay_Basis, CAST(sum(r.amount) AS DECIMAL(38,2)) AS pair_salary_sum
FROM a AS l LEFT JOIN a AS r ON l.Work_Location_Borough = r.Work_Location_Borough
GROUP BY 1, 2
"""

SHORT_LINES_SQL = """
WITH l AS (
  SELECT source_file, line_no, value,
         CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
  FROM payroll_lines
)
SELECT source_file, line_no, value, CAST(length(line) - length(replace(line, ',', '')) + 1 AS INTEGER) AS fields
FROM l WHERE length(line) - length(replace(line, ',', '')) + 1 < 16
"""

FILTER_BASIS_SQL = f"WITH p AS ({PARSED_SQL}) SELECT * FROM p WHERE Pay_Basis = 'per Hour'"

CLEAN_SALARY_SQL = f"""
WITH p AS ({PARSED_SQL})
SELECT source_file, line_no, replace(Base_Salary, '$', ' ') AS Base_Salary_new,
       Work_Location_Borough AS Work_Location_Borough_New, Pay_Basis, {AMOUNT_SQL} AS amount
FROM p
"""

UNPARSABLE_SALARIES_SQL = f"""
WITH p AS ({PARSED_SQL})
SELECT source_file, line_no, Base_Salary FROM p WHERE ({AMOUNT_SQL}) IS NULL
"""

DUPLICATE_LINES_SQL = """
WITH l AS (
  SELECT source_file, line_no,
         CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
  FROM payroll_lines
), k AS (SELECT * FROM l WHERE length(line) - length(replace(line, ',', '')) + 1 >= 16)
SELECT line, count(*) AS copies, min(source_file) AS first_source_file,
       min(line_no) FILTER (WHERE source_file = (SELECT min(source_file) FROM k k2 WHERE k2.line = k.line)) AS first_line_no
FROM k GROUP BY line HAVING count(*) > 1
"""
