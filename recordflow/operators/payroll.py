"""Payroll export lines: parsing, salary cleanup and borough aggregates.

A payroll line holds 16 comma-separated fields.  Quotes mean nothing, nothing
is trimmed, and the 16th field keeps any further commas (``Total_Other_Pay``
often holds a thousands comma).  Boroughs group by exact text, so case,
spaces and the empty string each make their own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions import comma_fields, drop_one_trailing_cr, money_amount, split_limit

# The 16 payroll fields, in file order.
PAYROLL_FIELDS = [
    "Fiscal_Year",
    "Agency",
    "Last_Name",
    "First_Name",
    "Mid_Init",
    "Agency_Start_Date",
    "Work_Location_Borough",
    "Title_Description",
    "Leave_Status_as_of_June_30",
    "Base_Salary",
    "Pay_Basis",
    "Regular_Hours",
    "Regular_Gross_Paid",
    "OT_Hours",
    "Total_OT_Paid",
    "Total_Other_Pay",
]

BOROUGH = "Work_Location_Borough"
FIELD_COUNT = len(PAYROLL_FIELDS)


def _fields(value: Column) -> Column:
    return split_limit(drop_one_trailing_cr(value), FIELD_COUNT)


def field_count(value: Column) -> Column:
    """Comma-separated fields in a line after one trailing CR is removed."""
    return comma_fields(drop_one_trailing_cr(value))


def parse_payroll(lines: DataFrame, on_short: str = "drop", keep: list[str] | None = None) -> DataFrame:
    """Split each ``value`` line into the 16 named payroll fields.

    ``lines`` carries ``value`` and any identifying columns to ``keep``
    (by default every column except ``value``).  Lines with fewer than 16
    fields, blank lines included, are set aside with ``on_short="drop"``
    (see :func:`short_lines` for the quarantine) or stop the job with
    ``on_short="fail"``.  Field values are never null.
    """
    if on_short not in ("drop", "fail"):
        raise ValueError("on_short must be 'drop' or 'fail'")
    ids = keep if keep is not None else [c for c in lines.columns if c != "value"]
    if on_short == "drop":
        # Counting commas decides the same as the split's size, without
        # building the array twice when the filter is pushed below the split.
        split = lines.filter(field_count(F.col("value")) >= FIELD_COUNT).select(
            *ids, _fields(F.col("value")).alias("_f")
        )
    else:
        split = lines.select(*ids, _fields(F.col("value")).alias("_f"))
        split = split.withColumn(
            "_f",
            F.when(F.size("_f") == FIELD_COUNT, F.col("_f")).otherwise(
                F.raise_error(F.lit("payroll line with fewer than 16 fields"))
            ),
        )
    return split.select(*ids, *[F.col("_f")[i].alias(name) for i, name in enumerate(PAYROLL_FIELDS)])


def short_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: lines with fewer than 16 fields, with their field count."""
    counted = lines.withColumn("fields", field_count(F.col("value")))
    return counted.filter(F.col("fields") < FIELD_COUNT)


def filter_pay_basis(payroll: DataFrame, pay_basis: str) -> DataFrame:
    """Lines whose Pay_Basis equals ``pay_basis`` exactly (case and spaces matter)."""
    return payroll.filter(F.col("Pay_Basis") == F.lit(pay_basis))


def with_amount(payroll: DataFrame) -> DataFrame:
    """Add ``amount``, the Base_Salary read as decimal(18,2) or null."""
    return payroll.withColumn("amount", money_amount(F.col("Base_Salary")))


def clean_salary(payroll: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Salary with '$' replaced by a space, a borough copy, the pay basis and the amount."""
    ids = keep if keep is not None else [c for c in payroll.columns if c not in PAYROLL_FIELDS]
    return payroll.select(
        *ids,
        F.regexp_replace("Base_Salary", r"\$", " ").alias("Base_Salary_new"),
        F.col(BOROUGH).alias("Work_Location_Borough_New"),
        "Pay_Basis",
        money_amount(F.col("Base_Salary")).alias("amount"),
    )


def unparsable_salaries(payroll: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines whose Base_Salary does not read as a number (header lines included)."""
    ids = keep if keep is not None else [c for c in payroll.columns if c not in PAYROLL_FIELDS]
    return payroll.filter(money_amount(F.col("Base_Salary")).isNull()).select(*ids, "Base_Salary")


def max_salary_text(payroll: DataFrame) -> DataFrame:
    """Greatest Base_Salary per borough compared as text, over all pay bases.

    Text order is code-point order, so '$9.50' beats '$120000.00'.
    """
    return payroll.groupBy(BOROUGH).agg(F.max("Base_Salary").alias("max_salary"))


def salary_sum(payroll: DataFrame) -> DataFrame:
    """Exact total of the numeric salary per borough; null when none is numeric."""
    return (
        payroll.select(BOROUGH, money_amount(F.col("Base_Salary")).alias("amount"))
        .groupBy(BOROUGH)
        .agg(F.sum("amount").alias("salary_sum"))
    )


def salary_sum_by_basis(payroll: DataFrame) -> DataFrame:
    """Line count and exact salary total per (borough, pay basis)."""
    return (
        payroll.select(BOROUGH, "Pay_Basis", money_amount(F.col("Base_Salary")).alias("amount"))
        .groupBy(BOROUGH, "Pay_Basis")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("salary_sum"))
    )


def salary_stats(payroll: DataFrame, pay_basis: str) -> DataFrame:
    """Numeric highest and average salary per borough for one pay basis.

    The average is sum / count over non-null amounts, as a double; both are
    null for a borough whose matching lines have no numeric salary.
    """
    amounts = filter_pay_basis(payroll, pay_basis).select(
        BOROUGH, money_amount(F.col("Base_Salary")).alias("amount")
    )
    return amounts.groupBy(BOROUGH).agg(
        F.max("amount").alias("max_amount"),
        (F.sum("amount").cast("double") / F.count("amount")).alias("avg_amount"),
    )


def pair_salary_sum(payroll: DataFrame) -> DataFrame:
    """Sum of the right side's salary per (borough, right pay basis) over the
    left outer self-join of payroll on borough.

    Every right line of a borough pairs with each of the borough's n lines,
    so the pair sum is n times the group's plain sum.  It is computed that
    way: one partial aggregation and a window over the small grouped result,
    never the n*n pairs, which would put a third of all lines squared into a
    single task when one borough dominates.
    """
    groups = (
        payroll.select(BOROUGH, "Pay_Basis", money_amount(F.col("Base_Salary")).alias("amount"))
        .groupBy(BOROUGH, "Pay_Basis")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("amount").alias("_sum"))
    )
    borough_lines = F.sum("_lines").over(Window.partitionBy(BOROUGH))
    return groups.select(
        BOROUGH,
        "Pay_Basis",
        (F.col("_sum").cast("decimal(38,2)") * borough_lines).cast("decimal(38,2)").alias("pair_salary_sum"),
    )


def salary_quantiles(payroll: DataFrame, pay_basis: str = "per Annum", accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the salary per borough.

    Only lines of ``pay_basis`` with a numeric salary count.  The estimate's
    rank error is at most n / ``accuracy``; the sketch aggregates partially
    on each task, so a dominant borough does not overload one task.
    """
    amounts = filter_pay_basis(payroll, pay_basis).select(
        BOROUGH, money_amount(F.col("Base_Salary")).cast("double").alias("amount")
    ).filter(F.col("amount").isNotNull())
    return amounts.groupBy(BOROUGH).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("_q"),
    ).select(BOROUGH, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Kept lines whose text (minus one trailing CR) occurs more than once,
    within or across export files, with the copy count and first occurrence.

    Repeated header lines are reported too, since they are ordinary lines.
    """
    kept = lines.filter(field_count(F.col("value")) >= FIELD_COUNT).select(
        "source_file", "line_no", drop_one_trailing_cr(F.col("value")).alias("line")
    )
    return (
        kept.groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("source_file", "line_no")).alias("_first"))
        .filter(F.col("copies") > 1)
        .select("line", "copies", F.col("_first.source_file").alias("first_source_file"),
                F.col("_first.line_no").alias("first_line_no"))
    )
