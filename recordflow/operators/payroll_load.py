"""The typed payroll table: headers skipped, repeats loaded once, bad lines set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions import drop_one_trailing_cr, split_limit
from recordflow.operators.payroll import FIELD_COUNT, PAYROLL_FIELDS

AMOUNTS = ["Base_Salary", "Regular_Hours", "Regular_Gross_Paid", "OT_Hours", "Total_OT_Paid", "Total_Other_Pay"]
START_DATE = "Agency_Start_Date"
YEAR = "Fiscal_Year"
MISSING = ["", "N/A"]


def _typed(field: Column, name: str) -> tuple[Column, Column]:
    """A field in its type, and whether its text can be read."""
    if name in AMOUNTS:
        text = F.trim(F.translate(field, "$,", " "))
        return text.try_cast("decimal(18,2)"), text.isin(MISSING) | text.rlike(r"\A[+-]?[0-9]{1,16}(\.[0-9]{1,2})?\z")
    if name == START_DATE:
        date = F.when(field.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_timestamp(field, F.lit("MM/dd/yyyy"))).cast("date")
        return date, field.isin(MISSING) | date.isNotNull()
    if name == YEAR:
        return field.try_cast("int"), field.rlike(r"\A[0-9]{4}\z")
    return field, F.lit(True)


def classify(lines: DataFrame) -> DataFrame:
    """Add ``line`` (without one trailing carriage return), the 16 typed fields as
    ``fields`` and ``reason``: null for readable lines, else 'header', 'short_line' or
    'unreadable_' with the first field that cannot be read."""
    rows = (lines.select("source_file", "line_no", "value", drop_one_trailing_cr(F.col("value")).alias("line"))
            .withColumn("_f", split_limit(F.col("line"), FIELD_COUNT)))
    typed = [(name, *_typed(F.get("_f", F.lit(i)), name)) for i, name in enumerate(PAYROLL_FIELDS)]
    unread = F.coalesce(*[F.when(~fine, F.lit(f"unreadable_{name}")) for name, _, fine in typed])
    reason = (F.when(F.get("_f", F.lit(0)) == YEAR, "header").when(F.size("_f") < FIELD_COUNT, "short_line").otherwise(unread))
    return rows.select("source_file", "line_no", "value", "line", F.struct(*[v.alias(n) for n, v, _ in typed]).alias("fields"),
                       reason.alias("reason"))


def quarantined(classified: DataFrame) -> DataFrame:
    """Lines that cannot be read, repeats too: file, line number, text and reason."""
    return classified.where("reason is not null and reason <> 'header'").select("source_file", "line_no", "value", "reason")


def loaded(classified: DataFrame) -> DataFrame:
    """Readable lines, each text once at its first place, with ``copies``."""
    return (classified.where("reason is null").groupBy("line")
            .agg(F.min(F.struct("source_file", "line_no", "fields")).alias("first"), F.count(F.lit(1)).alias("copies"))
            .select("first.source_file", "first.line_no", "first.fields.*", "copies"))


def cost_report(table: DataFrame) -> DataFrame:
    """Payroll cost per fiscal year and agency, per year and overall."""
    paid = {"gross_paid": "Regular_Gross_Paid", "overtime_paid": "Total_OT_Paid", "other_paid": "Total_Other_Pay"}
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(n) for n, c in paid.items()]
    level = F.element_at(F.array(*map(F.lit, ("agency", "year", "year", "all"))), F.grouping_id().cast("int") + 1)
    rows = table.rollup("Fiscal_Year", "Agency").agg(level.alias("level"), F.count(F.lit(1)).alias("lines"), *sums)
    total = sum((F.col(n) for n in list(paid)[1:]), F.col("gross_paid")).cast("decimal(28,2)")
    return rows.select("level", "Fiscal_Year", "Agency", "lines", *paid, total.alias("total_paid"))


PEERS = ["Fiscal_Year", "Title_Description", "Pay_Basis"]


def peer_comparison(table: DataFrame) -> DataFrame:
    """Each line's base salary beside the median of its peers: lines with the same year, title
    and pay basis.

    The median is the least salary that at least half of the peers do not exceed.  Equal
    salaries are counted first, so a window sees each salary of a group once.  Lines without
    a salary are left out.
    """
    lines = table.where("Base_Salary is not null").select("source_file", "line_no", *PEERS, "Base_Salary")
    order = Window.partitionBy(*PEERS)
    medians = (lines.groupBy(*PEERS, "Base_Salary").agg(F.count(F.lit(1)).alias("n"))
               .withColumns({"peers": F.sum("n").over(order), "up_to": F.sum("n").over(order.orderBy("Base_Salary"))})
               .where("2 * up_to >= peers").groupBy(*PEERS, "peers").agg(F.min("Base_Salary").alias("median_salary")))
    ratio = F.try_divide(F.col("Base_Salary").cast("double"), F.col("median_salary").cast("double")).alias("ratio")
    return lines.join(medians, PEERS).select(*lines.columns, "peers", "median_salary", ratio)
