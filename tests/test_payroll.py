"""Payroll parsing and aggregates: hand-built cases and expected-result SQL."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from recordflow.operators import payroll as pay
from recordflow.plans import payroll_jobs as jobs
from tests.helpers import assert_same_rows, duck


# Payroll lines below are made up for the tests; names and amounts are invented.
def _line(borough, basis, salary, last="DOE", other="$0.00"):
    fields = ["2024", "AGENCY", last, "JO", "", "01/02/2003", borough, "CLERK", "ACTIVE",
              salary, basis, "2080", "$0.00", "0", "$0.00", other]
    return ",".join(fields)


@pytest.fixture()
def lines(spark):
    rows = [
        ("f", 1, _line("B", "per Hour", "$10.00")),
        ("f", 2, _line("B", "per Hour", "$20.00")),
        ("f", 3, _line("B", "per Annum", "$100.00")),
    ]
    return spark.createDataFrame(rows, "source_file string, line_no long, value string")


def test_hand_case_aggregates(spark, lines):
    parsed = pay.parse_payroll(lines)
    assert pay.max_salary_text(parsed).collect()[0]["max_salary"] == "$20.00"
    assert pay.salary_sum(parsed).collect()[0]["salary_sum"] == Decimal("130.00")
    sums = {r["Pay_Basis"]: r["pair_salary_sum"] for r in pay.pair_salary_sum(parsed).collect()}
    assert sums == {"per Hour": Decimal("90.00"), "per Annum": Decimal("300.00")}
    stats = pay.salary_stats(parsed, "per Hour").collect()[0]
    assert stats["max_amount"] == Decimal("20.00") and stats["avg_amount"] == 15.0


def test_pair_sum_equals_literal_self_join(spark):
    # Small brute-force check: the aggregate rewrite equals the literal join.
    rows = [("f", i, _line(b, basis, sal)) for i, (b, basis, sal) in enumerate([
        ("A", "per Hour", "$1.50"), ("A", "per Day", "N/A"), ("A", "per Hour", "$-2.25"),
        ("", "per Annum", "$9.99"), ("a", "per Hour", "$3"), ("A ", "per Hour", " $4.00 "),
        ("B", "per Day", ""), ("B", "per Day", "$1,000"),
    ])]
    parsed = pay.parse_payroll(spark.createDataFrame(rows, "source_file string, line_no long, value string"))
    amounts = parsed.select("Work_Location_Borough", "Pay_Basis", pay.money_amount(F.col("Base_Salary")).alias("amount"))
    left, right = amounts.alias("l"), amounts.alias("r")
    literal = (left.join(right, F.col("l.Work_Location_Borough") == F.col("r.Work_Location_Borough"), "left_outer")
               .groupBy(F.col("r.Work_Location_Borough"), F.col("r.Pay_Basis"))
               .agg(F.sum("r.amount").cast("decimal(38,2)").alias("s")))
    got = {(r[0], r[1]): r[2] for r in pay.pair_salary_sum(parsed).collect()}
    want = {(r[0], r[1]): r[2] for r in literal.collect()}
    assert got == want


def test_parse_edge_lines(spark):
    rows = [
        ("f", 1, ",,,,,,,,,,,,,,,"),               # 15 commas: 16 empty fields
        ("f", 2, ",,,,,,,,,,,,,,"),                # 15 fields: set aside
        ("f", 3, ""),                              # blank line: set aside
        ("f", 4, _line("North", "per Hour", "$1.00") + "\r"),
        ("f", 5, _line("NORTH", "per Hour", "$2.00", other="$1,000.00")),
        ("f", 6, _line("X", "per Hour", "$3.00", last='"DOE, JR"')),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no long, value string")
    parsed = {r["line_no"]: r for r in pay.parse_payroll(df).collect()}
    assert sorted(parsed) == [1, 4, 5, 6]
    assert all(parsed[1][c] == "" for c in pay.PAYROLL_FIELDS)
    assert parsed[4]["Total_Other_Pay"] == "$0.00"
    assert parsed[5]["Total_Other_Pay"] == "$1,000.00"
    assert parsed[6]["Last_Name"] == '"DOE' and parsed[6]["First_Name"] == ' JR"'
    short = {r["line_no"]: r["fields"] for r in pay.short_lines(df).collect()}
    assert short == {2: 15, 3: 1}
    groups = {r[0] for r in pay.max_salary_text(pay.parse_payroll(df)).collect()}
    assert {"North", "NORTH", ""} <= groups


def test_money_amount(spark):
    texts = ["$12.50", "-12.50", "$-12.50", "-$12.50", "N/A", "", "1,200.00", " $4 ", "+.5", "12.", "1e3", "$$1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(pay.money_amount(F.col("t"))).collect()]
    want = [Decimal("12.50"), Decimal("-12.50"), Decimal("-12.50"), None, None, None, None,
            Decimal("4.00"), Decimal("0.50"), Decimal("12.00"), None, Decimal("1.00")]
    assert got == want


def test_short_line_fails_when_asked(spark):
    df = spark.createDataFrame([("f", 1, "a,b")], "source_file string, line_no long, value string")
    with pytest.raises(Exception):
        pay.parse_payroll(df, on_short="fail").collect()


@pytest.mark.parametrize("job, sql", [
    (jobs.max_salary_text, jobs.MAX_SALARY_TEXT_SQL),
    (jobs.salary_sum, jobs.SALARY_SUM_SQL),
    (jobs.salary_sum_by_basis, jobs.SALARY_SUM_BY_BASIS_SQL),
    (jobs.salary_stats, jobs.SALARY_STATS_SQL),
    (jobs.pair_salary_sum, jobs.PAIR_SALARY_SUM_SQL),
    (jobs.short_lines, jobs.SHORT_LINES_SQL),
    (jobs.filter_basis, jobs.FILTER_BASIS_SQL),
    (jobs.clean_salary, jobs.CLEAN_SALARY_SQL),
    (jobs.unparsable_salaries, jobs.UNPARSABLE_SALARIES_SQL),
    (jobs.parsed, jobs.PARSED_SQL),
])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_jobs_match_expected_sql(spark, data_root, job, sql, which):
    import os
    folder = os.path.join(data_root, which)
    assert_same_rows(job(spark, folder), duck(folder, sql, ["payroll_lines"]))


def test_csv_round_trip(spark, odd):
    back = jobs.export_csv(spark, odd)
    assert_same_rows(back, [tuple(r) for r in jobs.parsed(spark, odd).collect()])


def test_quantiles_within_tolerance(spark, sf0001):
    import math
    est = {r[0]: r for r in jobs.salary_quantiles(spark, sf0001).collect()}
    rows = jobs.clean_salary(spark, sf0001).filter("Pay_Basis = 'per Annum' and amount is not null").collect()
    by = {}
    for r in rows:
        by.setdefault(r["Work_Location_Borough_New"], []).append(float(r["amount"]))
    assert set(by) == set(est)
    for borough, values in by.items():
        values.sort()
        n = len(values)
        assert est[borough]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            exact_rank = max(1, math.ceil(q * n))
            exact = values[exact_rank - 1]
            got = est[borough][name]
            rank = sum(1 for v in values if v <= got)
            assert abs(rank - exact_rank) <= 0.01 * n + 1 or abs(got - exact) <= 0.02 * abs(exact)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_duplicate_lines(spark, data_root, which):
    import os
    folder = os.path.join(data_root, which)
    assert_same_rows(jobs.duplicate_lines(spark, folder), duck(folder, jobs.DUPLICATE_LINES_SQL, ["payroll_lines"]))
