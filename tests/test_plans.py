"""Plan shape: built-in expressions only, pruned scans, partial aggregation."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from recordflow.plans import payroll_jobs, record_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    payroll_jobs.max_salary_text, payroll_jobs.salary_sum, payroll_jobs.pair_salary_sum,
    payroll_jobs.salary_quantiles, payroll_jobs.parsed,
])
def test_payroll_plans_read_only_value(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "ReadSchema: struct<value:string>" in plan or "ReadSchema: struct<source_file:string,line_no:bigint,value:string>" in plan


@pytest.mark.parametrize("job", [
    record_jobs.row_keys, record_jobs.partition_audit, record_jobs.row_versions, record_jobs.top_keys,
    record_jobs.blanked_cells, record_jobs.fill_rates,
])
def test_record_plans_use_builtins(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "timestamp" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_aggregations_are_partial(spark, sf0001):
    for job in (payroll_jobs.salary_sum, record_jobs.partition_audit, record_jobs.top_keys):
        plan = plan_of(job(spark, sf0001))
        assert "partial_" in plan


def test_record_filters_never_split(spark, sf0001):
    plan = plan_of(record_jobs.row_versions(spark, sf0001))
    filters = [line for line in plan.splitlines() if line.startswith("Condition")]
    assert filters and not any("split(" in line for line in filters)


def test_command_line_runner(spark, sf0001, tmp_path):
    from recordflow import run
    out = str(tmp_path / "out")
    run.main(["payroll_max_salary_text", sf0001, out])
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert got == sorted(map(tuple, payroll_jobs.max_salary_text(spark, sf0001).collect()))
