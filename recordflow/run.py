"""Run one named job from the command line and write its result.

    spark-submit --py-files recordflow.zip recordflow/run.py JOB INPUT_FOLDER OUTPUT [--format parquet]

or ``python -m recordflow.run ...`` with PySpark installed.  INPUT_FOLDER holds
the input tables as ``<name>.parquet``; the result is written to OUTPUT,
which must not exist yet (nothing is ever overwritten).  Jobs that keep tables of their own (keyed table,
quarantine, audits, CSV exports) write them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from recordflow.plans import payroll_jobs, record_jobs, stream_jobs, workbook_jobs

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "payroll_parse": payroll_jobs.parsed,
    "payroll_short_lines": payroll_jobs.short_lines,
    "payroll_filter_basis": payroll_jobs.filter_basis,
    "payroll_clean_salary": payroll_jobs.clean_salary,
    "payroll_unparsable_salaries": payroll_jobs.unparsable_salaries,
    "payroll_max_salary_text": payroll_jobs.max_salary_text,
    "payroll_duplicate_lines": payroll_jobs.duplicate_lines,
    "payroll_load": payroll_jobs.load,
    "payroll_cost_report": payroll_jobs.cost_report,
    "salary_sum_by_borough": payroll_jobs.salary_sum,
    "salary_sum_by_borough_basis": payroll_jobs.salary_sum_by_basis,
    "salary_stats_by_borough": payroll_jobs.salary_stats,
    "salary_quantiles_by_borough": payroll_jobs.salary_quantiles,
    "self_join_salary_sum": payroll_jobs.pair_salary_sum,
    "csv_export": payroll_jobs.export_csv,
    "record_decode": record_jobs.decode,
    "cdr_parse": record_jobs.parse,
    "cdr_row_key": record_jobs.row_keys,
    "cdr_cells": record_jobs.cells,
    "record_outcomes": record_jobs.outcomes,
    "failed_records": record_jobs.failed,
    "commit_offsets": record_jobs.commit_offsets,
    "batch_offset_ranges": record_jobs.offset_ranges,
    "cdr_partition_audit": record_jobs.partition_audit,
    "cdr_duplicate_deliveries": record_jobs.duplicate_deliveries,
    "cdr_offset_gaps": record_jobs.offset_gaps,
    "cdr_ingest_batch": record_jobs.ingest_batch,
    "keyed_upsert": record_jobs.upsert_after_cutoff,
    "cdr_row_versions": record_jobs.row_versions,
    "cdr_top_keys": record_jobs.top_keys,
    "cdr_field_fill_rates": record_jobs.fill_rates,
    "cdr_distinct_keys_approx": record_jobs.distinct_keys_approx,
    "cdr_blanked_cells": record_jobs.blanked_cells,
    "cdr_late_arrivals": record_jobs.late_arrivals,
    "cdr_subscriber_load": record_jobs.subscriber_load,
    "cdr_key_collisions": record_jobs.key_collisions,
    "cdr_daily_usage": record_jobs.daily_usage,
    "msc_peak_calls": record_jobs.peak_calls,
    "subscriber_profile": record_jobs.subscriber_profiles,
    "area_movements": record_jobs.area_movements,
    "cdr_change_export": record_jobs.change_export,
    "cdr_masked_export": record_jobs.masked_export,
    "site_history": workbook_jobs.site_history,
    "payroll_peer_comparison": payroll_jobs.peer_comparison,
    "row_publish": record_jobs.row_payloads,
    "topic_stream": stream_jobs.topic_stream,
    "excel_cell_scan": workbook_jobs.cell_scan,
    "workbook_first_sheet_cells": workbook_jobs.first_sheet_cells,
    "workbook_sheet_list": workbook_jobs.sheet_list,
    "workbook_headers": workbook_jobs.header_check,
    "excel_header_rows": workbook_jobs.header_rows,
    "excel_empty_as_null": workbook_jobs.empty_as_null,
    "excel_infer_schema": workbook_jobs.infer_schema,
    "excel_table_scan": workbook_jobs.table_scan,
    "excel_to_csv": workbook_jobs.to_csv,
    "workbook_bad_files": workbook_jobs.bad_files,
    "workbook_site_conflicts": workbook_jobs.site_conflicts,
    "site_register": workbook_jobs.site_register,
    "lac_load_report": workbook_jobs.area_load,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="recordflow.run", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input_folder")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "orc"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"recordflow-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.input_folder).write.format(args.format).save(args.output)


if __name__ == "__main__":
    main()
