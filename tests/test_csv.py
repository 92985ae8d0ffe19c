"""CSV exports read back unchanged, and by many tasks."""

from __future__ import annotations

import pytest

from recordflow.sinks.csv import read_csv, write_csv

# made up to try the reader: quotes, controls, blanks and carriage returns
VALUES = ["", None, " a ", "x\r", "\rx", "a\r\r", 'q"', '"', '""', "a,b", "\t", "é", "\\", '\\"', "#x", "\x00"]


@pytest.mark.parametrize("broken", [[], [(-1, "a\nb", "\r\n"), (-2, "\n", "\n\n")]])
def test_one_file_is_read_in_parts_and_unchanged(spark, tmp_path, broken):
    rows = [(100 * i + j, a, b) for i, a in enumerate(VALUES) for j, b in enumerate(VALUES)] + broken
    table = spark.createDataFrame(rows, "n long, a string, b string")
    write_csv(table, str(tmp_path))
    settings = {"spark.sql.files.maxPartitionBytes": "1024", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        back = read_csv(spark, str(tmp_path), table.schema)
        assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))
        assert (back.rdd.getNumPartitions() > 1) == (not broken)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_column_of_blanks_is_kept(spark, tmp_path):
    table = spark.createDataFrame([("  ",), ("",), ("a",)], "a string")
    write_csv(table, str(tmp_path))
    assert sorted(r.a for r in read_csv(spark, str(tmp_path), table.schema).collect()) == ["", "  ", "a"]
