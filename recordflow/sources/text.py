"""Plain text files read as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, column ``value``.

    No header, quote or delimiter handling: a line ends at ``\\n``, ``\\r\\n`` or
    ``\\r`` and blank lines give ''.  ``path`` may be a file, a folder or a glob;
    large files are split across tasks.
    """
    return spark.read.text(path)
