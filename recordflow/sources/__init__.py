"""Readers for the inputs the jobs work on."""

from recordflow.sources.excel import excel_to_csv, read_cells, read_excel
from recordflow.sources.tables import read_table
from recordflow.sources.messages import read_message_files, read_topics
from recordflow.sources.text import read_lines

__all__ = [
    "excel_to_csv",
    "read_cells",
    "read_excel",
    "read_lines",
    "read_message_files",
    "read_table",
    "read_topics",
]
