"""recordflow: Spark jobs for call-record ingest, payroll analytics and workbook conversion.

The package is organised by role:

- ``functions``: column expressions (splitting, trimming, decoding, money parsing).
- ``sources``: readers for text exports, message topics and workbook files.
- ``operators``: DataFrame-to-DataFrame transformations, the body of every job.
- ``sinks``: CSV export, the keyed last-write-wins table and row publishing.
- ``streaming``: the micro-batch ingest of call records.
- ``plans``: named jobs that read input tables and compose the above.
"""

__version__ = "0.1.0"
