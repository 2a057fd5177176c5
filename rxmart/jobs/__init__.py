"""Runnable reports: one function per report, taking (spark, root).

``root`` is the folder holding the input tables as ``<name>.parquet``. Each
module keeps, next to its reports, expected-result SQL that states the same result
over the same tables (registered as views under their table names) for
independent checking with an embedded SQL engine.
"""
