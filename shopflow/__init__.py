"""Online-retail analytics on Spark: reports, order and stock dataflows, table maintenance.

- ``shopflow.operators``: reports, approximate counts, checkout, stock decrement, integrity
  checks, deletes and table maintenance, as functions from DataFrames to DataFrames.
- ``shopflow.sources``: typed table reads, raw ingest, clustered layout, snapshot publishing.
- ``shopflow.streaming``: the stock decrement, view and search counts and ingest as streams.
- ``shopflow.plans``: ready-to-run jobs taking a session and the folder holding the tables.
"""
