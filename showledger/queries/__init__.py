"""Every report and job as a function of (session, data folder) that returns one DataFrame.

The data folder holds the Parquet tables that `queries.folder` describes. Jobs and streams write
to scratch storage here; call them from `jobs` and `streaming` to choose the location.

`sql/` states the exact results a second time, independently, in DuckDB's SQL.
"""
