"""Streaming jobs that incrementally update stored tables.

Rows may arrive months late and must not be dropped, so no watermarks are used. State bounded by the
catalogue of titles and issues is kept in Spark's state store. State that grows with input volume is
kept in layered Parquet tables (see `sources.layers`). Each micro-batch then runs as a regular batch
query that can split skewed keys, reads only the history near its own keys, and writes only changes.

Every job takes streaming DataFrames from any source and a `store` directory, processes all
available rows and returns its output table. When rerun with the same directory, it resumes from its
checkpoint, whether the previous run completed or was interrupted mid-batch.
"""
