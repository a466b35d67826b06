"""Ready-to-run jobs.

Each job takes a SparkSession and the input data directory, followed by keyword-only settings, and
returns a DataFrame. Jobs that persist a table take its directory as `store`; if it is omitted, they
start from an empty location in the session's shared directory.

Each job module has a companion `_sql` module with reference implementations in plain DuckDB SQL.
These are written for clarity rather than scale, and the tests compare job output against them.
"""
