"""Row-level business rules, implemented as column expressions using built-in Spark functions."""
