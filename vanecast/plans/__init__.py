"""Predefined queries and job runs over a directory of tables, each a function of `(spark, data)`.

`data` is either a directory with one `<table>.parquet` per table or an open `Warehouse`. Given a directory,
plans write to a private copy of the tables, so the input is never modified.
"""
