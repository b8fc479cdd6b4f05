"""Predefined analytical queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables listed in ``tillwise.sources.tables``. Queries write any output to a new
folder under ``spark.checkpoint.dir``; use the functions in ``tillwise.plans`` and ``tillwise.streaming`` to choose
the output path yourself.

Where a result can be specified exactly, a ``*_SQL`` constant next to the query provides a DuckDB reference
implementation, written for clarity rather than scale. The tests compare the two.
"""
