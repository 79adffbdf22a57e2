"""Job entry points. Each takes a SparkSession and a data directory and returns its result.

Jobs that write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with equivalent DuckDB
queries, which the tests use as reference implementations.
"""
