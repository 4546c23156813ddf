"""Predefined jobs. Each takes a SparkSession and the input table directory, and returns its result.

Jobs that write data take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a ``<module>_sql`` counterpart with equivalent SQL queries.
"""
