"""Predefined queries over a directory of Parquet tables. Each takes a SparkSession and the directory path.

Query artifacts, such as indexes, quarantined records and fitted models, are written to a new directory under
``spark.checkpoint.dir``, whose path is logged. The ``*_sql`` modules provide equivalent DuckDB SQL to validate the
results independently.
"""
