"""Predefined queries, each taking a Spark session and the directory of the input tables.

Queries that write output use a new directory under ``spark.checkpoint.dir``; call the underlying
job in ``plans`` or ``streaming`` to choose the location. The ``*_sql`` modules hold DuckDB SQL
reference implementations, which are not designed to scale. The tests compare the two.
"""
