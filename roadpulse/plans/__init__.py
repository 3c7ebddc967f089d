"""Predefined queries, each a function that takes a SparkSession and an input data directory.

There is one subpackage per domain. Its ``queries`` module wires input tables to operators and
jobs. A ``.sql`` file in the same package holds a query's reference implementation in DuckDB SQL,
which the tests compare results against. A query that runs a job writes to a new run directory
under ``spark.checkpoint.dir`` and returns the job's output.
"""
