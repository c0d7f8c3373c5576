"""Predefined queries over a folder of input tables, each taking ``(spark, data_dir)``.

Queries write any output files or tables to scratch space; use ``jobloom.plans`` and
``jobloom.streaming`` for persistent locations. Each query package includes independent DuckDB
reference SQL for its results, which ``jobloom.queries.sql`` assembles.
"""
