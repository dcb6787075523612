"""Predefined queries over a directory of input tables. Each is a function `(spark, data_dir) -> DataFrame`.

Queries that write tables or reports use a temporary workspace. To keep the output, call the
stages in `plaintscope.plans` with your own workspace.
"""
