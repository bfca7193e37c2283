"""Job entry points taking ``(spark, data_dir)``, where ``data_dir`` holds the input tables under their default names.

Jobs write their output to a new folder under ``spark.checkpoint.dir``; use :mod:`termweave.plans` or the CLI to
choose the output paths. Each ``*_sql`` module provides equivalent DuckDB SQL that the tests use as a reference.
"""
