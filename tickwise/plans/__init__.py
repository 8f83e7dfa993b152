"""Whole jobs over a folder of input tables. Each takes ``(spark, tables_dir)``."""
