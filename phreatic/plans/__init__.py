"""Batch jobs. Each reads tables, applies operators, writes its outputs and returns a DataFrame.

Every job signature starts with ``(spark, data_dir, out_dir=None)``; see ``Workspace`` for the two directories.
"""
