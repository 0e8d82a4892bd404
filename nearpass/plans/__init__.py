"""Batch jobs and reports, with one package per subject area.

Functions that take ``(spark, tables_dir)`` run a job over a directory of the standard tables
(see :mod:`nearpass.sources.tables`). The others take DataFrames or explicit paths.
"""
