"""Batch jobs and reports.

Functions that take ``(spark, data_dir)`` read the standard tables from ``data_dir``. Those that
write output also accept ``output_dir``, which defaults to a scratch directory that is deleted on
application exit.
"""
