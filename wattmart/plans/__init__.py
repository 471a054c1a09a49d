"""Batch jobs for the electricity study, built from the general-purpose operators.

A job is a function ``job(spark, source_dir, run=None, **options)`` that returns a DataFrame. Shared steps
take a ``Workspace`` or plain DataFrames and can be composed into new jobs in the same way.
"""
