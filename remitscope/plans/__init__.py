"""Batch jobs, grouped by domain.

Each job has a DataFrame transformation and a ``(spark, data_dir)`` entry point that applies it to
the tables in a data directory. Jobs that write output take an ``output_dir``, which defaults to a
scratch directory that exists for the lifetime of the application.
"""
