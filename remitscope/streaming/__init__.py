"""Structured Streaming jobs. Each keeps its checkpoint, state and output in one folder.

A job's class runs on any stream. Its accompanying ``(spark, data_dir)`` function streams all
available files of a table and returns the stored result. When called again with the same
``output_dir``, it resumes from its checkpoint and reads only new files.
"""
