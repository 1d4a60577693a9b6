"""Batch jobs that apply the operators to the passenger, loan, gem and review tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write tables accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
