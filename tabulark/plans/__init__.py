"""Prebuilt jobs, with one package per domain.

A job is a function that takes ``(spark, data_dir)``, reads its input tables from ``data_dir`` and returns its main
result. Jobs that also write exports, models or additional tables accept ``out_dir``. If it is omitted, they write to
a new directory under ``spark.checkpoint.dir`` and log its path.
"""
