"""Batch jobs and reports, one package per domain.

Each package's modules transform DataFrames. Its ``queries`` module runs them against a directory
of Parquet tables through functions taking ``(spark, data_dir)``, and its ``sql`` directory holds
the equivalent reference SQL that the tests compare against.
"""
