"""Batch jobs: each reads input tables from a directory and chains operators into one result.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that also write
tables take a third argument, ``output``; if it is omitted, they write to scratch storage that lasts
for the lifetime of the Spark application.
"""
