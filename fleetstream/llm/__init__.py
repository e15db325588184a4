"""Operators that prepare large text corpora for training language models.

Each module holds one operator: functions from DataFrames to DataFrames with
their own parameters, and a job of (spark, data_dir) that applies it to the
``documents`` table.
"""
