"""Keeping two uses of one shuffled DataFrame on the same shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def every_column_fingerprint(df: DataFrame) -> Column:
    """An aggregate over every column of ``df``, never null for a group.

    A small table aggregated from a shuffled DataFrame is planned with only
    the columns it needs, so its shuffle differs from the one feeding the
    DataFrame's other use and Spark computes the input twice.  Aggregating
    this fingerprint (and filtering on it being non-null, which the optimizer
    cannot fold away) keeps every column in the small table's plan; both uses
    then share one identical exchange, which adaptive execution reuses.
    """
    return F.max(F.xxhash64(*[F.col(c) for c in df.columns]))
