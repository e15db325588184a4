"""Tables that grow by the messages they do not hold yet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


def append_new(rows: DataFrame, path: str, key: list[str], partition: str | None = None) -> DataFrame:
    """Add the rows of messages that the table at ``path`` lacks, and return the table.

    ``key`` tells messages apart; all rows of one are added together.  One job
    at a time may write a table.  With ``partition``, only the partitions that
    the new rows lie in are searched.
    """
    spark = rows.sparkSession
    read = lambda: spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
    new, on = rows, [*key, *[partition] * (partition is not None)]
    try:
        new = rows.join(read().select(*on).distinct(), on, "left_anti")
    except AnalysisException:  # no table yet
        pass
    writer = new.write.mode("append")
    (writer.partitionBy(partition) if partition else writer).parquet(path)
    return read()
