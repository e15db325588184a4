"""Each truck's chance of a new fault in the coming week, learned from its past packets.

The same counts are taken for several past weeks, of which it is known whether a
new fault followed, and for the coming one.  A logistic regression learns from the
former how counts and new faults go together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.operators import faults

HORIZON_DAYS = 7
#: How many days ago the past weeks began that are learned from; they overlap.
PAST_WEEKS = (7, 9, 11, 13, 15)
#: Days before a week over which packets and new faults are counted: the last week, and all.
SPANS = (7, 10_000)


def _by_day(packets: DataFrame, as_of_ms: int) -> DataFrame:
    """Packets received and faults begun per truck and whole days before ``as_of_ms``."""
    def age(millis):
        return F.floor((F.lit(as_of_ms - 1) - millis) / F.lit(86_400_000)).alias("age")

    known = F.col("device_id") != ""
    sent = packets.filter(known).select("partition", "offset", "device_id", age(F.unix_millis("kafka_ts"))).distinct()
    begun = faults.episodes(faults.fault_lists(packets)).filter(F.col("first_ms") < as_of_ms).select("device_id", age(F.col("first_ms")))
    return (sent.groupBy("device_id", "age").agg(F.count(F.lit(1)).alias("packets"))
            .unionByName(begun.groupBy("device_id", "age").agg(F.count(F.lit(1)).alias("faults")), allowMissingColumns=True))


def fault_risk(packets: DataFrame, as_of: dt.datetime) -> DataFrame:
    """device_id and risk, from packets received before ``as_of``; later ones play no part."""
    as_of_ms = int(as_of.timestamp() * 1000)
    before = packets.filter(F.unix_millis("kafka_ts") < as_of_ms)
    by_day = _by_day(before, as_of_ms).persist()
    oldest = by_day.filter("packets > 0").agg(F.max("age")).first()[0] or 0
    starts = F.explode(F.array(*[F.lit(d) for d in (0, *PAST_WEEKS)])).alias("start")
    days = by_day.select("*", starts).withColumn("left", F.col("age") - F.col("start"))

    def rate(count: str, span: int):
        """Logarithm of a count a day; the first days of the feed have less behind them."""
        total = F.sum(F.when(F.col("left").between(0, span - 1), F.coalesce(count, F.lit(0))).otherwise(0))
        return F.log((total + 0.5) / F.greatest(F.lit(1), F.least(F.lit(span), F.lit(oldest + 1) - F.col("start"))))

    features = {f"{count}_{span}": rate(count, span) for count in ("packets", "faults") for span in SPANS}
    heard = F.max(F.when((F.col("left") >= 0) & (F.col("packets") > 0), 1))
    examples = days.groupBy("device_id", "start").agg(
        *[value.alias(name) for name, value in features.items()], heard.alias("heard"),
        F.max(F.when(F.col("left").between(-HORIZON_DAYS, -1) & (F.col("faults") > 0), 1.0).otherwise(0.0)).alias("label"))
    # Only trucks heard from before a week are learned from.
    rows = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples.filter("heard = 1")).select("device_id", "start", "label", "features").persist()
    try:
        past = rows.filter("start > 0")
        classes = past.select("label").distinct().count()
        if classes < 2:  # nothing tells trucks apart
            share = past.agg(F.avg("label")).first()[0]
            return rows.filter("start = 0").select("device_id", F.lit(0.5 if share is None else share).alias("risk"))
        model = LogisticRegression(regParam=0.01, maxIter=50).fit(past)
        return model.transform(rows.filter("start = 0")).select("device_id", vector_to_array("probability")[1].alias("risk"))
    finally:
        rows.unpersist()
        by_day.unpersist()
