"""Notification feeds: compressed batches to lines, lines to daily counters.

Each message of a feed is Base64 of a zlib stream of UTF-8 JSON lines, one
notification per line.  Batches are de-duplicated before decoding so that a
repeated delivery is neither decoded nor counted twice; the codec is the only
Python stage, everything after it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.functions import codec, sharing, times, variants

MESSAGE_KEY = ["topic", "partition", "offset"]
LINE_KEY = MESSAGE_KEY + ["line_no"]
LINE_ORDER = ["kafka_ts", "topic", "partition", "offset", "line_no"]

BAD_JSON = "bad_json"
BAD_EQUIPMENT_ID = "bad_equipment_id"
BAD_TIME = "bad_time"

HEARTBEAT = "HB"
FAULT = "FC"

# Notification_Version -> emission standard (China IV/V/VI); other versions "".
EMISSION_STANDARDS = {"2.004.004": "G5", "2.601.000": "G6", "2.602.002": "G4"}

# Lines end at LF, CR or CRLF; empty and white-space-only lines are skipped.
LINE_BREAK = "\r\n|\r|\n"
BLANK_LINE = r"\A\s*\z"

MISSING_VEHICLE = "null"


def decode(batches: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Distinct batches with (reason, text): text when decodable, else a reason.

    Copies of a delivery are identical rows, so whole-row de-duplication is
    exact and runs as a hash aggregate that also spreads the batches evenly
    over tasks before the Python codec.
    """
    distinct = batches.select("topic", "partition", "offset", "kafka_ts", "value")
    if deduplicate:
        distinct = distinct.distinct()
    # Behind the generator the decoder runs once per batch, even though
    # later filters test its result.
    decoded = variants.evaluate_once(distinct, ["topic", "partition", "offset", "kafka_ts", "value"],
                                     _decoded=codec.inflate_batches(F.col("value")))
    return decoded.select("topic", "partition", "offset", "kafka_ts", "value",
                          F.col("_decoded.reason").alias("reason"), F.col("_decoded.text").alias("text"))


def batch_rejects(batches: DataFrame) -> DataFrame:
    return (decode(batches).filter(F.col("reason").isNotNull())
            .select(*MESSAGE_KEY, "reason", F.col("value").alias("raw")))


def kept_lines(text: Column) -> Column:
    """The non-blank lines of a decoded batch, in order."""
    return F.filter(F.split(text, LINE_BREAK), lambda line: ~line.rlike(BLANK_LINE))


def split_lines(decoded: DataFrame) -> DataFrame:
    """One row per kept line of each decoded batch, numbered from 0."""
    lines = kept_lines(F.col("text"))
    return (decoded.filter(F.col("reason").isNull())
            .select("topic", "partition", "offset", "kafka_ts",
                    F.posexplode(lines).alias("line_no", "line"))
            .withColumn("line_no", F.col("line_no").cast("int")))


def unpack_batches(batches: DataFrame) -> DataFrame:
    return split_lines(decode(batches)).select(
        "topic", "partition", "offset", "kafka_ts", "line_no", "line")


def _string_field(doc: Column, name: str) -> tuple[Column, Column]:
    """(value, is string) of a top-level field."""
    value = variants.field(doc, name)
    return value, variants.is_string(value)


def read_lines(lines: DataFrame, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Adds reason (null when readable), vclid, datetime, type, gj and flag."""
    keep = lines.columns
    docs = variants.evaluate_once(lines, keep, _doc=variants.parse_object(F.col("line")))
    doc = F.col("_doc")
    equipment, equipment_is_text = _string_field(doc, "Equipment_ID")
    message_type, type_is_text = _string_field(doc, "Message_Type")
    version, version_is_text = _string_field(doc, "Notification_Version")
    occurred, occurred_is_text = _string_field(doc, "Occurrence_Date_Time")
    fields = variants.evaluate_once(
        docs, keep,
        _bad_json=doc.isNull(),
        _bad_equipment=variants.present(equipment) & ~equipment_is_text,
        _vclid=F.when(equipment_is_text, variants.as_text(equipment)),
        _type=F.when(type_is_text, variants.as_text(message_type)),
        _version=F.when(version_is_text, variants.as_text(version)),
        _instant=F.when(occurred_is_text, times.iso_text_to_instant(variants.as_text(occurred))),
    )
    reason = (F.when(F.col("_bad_json"), F.lit(BAD_JSON))
              .when(F.col("_bad_equipment"), F.lit(BAD_EQUIPMENT_ID))
              .when(F.col("_instant").isNull(), F.lit(BAD_TIME)))
    vclid = F.coalesce(F.col("_vclid"), F.lit(MISSING_VEHICLE))
    kind = F.when(F.col("_type") == HEARTBEAT, F.lit(HEARTBEAT)).otherwise(F.lit(FAULT))
    gj = F.lit("")
    for ver, standard in reversed(EMISSION_STANDARDS.items()):
        gj = F.when(F.col("_version") == ver, F.lit(standard)).otherwise(gj)
    day = times.local_day(F.col("_instant"), zone)
    return fields.select(
        *keep, reason.alias("reason"), vclid.alias("vclid"), day.alias("datetime"),
        kind.alias("type"), gj.alias("gj"),
        F.concat(vclid, day, kind).alias("flag"))


def parse_notifications(batches: DataFrame, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    return read_lines(unpack_batches(batches), zone).filter(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "kafka_ts", "line_no", "vclid", "datetime", "type",
        "gj", "flag")


def classified_lines(batches: DataFrame, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Every line and every unreadable batch from one decoding pass.

    Adds to the line key and kafka_ts: reason (null for a readable line), vclid,
    datetime, type and gj, and the raw text of what cannot be read.  A batch
    that cannot be decoded is one row without a line_no.
    """
    decoded = decode(batches)
    items = decoded.select(
        *MESSAGE_KEY, "kafka_ts", F.col("reason").alias("_batch_reason"), F.col("value").alias("_value"),
        F.posexplode_outer(F.when(F.col("reason").isNull(), kept_lines(F.col("text")))).alias("line_no", "line"))
    # A decoded batch without any line is neither readable nor a reject.
    items = items.filter(F.col("line_no").isNotNull() | F.col("_batch_reason").isNotNull()).select(
        *MESSAGE_KEY, "kafka_ts", "_batch_reason", F.col("line_no").cast("int").alias("line_no"),
        F.coalesce("line", F.when(F.col("_batch_reason").isNotNull(), F.col("_value"))).alias("line"))
    reason = F.coalesce("_batch_reason", "reason")
    return read_lines(items, zone).select(
        *LINE_KEY, "kafka_ts", reason.alias("reason"), "vclid", "datetime", "type", "gj",
        F.when(reason.isNotNull(), F.col("line")).alias("raw"))


def all_rejects(batches: DataFrame, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Batch and line rejects from one decoding pass: kind ("batch" or
    "line"), topic, partition, offset, line_no (null for a batch), reason."""
    kind = F.when(F.col("line_no").isNull(), F.lit("batch")).otherwise(F.lit("line"))
    return (classified_lines(batches, zone).filter(F.col("reason").isNotNull())
            .select(kind.alias("kind"), *LINE_KEY, "reason"))


def notification_rejects(batches: DataFrame, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    return read_lines(unpack_batches(batches), zone).filter(F.col("reason").isNotNull()).select(
        *LINE_KEY, "reason", "line")


def daily_counts(notifications: DataFrame) -> DataFrame:
    """Count per (vclid, datetime, type); gj of the group's first line.

    Both aggregates combine map-side, so a vehicle sending a large share of
    all notifications adds one partial row per task, not one per line.
    """
    first = F.struct(*LINE_ORDER)
    return (notifications.groupBy("vclid", "datetime", "type")
            .agg(F.count(F.lit(1)).alias("amount"), F.min_by("gj", first).alias("gj"))
            .select("vclid", "datetime", "type", "amount",
                    F.concat("vclid", "datetime", "type").alias("flag"), "gj"))


def daily_count_deltas(notifications: DataFrame, seq: Column) -> DataFrame:
    """Daily counts of one batch with the ordering key used when merging."""
    first = F.struct(*LINE_ORDER)
    return (notifications.groupBy("vclid", "datetime", "type")
            .agg(F.count(F.lit(1)).alias("amount"), F.min_by("gj", first).alias("gj"),
                 F.min(first).alias("_first"))
            .select(F.concat("vclid", "datetime", "type").alias("flag"), "vclid", "datetime",
                    "type", "amount", "gj",
                    F.struct(seq.cast("bigint").alias("seq"), F.col("_first").alias("first"))
                    .alias("_order")))


def _sql_text(col: Column) -> Column:
    """Escape for a single-quoted SQL literal: backslash doubled, quote as \\'."""
    return F.replace(F.replace(col, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))


def upsert_statements(notifications: DataFrame, target: str) -> DataFrame:
    """One counter upsert statement per notification for an outside database.

    Each statement adds 1 when run, so the feed must be applied exactly once;
    :mod:`fleetstream.sinks.counters` is the replay-safe alternative.
    """
    template = ("insert into " + target.replace("%", "%%")
                + "(vclid,datetime,type,amount,flag,GJ)values('%s','%s','%s',1,'%s','%s')"
                + " on  DUPLICATE key update amount=amount+1")
    statement = F.format_string(template, *[_sql_text(F.col(c)) for c in
                                            ("vclid", "datetime", "type", "flag", "gj")])
    return notifications.select(*LINE_KEY, statement.alias("statement"))


def counts_by_standard(notifications: DataFrame) -> DataFrame:
    """Lines and distinct vehicles per (datetime, gj, type)."""
    return notifications.groupBy("datetime", "gj", "type").agg(
        F.count(F.lit(1)).alias("notifications"),
        F.count_distinct("vclid").alias("vehicles"))


BATCH_SIZE = 50
DEFAULT_SLICE_SECONDS = 60


def accepted_lines(batches: DataFrame, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Decoded lines that read as notifications, with their text."""
    return (read_lines(unpack_batches(batches), zone).filter(F.col("reason").isNull())
            .select("topic", "partition", "offset", "kafka_ts", "line_no", "line"))


def pack_batches(lines: DataFrame, batch_size: int = BATCH_SIZE, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Pack accepted lines back into feed batches of ``batch_size`` lines.

    Lines of a topic are numbered in arrival order without sending a whole
    topic through one task: lines are counted per (topic, time slice), a
    running total over that small table gives each slice its first number,
    and lines are numbered inside their slice (a minute by default, so a
    task never holds more than a minute of one feed).  Each batch then collects at
    most ``batch_size`` lines.
    """
    sliced = (lines.withColumn("_slice", F.floor(F.unix_seconds("kafka_ts") / F.lit(slice_seconds)))
              .filter(F.col("topic").isNotNull() & F.col("_slice").isNotNull()))
    in_slice = Window.partitionBy("topic", "_slice").orderBy("kafka_ts", "partition", "offset", "line_no")
    ranked = sliced.withColumn("_i", F.row_number().over(in_slice) - 1)
    # Slice sizes come from the ranked lines themselves, on the same shuffle
    # (no second decoding of the feed).
    per_slice = (ranked.groupBy("topic", "_slice")
                 .agg(F.count(F.lit(1)).alias("_n"),
                      sharing.every_column_fingerprint(ranked).alias("_seen"))
                 .filter(F.col("_seen").isNotNull()))
    starts = per_slice.select(
        "topic", "_slice",
        (F.sum("_n").over(Window.partitionBy("topic").orderBy("_slice")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_n")).alias("_start"))
    numbered = (ranked.join(starts, ["topic", "_slice"])
                .withColumn("_index", F.col("_start") + F.col("_i")))
    runs = (numbered.withColumn("batch_no", F.floor(F.col("_index") / F.lit(batch_size)))
            .groupBy("topic", "batch_no")
            .agg(F.sort_array(F.collect_list(F.struct("_index", "line"))).alias("_lines")))
    texts = F.transform("_lines", lambda x: x["line"])
    return runs.select("topic", F.col("batch_no").cast("bigint"),
                       F.size("_lines").alias("n_lines"),
                       codec.deflate_lines(texts).alias("value"))
