"""Document fingerprints by consistent weighted sampling.

A document is a set of words, each weighing the characters it covers.  For every
place of the fingerprint each word draws the same gamma and uniform numbers in
any document, and the word with the smallest value is the sample.  Two documents
agree at a place with a probability equal to their generalised Jaccard
similarity: shared weight over total weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstream.llm.common import read_table, stored

SAMPLES = 64
#: Samples drawn from one row.  Few of them make code that the JVM compiles to
#: machine code; all 64 at once would be interpreted, many times slower.
ROW_SAMPLES = 8


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """A number between 0 and 1 from some bits of a hash."""
    part = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1))
    return (part + F.lit(0.5)) / F.lit(float(1 << width))


def _sample(place: Column) -> Column:
    """Order of a word's value in the high half, the word and its level in the low half."""
    first, second = F.xxhash64("term", place), F.xxhash64("term", -1 - place)
    r = -F.ln(_uniform(first, 0, 32) * _uniform(first, 32, 32))
    c = -F.ln(_uniform(second, 0, 24) * _uniform(second, 24, 24))
    beta = _uniform(second, 48, 16)
    level = F.floor(F.col("log_weight") / r + beta)
    value = F.ln(c) - r * (level - beta + 1)
    # Values lie between -100 and 10, so the order takes less than 31 bits.
    order = F.shiftleft(((value + 128) * float(1 << 23)).cast("long"), 32)
    return order.bitwiseOR((F.col("term") + level * 2654435761).bitwiseAND(F.lit(0xFFFFFFFF)))


def fingerprints(texts: DataFrame, key: str, columns: list[str], samples: int = SAMPLES) -> DataFrame:
    """Samples of each text column of a row, as arrays of 16-bit numbers.

    A word that weighs the same in several columns is drawn for once.  A text
    without words has samples of 0; a row without any word is left out.  Rows
    with the same key count as one.
    """
    if samples % ROW_SAMPLES:
        raise ValueError(f"samples must be a multiple of {ROW_SAMPLES}")
    weights = [f"weight{i}" for i in range(len(columns))]
    names = [f"s{i}" for i in range(ROW_SAMPLES)]
    split = texts.select(key, F.posexplode(F.array(*columns)).alias("column", "text")).select(
        key, "column", F.explode(F.split(F.lower("text"), r"[ \t\n\x0B\f\r]+")).alias("word")).where("word <> ''")
    terms = (split.groupBy(key, F.xxhash64("word").alias("term"))
             .agg(*[F.sum(F.when(F.col("column") == i, F.length("word"))).alias(w) for i, w in enumerate(weights)])
             .withColumn("weight", F.explode(F.array_distinct(F.array_compact(F.array(*weights))))))
    starts = F.sequence(F.lit(0), F.lit(samples - ROW_SAMPLES), F.lit(ROW_SAMPLES))
    drawn = (terms.select(key, "term", F.ln("weight").alias("log_weight"), F.explode(starts).alias("place"),
                          *[(F.col(w) == F.col("weight")).alias(w) for w in weights])
             .select(key, "place", *weights, *[_sample(F.col("place") + i).alias(name) for i, name in enumerate(names)]))
    least = drawn.groupBy(key, "place").agg(
        *[F.min(F.when(F.col(w), F.col(name))).alias(f"{w}_{name}") for w in weights for name in names])

    def gathered(w: str):
        own = F.array(*[F.coalesce(F.col(f"{w}_{name}"), F.lit(0)).bitwiseAND(F.lit(0xFFFF)).cast("int") for name in names])
        return F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("place", own.alias("own")))), lambda s: s["own"]))

    return least.groupBy(key).agg(*[gathered(w).alias(column) for w, column in zip(weights, columns)])


def as_text(samples: str) -> Column:
    """Four hexadecimal digits per sample."""
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s)), 4, "0")), "")


def likeness(a: str, b: str, samples: int = SAMPLES) -> Column:
    """Estimated generalised Jaccard similarity: the share of equal samples."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(samples)


def next_documents(ids: DataFrame) -> DataFrame:
    """Each doc_id with its successor in ascending order, the last with the first.

    Ids are sorted over all tasks; only the first id of each sorted part is
    looked at together.
    """
    order = stored(ids.orderBy("doc_id").withColumn("part", F.shiftright(F.monotonically_increasing_id(), 33)), "sorted-ids")
    firsts = order.groupBy("part").agg(F.min("doc_id").alias("first"))
    ahead = Window.orderBy("part")
    firsts = firsts.select("part", F.coalesce(F.lead("first").over(ahead), F.first("first").over(ahead)).alias("next_first"))
    within = Window.partitionBy("part").orderBy("doc_id")
    # One row per part of the sort.
    return (order.withColumn("next_id", F.lead("doc_id").over(within)).join(F.broadcast(firsts), "part")
            .withColumn("next_id", F.coalesce("next_id", "next_first")).drop("part", "next_first"))


def compare_edited(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of each document and of a copy whose last quarter is the next document's start.

    ``near_edited`` and ``near_next`` are the likeness of a document to its
    edited copy and to the next document.  A null text is empty; texts without
    words have a fingerprint of zeros.  Of rows with the same doc_id the text
    that sorts first counts; rows without one are left out.
    """
    every = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(F.coalesce("text", F.lit(""))).alias("text"))
    following = next_documents(every.select("doc_id", F.length("text").alias("n_chars"))).withColumn(
        "quarter", F.floor(F.col("n_chars") / 4).cast("int"))
    heads = every.join(following.select(F.col("doc_id").alias("before"), F.col("next_id").alias("doc_id"), "quarter"), "doc_id")
    heads = heads.select(F.col("before").alias("doc_id"), F.expr("substring(text, 1, quarter)").alias("head"))
    edited = (every.join(following, "doc_id").join(heads, "doc_id")
              .withColumn("edited", F.concat(F.expr("substring(text, 1, n_chars - quarter)"), "head")))
    both = fingerprints(edited.select("doc_id", F.col("text").alias("own"), F.col("edited").alias("changed")),
                        "doc_id", ["own", "changed"], samples)
    none = F.array_repeat(F.lit(0), samples)
    found = stored(edited.select("doc_id", "next_id", F.col("n_chars").cast("long").alias("n_chars"),
                                 F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
                   .join(both, "doc_id", "left")
                   .withColumns({"own": F.coalesce("own", none), "changed": F.coalesce("changed", none)}), "fingerprints")
    other = found.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following"))
    return found.join(other, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed", samples).alias("near_edited"), likeness("own", "following", samples).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with those of edited copies to compare."""
    return compare_edited(read_table(spark, data_dir, "documents"))
