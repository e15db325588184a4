"""Benchmark passages in training documents, by a positional inverted index.

The index stores where each word of the benchmark stands in the documents.  For
every window of benchmark words the lists of its rarest words are intersected
first, each shifted by the word's offset in the item; only documents where those
agree are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstream.llm.common import likely_members, read_table, stored
from fleetstream.llm.words import words

WINDOW = 13


def item_words(benchmark: DataFrame) -> DataFrame:
    """One row per word of each distinct item: item, item_id, n (words), at, word, term."""
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), "text").distinct()
    split = items.select("item_id", F.xxhash64("item_id", "text").alias("item"), words("text").alias("w"))
    return (split.select("item", "item_id", F.size("w").alias("n"), F.posexplode("w").alias("at", "word"))
            .withColumn("term", F.xxhash64("word")))


def positional_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Positions of the vocabulary's words: doc_id, n_words, pos, term.

    Every document has a row for its first place, with a null term if the word
    there is none of the vocabulary, so that its number of words is kept.
    """
    every = docs.where("doc_id is not null").select("doc_id", words("text").alias("w"))
    tokens = every.select("doc_id", F.size("w").alias("n_words"), F.posexplode_outer("w").alias("pos", "word"))
    return (tokens.join(vocabulary, "word", "left")
            .where(F.col("term").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
            .select("doc_id", "n_words", "pos", "term"))


def matches(index: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of the items that stand in a document on one diagonal, where a window may occur.

    Columns: doc_id, item_id, pos, in_phrase, closest.  ``in_phrase`` words lie
    in a whole window (or whole shorter item) that occurs word for word;
    ``closest`` is the most words of one window found in their places, so that
    near copies can be told as well.  They are listed where the two rarest of a
    window's words that any document has are in place.
    """
    postings = index.where("term is not null").select("doc_id", "pos", "term")
    frequency = postings.groupBy("term").agg(F.count("*").alias("frequency"))
    # A word that no document has gives a null, which the lists leave out.
    weighted = items.join(frequency, "term", "left").withColumn(
        "rarity", F.when(F.col("frequency") > 0, F.struct("frequency", "at", "term")))
    width = F.least("n", F.lit(window))
    ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, window - 1)
    rarest = (weighted.withColumn("rare", F.slice(F.array_sort(F.collect_list("rarity").over(ahead)), 1, 2))
              .withColumn("needed", F.least(width, F.lit(2)))
              .where((F.col("at") <= F.col("n") - width) & (F.size("rare") == F.col("needed"))))
    # Written first, so that Spark knows its size and need not shuffle all postings for a short list.
    anchors = stored(rarest.select("item", F.explode("rare").alias("r"), "needed")
                     .select("item", "needed", "r.at", "r.term").distinct(), "rare-words")
    places = stored(postings.join(anchors, "term")
                    .groupBy("doc_id", "item", "needed", (F.col("pos") - F.col("at")).alias("diagonal"))
                    .agg(F.count_distinct("at").alias("agreeing")).where("agreeing >= needed")
                    .select("doc_id", "item", "diagonal"), "passage-places")
    expected = (places.join(items, "item")
                .select("doc_id", "item", "item_id", "n", "at", "diagonal", "term", (F.col("diagonal") + F.col("at")).alias("pos")))
    # Only the postings of documents with such a place are shuffled.
    near = likely_members(postings, places, "doc_id").distinct()
    standing = expected.join(near, ["doc_id", "pos", "term"])
    diagonal = Window.partitionBy("doc_id", "item", "diagonal")
    run = Window.partitionBy("doc_id", "item", "diagonal", "run")
    within = diagonal.orderBy("at").rangeBetween(0, window - 1)
    return (standing.withColumn("run", F.col("at") - F.row_number().over(diagonal.orderBy("at")))
            .withColumn("in_phrase", F.count("*").over(run) >= width)
            .withColumn("closest", F.count("*").over(within))
            .select("doc_id", "item_id", "pos", "in_phrase", "closest"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, least_share: float = 0.05) -> DataFrame:
    """How much of each document lies in benchmark passages.

    ``n_hit`` of ``n_words`` words lie in an occurring window of ``n_items``
    items, whose sorted, comma-joined ids ``items_sha256`` digests.  A document
    is contaminated if that is at least ``least_share`` of its words.

    Null and empty texts have no words.  Rows with the same doc_id are one
    document; documents and items without an id are left out.
    """
    items = stored(item_words(benchmark), "benchmark-words")
    vocabulary = stored(items.select("word", "term").distinct(), "benchmark-vocabulary")
    index = stored(positional_index(docs, vocabulary), "positional-index")
    hits = (matches(index, items, window).where("in_phrase").groupBy("doc_id")
            .agg(F.count_distinct("pos").alias("hit"), F.collect_set("item_id").alias("found")))
    sizes = index.where("coalesce(pos, 0) = 0").groupBy("doc_id").agg(F.max("n_words").alias("n_words"))
    found = F.coalesce("found", F.array().cast("array<string>"))
    hit = F.coalesce("hit", F.lit(0)).cast("long")
    return sizes.join(hits, "doc_id", "left").select(
        "doc_id", F.greatest("n_words", F.lit(0)).cast("long").alias("n_words"), hit.alias("n_hit"),
        F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(found), ",").cast("binary"), 256).alias("items_sha256"),
        ((hit > 0) & (hit >= F.col("n_words") * F.lit(least_share).cast("decimal(10,6)"))).alias("contaminated"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of 13 words in all documents."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
