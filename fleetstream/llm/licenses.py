"""License notices in documents, found by diagonal voting.

Every run of three words of every document is joined to the positions of the
same run in the license templates.  A match votes for the diagonal on which the
template would start in the document.  All votes on one diagonal are a verbatim
notice; votes on neighbouring diagonals together are one with words put in or
left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstream.llm.common import read_table
from fleetstream.llm.words import words

GRAM = 3

#: Short phrases that name a license, each with its label; they count where they stand word for word.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Opening words of common license notices, each with its label; small changes are allowed.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files to deal in the software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike"),
]


def _templates(spark: SparkSession, phrases: list, notices: list) -> DataFrame:
    rows = []
    for number, (label, text, exact) in enumerate([(*p, True) for p in phrases] + [(*n, False) for n in notices]):
        split = text.split()
        grams = len(split) - GRAM + 1
        if not 1 <= grams <= 63:
            raise ValueError(f"a template has {GRAM} to {62 + GRAM} words: {text}")
        rows += [(number, label, exact, grams, i, *split[i:i + GRAM]) for i in range(grams)]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, grams int, at int, t0 string, t1 string, t2 string")
    return table.withColumn("gram", F.xxhash64("t0", "t1", "t2"))


def scan_licenses(docs: DataFrame, phrases: list = PHRASES, notices: list = NOTICES,
                  slack: int = 3, least_share: float = 0.75) -> DataFrame:
    """License phrases and notices of each document.

    ``n_base`` places hold a phrase word for word, the first and last of them
    start at ``first_word`` and ``last_word`` (else null), ``base_labels`` are
    their labels.  ``labels`` adds notices of which at least ``least_share``
    stands on diagonals at most ``slack`` words apart.  ``score`` is the
    largest share found of a labelled template, 0 if there is none.

    A null or empty text has no words.  Rows with the same doc_id are one
    document; rows without one are left out.
    """
    spark = docs.sparkSession
    every = docs.where("doc_id is not null").select("doc_id", words("text").alias("w"))
    runs = every.select("doc_id", F.posexplode_outer(F.arrays_zip(
        F.col("w").alias("w0"), F.slice("w", F.lit(2), F.size("w")).alias("w1"),
        F.slice("w", F.lit(3), F.size("w")).alias("w2"))).alias("pos", "run"))
    runs = runs.select("doc_id", "pos", "run.*").withColumn("gram", F.xxhash64("w0", "w1", "w2"))
    # The templates are the few constants above or the caller's list.
    templates = F.broadcast(_templates(spark, phrases, notices).withColumnRenamed("gram", "template_gram"))
    same = ((F.col("gram") == F.col("template_gram")) & (F.col("w0") == F.col("t0"))
            & (F.col("w1") == F.col("t1")) & (F.col("w2") == F.col("t2")))
    votes = (runs.join(templates, same, "left")
             .groupBy("doc_id", "template", "label", "exact", "grams", (F.col("pos") - F.col("at")).alias("diagonal"))
             .agg(F.max(F.col("pos") + 1).alias("words_seen"),
                  F.bit_or(F.expr("shiftleft(1L, at)")).alias("found")))
    near = Window.partitionBy("doc_id", "template").orderBy("diagonal").rangeBetween(-slack, slack)
    spans = votes.withColumn("share", F.bit_count(F.bit_or("found").over(near)) / F.col("grams"))
    stands = F.col("exact") & (F.bit_count("found") == F.col("grams"))
    labelled = stands | (~F.col("exact") & (F.col("share") >= least_share))
    return spans.groupBy("doc_id").agg(
        F.coalesce(F.max("words_seen"), F.lit(0)).cast("long").alias("n_words"),
        F.count_if(stands).alias("n_base"),
        F.min(F.when(stands, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(stands, F.col("diagonal"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(stands, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set(F.when(labelled, F.col("label")))), ",").alias("labels"),
        F.coalesce(F.max(F.when(labelled, F.least("share", F.lit(1.0)))), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
