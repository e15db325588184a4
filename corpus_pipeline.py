"""Prepare a document corpus for training: filter, remove copies, decontaminate and pack.

Every stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept.  ``run`` writes each stage's result to shared storage and
reads it back, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.llm import language, packing, toxicity
from fleetstream.llm.common import fold, read_table, stored
from fleetstream.llm.decontamination import contamination
from fleetstream.llm.ngram_join import similar_documents
from fleetstream.llm.tokens import tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier ordinary than toxic."""
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    return docs.where(toxicity.toxicity_of(spark, toxicity.fit(docs, labels)) < 0.5)


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; those without letters go."""
    return language.keep_identified(docs, language.fit(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by four fifths of its runs of five words: the smallest doc_id."""
    groups = similar_documents(docs, words=5, percent=80)
    # Written first, so that Spark knows its size and need not shuffle texts for a short list.
    copies = stored(groups.where("doc_id <> component_id").select("doc_id"), "near-copies")
    return docs.join(copies, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    found = contamination(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all token pieces in sequences of 1024 tokens."""
    # Executors still hold memory of the stages before, so workers remember fewer words than by default.
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"), memo_pieces=150_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_languages),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
