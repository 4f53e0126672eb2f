"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), where ``docs`` is a table with at
least doc_id, text and source, and returns the documents for the next stage;
the last one returns the places of all token pieces. ``run`` writes every
stage's result to the shared work folder, so a lost executor never sends the
job back by more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.common import read_corpus, written
from logsift.llm.mixing import mixed_texts
from logsift.llm.near_dedup import near_duplicates
from logsift.llm.packing import pack_documents
from logsift.llm.quality_model import KEEP, corpus_model
from logsift.llm.repeat_removal import remove_repeats


def with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date, where there is one."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = corpus_model(docs, read_corpus(spark, data_dir, "labels"))
    return model.add_scores(docs, out="__score").where(F.col("__score") >= KEEP).drop("__score")


def keep_first_of_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each class of near-duplicates; rows without doc_id stay.

    Different texts can share a doc_id, so rows are classed by a number of their own."""
    rows = written(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    known = rows.where("doc_id is not null")
    classes = near_duplicates(known.select(F.col("__row").alias("doc_id"), "text"))
    first = (known.select("__row", F.col("doc_id").alias("id")).join(classes.withColumnRenamed("doc_id", "__row"), "__row")
             .groupBy("class_id").agg(F.min(F.struct("id", "__row")).alias("first")).select("first.__row"))
    return rows.join(first, "__row", "left_semi").unionByName(rows.where("doc_id is null")).drop("__row")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur before out of the texts."""
    return with_length(remove_repeats(docs, out="__rest").withColumn("text", F.col("__rest.text")).drop("__rest"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take the documents of each source as often as the mix needs them."""
    return with_length(mixed_texts(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_first_of_class),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
