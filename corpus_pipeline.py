"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)``:
``docs`` is what the stage before it kept, and ``folder`` holds the tables to
learn from. All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import language, near_duplicates, packing, repeated_lines, toxicity
from tidewater.llm.tables import stored
from tidewater.session import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language; those without text or letters go."""
    model = language.learn(docs.where(~language.held_out()))
    return docs.where(language.language_of(F.col("text"), model)["lang_pred"] != "und")


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    insults = toxicity.learn_insults(toxicity.labelled_documents(docs, read_table(spark, folder, "labels")))
    return docs.where(toxicity.toxicity_of(F.col("text"), insults)["score"] < 0.5)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages they repeat from earlier ones; those with nothing else go."""
    # Documents without an id come last.
    placed = docs.withColumn("_place", F.coalesce("doc_id", F.lit(2**63 - 1)))
    cut = repeated_lines.without_repeated_lines(placed, id_column="_place")
    changed = F.col("removed_lines").isNotNull()
    cut = cut.where(~changed | F.col("text").rlike(r"\S")).withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of the smallest id in each group of near-duplicates, over 5-word shingles at a similarity of 0.8."""
    docs = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates.near_duplicates(docs, id_column="_row").select("id", "component_id")
    groups = stored(groups.join(docs.select(F.col("_row").alias("id"), "doc_id"), "id"), "groups")
    first = F.min_by("id", F.struct(F.isnull("doc_id"), "doc_id", "id")).alias("first")
    several = stored(groups.groupBy("component_id").agg(first, F.count("*").alias("n")).where("n > 1"), "several")
    gone = stored(groups.join(several, "component_id").where("id <> first").select(F.col("id").alias("_row")), "rejected")
    return docs.join(gone, "_row", "left_anti").drop("_row")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2,048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("repeated lines", own_lines),
    ("near-duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the documents in ``folder``; each stage's result is written before the next begins."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
