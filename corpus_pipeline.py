"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, as it leaves them, with their columns; the
last returns the pieces of the packed sequences. `sf_dir` is the folder of tables, which also holds the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm import near_duplicates, packing, personal_data, quality_rules, repeated_passages
from outletlens.llm.common import read_table, stage
from outletlens.llm.jobs import word_tokenizer


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs proven on the labelled ones."""
    return quality_rules.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest doc_id, or without one if no row has any.

    Rows that repeat a doc_id, or have none, are copies like all others if their texts are alike. Tables with a number per
    row are merged with the texts, never broadcast through the driver.
    """
    rows = stage(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row")), "numbered_documents")
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("number").alias("doc_id"), "row.text"))
    named = groups.select(F.col("doc_id").alias("number"), "component_id").join(rows.select("number", "row.doc_id").hint("merge"), "number")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "number")).alias("first"))
    return rows.join(first.select("first.number").hint("merge"), "number", "left_semi").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    return _retold(docs, repeated_passages.remove_repeats(docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _retold(docs, docs.withColumn("text", personal_data.redacted("text")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of mixed sources."""
    return packing.pack(docs, word_tokenizer())


def _retold(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of `docs` from rows whose texts have changed, with their lengths set anew."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


STAGES = [("quality rules", drop_poor), ("near copies", drop_near_copies), ("repeated passages", cut_repeats),
          ("personal data", redact), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir), "corpus_" + name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
