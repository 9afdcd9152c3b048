"""Jobs over a folder of tables: each applies one operator to its whole table and sums the outcome up per row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm import (near_duplicates, nearest, packing, page_text, personal_data, quality_rules, repeated_passages,
                            segmentation, sharding, sketch_duplicates, toxicity)
from outletlens.llm.common import read_table

SHARDS = 24


def word_tokenizer() -> str:
    """The tokenizer file that token counts refer to, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def personal_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds personal data: counts and hash of the plain identifiers, and all spans."""
    found = personal_data.with_spans(read_table(spark, base_dir, "documents"))
    plain = F.filter("spans", lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(personal_data.joined(plain), 256).alias("base_sha256"),
                        personal_data.joined(F.col("spans")).alias("spans"))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the first document of its group of near copies."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a hash of the words that stay."""
    left = repeated_passages.remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def packing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack(read_table(spark, base_dir, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def sharding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of each document, with equal texts in one shard and shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group"))
    return sharding.assign_shards(rows, shards=SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of each document and whether the risk-controlled rules keep it."""
    verdicts = quality_rules.quality_verdicts(read_table(spark, base_dir, "documents"),
                                              read_table(spark, base_dir, "labels"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "stratum", "step", "max_step")


def segmentation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three sampled segmentations of every chat turn, for training on varied subwords, each decoded again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    turns = segmentation.with_segmentations(read_table(spark, base_dir, "conversations"), ["conv_id", "turn"], model)
    draws = turns.select("conv_id", "turn", F.posexplode("samples").alias("draw", "sample")).select(
        "conv_id", "turn", "draw", "sample.ids", "sample.log_prob", "sample.inclusion")
    return segmentation.with_decoded(draws, model)


def nearest_neighbours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def page_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = page_text.with_main_text(read_table(spark, base_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a held-out fifth."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(toxicity.labelled_sample(docs, labels.where(~held_out)))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def sketch_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of documents each one shares most of its word pairs with, and whether it is the group's first."""
    groups = sketch_duplicates.sketch_duplicate_groups(read_table(spark, base_dir, "documents"))
    first = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return groups.select("doc_id", "n_shingles", "component_id", first.alias("kept"))
