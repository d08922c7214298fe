"""Cleaning a corpus of documents for language-model training, stage by stage.

Each stage takes (spark, docs, source_dir) and returns a DataFrame. ``run``
writes what a stage returns as Parquet below the session's checkpoint folder
and reads it again as the next one's documents, so a lost executor repeats
part of one stage at most.

Every stage keeps repeated rows apart, leaves columns alone whatever their
names, and takes an empty table. A NULL text counts as empty and stays NULL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe_codec, decontamination, near_duplicates, personal_data, toxicity
from strata.sources.parquet import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the toxicity network, trained on the labelled ones, scores at its limit or higher."""
    labels = read_table(spark, source_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.add_toxicity(docs, toxicity.trained_on(docs, labels), name="__toxicity")
    return scored.where(F.col("__toxicity") < toxicity.LIMIT).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates (shingles of five words, 80 percent).

    Rows are told apart by their place in the stored table, so repeated rows
    and different texts under one id are judged each. Texts without words all stay.
    """
    placed = docs.withColumn("__row", F.monotonically_increasing_id())
    groups = near_duplicates.near_duplicate_groups(placed, key="__row", size=5, percent=80)
    return placed.join(groups.where("__row <> component_id").select("__row"), "__row", "left_anti").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the documents; all documents stay."""
    return with_length(decontamination.remove_matches(docs, read_table(spark, source_dir, "benchmark")), docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put a placeholder for each piece of personal data."""
    return with_length(personal_data.mask_personal_data(docs, personal_data.trained_on(docs)), docs)


def encode_and_decode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add each document's token ids and the text that they decode to."""
    return bpe_codec.add_round_trip(docs, bpe_codec.default_tokenizer())


def with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed text."""
    length = {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return changed.withColumns(length).select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("personal data", mask_personal_data),
    ("tokens", encode_and_decode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    shared = spark.sparkContext.getCheckpointDir()
    if shared is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors reach")
    folder = f"{shared}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
