"""Prepare the ``documents`` table for training a language model, stage by stage.

Each stage takes what the one before it kept, and each but the last returns the
columns of ``documents``. Between stages the rows are stored as Parquet, so a stage
that fails is run again from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.llm import bpe, jobs, line_dedup, quality_rules, simhash, source_mixing
from civicprep.sources.tables import read_table, save_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the standard quality policy."""
    return quality_rules.keep_passing(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one copy of every line; documents that consisted of copies alone go."""
    cleaned = line_dedup.drop_repeated_lines(docs).filter("n_removed = 0 or text <> ''")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    first = simhash.near_duplicates(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target shares of the tokens."""
    sampled = source_mixing.mix(docs).filter("sampled").select("doc_id")
    return docs.join(sampled, "doc_id", "left_semi").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encode(docs, jobs.default_vocabulary()).select("doc_id", "source", "lang", "token_ids")


STAGES = [
    ("quality rules", quality),
    ("line dedup", repeated_lines),
    ("near-duplicates", near_duplicates),
    ("source mixing", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    run_id = uuid.uuid4().hex
    for i, (_, stage) in enumerate(STAGES):
        docs = save_table(stage(spark, docs, data_dir), f"corpus_{run_id}/{i}")
    return docs
