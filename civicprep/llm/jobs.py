"""One entry point per corpus job: ``(spark, data_dir, **params) -> DataFrame``.

``data_dir`` holds the corpus tables (``documents``, ``embeddings``, ``pages``,
``conversations``) as ``<name>.parquet``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.llm import (
    bpe,
    chat_format,
    language_id,
    line_dedup,
    quality_rules,
    secret_scan,
    simhash,
    source_mixing,
    vector_search,
    warc,
)
from civicprep.sources.tables import output_path, read_table


def default_vocabulary() -> str:
    """The lower-casing word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    entries = quality_rules.ledger(read_table(spark, data_dir, "documents"))
    return entries.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.STANDARD).alias("kept"),
        "failed",
    )


def sampled_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's sampling probability, and whether it is in the mix."""
    return source_mixing.mix(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that stand earlier in the corpus."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "n_removed")


def tokenised_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    return bpe.fingerprints(read_table(spark, data_dir, "documents"), vocabulary or default_vocabulary())


def complete_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every longest logged conversation as one training text."""
    return chat_format.render(read_table(spark, data_dir, "conversations"))


def closest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return vector_search.top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the web pages as packaged archives, equal pages once, and list the records read back from them."""
    pages = read_table(spark, data_dir, "pages").select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    rows = warc.with_revisits(pages).select(name("id").alias("record_id"), "uri", "payload", name("refers_to").alias("refers_to"))
    archives = warc.write_packages(rows, output_path(spark, f"packages_{uuid.uuid4().hex}", out_dir))
    number = lambda c: F.substring_index(c, ":", -1).cast("long").alias("refers_to" if c == "refers_to" else "page_id")
    found = warc.read_packages(archives, with_payload=False)
    return found.select(number("record_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = language_id.identify(read_table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each unsigned kind every document holds, and where all its secrets stand."""
    found = secret_scan.find(read_table(spark, data_dir, "documents"))
    plain = ("assign", "access", "hex")
    counts = [F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in plain]
    unsigned = secret_scan.listed(F.filter("spans", lambda x: x["kind"].isin(*plain)))
    return found.select("doc_id", *counts, F.sha2(unsigned, 256).alias("base_sha256"), secret_scan.listed(F.col("spans")).alias("spans"))
