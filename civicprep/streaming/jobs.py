"""Structured Streaming jobs that keep derived tables current as data lands.

Every job reads a landed table as a file stream and applies each micro-batch
with ``foreachBatch``. A batch only appends to its tables, in proportion to itself, and
tables know the last batch they took, so when a restart replays it from the
checkpoint nothing is written twice. ``once=True`` runs until the stream is caught up
(``trigger(availableNow=True)``); ``once=False`` keeps running with a
processing-time trigger of ``interval``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicprep.operators import documents, features as ft, search, storm
from civicprep.operators.features import latest_per_key
from civicprep.operators.numbering import prefix_offsets
from civicprep.sources import files, keyed_table, landed_csv as lc, loads, versions
from civicprep.sources.tables import empty_frame, materialise


def read_stream(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table as a file stream; a single-file table is watched through its folder."""
    schema = spark.read.parquet(path).schema
    if files.is_folder(spark, path):
        return spark.readStream.schema(schema).parquet(path)
    folder, name = os.path.split(path)
    return spark.readStream.schema(schema).option("pathGlobFilter", name).parquet(folder)


def run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
        once: bool = True, interval: str = "10 minutes"):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _stored(spark: SparkSession, path: str, schema: T.StructType, key: str, order: str) -> DataFrame:
    """A keyed table kept by a stream; no rows while nothing has landed."""
    known = versions.current(spark, path)
    return keyed_table.read_keyed(spark, path, key, order).select(*schema.names) if known else empty_frame(spark, schema)


def _landed(spark: SparkSession, columns: str) -> DataFrame:
    """A landed table without rows, to learn the columns a job makes of it."""
    return spark.createDataFrame([], columns)


# --- radon pages ----------------------------------------------------------------

def radon_pages_stream(spark: SparkSession, pages_path: str, state_dir: str, once: bool = True):
    """Upsert the latest record per radon object id as feature pages land.

    Per batch: records are merged into ``state_dir/radon_latest`` by object id
    (later ``fetched_at`` wins), and the batch's error and empty page counts
    are written to ``state_dir/radon_batch_stats`` under its batch id.
    """
    target = f"{state_dir}/radon_latest"
    stats = f"{state_dir}/radon_batch_stats"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # each body is parsed once per batch: the statistics and the records both read the parsed pages
        pages = ft.parsed_pages(batch.filter(F.col("service") == "radon_tests")).persist()
        docs = pages.select(F.size(ft.features_array(F.col("doc"))).alias("n"))
        (docs.agg(F.count(F.when(F.col("n") < 0, 1)).alias("n_error_pages"),
                  F.count(F.when(F.col("n") == 0, 1)).alias("n_empty_pages"),
                  F.count(F.lit(1)).alias("n_pages"))
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(stats))
        recs = ft.flatten(ft.parsed_records(pages), ft.RADON_FIELDS, keep=["fetched_at"])
        recs = recs.filter(F.col("object_id").isNotNull()).persist()
        if not recs.isEmpty():
            keyed_table.merge_latest(recs, target, "object_id", batch=batch_id)
        recs.unpersist()
        pages.unpersist()

    return run(read_stream(spark, pages_path), handle, f"{state_dir}/_checkpoints/radon_pages", once)


def radon_latest_table(spark: SparkSession, state_dir: str) -> DataFrame:
    pages = _landed(spark, "service string, file_path string, page_no int, fetched_at timestamp_ntz, body string")
    records = ft.flatten(ft.feature_records(pages), ft.RADON_FIELDS, keep=["fetched_at"])
    cols = [name for _, name, _ in ft.RADON_FIELDS] + ["geometry_data", "fetched_at"]
    return _stored(spark, f"{state_dir}/radon_latest", records.select(*cols).schema, "object_id", "fetched_at")


# --- storm files ----------------------------------------------------------------

ITEM_FIELDS = ("event_id", "ef_rating", "event_date", "markup_ok", "properties")


def _points_per_file(files: DataFrame) -> DataFrame:
    pts = storm.typed_points(storm.with_markup(storm.feature_rows(files)), keep=["file_path", "pos"])
    return pts.groupBy("file_path").agg(F.collect_list(F.struct("pos", *ITEM_FIELDS)).alias("points"))


def storm_files_stream(spark: SparkSession, files_path: str, state_dir: str, once: bool = True):
    """Keep one row per storm file (its parsed points) as files land; a re-landed path replaces its points."""
    target = f"{state_dir}/storm_file_points"

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("file_path").agg(F.max_by(F.struct("loaded_at", "body"), "loaded_at").alias("f"))
        files = latest.select("file_path", F.col("f.loaded_at").alias("loaded_at"), F.col("f.body").alias("body"))
        rows = files.select("file_path", "loaded_at").join(_points_per_file(files), "file_path", "left")
        if not rows.isEmpty():
            keyed_table.merge_latest(rows, target, "file_path", order="loaded_at", batch=batch_id)

    return run(read_stream(spark, files_path), handle, f"{state_dir}/_checkpoints/storm_files", once)


def storm_points_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Damage points numbered over all stored files by path and array position."""
    landed = _landed(spark, "file_path string, loaded_at timestamp_ntz, body string")
    landed = landed.select("file_path", "loaded_at").join(_points_per_file(landed), "file_path")
    files = _stored(spark, f"{state_dir}/storm_file_points", landed.schema, "file_path", "loaded_at")
    counts = files.select("file_path", F.coalesce(F.size("points"), F.lit(0)).alias("n")).filter("n > 0")
    offsets = prefix_offsets(counts, ["file_path"], "n").select("file_path", "offset")
    pts = files.select("file_path", F.explode("points").alias("p")).join(offsets, "file_path")
    return pts.select((F.col("offset") + F.col("p.pos") + 1).cast("bigint").alias("item_number"),
                      *[F.col(f"p.{c}").alias(c) for c in ITEM_FIELDS])


# --- life expectancy lines -------------------------------------------------------

def life_expectancy_stream(spark: SparkSession, lines_path: str, state_dir: str, once: bool = True):
    """Load life-expectancy files as their lines land, rejecting whole files.

    Lines are appended to ``state_dir/life_lines``. Each batch loads the files it touched anew from all their
    lines, so a late malformed line withdraws its file's rows from ``state_dir/life_expectancy``.
    """
    lines_table = f"{state_dir}/life_lines"
    layout = lc.LIFE_EXPECTANCY

    def handle(batch: DataFrame, batch_id: int) -> None:
        picked = lc.matching_files(batch, layout.path_pattern).persist()
        if not picked.isEmpty():
            versions.append(picked, lines_table, batch_id)
            touched = picked.select("file_path").distinct()
            stored = versions.read(spark, lines_table).join(touched, "file_path", "left_semi")
            load = lc.load(stored.dropDuplicates(["file_path", "line_no"]), layout)
            loads.replace_sources(load.rows, touched.withColumnRenamed("file_path", "source_file"), f"{state_dir}/life_expectancy", "source_file")
        picked.unpersist()

    return run(read_stream(spark, lines_path), handle, f"{state_dir}/_checkpoints/life_lines", once)


def life_expectancy_table(spark: SparkSession, state_dir: str) -> DataFrame:
    if loads.loaded_sources(spark, f"{state_dir}/life_expectancy", "source_file") is None:
        lines = _landed(spark, "file_path string, line_no int, line string")
        return lc.typed_rows(lc.parse_lines(lines, lc.LIFE_EXPECTANCY), lc.LIFE_EXPECTANCY)
    return loads.read_loaded(spark, f"{state_dir}/life_expectancy", "source_file")


# --- chunk index -----------------------------------------------------------------

def chunk_index_refresh(spark: SparkSession, texts_path: str, state_dir: str,
                        embedder: search.Embedder = search.hashed_term_vectors,
                        folder: str | None = "site_reports/", once: bool = True, interval: str = "10 minutes"):
    """Keep chunks and their vectors current as report extractions land.

    Per batch: each text is stored with its chunks under its file name, the latest extraction winning, and
    chunks that were never embedded are embedded once. Vectors are kept under the hash of their chunk's text, so
    a text that comes back needs no new ones. The default continuous trigger of ten minutes keeps well
    within a one-hour freshness target.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch if folder is None else batch.filter(F.col("file_name").startswith(folder))
        b = latest_per_key(b.select("file_name", F.struct("extracted_at", "text").alias("version")), "file_name", "version")
        chunks = documents.chunks(b.select("file_name", F.col("version.text").alias("text")), None)
        listed = chunks.groupBy("file_name").agg(F.collect_list(F.struct(*(c for c in chunks.columns if c != "file_name"))).alias("chunks"))
        rows = materialise(b.join(listed, "file_name", "left"))
        if rows.isEmpty():
            return
        keyed_table.merge_latest(rows, f"{state_dir}/report_chunks", "file_name", order="version", batch=batch_id)
        # compared with what is stored: a batch repeated after a stop between the two writes still finds what is missing
        vectors = f"{state_dir}/chunk_vectors"
        fresh = rows.select(F.explode("chunks").alias("c")).select("c.chunk_id", "c.chunk_text").dropDuplicates(["chunk_id"])
        if versions.current(spark, vectors):
            fresh = fresh.join(versions.read(spark, vectors).select("chunk_id"), "chunk_id", "left_anti")
        # embedded once: the model is not called again when later steps read the vectors
        added = materialise(search.embed(fresh, "chunk_text", embedder).select("chunk_id", "vector"))
        if not added.isEmpty():
            keyed_table.merge_latest(added, vectors, "chunk_id", order="chunk_id")

    return run(read_stream(spark, texts_path), handle, f"{state_dir}/_checkpoints/report_texts", once, interval)


def chunk_table(spark: SparkSession, state_dir: str) -> DataFrame:
    schema = documents.chunks(_landed(spark, "file_name string, text string")).schema
    if versions.current(spark, f"{state_dir}/report_chunks") is None:
        return empty_frame(spark, schema)
    files_ = keyed_table.read_keyed(spark, f"{state_dir}/report_chunks", "file_name", "version")
    return files_.select("file_name", F.inline("chunks")).select(*schema.names)


def vector_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The vectors of all current chunks."""
    schema = T.StructType().add("chunk_id", T.StringType()).add("vector", T.ArrayType(T.FloatType()))
    vectors = _stored(spark, f"{state_dir}/chunk_vectors", schema, "chunk_id", "chunk_id")
    return vectors.join(chunk_table(spark, state_dir).select("chunk_id"), "chunk_id", "left_semi")
