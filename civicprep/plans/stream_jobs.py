"""Streaming jobs run until caught up, returning the table they maintain.

State (tables and checkpoints) lives under the shared output folder, in a
sub-folder named for the source table's path, so runs over different data
never mix their state. Running a job again resumes from its checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from civicprep.sources.tables import output_path, source_tag
from civicprep.streaming import jobs


def _state(spark: SparkSession, name: str, source: str, out_dir: str | None) -> str:
    return output_path(spark, f"streams/{name}_{source_tag(source)}", out_dir)


def radon_pages_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest radon record per object id, maintained from a stream of landed pages."""
    src = os.path.join(data_dir, "feature_pages.parquet")
    state = _state(spark, "radon_pages", src, out_dir)
    jobs.radon_pages_stream(spark, src, state)
    return jobs.radon_latest_table(spark, state)


def storm_files_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed damage points maintained from a stream of landed storm files."""
    src = os.path.join(data_dir, "storm_files.parquet")
    state = _state(spark, "storm_files", src, out_dir)
    jobs.storm_files_stream(spark, src, state)
    return jobs.storm_points_table(spark, state)


def life_expectancy_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed life expectancy maintained from a stream of landed CSV lines."""
    src = os.path.join(data_dir, "landed_csv.parquet")
    state = _state(spark, "life_expectancy", src, out_dir)
    jobs.life_expectancy_stream(spark, src, state)
    return jobs.life_expectancy_table(spark, state)


def chunk_index_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chunk table kept current (with embedded vectors) from a stream of report extractions."""
    src = os.path.join(data_dir, "report_texts.parquet")
    state = _state(spark, "chunk_index", src, out_dir)
    jobs.chunk_index_refresh(spark, src, state)
    return jobs.chunk_table(spark, state)
