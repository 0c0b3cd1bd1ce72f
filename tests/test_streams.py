import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from civicprep.operators import documents
from civicprep.plans import landed_jobs as lj
from civicprep.plans import storm_jobs as stj
from civicprep.plans import stream_jobs as sj
from civicprep.streaming import jobs
from tests.compare import normalised


def _land_in_parts(spark, df, folder, parts):
    """Write ``df`` split into ``parts`` files, one call per part, returning the part paths."""
    os.makedirs(folder, exist_ok=True)
    rows = df.withColumn("_k", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        rows.filter(F.col("_k") == i).drop("_k").coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp{i}")
    return [f"{folder}/tmp{i}" for i in range(parts)]


def _stream_parts(spark, src_df, tmp_path, run, parts=3):
    """Land parts one at a time into a watched folder, running the stream after each."""
    staged = _land_in_parts(spark, src_df, str(tmp_path / "staged"), parts)
    watched = str(tmp_path / "watched")
    os.makedirs(watched, exist_ok=True)
    state = str(tmp_path / "state")
    for i, part in enumerate(staged):
        spark.read.parquet(part).write.mode("append").parquet(watched)
        run(watched, state)
        if i == 0:
            run(watched, state)  # a rerun with nothing new changes nothing
    return state


def test_storm_stream_equals_batch(spark, sf001, tmp_path):
    files = spark.read.parquet(f"{sf001}/storm_files.parquet")
    state = _stream_parts(spark, files, tmp_path, lambda w, s: jobs.storm_files_stream(spark, w, s), parts=2)
    got = jobs.storm_points_table(spark, state)
    exp = stj.storm_points(spark, sf001).select("item_number", *jobs.ITEM_FIELDS)
    assert normalised(got.collect()) == normalised(exp.collect())


def test_life_stream_rejects_late_bad_lines(spark, odd_dir, tmp_path):
    lines = spark.read.parquet(f"{odd_dir}/landed_csv.parquet")
    state = _stream_parts(spark, lines, tmp_path, lambda w, s: jobs.life_expectancy_stream(spark, w, s), parts=4)
    got = jobs.life_expectancy_table(spark, state)
    exp = lj._rows(spark, odd_dir, __import__("civicprep.sources.landed_csv", fromlist=["x"]).LIFE_EXPECTANCY)
    assert normalised(got.collect()) == normalised(exp.collect())


def test_chunk_refresh_replaces_texts(spark, sf001, tmp_path):
    texts = spark.read.parquet(f"{sf001}/report_texts.parquet")
    # a later extraction of one file replaces its text (made up for the test)
    one = texts.filter(F.col("file_name").startswith("site_reports/")).orderBy("file_name").limit(1)
    newer = one.select("file_name", (F.col("extracted_at") + F.expr("INTERVAL 1 DAY")).alias("extracted_at"),
                       F.lit("# Revised\n\nShort replacement text.").alias("text"))
    src = texts.unionByName(newer)
    state = _stream_parts(spark, src, tmp_path, lambda w, s: jobs.chunk_index_refresh(spark, w, s))
    got = jobs.chunk_table(spark, state)
    latest = src.groupBy("file_name").agg(F.max_by(F.struct("extracted_at", "text"), F.struct("extracted_at", "text")).alias("v"))
    exp = documents.chunks(latest.select("file_name", F.col("v.text").alias("text")))
    assert normalised(got.collect()) == normalised(exp.collect())
    vec_ids = {r.chunk_id for r in jobs.vector_table(spark, state).collect()}
    assert vec_ids == {r.chunk_id for r in exp.collect()}


def test_chunk_refresh_stopped_between_its_writes(spark, tmp_path, monkeypatch):
    # texts made up for the test
    watched, state = str(tmp_path / "watched"), str(tmp_path / "state")
    columns = "file_name string, extracted_at timestamp_ntz, text string"

    def land(day, text):
        rows = [("site_reports/a.md", dt.datetime(2025, 1, day), text)]
        spark.createDataFrame(rows, columns).write.mode("append").parquet(watched)

    land(1, "The first text.")
    jobs.chunk_index_refresh(spark, watched, state)
    land(2, "The second text.")
    merge = jobs.keyed_table.merge_latest

    def stop_before_vectors(rows, path, *args, **kwargs):
        if path.endswith("chunk_vectors"):
            raise RuntimeError("stopped")
        merge(rows, path, *args, **kwargs)

    monkeypatch.setattr(jobs.keyed_table, "merge_latest", stop_before_vectors)
    with pytest.raises(Exception, match="stopped"):
        jobs.chunk_index_refresh(spark, watched, state)
    monkeypatch.setattr(jobs.keyed_table, "merge_latest", merge)
    jobs.chunk_index_refresh(spark, watched, state)
    chunks = jobs.chunk_table(spark, state).collect()
    assert [c.chunk_text for c in chunks] == ["The second text."]
    assert [v.chunk_id for v in jobs.vector_table(spark, state).collect()] == [chunks[0].chunk_id]


@pytest.mark.parametrize("job, table", [
    (sj.radon_pages_stream, "feature_pages"), (sj.storm_files_stream, "storm_files"),
    (sj.life_expectancy_stream, "landed_csv"), (sj.chunk_index_refresh, "report_texts"),
])
def test_streams_of_empty_sources_have_no_rows(spark, sf001, tmp_path, job, table):
    spark.read.parquet(f"{sf001}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    empty = job(spark, str(tmp_path), out_dir=str(tmp_path / "empty"))
    assert empty.count() == 0
    assert empty.columns == job(spark, sf001, out_dir=str(tmp_path / "full")).columns
