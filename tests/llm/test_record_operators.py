"""Chat logs, vectors, archives and the whole pipeline, on small made-up rows."""

import math
import os
import zipfile

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from civicprep.llm import chat_format, vector_search, warc


def test_only_the_longest_snapshot_is_rendered(spark):
    # made-up chat turns
    talk = [("user", "hi"), ("assistant", None), ("user", "bye <|im_end|>")]
    rows = [(c, t, *talk[t]) for c, n in ((1, 1), (2, 3), (3, 2), (4, 3)) for t in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "user", "other"), (2, 0, "user", "hi"), (None, 0, "user", "lost")]
    log = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumn("n", F.lit(1))
    got = {r.conv_id: (r.n_turns, r.text) for r in chat_format.render(log).collect()}
    assert set(got) == {2, 5}
    assert got[2] == (
        3,
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n<|im_start|>user\nbye <| im_end|><|im_end|>\n",
    )
    assert chat_format.render(log.limit(0)).isEmpty()


def test_vector_search_is_exact_over_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET", 60)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    r = np.random.default_rng(1)
    vectors = (r.normal(size=(400, 8)) * r.lognormal(size=(400, 1))).tolist()
    vectors[100:200] = [vectors[100]] * 100  # one very common vector
    vectors[:4] = [[0.0] * 8, None, [math.nan] * 8, [1.0, None]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = sorted(map(tuple, vector_search.top_products(rows, F.col("vec_id") % 20 == 0).collect()))
    fit = {i: np.floor(np.array(v) * 256).astype(int) for i, v in enumerate(vectors) if i not in (1, 2, 3)}
    expected = []
    for q in (i for i in fit if i % 20 == 0):
        best = sorted((-int(fit[q] @ v), i) for i, v in fit.items() if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == sorted(expected)


def test_packages_give_back_every_record(spark, out_dir):
    payloads = [b"same", b"same", b"", None, "é\r\n\r\n".encode(), os.urandom(50_000), b"same"]
    pages = spark.createDataFrame([(i, f"http://example.com/{i}", p) for i, p in enumerate(payloads)], "id long, uri string, payload binary")
    text = lambda c: F.col(c).cast("string").alias("record_id" if c == "id" else c)
    rows = warc.with_revisits(pages).select(text("id"), "uri", "payload", text("refers_to"))
    archives = warc.write_packages(rows, out_dir, package_bytes=1000)
    got = {int(r.record_id): r for r in warc.read_packages(archives).collect()}
    assert len(got) == len(payloads)
    for i, payload in enumerate(payloads):
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload or b""), warc.digest(payload or b""))
        assert got[i].refers_to == {0: "6", 1: "6", 2: "3"}.get(i)
        assert got[i].payload == (None if i in (0, 1, 2) else payload or b"")


def test_zip64_directory_and_package_without_index(spark, out_dir, monkeypatch):
    records = [warc.record(f"r{i}", "http://example.com", b"x" * i, None) for i in range(5)]
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = f"{out_dir}/large.wacz"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("notes.txt", "n" * 100)
        package.writestr("archive/a.warc.gz", b"".join(records))
    got = warc.read_packages(spark.createDataFrame([(path,)], "archive string")).collect()
    assert sorted((r.record_id, r.payload_bytes) for r in got) == [(f"r{i}", i) for i in range(5)]


def test_pipeline_stages_keep_the_columns(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    final = corpus_pipeline.run(spark, sf001)
    assert {"doc_id", "token_ids"} <= set(final.columns) and 0 < final.count() < docs.count()
    assert corpus_pipeline.quality(spark, docs, sf001).columns == docs.columns
