from pyspark.sql import functions as F

from civicprep.operators import numbering

COALESCE = "spark.sql.adaptive.coalescePartitions.enabled"


def _offsets(spark, df, keys, weight=None):
    # keep every range partition, so the prefix sums really cross partitions
    prev = spark.conf.get(COALESCE)
    spark.conf.set(COALESCE, "false")
    try:
        out = numbering.prefix_offsets(df, keys, weight)
        n_parts = out.select(F.spark_partition_id()).distinct().count()
        return out.collect(), n_parts
    finally:
        spark.conf.set(COALESCE, prev)


def test_offsets_match_brute_force_with_a_hot_key(spark):
    # one page holds most links; small pages and a one-link page around it
    rows = [("page/hot", i) for i in range(0, 3000, 3)]
    rows += [(f"page/{k:03d}", j) for k in range(40) for j in range(k % 5 + 1)]
    rows.append(("page/zzz", 7))
    df = spark.createDataFrame(rows, "page_url string, pos int")
    got, n_parts = _offsets(spark, df, ["page_url", "pos"])
    assert n_parts > 1
    expected = {k: i for i, k in enumerate(sorted(rows))}
    assert {(r.page_url, r.pos): r.offset for r in got} == expected


def test_weighted_offsets_skip_earlier_totals(spark):
    counts = [(f"f{i:04d}", (i * 7) % 11 + 1) for i in range(300)]
    df = spark.createDataFrame(counts, "file_path string, n int")
    got, _ = _offsets(spark, df, ["file_path"], "n")
    running, expected = 0, {}
    for path, n in sorted(counts):
        expected[path] = running
        running += n
    assert {r.file_path: r.offset for r in got} == expected
    assert all(r.n == dict(counts)[r.file_path] for r in got)


def test_no_rows_give_no_offsets(spark):
    empty = spark.createDataFrame([], "file_path string, n int")
    got, _ = _offsets(spark, empty, ["file_path"], "n")
    assert got == []
