import random

from civicprep.sources import keyed_table, versions


def test_batches_append_and_equal_one_merge(spark, out_dir):
    path, r = f"{out_dir}/keyed", random.Random(8)
    rows = [(r.randrange(400), t, r.choice("ab")) for t in range(900)]
    frame = lambda part: spark.createDataFrame(part, "k int, t int, v string")
    batches = [rows[:600], *(rows[i : i + 30] for i in range(600, 900, 30))]
    for i, part in enumerate(batches):
        large = versions.current(spark, path).parts[0] if i else None
        keyed_table.merge_latest(frame(part), path, "k", "t", batch=i)
        keyed_table.merge_latest(frame(part), path, "k", "t", batch=i)  # repeated after a stop
        version = versions.current(spark, path)
        assert version.number == i + 1
        if i == 1:  # a small batch leaves the large part as it is
            assert version.parts[0] == large and version.sizes[1] <= 30
        assert all(a >= 2 * b for a, b in zip(version.sizes, version.sizes[1:]))
    expected = {}
    for k, t, v in rows:
        expected[k] = (t, v)
    got = keyed_table.read_keyed(spark, path, "k", "t").collect()
    assert len(got) == len(expected) and {x.k: (x.t, x.v) for x in got} == expected
