import pytest
from pyspark.sql import functions as F

from civicprep.sources import versions
from civicprep.sources.tables import save_table, saved_table, with_comments


def test_a_new_version_replaces_the_table_and_keeps_earlier_results(spark, out_dir):
    first = save_table(spark.range(3), "numbers", out_dir, "Small numbers.")
    second = save_table(with_comments(spark.range(5), {"id": "A number."}), "numbers", out_dir, "Some numbers.")
    assert (first.count(), second.count(), saved_table(spark, "numbers", out_dir).count()) == (3, 5, 5)
    path = f"{out_dir}/numbers"
    assert versions.describe(spark, path) == {"": "Some numbers.", "id": "A number."}
    assert len(versions.superseded(spark, path)) == 1
    assert versions.drop_superseded(spark, path) == 1 and versions.superseded(spark, path) == []
    assert saved_table(spark, "numbers", out_dir).count() == 5


def test_only_data_of_the_same_run_is_removed(spark, out_dir):
    path = f"{out_dir}/numbers"
    versions.replace_table(spark.range(1), path)
    versions._written.clear()  # as if another run had written it
    versions.replace_table(spark.range(2), path)
    assert versions.drop_superseded(spark, path) == 0 and len(versions.superseded(spark, path)) == 1


def test_a_failed_write_leaves_the_table_as_it_was(spark, out_dir):
    save_table(spark.range(3), "numbers", out_dir)
    with pytest.raises(Exception):
        save_table(spark.range(9).select((F.col("id") / F.lit(0)).alias("id"), F.raise_error(F.lit("stop"))), "numbers", out_dir)
    assert saved_table(spark, "numbers", out_dir).count() == 3


def test_no_table(spark, out_dir):
    assert versions.current(spark, f"{out_dir}/none") is None
    with pytest.raises(FileNotFoundError):
        saved_table(spark, "none", out_dir)
