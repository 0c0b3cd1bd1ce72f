import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicprep.sources.tables import materialise


def test_materialise_computes_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.pandas_udf(T.LongType())
    def counted(x: pd.Series) -> pd.Series:
        # stands in for an expensive call, such as a model, that must not repeat
        calls.add(len(x))
        return x * 2

    df = spark.range(0, 1000, numPartitions=4).select("id", counted("id").alias("twice"))
    stored = materialise(df)
    assert stored.count() == 1000
    assert stored.agg(F.sum("twice")).first()[0] == 2 * sum(range(1000))
    assert calls.value == 1000
