"""Small reference lookups loaded as literal rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicprep.sources.tables import with_comments

# Compensation-eligible ZIP codes with their county or city label, in two
# batches as published: St. Louis County, then St. Louis City and St. Charles County.
ELIGIBLE_ZIPS_COUNTY = (
    ("63031", "St. Louis County"), ("63033", "St. Louis County"), ("63034", "St. Louis County"),
    ("63042", "St. Louis County"), ("63043", "St. Louis County"), ("63044", "St. Louis County"),
    ("63045", "St. Louis County"), ("63074", "St. Louis County"), ("63114", "St. Louis County"),
    ("63121", "St. Louis County"), ("63134", "St. Louis County"), ("63135", "St. Louis County"),
    ("63138", "St. Louis County"), ("63140", "St. Louis County"), ("63145", "St. Louis County"),
)
ELIGIBLE_ZIPS_CITY_AND_ST_CHARLES = (
    ("63102", "St. Louis City"), ("63147", "St. Louis City"), ("63304", "St. Charles County"),
    ("63341", "St. Charles County"), ("63368", "St. Charles County"), ("63367", "St. Charles County"),
)

ZIP_SCHEMA = T.StructType([T.StructField("zip_code", T.StringType()), T.StructField("region_label", T.StringType())])


def eligible_zips(spark: SparkSession) -> DataFrame:
    """The ZIP lookup, appended batch by batch, with column comments."""
    first = spark.createDataFrame(list(ELIGIBLE_ZIPS_COUNTY), ZIP_SCHEMA)
    second = spark.createDataFrame(list(ELIGIBLE_ZIPS_CITY_AND_ST_CHARLES), ZIP_SCHEMA)
    return with_comments(first.unionByName(second), {
        "zip_code": "5-digit ZIP code of an eligible area.",
        "region_label": "County or city the ZIP code belongs to.",
    })
