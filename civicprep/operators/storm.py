"""Storm damage surveys: GeoJSON files to flagged, typed damage points.

Four stages, each a table of its own: raw documents, one row per feature
(numbered over all files by path and array position), the parsed property
maps, and typed columns. Malformed markup is kept with a flag, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.functions import markup, wkb
from civicprep.operators.numbering import prefix_offsets

STAMP_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}) UTC$"
INTEGER_RE = r"^[+-]?[0-9]+$"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Typed columns read from the property map: (column, property key, type).
TYPED_PROPERTIES = (
    ("comments", "comments", "string"),
    ("damage_dir", "damage_dir", "string"),
    ("deaths", "deaths", "bigint"),
    ("degree_of_damage", "degree_of_damage", "string"),
    ("estimated_windspeed_mph", "estimated_windspeed_(mph)", "string"),
    ("ef_rating", "ef_rating", "string"),
    ("event_date", "event_date", "stamp"),
    ("event_id", "event_id", "string"),
    ("injuries", "injuries", "bigint"),
    ("lat", "lat", "double"),
    ("lon", "lon", "double"),
    ("office", "office", "string"),
    ("qc", "qc", "string"),
    ("survey_date", "survey_date", "stamp"),
    ("survey_type", "survey_type", "string"),
)


def feature_rows(files: DataFrame) -> DataFrame:
    """One row per element of each file's ``features`` array, numbered from 1.

    Numbering follows file path, then array position. Only the per-file
    feature counts (one small row per file) are turned into starting offsets,
    by a range-partitioned prefix sum; the features themselves are numbered
    by adding their position to their file's offset, with no global sort of
    the feature rows.
    """
    # few rows hold much text: deal them to all tasks before they are parsed
    docs = files.select("file_path", "body").repartition("file_path").select("file_path", F.try_parse_json("body").alias("doc"))
    feats = docs.select(
        "file_path", F.posexplode(F.try_variant_get("doc", "$.features", "array<variant>")).alias("pos", "feature")
    )
    counts = docs.select(
        "file_path", F.coalesce(F.size(F.try_variant_get("doc", "$.features", "array<variant>")), F.lit(0)).alias("n")
    ).filter(F.col("n") > 0)
    offsets = prefix_offsets(counts, ["file_path"], "n").select("file_path", "offset")
    return feats.join(offsets, "file_path").select(
        (F.col("offset") + F.col("pos") + 1).cast("bigint").alias("item_number"),
        "file_path",
        "pos",
        "feature",
    )


def with_markup(features: DataFrame) -> DataFrame:
    """Repaired description, well-formedness flag, error text and property map per feature."""
    desc = F.when(
        F.schema_of_variant(F.variant_get("feature", "$.properties.description", "variant")) == "STRING",
        F.variant_get("feature", "$.properties.description", "string"),
    )
    f = features.withColumn("repaired", markup.repaired_description(desc))
    f = f.withColumn("parsed", markup.parse_tables(F.col("repaired")))
    return f.select(
        "*",
        F.col("parsed.markup_ok").alias("markup_ok"),
        F.col("parsed.error").alias("error"),
        F.col("parsed.n_rows").alias("n_rows"),
        F.when(F.col("parsed.markup_ok"), markup.properties_map(F.col("parsed.keys"), F.col("parsed.values"))).alias(
            "properties"
        ),
    ).drop("parsed")


def markup_check(items: DataFrame) -> DataFrame:
    return items.select("item_number", "markup_ok", "error")


def markup_properties(items: DataFrame) -> DataFrame:
    return items.select("item_number", F.col("n_rows").cast("int").alias("n_rows"), "markup_ok", "properties")


def parse_stamp(text):
    """``M/d/yyyy H:mm UTC`` as a timestamp without zone; null when it does not parse."""
    parts = [F.regexp_extract(text, STAMP_RE, i).cast("int") for i in range(1, 6)]
    ok = text.rlike(STAMP_RE)
    return F.when(
        ok, F.try_make_timestamp_ntz(parts[2], parts[0], parts[1], parts[3], parts[4], F.lit(0))
    )


def _typed(value, kind: str):
    if kind == "bigint":
        return F.when(value.rlike(INTEGER_RE), value.try_cast("bigint"))
    if kind == "double":
        return F.when(value.rlike(DECIMAL_RE), value.try_cast("double"))
    if kind == "stamp":
        return parse_stamp(value)
    return value


def point_location(feature):
    """WKB point for a ``Point`` geometry with numeric coordinates; null otherwise."""
    is_point = F.try_variant_get(feature, "$.geometry.type", "string") == "Point"
    x = F.try_variant_get(feature, "$.geometry.coordinates[0]", "double")
    y = F.try_variant_get(feature, "$.geometry.coordinates[1]", "double")
    return F.when(is_point & x.isNotNull() & y.isNotNull(), wkb.point_wkb_udf(x, y))


def typed_points(items: DataFrame, keep=()) -> DataFrame:
    """One typed row per damage point; properties are read by their cleaned keys."""
    cols = [F.col("item_number"), point_location(F.col("feature")).alias("location")]
    for name, key, kind in TYPED_PROPERTIES:
        cols.append(_typed(F.try_element_at("properties", F.lit(key)), kind).alias(name))
    cols += [F.col("properties"), F.col("markup_ok")] + [F.col(c) for c in keep]
    return items.select(*cols)


def description_groups(points: DataFrame) -> DataFrame:
    return points.groupBy("degree_of_damage", "comments").agg(F.count(F.lit(1)).alias("n_items"))


def rating_summary(points: DataFrame) -> DataFrame:
    return points.groupBy("office", "ef_rating").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("deaths").alias("deaths"),
        F.sum("injuries").alias("injuries"),
        F.min("event_date").alias("first_event"),
        F.max("event_date").alias("last_event"),
    )


def event_summary(points: DataFrame) -> DataFrame:
    p = points.filter(F.col("event_id").isNotNull())
    rank = F.when(F.col("ef_rating").rlike("^EF[0-5]$"), F.substring("ef_rating", 3, 1).cast("int"))
    return p.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.max_by(F.col("ef_rating"), rank).alias("max_rating"),
        F.min("event_date").alias("first_event_date"),
        F.max("survey_date").alias("last_survey_date"),
        F.sum("injuries").alias("injuries"),
    )
