"""Landed feature-service replies: flattening, typing, summaries and upserts.

Each landed page is one JSON reply ``{"features": [{"attributes": {...},
"geometry": {...}}], "exceededTransferLimit": ...}``. Bodies are parsed once
into Spark's ``VARIANT`` type; records come from exploding the top-level
``features`` array, and attributes are read by exact, case-sensitive key with
their JSON type checked, so a value of the wrong type becomes null instead of
being coerced. All of it is generator and projection work inside one stage:
flattening never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES_RE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"
NUMBER_TYPES_RE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))$"

# Radon test attributes: (JSON key, column, type).
RADON_FIELDS = (
    ("OBJECTID", "object_id", "bigint"),
    ("City", "city", "string"),
    ("Zip", "zip_code", "string"),
    ("Analysis_Date", "date", "bigint"),
    ("Final_Result", "final_result", "double"),
    ("County", "county", "string"),
    ("Loc_Code", "loc_code", "string"),
    ("Test_Year", "test_year", "int"),
    ("Valid_Test", "valid_test", "string"),
)

# Building damage attributes: (JSON key, column, type).
DAMAGE_FIELDS = (
    ("fid", "fid", "bigint"),
    ("id", "id", "bigint"),
    ("Shape__Area", "shape_area", "decimal(12,6)"),
    ("Shape__Length", "shape_length", "decimal(12,6)"),
    ("damage_pct_0m", "damage_pct_0m", "decimal(12,6)"),
    ("damage_pct_10m", "damage_pct_10m", "decimal(12,6)"),
    ("damage_pct_20m", "damage_pct_20m", "decimal(12,6)"),
    ("damaged", "damaged", "int"),
    ("unknown_pct", "unknown_pct", "decimal(12,6)"),
)


def _path(key: str) -> str:
    return '$["' + key + '"]'


def json_type(v: Column) -> Column:
    """JSON type of a variant value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, VOID (null), ..."""
    return F.schema_of_variant(v)


def typed_value(v: Column, kind: str) -> Column:
    """Read a variant as ``kind`` only when its JSON type fits; otherwise null.

    Integer columns take JSON integers, numeric columns any JSON number,
    string columns only JSON strings. Numbers that overflow the column type
    become null.
    """
    t = json_type(v)
    if kind == "string":
        return F.when(t == "STRING", F.variant_get(v, "$", "string"))
    if kind in ("bigint", "int"):
        return F.when(t.rlike(INTEGER_TYPES_RE), F.try_variant_get(v, "$", kind))
    return F.when(t.rlike(NUMBER_TYPES_RE), F.try_variant_get(v, "$", kind))


def object_json(v: Column) -> Column:
    """A JSON object or array as canonical text (sorted keys); null when absent or JSON null."""
    return F.when(~F.is_variant_null(v), F.to_json(v))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with the body parsed once; an unparsable body gives a null ``doc``.

    Few rows hold much text, so a stored file is a single task's. The pages are dealt to all tasks before they are parsed.
    """
    return pages.repartition("file_path", "fetched_at").withColumn("doc", F.try_parse_json("body")).drop("body")


def features_array(doc: Column) -> Column:
    """The top-level ``features`` array, or null when the body has none."""
    return F.try_variant_get(doc, "$.features", "array<variant>")


def latest_landing(pages: DataFrame) -> DataFrame:
    """One row per ``file_path``: its landing with the latest ``fetched_at``.

    A page is landed once at a time, so a semi-join against the per-path maximum keeps exactly one. The
    maximum side has one small row per file and is what gets shuffled or broadcast; bodies stay where they are.
    """
    latest = pages.groupBy("file_path").agg(F.max("fetched_at").alias("fetched_at"))
    return pages.join(latest, ["file_path", "fetched_at"], "left_semi")


def feature_records(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``features`` array, with its position."""
    return parsed_records(parsed_pages(pages))


def parsed_records(parsed: DataFrame) -> DataFrame:
    """``feature_records`` over pages whose body is already parsed into ``doc``."""
    return parsed.select(
        "service", "file_path", "page_no", "fetched_at",
        F.posexplode(features_array(F.col("doc"))).alias("pos", "rec"),
    )


def flatten(records: DataFrame, fields: Sequence[tuple[str, str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Typed attribute columns plus the geometry object as JSON text."""
    rec = F.col("rec")
    cols = [F.col(c) for c in keep]
    for key, name, kind in fields:
        cols.append(typed_value(F.variant_get(rec, "$.attributes" + _path(key)[1:], "variant"), kind).alias(name))
    cols.append(object_json(F.variant_get(rec, "$.geometry", "variant")).alias("geometry_data"))
    return records.select(*cols)


def overflow_counts(records: DataFrame, fields: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Per decimal column, how many numbers were nulled because they did not fit."""
    rec = F.col("rec")
    aggs = []
    for key, name, kind in fields:
        if not kind.startswith("decimal"):
            continue
        v = F.variant_get(rec, "$.attributes" + _path(key)[1:], "variant")
        lost = json_type(v).rlike(NUMBER_TYPES_RE) & F.try_variant_get(v, "$", kind).isNull()
        aggs.append(F.count(F.when(lost, 1)).alias(name))
    wide = records.agg(*aggs)
    names = [name for _, name, kind in fields if kind.startswith("decimal")]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) AS (column_name, n_nulled)")


def page_summary(pages: DataFrame) -> DataFrame:
    """Per service: landings, files, error and empty files, records, and whether paging ended."""
    landings = pages.groupBy("service").agg(
        F.count(F.lit(1)).alias("n_landings"), F.count_distinct("file_path").alias("n_files")
    )
    p = parsed_pages(latest_landing(pages)).select(
        "service", "file_path", "page_no",
        F.size(features_array(F.col("doc"))).alias("n"),
        F.coalesce(F.try_variant_get("doc", "$.exceededTransferLimit", "boolean"), F.lit(False)).alias("more"),
    )
    # size(null) is -1: the body is not JSON or has no features array
    p = p.withColumn("is_error", F.col("n") < 0)
    files = p.groupBy("service").agg(
        F.count(F.when(F.col("is_error"), 1)).alias("n_error_files"),
        F.count(F.when(F.col("n") == 0, 1)).alias("n_empty_files"),
        F.sum(F.when(~F.col("is_error"), F.col("n"))).cast("bigint").alias("n_records"),
        F.max_by(
            F.when(~F.col("is_error"), ~F.col("more")),
            F.when(~F.col("is_error"), F.struct("page_no", "file_path")),
        ).alias("complete"),
    )
    return landings.join(files, "service", "left").select(
        "service", "n_landings", "n_files",
        F.coalesce("n_error_files", F.lit(0)).cast("bigint").alias("n_error_files"),
        F.coalesce("n_empty_files", F.lit(0)).cast("bigint").alias("n_empty_files"),
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        "complete",
    )


def duplicate_objects(records: DataFrame, id_key: str = "OBJECTID") -> DataFrame:
    """Object ids found in two or more landed files, with copy counts and attribute agreement."""
    rec = F.col("rec")
    r = records.select(
        "file_path",
        typed_value(F.variant_get(rec, "$.attributes" + _path(id_key)[1:], "variant"), "bigint").alias("object_id"),
        F.coalesce(F.to_json(F.variant_get(rec, "$.attributes", "variant")), F.lit("<missing>")).alias("attrs"),
    ).filter(F.col("object_id").isNotNull())
    g = r.groupBy("object_id").agg(
        F.count_distinct("file_path").alias("n_files"),
        F.count(F.lit(1)).alias("n_copies"),
        (F.count_distinct("attrs") == 1).alias("same_attributes"),
    )
    return g.filter(F.col("n_files") >= 2)


def latest_per_key(rows: DataFrame, key: str, order: str = "fetched_at") -> DataFrame:
    """One row per ``key``: the one with the greatest ``order``.

    Ties are broken by the row's own content, so the result does not depend on
    the order or batching in which rows arrive. ``max_by`` is a partial
    aggregate: a key with very many versions is reduced on each partition
    before the shuffle.
    """
    others = [c for c in rows.columns if c != key]
    tie = F.to_json(F.struct(*[F.col(c) for c in others]))
    picked = rows.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(F.col(order), tie)).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in others])


def city_year_stats(radon: DataFrame) -> DataFrame:
    valid = radon.filter((F.col("valid_test") == "Y") & F.col("final_result").isNotNull())
    return valid.groupBy("city", "test_year").agg(
        F.count(F.lit(1)).alias("n_tests"),
        F.avg("final_result").alias("mean_result"),
        F.min("final_result").alias("min_result"),
        F.max("final_result").alias("max_result"),
    )


def result_quantiles(radon: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile per county from a mergeable quantile sketch.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most ``n / accuracy``, and merges partial sketches across tasks.
    """
    r = radon.filter(F.col("final_result").isNotNull())
    q = r.groupBy("county").agg(
        F.count(F.lit(1)).alias("n_tests"),
        F.percentile_approx("final_result", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("county", "n_tests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def damage_summary(damage: DataFrame) -> DataFrame:
    return damage.groupBy("damaged").agg(
        F.count(F.lit(1)).alias("n_buildings"),
        F.avg(F.col("damage_pct_0m").cast("double")).alias("mean_pct_0m"),
        F.avg(F.col("damage_pct_10m").cast("double")).alias("mean_pct_10m"),
        F.avg(F.col("damage_pct_20m").cast("double")).alias("mean_pct_20m"),
        F.sum(F.col("shape_area").cast("double")).alias("total_area"),
    )
