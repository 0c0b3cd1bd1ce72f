"""Storm-survey jobs: markup checks, property maps, typed damage points and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.operators import geometry, scoring, storm
from civicprep.operators.replies import model_name
from civicprep.sources.tables import output_path, read_table, save_table


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return storm.with_markup(storm.feature_rows(read_table(spark, data_dir, "storm_files")))


def storm_markup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each damage point whose description is not well-formed markup after repair."""
    return storm.markup_check(_items(spark, data_dir))


def storm_markup_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point's two-column HTML table as a map from cleaned labels to values."""
    return storm.markup_properties(_items(spark, data_dir))


def storm_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed damage points computed lazily (the summaries build on this)."""
    return storm.typed_points(_items(spark, data_dir))


def storm_survey_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land raw documents, parsed features, property maps and typed points as four tables."""
    files = read_table(spark, data_dir, "storm_files")
    raw = save_table(files.select("file_path", "loaded_at", "body"), "storm_raw_documents", out_dir)
    feats = save_table(storm.feature_rows(raw), "storm_features", out_dir)
    items = save_table(storm.with_markup(feats), "storm_property_maps", out_dir)
    return save_table(storm.typed_points(items), "storm_damage_points", out_dir)


def damage_description_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (degree of damage, comments) pairs with their point counts."""
    return storm.description_groups(storm_points(spark, data_dir))


def storm_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return storm.rating_summary(storm_points(spark, data_dir))


def storm_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return storm.event_summary(storm_points(spark, data_dir))


def _replies(spark: SparkSession, model: scoring.Model, out_dir: str | None) -> str:
    """The table of a model's replies."""
    return output_path(spark, f"model_replies/{model_name(model)}", out_dir)


def damage_severity_scores(spark: SparkSession, data_dir: str, model: scoring.Model = scoring.degree_scale_model,
                           out_dir: str | None = None) -> DataFrame:
    """Severity from 0 to 1 per distinct damage description; the model is asked for prompts it never replied to."""
    groups = storm.description_groups(storm_points(spark, data_dir))
    return save_table(scoring.score(groups, _replies(spark, model, out_dir), model), "damage_severity_scores", out_dir)


def damage_severity_by_description(spark: SparkSession, data_dir: str, model: scoring.Model = scoring.degree_scale_model,
                                   out_dir: str | None = None) -> DataFrame:
    """Structural severity from 0 to 1 per distinct degree of damage; the model is asked for descriptions new to it."""
    scores = scoring.score_descriptions(storm_points(spark, data_dir), _replies(spark, model, out_dir), model)
    return save_table(scores, "damage_severity_by_description", out_dir)


def located_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed damage points with their longitude ``px`` and latitude ``py``."""
    is_point = F.try_variant_get("feature", "$.geometry.type", "string") == "Point"
    items = _items(spark, data_dir).withColumns({
        "px": F.when(is_point, F.try_variant_get("feature", "$.geometry.coordinates[0]", "double")),
        "py": F.when(is_point, F.try_variant_get("feature", "$.geometry.coordinates[1]", "double")),
    })
    return storm.typed_points(items, keep=["px", "py"])


def storm_damage_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage points, events, deaths, injuries and strongest rating inside each tract outline."""
    return geometry.damage_by_tract(located_points(spark, data_dir), read_table(spark, data_dir, "geo_shapes"))
