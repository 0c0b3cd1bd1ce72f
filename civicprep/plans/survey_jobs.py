"""Survey and geography jobs over the landed tables in ``data_dir``.

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
tables registered under their landed names; the test suite runs them in DuckDB
as an independent check of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.operators import geography, names, survey
from civicprep.sources.tables import output_path, read_table, save_table, source_tag


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_facts")


def place_index_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Write the index of place names and return its folder, for many searches with :func:`civicprep.operators.names.search`."""
    path = output_path(spark, f"place_names_{source_tag(data_dir)}", out_dir)
    names.build(read_table(spark, data_dir, "geo_places"), path)
    return path


def place_search(spark: SparkSession, data_dir: str, q: str = "ashford") -> DataFrame:
    """Places whose name contains ``q``, ignoring case, from one pass over all names."""
    return geography.place_search(read_table(spark, data_dir, "geo_places"), q)


PLACE_SEARCH_SQL = """
SELECT geo_id, geo_name, level FROM geo_places
WHERE geo_name IS NOT NULL AND contains(lower(geo_name), lower('ashford'))
"""


def county_facts_extract(spark: SparkSession, data_dir: str, fips: str = "80001", out_dir: str | None = None) -> DataFrame:
    """Copy one county's facts (county, tracts, block groups) into the table ``survey_facts_<fips>``."""
    extract = geography.region_extract(_facts(spark, data_dir), fips)
    return save_table(extract, f"survey_facts_{fips}", out_dir)


COUNTY_FACTS_EXTRACT_SQL = """
SELECT geo_id, variable, variable_name, date, value FROM survey_facts
WHERE starts_with(geo_id, 'geoId/80001') OR starts_with(geo_id, 'censusBlockGroup/80001')
"""


def employment_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employed share of residents aged 16 and over, per place and year end."""
    return survey.employment_rate(_facts(spark, data_dir), read_table(spark, data_dir, "survey_variables"))


EMPLOYMENT_RATE_BY_YEAR_SQL = """
WITH m AS (
  SELECT f.geo_id, f.date, d.variable, f.value
  FROM survey_facts f JOIN survey_variables d ON f.variable_name = d.variable_name
  WHERE d.variable IN ('B23025_001E_1YR', 'B23025_004E_1YR')
), g AS (
  SELECT geo_id, date,
         SUM(CASE WHEN variable = 'B23025_001E_1YR' THEN value END) AS total,
         SUM(CASE WHEN variable = 'B23025_004E_1YR' THEN value END) AS employed
  FROM m GROUP BY geo_id, date
)
SELECT geo_id, date, total, employed,
       CASE WHEN total <> 0 THEN employed / total * 100 END AS pct_employed
FROM g
"""


def race_population_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population per race label, place and year end from the one-year race table."""
    return survey.race_population(_facts(spark, data_dir))


RACE_POPULATION_BY_YEAR_SQL = """
WITH f AS (
  SELECT geo_id, date, value, string_split(variable_name, ' | ') AS parts
  FROM survey_facts
  WHERE starts_with(variable, 'B02001') AND ends_with(variable, '1YR') AND variable_name IS NOT NULL
)
SELECT geo_id, date,
       CASE WHEN position(', ' IN parts[2]) > 0 THEN parts[2][1:position(', ' IN parts[2]) - 1] ELSE parts[2] END AS race,
       SUM(value) AS population
FROM f WHERE len(parts) = 2
GROUP BY ALL
"""


def survey_pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts widened to one summed column per variable code, per place and date."""
    facts = _facts(spark, data_dir)
    # Spark's own search for the codes ends in an error above spark.sql.pivotMaxValues of them
    codes = facts.select("variable").filter("variable is not null").distinct().collect()
    return survey.pivot_wide(facts, labels=[r.variable for r in codes])


def survey_label_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dictionary name split into head, levels and estimate kind."""
    return survey.label_parts(read_table(spark, data_dir, "survey_variables"))


SURVEY_LABEL_PARTS_SQL = """
WITH v AS (
  SELECT variable, variable_name AS name,
         CASE WHEN contains(variable_name, ', ')
              THEN string_split(variable_name, ', ')[-1] END AS estimate
  FROM survey_variables
), b AS (
  SELECT variable, name, estimate,
         CASE WHEN estimate IS NULL THEN name
              ELSE name[1:length(name) - length(estimate) - 2] END AS body
  FROM v
), p AS (SELECT variable, name, estimate, string_split(body, ' | ') AS parts FROM b)
SELECT variable,
       parts[1] AS head,
       CASE WHEN name IS NULL THEN NULL ELSE parts[2:] END AS levels,
       CASE WHEN name IS NULL THEN 0 ELSE len(parts) - 1 END::INTEGER AS depth,
       estimate
FROM p
"""


def survey_fact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by more than one fact row, with how far their values disagree."""
    return survey.fact_duplicates(_facts(spark, data_dir))


SURVEY_FACT_DUPLICATES_SQL = """
SELECT geo_id, variable, date, COUNT(*) AS n_rows, COUNT(DISTINCT value) AS n_values,
       MIN(value) AS min_value, MAX(value) AS max_value
FROM survey_facts GROUP BY geo_id, variable, date HAVING COUNT(*) >= 2
"""


def survey_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's value against the same variable one calendar year earlier."""
    return survey.year_over_year(_facts(spark, data_dir))


SURVEY_YEAR_OVER_YEAR_SQL = """
WITH k AS (
  SELECT geo_id, variable, date, MAX(value) AS value FROM survey_facts
  WHERE geo_id IS NOT NULL AND variable IS NOT NULL AND date IS NOT NULL
  GROUP BY ALL
)
SELECT c.geo_id, c.variable, c.date, c.value, p.value AS prior_value,
       c.value - p.value AS change,
       CASE WHEN p.value <> 0 THEN (c.value - p.value) / p.value * 100 END AS pct_change
FROM k c LEFT JOIN k p
  ON c.geo_id = p.geo_id AND c.variable = p.variable
 AND year(p.date) = year(c.date) - 1 AND month(p.date) = month(c.date) AND day(p.date) = day(c.date)
"""


def block_group_rollup_check(spark: SparkSession, data_dir: str, variable: str = survey.TOTAL_POPULATION) -> DataFrame:
    """Each tract's value against the sum over its block groups, for one variable."""
    return survey.block_group_rollup(_facts(spark, data_dir), variable)


BLOCK_GROUP_ROLLUP_CHECK_SQL = """
WITH k AS (
  SELECT geo_id, date, MAX(value) AS value FROM survey_facts
  WHERE variable = 'B01003_001E_1YR' GROUP BY ALL
), t AS (
  SELECT geo_id AS tract_geo_id, date, value AS tract_value FROM k
  WHERE regexp_full_match(geo_id, 'geoId/[0-9]{11}') AND value IS NOT NULL
), b AS (
  SELECT 'geoId/' || substr(geo_id, 18, 11) AS tract_geo_id, date,
         SUM(value) AS block_group_sum, COUNT(*) AS n_block_groups
  FROM k WHERE regexp_full_match(geo_id, 'censusBlockGroup/[0-9]{12}') AND value IS NOT NULL
  GROUP BY ALL
)
SELECT t.tract_geo_id, t.date, tract_value, block_group_sum, n_block_groups,
       tract_value - block_group_sum AS difference
FROM t JOIN b USING (tract_geo_id, date)
"""


def county_variable_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places, rows and years per variable at each geography level."""
    return survey.variable_coverage(_facts(spark, data_dir))


COUNTY_VARIABLE_COVERAGE_SQL = """
WITH f AS (
  SELECT *, CASE
    WHEN regexp_full_match(geo_id, 'geoId/[0-9]{2}') THEN 'state'
    WHEN regexp_full_match(geo_id, 'geoId/[0-9]{5}') THEN 'county'
    WHEN regexp_full_match(geo_id, 'geoId/[0-9]{11}') THEN 'tract'
    WHEN regexp_full_match(geo_id, 'censusBlockGroup/[0-9]{12}') THEN 'block_group'
    ELSE 'other' END AS level
  FROM survey_facts
)
SELECT level, variable, COUNT(DISTINCT geo_id) AS n_geos, COUNT(*) AS n_rows,
       COUNT(DISTINCT date) AS n_dates, MIN(date) AS first_date, MAX(date) AS last_date
FROM f GROUP BY level, variable
"""


def survey_distinct_geos_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct places reporting each variable (exact for small counts)."""
    return survey.distinct_geos_approx(_facts(spark, data_dir))


def survey_unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact names the variable dictionary does not know."""
    return survey.unmatched_names(_facts(spark, data_dir), read_table(spark, data_dir, "survey_variables"))


SURVEY_UNMATCHED_NAMES_SQL = """
SELECT f.variable, f.variable_name, COUNT(*) AS n_rows,
       (SELECT d.variable FROM survey_variables d WHERE d.variable = f.variable) AS dictionary_variable
FROM survey_facts f
WHERE f.variable_name IS NULL
   OR NOT EXISTS (SELECT 1 FROM survey_variables d WHERE d.variable_name = f.variable_name)
GROUP BY f.variable, f.variable_name
"""


def place_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place with its parent found from the key."""
    return geography.place_hierarchy(read_table(spark, data_dir, "geo_places"))


PLACE_HIERARCHY_SQL = """
WITH c AS (
  SELECT geo_id, level, CASE
    WHEN regexp_full_match(geo_id, 'censusBlockGroup/[0-9]{12}') THEN 'geoId/' || substr(geo_id, 18, 11)
    WHEN regexp_full_match(geo_id, 'geoId/[0-9]{11}') THEN 'geoId/' || substr(geo_id, 7, 5)
    WHEN regexp_full_match(geo_id, 'geoId/[0-9]{5}') THEN 'geoId/' || substr(geo_id, 7, 2)
    END AS parent_geo_id
  FROM geo_places
)
SELECT c.geo_id, c.level, c.parent_geo_id, p.geo_name AS parent_name
FROM c LEFT JOIN geo_places p ON p.geo_id = c.parent_geo_id
"""


def places_without_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties and tracts with no GeoJSON outline."""
    return geography.places_without_outline(
        read_table(spark, data_dir, "geo_places"), read_table(spark, data_dir, "geo_shapes")
    )


PLACES_WITHOUT_OUTLINE_SQL = """
SELECT p.geo_id, p.level,
       (SELECT COUNT(DISTINCT s.relationship_type) FROM geo_shapes s
         WHERE s.geo_id = p.geo_id AND s.relationship_type <> 'coordinates_geojson') AS n_other_types
FROM geo_places p
WHERE regexp_full_match(p.geo_id, 'geoId/([0-9]{5}|[0-9]{11})')
  AND NOT EXISTS (SELECT 1 FROM geo_shapes s
                   WHERE s.geo_id = p.geo_id AND s.relationship_type = 'coordinates_geojson')
"""


def survey_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly survey series without gaps between their known years."""
    return survey.series_filled(_facts(spark, data_dir))


SURVEY_SERIES_FILLED_SQL = """
WITH known AS (
  SELECT geo_id, variable, year(date) AS y, MAX(value) AS v FROM survey_facts
  WHERE value IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), spans AS (SELECT geo_id, variable, MIN(y) AS a, MAX(y) AS b FROM known GROUP BY ALL),
years AS (SELECT geo_id, variable, unnest(generate_series(a, b)) AS year FROM spans),
around AS (
  SELECT s.geo_id, s.variable, s.year, arg_max(k.y, k.y) FILTER (k.y <= s.year) AS y0, arg_max(k.v, k.y) FILTER (k.y <= s.year) AS v0,
         arg_min(k.y, k.y) FILTER (k.y >= s.year) AS y1, arg_min(k.v, k.y) FILTER (k.y >= s.year) AS v1
  FROM years s JOIN known k ON k.geo_id IS NOT DISTINCT FROM s.geo_id AND k.variable IS NOT DISTINCT FROM s.variable GROUP BY ALL
)
SELECT geo_id, variable, year::INTEGER AS year, CASE WHEN y0 = year THEN v0 ELSE v0 + (v1 - v0) * (year - y0) / (y1 - y0) END AS value,
       y0 <> year AS filled
FROM around
"""


def geography_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy the geography tables whole, replacing earlier copies, and report copy sizes."""
    counts = []
    for name in ("geo_places", "geo_shapes"):
        copy = save_table(read_table(spark, data_dir, name), f"snapshot_{name}", out_dir)
        counts.append(copy.groupBy().agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows"))
    return counts[0].unionByName(counts[1])


GEOGRAPHY_SNAPSHOT_SQL = """
SELECT 'geo_places' AS table_name, COUNT(*) AS n_rows FROM geo_places
UNION ALL
SELECT 'geo_shapes' AS table_name, COUNT(*) AS n_rows FROM geo_shapes
"""
