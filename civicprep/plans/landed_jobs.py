"""Jobs over landed CSV files: typed loads and the analyses built on them.

Loads write their typed table (with column comments) and their rejected-file
list under the output folder, replacing an earlier load, and return the
written rows. Analyses reuse the same parsing lazily, so they read the landed
lines once inside their own plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicprep.operators import exposure
from civicprep.sources import csv_tables
from civicprep.sources import landed_csv as lc
from civicprep.sources.tables import read_table, save_table, with_comments


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_csv")


def _commented(rows: DataFrame, layout: lc.CsvLayout) -> DataFrame:
    """Loaded rows with their columns' comments and the mark of the key column."""
    rows = with_comments(rows, lc.comments_of(layout))
    if layout.key:
        meta = dict(rows.schema[layout.key].metadata, primary_key=True)
        rows = rows.withColumn(layout.key, rows[layout.key].alias(layout.key, metadata=meta))
    return rows


def _load_and_write(spark, data_dir, layout: lc.CsvLayout, out_dir: str | None) -> DataFrame:
    result = lc.load(_lines(spark, data_dir), layout)
    save_table(result.rejected, f"{layout.name}_rejected_files", out_dir, f"Landed files that were rejected: {layout.table_comment}")
    return save_table(_commented(result.rows, layout), layout.name, out_dir, layout.table_comment)


def loaded_rows(spark: SparkSession, data_dir: str, layout: lc.CsvLayout) -> DataFrame:
    """The rows a load would write, with their comments."""
    return _commented(_rows(spark, data_dir, layout), layout)


def life_expectancy_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed tract life expectancy; files with a malformed line are rejected whole."""
    return _load_and_write(spark, data_dir, lc.LIFE_EXPECTANCY, out_dir)


def life_table_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed abridged life tables; files with a malformed line are rejected whole."""
    return _load_and_write(spark, data_dir, lc.LIFE_TABLE, out_dir)


def floodplain_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed block-group floodplain exposure, sentinel codes kept as loaded."""
    return _load_and_write(spark, data_dir, lc.FLOODPLAIN, out_dir)


def neighborhood_needs_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed neighbourhood needs counts, quoted names with commas kept whole."""
    return _load_and_write(spark, data_dir, lc.NEEDS, out_dir)


def _rows(spark, data_dir, layout) -> DataFrame:
    return lc.load(_lines(spark, data_dir), layout).rows


FLOODPLAIN_MEASURES = tuple(name for name, _, _ in lc.FLOODPLAIN.columns if name != "bgrp")


def floodplain_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded floodplain rows with sentinel codes as nulls, naming the columns that held each code.

    The load keeps -99997 and -99999 as numbers, so sums and means over it
    count them as measurements; this view is the one to aggregate.
    """
    return exposure.measured_rows(_rows(spark, data_dir, lc.FLOODPLAIN), FLOODPLAIN_MEASURES,
                                  ["source_file", "line_no", "bgrp"])


def floodplain_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block-group keys held by more than one loaded floodplain row."""
    return exposure.duplicate_keys(_rows(spark, data_dir, lc.FLOODPLAIN), "bgrp")


def county_floodplain_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """People in the 1% and 0.2% floodplains per county."""
    return exposure.county_floodplain_exposure(_rows(spark, data_dir, lc.FLOODPLAIN))


def life_expectancy_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of tract life expectancy within each county."""
    return exposure.life_expectancy_by_county(_rows(spark, data_dir, lc.LIFE_EXPECTANCY))


def needs_totals_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recorded need summed over neighbourhoods, with its category."""
    return exposure.needs_totals(_rows(spark, data_dir, lc.NEEDS), lc.NEED_COLUMNS)


def landed_csv_autoload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every landed CSV file into typed tables, one per distinct header, and describe their columns."""
    return csv_tables.load_all(_lines(spark, data_dir), out_dir).columns.drop("table_id").select(
        "first_file", "position", "column_name", "column_type", "n_rows", "n_values", "n_numbers", "n_distinct")


def landed_file_listing(spark: SparkSession, data_dir: str, pattern: str = ".*") -> DataFrame:
    """Landed files matching a path pattern, with line counts and header."""
    return exposure.file_listing(_lines(spark, data_dir), pattern)


def tract_life_expectancy(spark: SparkSession, data_dir: str, fips: str = "80001",
                          relationship_type: str | None = None) -> DataFrame:
    """One county's tract life expectancy joined to each tract characteristic."""
    return exposure.tract_life_with_geography(
        _rows(spark, data_dir, lc.LIFE_EXPECTANCY), read_table(spark, data_dir, "geo_shapes"), fips, relationship_type
    )


def block_group_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded floodplain block groups with their parent tract's GeoJSON outline."""
    return exposure.block_group_outlines(_rows(spark, data_dir, lc.FLOODPLAIN), read_table(spark, data_dir, "geo_shapes"))


def tract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population, life expectancy and floodplain exposure per tract."""
    return exposure.tract_profile(
        read_table(spark, data_dir, "geo_places"),
        read_table(spark, data_dir, "survey_facts"),
        _rows(spark, data_dir, lc.LIFE_EXPECTANCY),
        _rows(spark, data_dir, lc.FLOODPLAIN),
    )


# ---------------------------------------------------------------------------
# The same results in SQL. A CSV load is a chain of views over landed_csv:
# the picked files, their data lines split into fields, and the rejected files.


def _load_ctes(layout: lc.CsvLayout) -> str:
    n = layout.name
    checks = [f"len(f) = {layout.n_fields}"]
    selects = ["file_path AS source_file", "line_no"]
    for i, (name, typ, _) in enumerate(layout.columns, start=1):
        if typ == "double":
            checks.append(f"(f[{i}] IS NULL OR regexp_full_match(f[{i}], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))")
            selects.append(f"TRY_CAST(f[{i}] AS DOUBLE) AS {name}")
        elif typ in ("int", "bigint"):
            checks.append(f"(f[{i}] IS NULL OR regexp_full_match(f[{i}], '[+-]?[0-9]+'))")
            sql_type = "INTEGER" if typ == "int" else "BIGINT"
            selects.append(f"TRY_CAST(f[{i}] AS {sql_type}) AS {name}")
        else:
            selects.append(f"f[{i}] AS {name}")
    return f"""
{n}_picked AS (
  SELECT file_path, line_no, line FROM landed_csv
  WHERE regexp_full_match(file_path, '{layout.path_pattern}')
), {n}_hdr AS (
  SELECT file_path, MIN(line_no) AS header_no FROM {n}_picked GROUP BY file_path
), {n}_data AS (
  SELECT p.file_path, p.line_no,
         list_transform(
           regexp_extract_all(',' || p.line, ',((?:[^,"]+|"[^"]*"|"[^"]*$)*)', 1),
           lambda x: CASE WHEN regexp_replace(x, '^"(.*)"$', '\\1') IN ('', 'NULL') THEN NULL
                     ELSE regexp_replace(x, '^"(.*)"$', '\\1') END) AS f
  FROM {n}_picked p JOIN {n}_hdr h USING (file_path)
  WHERE p.line_no <> h.header_no AND NOT regexp_full_match(coalesce(p.line, ''), '\\s*')
), {n}_checked AS (
  SELECT *, NOT ({' AND '.join(checks)}) AS bad FROM {n}_data
), {n} AS (
  SELECT {', '.join(selects)} FROM {n}_checked
  WHERE file_path NOT IN (SELECT file_path FROM {n}_checked WHERE bad)
)"""


def _load_sql(layout: lc.CsvLayout) -> str:
    return "WITH " + _load_ctes(layout)


def _needs_totals_sql() -> str:
    parts = [
        f"SELECT '{c}' AS need, '{c.split('_')[0]}' AS category, SUM({c})::BIGINT AS total, "
        f"COUNT(*) FILTER (WHERE {c} > 0) AS n_reporting, COUNT(*) FILTER (WHERE {c} IS NULL) AS n_missing "
        f"FROM neighborhood_needs"
        for c in lc.NEED_COLUMNS
    ]
    return "\nUNION ALL\n".join(parts)


LIFE_EXPECTANCY_ROWS_SQL = _load_sql(lc.LIFE_EXPECTANCY)
LIFE_TABLE_ROWS_SQL = _load_sql(lc.LIFE_TABLE)
FLOODPLAIN_ROWS_SQL = _load_sql(lc.FLOODPLAIN)
NEEDS_ROWS_SQL = _load_sql(lc.NEEDS)

LIFE_EXPECTANCY_LOAD_SQL = LIFE_EXPECTANCY_ROWS_SQL + "\nSELECT * FROM life_expectancy"
LIFE_TABLE_LOAD_SQL = LIFE_TABLE_ROWS_SQL + "\nSELECT * FROM life_table"
FLOODPLAIN_LOAD_SQL = FLOODPLAIN_ROWS_SQL + "\nSELECT * FROM floodplain"
NEIGHBORHOOD_NEEDS_LOAD_SQL = NEEDS_ROWS_SQL + "\nSELECT * FROM neighborhood_needs"

FLOODPLAIN_DUPLICATE_KEYS_SQL = FLOODPLAIN_ROWS_SQL + """
SELECT bgrp, COUNT(*) AS n_rows, COUNT(DISTINCT source_file) AS n_files
FROM floodplain WHERE bgrp IS NOT NULL GROUP BY bgrp HAVING COUNT(*) >= 2"""

COUNTY_FLOODPLAIN_EXPOSURE_SQL = FLOODPLAIN_ROWS_SQL + """
, firsts AS (
  SELECT * FROM floodplain
  QUALIFY row_number() OVER (PARTITION BY bgrp ORDER BY source_file, line_no) = 1
)
SELECT left(bgrp, 5) AS county, COUNT(DISTINCT bgrp) AS n_block_groups,
       SUM(CASE WHEN fp1_pop_c NOT IN (-99997, -99999) THEN fp1_pop_c END) AS fp1_people,
       SUM(CASE WHEN fp02_pop_c NOT IN (-99997, -99999) THEN fp02_pop_c END) AS fp02_people,
       COUNT(*) FILTER (WHERE fp1_pop_c = -99997) AS n_not_calculable,
       COUNT(*) FILTER (WHERE fp1_pop_c = -99999) AS n_no_floodplain
FROM firsts GROUP BY 1"""

LIFE_EXPECTANCY_BY_COUNTY_SQL = LIFE_EXPECTANCY_ROWS_SQL + """
SELECT left(tract_id, 5) AS county, COUNT(DISTINCT tract_id) AS n_tracts, COUNT(*) AS n_rows,
       AVG(life_expectancy) AS mean_life_expectancy, MIN(life_expectancy) AS min_life_expectancy,
       MAX(life_expectancy) AS max_life_expectancy
FROM life_expectancy WHERE life_expectancy IS NOT NULL GROUP BY 1"""

NEEDS_TOTALS_BY_CATEGORY_SQL = NEEDS_ROWS_SQL + "\n" + _needs_totals_sql()

LANDED_FILE_LISTING_SQL = """
SELECT file_path, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE regexp_full_match(coalesce(line, ''), '\\s*')) AS n_blank,
       arg_min(line, line_no) AS first_line
FROM landed_csv GROUP BY file_path"""

TRACT_LIFE_EXPECTANCY_SQL = LIFE_EXPECTANCY_ROWS_SQL + """
SELECT l.*, s.geo_id, s.relationship_type, s.value
FROM life_expectancy l JOIN geo_shapes s ON s.geo_id = 'geoId/' || l.tract_id
WHERE starts_with(l.tract_id, '80001')"""

BLOCK_GROUP_OUTLINES_SQL = FLOODPLAIN_ROWS_SQL + """
SELECT f.source_file, f.line_no, f.bgrp, s.geo_id AS tract_geo_id, f.fp1_pop_c, f.fp02_pop_c, s.value AS outline
FROM floodplain f JOIN geo_shapes s
  ON s.relationship_type = 'coordinates_geojson' AND s.geo_id = 'geoId/' || left(f.bgrp, 11)"""

TRACT_PROFILE_SQL = "WITH " + _load_ctes(lc.LIFE_EXPECTANCY) + ", " + _load_ctes(lc.FLOODPLAIN) + """
, pop AS (
  SELECT geo_id, arg_max(value, (date, value)) AS population, MAX(date) AS population_date
  FROM survey_facts WHERE variable = 'B01003_001E_1YR' AND value IS NOT NULL GROUP BY geo_id
), le AS (
  SELECT tract_id, AVG(life_expectancy) AS life_expectancy FROM life_expectancy GROUP BY tract_id
), firsts AS (
  SELECT * FROM floodplain WHERE length(bgrp) = 12
  QUALIFY row_number() OVER (PARTITION BY bgrp ORDER BY source_file, line_no) = 1
), fp AS (
  SELECT left(bgrp, 11) AS t, SUM(CASE WHEN fp1_pop_c NOT IN (-99997, -99999) THEN fp1_pop_c END) AS fp1_people
  FROM firsts GROUP BY 1
)
SELECT p.geo_id, p.geo_name, pop.population, pop.population_date, le.life_expectancy, fp.fp1_people
FROM geo_places p
LEFT JOIN pop ON pop.geo_id = p.geo_id
LEFT JOIN le ON le.tract_id = substr(p.geo_id, 7)
LEFT JOIN fp ON fp.t = substr(p.geo_id, 7)
WHERE regexp_full_match(p.geo_id, 'geoId/[0-9]{11}')"""


def _measured_sql(columns) -> str:
    nulled = ",\n  ".join(f"CASE WHEN {c} NOT IN (-99997, -99999) THEN {c} END AS {c}" for c in columns)

    def holding(code):
        return "list_filter([" + ", ".join(f"CASE WHEN {c} = {code} THEN '{c}' END" for c in columns) + "], lambda x: x IS NOT NULL)"

    return (f"SELECT source_file, line_no, bgrp,\n  {nulled},\n  {holding(-99997)} AS not_calculable,\n"
            f"  {holding(-99999)} AS no_floodplain\nFROM floodplain")


FLOODPLAIN_MEASURED_SQL = FLOODPLAIN_ROWS_SQL + "\n" + _measured_sql(FLOODPLAIN_MEASURES)
