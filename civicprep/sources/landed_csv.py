"""Typed loads of landed CSV files held as raw lines.

The landing table has one row per physical line: ``(file_path, line_no, line)``.
A load picks files by a regular expression over the whole path, skips each
file's first line (the header) and blank lines, splits fields at commas
outside double quotes, removes an enclosing pair of quotes, and reads an empty
field, ``""`` or ``NULL`` as null. A line with the wrong number of fields or a
non-number in a numeric field is malformed, and a file holding any malformed
line contributes no rows at all.

Everything is column expressions plus two aggregations keyed by file (header
line and first malformed line), each partially aggregated before its shuffle,
so one very large file never has to fit into a single task. The rejected-file
list is joined back with a left anti-join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.sources.tables import materialise

# One field: runs of ordinary characters and quoted segments (which may hold
# commas); an unterminated quote runs to the end of the line.
FIELD_RE = r'(?:[^,"]+|"[^"]*"|"[^"]*$)*'
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_RE = r"^[+-]?[0-9]+$"
BLANK_RE = r"^\s*$"

SPARK_TYPES = {"string": "string", "double": "double", "int": "int", "bigint": "bigint"}


@dataclass(frozen=True)
class CsvLayout:
    """Where a family of landed CSV files lives and how its fields are typed."""

    name: str
    path_pattern: str
    columns: tuple[tuple[str, str, str], ...]  # (name, type, comment)
    key: str | None = None
    table_comment: str = ""
    extra: dict = field(default_factory=dict)

    @property
    def n_fields(self) -> int:
        return len(self.columns)


@dataclass
class CsvLoad:
    rows: DataFrame
    rejected: DataFrame


def split_fields(line: Column) -> Column:
    """Fields of a CSV line: split at commas outside quotes, unquoted, nulls applied."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(",(" + FIELD_RE + ")"), 1)

    def clean(x: Column) -> Column:
        v = F.regexp_replace(x, r'^"(.*)"$', "$1")
        return F.when((v == "") | (v == "NULL"), F.lit(None).cast("string")).otherwise(v)

    return F.transform(raw, clean)


def _field_ok(value: Column, typ: str) -> Column:
    if typ == "double":
        return value.isNull() | value.rlike(DECIMAL_RE)
    if typ in ("int", "bigint"):
        return value.isNull() | value.rlike(INTEGER_RE)
    return F.lit(True)


def matching_files(lines: DataFrame, path_pattern: str) -> DataFrame:
    """Lines of files whose whole path matches ``path_pattern`` (case-sensitive)."""
    return lines.filter(F.col("file_path").rlike("^(?:" + path_pattern + ")$"))


def parse_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Data lines of the layout's files with parsed fields and a malformed flag.

    The header is each file's lowest ``line_no``; blank lines are dropped.
    """
    picked = matching_files(lines, layout.path_pattern).select("file_path", "line_no", "line")
    headers = picked.groupBy("file_path").agg(F.min("line_no").alias("header_no"))
    data = (
        picked.join(headers, "file_path")
        .filter((F.col("line_no") != F.col("header_no")) & ~F.coalesce(F.col("line"), F.lit("")).rlike(BLANK_RE))
        .drop("header_no")
        .withColumn("fields", split_fields(F.col("line")))
    )
    ok = F.size("fields") == layout.n_fields
    for i, (_, typ, _) in enumerate(layout.columns):
        ok = ok & _field_ok(F.get(F.col("fields"), i), typ)
    return data.withColumn("malformed", ~ok)


def typed_rows(parsed: DataFrame, layout: CsvLayout) -> DataFrame:
    cols = [F.col("file_path").alias("source_file"), F.col("line_no")]
    for i, (name, typ, _) in enumerate(layout.columns):
        v = F.get(F.col("fields"), i)
        cols.append((v if typ == "string" else v.try_cast(SPARK_TYPES[typ])).alias(name))
    return parsed.select(*cols)


def load(lines: DataFrame, layout: CsvLayout) -> CsvLoad:
    """Typed rows of every well-formed file, and the rejected files with their first bad line.

    The lines are parsed once and stored; both results read the stored fields. They are not
    grouped by file, so one huge file is spread over tasks.
    """
    parsed = materialise(parse_lines(lines, layout).drop("line"))
    rejected = (
        parsed.filter("malformed")
        .groupBy("file_path")
        .agg(F.min("line_no").alias("first_bad_line"))
        .withColumnRenamed("file_path", "source_file")
    )
    good = parsed.join(rejected.select(F.col("source_file").alias("file_path")), "file_path", "left_anti")
    return CsvLoad(rows=typed_rows(good, layout), rejected=rejected)


def comments_of(layout: CsvLayout) -> dict[str, str]:
    out = {"source_file": "Landed file the row was read from.", "line_no": "1-based line number within the file."}
    out.update({name: comment for name, _, comment in layout.columns})
    return out


# Tract life expectancy estimates (one row per census tract).
LIFE_EXPECTANCY = CsvLayout(
    name="life_expectancy",
    path_pattern=r".*_A\.CSV.*",
    columns=(
        ("tract_id", "string", "Census tract id: state, county and tract codes (11 characters)."),
        ("state2kx", "string", "State code (2 characters)."),
        ("cnty2kx", "string", "County code (3 characters)."),
        ("tract2kx", "string", "Tract code (6 characters)."),
        ("life_expectancy", "double", "Life expectancy at birth, e(0)."),
        ("std_error_life_expectancy", "double", "Standard error of e(0)."),
        ("life_table_flag", "int", "Abridged life table flag."),
    ),
    table_comment="Life expectancy at birth per census tract.",
)

# Abridged life tables (one row per tract and age group).
LIFE_TABLE = CsvLayout(
    name="life_table",
    path_pattern=r".*_B\.CSV.*",
    columns=(
        ("tract_id", "string", "Census tract id (11 characters)."),
        ("state2kx", "string", "State code."),
        ("cnty2kx", "string", "County code."),
        ("tract2kx", "string", "Tract code."),
        ("age_group", "string", "Age interval."),
        ("nqx", "double", "Probability of dying in the interval, nq(x)."),
        ("lx", "double", "Number surviving to the start of the interval, l(x)."),
        ("ndx", "double", "Number dying in the interval, nd(x)."),
        ("nlx", "double", "Person-years lived in the interval, nL(x)."),
        ("tx", "double", "Person-years lived beyond the start of the interval, T(x)."),
        ("ex", "double", "Life expectancy at the start of the interval, e(x)."),
        ("se_nqx", "double", "Standard error of nq(x)."),
        ("se_ex", "double", "Standard error of e(x)."),
    ),
    table_comment="Abridged life tables per census tract.",
)

# Block-group floodplain exposure; -99997 means not calculable, -99999 no floodplain or people.
FLOODPLAIN = CsvLayout(
    name="floodplain",
    path_pattern=r".*BG_Floodplain_[0-9]+\.csv",
    columns=(
        ("bgrp", "string", "Census block group id (12 characters)."),
        ("fp1_land_m", "bigint", "Land area in the 1% floodplain, square metres."),
        ("fp1_land_p", "double", "Share of land in the 1% floodplain, percent."),
        ("fp1_imp_m", "bigint", "Impervious area in the 1% floodplain, square metres."),
        ("fp1_imp_p", "double", "Share of impervious area in the 1% floodplain, percent."),
        ("fp1_pop_c", "double", "People in the 1% floodplain."),
        ("fp1_pop_p", "double", "Share of people in the 1% floodplain, percent."),
        ("fp02_land_m", "bigint", "Land area in the 0.2% floodplain, square metres."),
        ("fp02_land_p", "double", "Share of land in the 0.2% floodplain, percent."),
        ("fp02_imp_m", "bigint", "Impervious area in the 0.2% floodplain, square metres."),
        ("fp02_imp_p", "double", "Share of impervious area in the 0.2% floodplain, percent."),
        ("fp02_pop_c", "double", "People in the 0.2% floodplain."),
        ("fp02_pop_p", "double", "Share of people in the 0.2% floodplain, percent."),
    ),
    key="bgrp",
    table_comment="Floodplain exposure per block group; -99997 not calculable, -99999 no floodplain or people.",
)

# Neighbourhood needs summed at source: the name, then sixteen counts, in file order.
NEED_COLUMNS = (
    "hd_assistance_with_temporary_storage_of_household_items",
    "hd_debris_removal",
    "hd_mold_remediation_assistance",
    "hd_significant_housing_damage_needs_home_repair",
    "hd_tarping_and_boarding_assistance",
    "hs_housing_assistance_temporary_shelter_interim_to_long_service",
    "hs_power_outage",
    "hs_shelter",
    "hs_utilities_assistance_deposits_monthly_expenses_for_water_electric_gas_phones",
    "sf_essential_clothing",
    "sf_essential_furniture_and_or_appliances",
    "sf_food_describe_below",
    "sf_household_goods",
    "sf_hygiene_or_toiletries",
    "sf_infant_supplies",
    "sf_supply_drop_needed_resident_cannot_pick_up",
)

NEEDS = CsvLayout(
    name="neighborhood_needs",
    path_pattern=r".*Needs Summary by Neighborhood.*\.csv",
    columns=(("nhd_name", "string", "Neighbourhood name."),)
    + tuple((c, "bigint", f"Count of recorded requests: {c[3:].replace('_', ' ')}.") for c in NEED_COLUMNS),
    table_comment="Needs recorded per neighbourhood, summed at source.",
)
