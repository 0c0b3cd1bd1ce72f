"""Typed tables from landed CSV files that nobody has described.

Files with equal headers form one table. The types of its columns follow from all of their
values: whole numbers, decimal numbers or text. Codes with leading zeros stay text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.sources import versions
from civicprep.sources.landed_csv import BLANK_RE, split_fields
from civicprep.sources.tables import materialise, output_path, save_table

#: A number without leading zeros. Longer ones than MAX_DIGITS are taken for codes, as a double can't hold them exactly.
NUMBER_RE = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"
MAX_DIGITS = 15


@dataclass
class Described:
    """What a load found: ``columns`` of all tables, and the lines ``set_aside`` for their number of fields."""

    columns: DataFrame
    set_aside: DataFrame


def _is_number(value: Column) -> Column:
    return value.rlike(NUMBER_RE) & (F.length(F.regexp_replace(value, "[^0-9]", "")) <= MAX_DIGITS)


def parsed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``headers`` (``table_id, file_path, header_no, header``) per file, and the data lines with their ``fields``.

    A file's header is its first line, even if blank. ``table_id`` is the same for equal headers, now and in later loads.
    """
    first = lines.groupBy("file_path").agg(F.min(F.struct("line_no", "line")).alias("first"))
    header = split_fields(F.coalesce("first.line", F.lit("")))
    headers = first.select("file_path", F.col("first.line_no").alias("header_no"), header.alias("header"))
    headers = materialise(headers.withColumn("table_id", F.sha2(F.to_json("header", {"ignoreNullFields": "false"}), 256)))
    files = headers.select("file_path", "header_no", "table_id", F.size("header").alias("width"))
    data = lines.join(files, "file_path").filter((F.col("line_no") > F.col("header_no")) & ~F.coalesce("line", F.lit("")).rlike(BLANK_RE))
    return headers, data.select("table_id", "file_path", "line_no", "width", split_fields(F.col("line")).alias("fields"))


def described(headers: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per table and column, with its type and counts, also for tables without rows.

    Equal values are counted together before anything is counted per column, so one
    column of a huge table isn't the work of one task.
    """
    columns = headers.groupBy("table_id", "header").agg(F.min("file_path").alias("first_file"))
    columns = columns.select("table_id", "first_file", F.posexplode("header").alias("at", "column_name"))
    values = rows.select("table_id", F.posexplode("fields").alias("at", "value")).groupBy("table_id", "at", "value").agg(F.count("*").alias("n"))
    value = F.col("value")
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    counts = values.groupBy("table_id", "at").agg(
        F.sum("n").alias("n_rows"),
        count(value.isNotNull()).alias("n_values"),
        count(_is_number(value)).alias("n_numbers"),
        count(_is_number(value) & ~value.contains(".")).alias("n_whole"),
        F.count("value").alias("n_distinct"),
    )
    found = columns.join(counts, ["table_id", "at"], "left").fillna(0, ["n_rows", "n_values", "n_numbers", "n_whole", "n_distinct"])
    kind = F.when(F.col("n_values") == 0, "string").when(F.expr("n_whole = n_values"), "bigint").when(F.expr("n_numbers = n_values"), "double")
    return found.select("table_id", "first_file", (F.col("at") + 1).alias("position"), "column_name", kind.otherwise("string").alias("column_type"),
                        "n_rows", "n_values", "n_numbers", "n_distinct")


def column_names(header: list[str | None]) -> list[str]:
    """Names for a table's columns: the header's fields, made different from each other where they differ in case at most."""
    names, taken = [], {"source_file", "line_no"}
    for position, field in enumerate(header, 1):
        name = base = field or f"column_{position}"
        while name.lower() in taken:
            name = base = f"{base}_{position}"
        taken.add(name.lower())
        names.append(name)
    return names


def load_all(lines: DataFrame, out_dir: str | None = None) -> Described:
    """Write one typed table per distinct header, and describe the columns of all.

    ``lines`` has ``file_path, line_no, line``. The tables are ``landed_tables/<table_id>``, each replacing an
    earlier load of the same header, with the file and line number of every row. ``landed_tables_columns`` says which table is
    which. Data lines with more or fewer fields than their header are listed in ``landed_tables_set_aside``.

    The lines are parsed once and stored by table. There is one write per distinct header, whatever the number of files.
    """
    spark = lines.sparkSession
    headers, data = parsed_lines(lines)
    staged = output_path(spark, "landed_tables_lines", out_dir)
    part = versions.write_part(data, staged, "table_id")
    versions.commit(spark, staged, versions.Version(parts=(part,), comment="Fields of landed CSV lines, by table."))
    # with a schema given, ids are never taken for numbers, and no lines at all are no error
    stored = spark.read.schema(data.schema).parquet(f"{staged}/data/{part}")
    fits = F.size("fields") == F.col("width")
    set_aside = stored.filter(~fits).select("file_path", "line_no", F.size("fields").alias("n_fields"), F.col("width").alias("n_expected"))
    set_aside = save_table(set_aside, "landed_tables_set_aside", out_dir, "Landed CSV lines with more or fewer fields than their header.")
    rows = stored.filter(fits)
    columns = save_table(described(headers, rows), "landed_tables_columns", out_dir, "Columns of the tables made from landed CSV files.")
    tables = {}
    for c in columns.orderBy("table_id", "position").collect():
        tables.setdefault(c.table_id, []).append(c)
    for table_id, fields in tables.items():
        names = column_names([c.column_name for c in fields])
        typed = [F.get("fields", c.position - 1).try_cast(c.column_type).alias(name) for c, name in zip(fields, names)]
        table = rows.filter(F.col("table_id") == table_id).select(F.col("file_path").alias("source_file"), "line_no", *typed)
        save_table(table, f"landed_tables/{table_id}", out_dir, f"Landed CSV files with the header of {fields[0].first_file}.")
    return Described(columns, set_aside)
