"""Link harvest jobs over landed web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicprep.operators import harvest
from civicprep.sources.tables import read_table


def _links(spark: SparkSession, data_dir: str, token: str, extension: str) -> DataFrame:
    return harvest.data_links(read_table(spark, data_dir, "web_pages"), token, extension)


def life_links_harvest(spark: SparkSession, data_dir: str, token: str = "LIFE_EXPECTANCY",
                       extension: str = ".CSV") -> DataFrame:
    """Data-file links made absolute and kept once per URL, in page order."""
    links = _links(spark, data_dir, token, extension)
    return links.orderBy("page_url", "pos").select("link_text", "url", "file_type")


def url_file_names(spark: SparkSession, data_dir: str, token: str = "LIFE_EXPECTANCY",
                   extension: str = ".CSV") -> DataFrame:
    """Landing file name for each harvested link, with a numbered fallback."""
    return harvest.file_names(_links(spark, data_dir, token, extension))
