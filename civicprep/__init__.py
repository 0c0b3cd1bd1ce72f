"""civicprep: Spark jobs that turn landed civic open data into analysis-ready tables.

Every job is a plain function over DataFrames. Loaders read the landed tables
(raw CSV lines, feature-service replies, GeoJSON files, report words and texts,
web pages, shapefile records) and produce typed tables; analyses join them to
census geography and summarise them. ``civicprep.plans`` holds one entry point
per job, each taking ``(spark, data_dir)``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
