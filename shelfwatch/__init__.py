"""shelfwatch: rank the items and categories that stay on weekly lists, on Spark.

The worked example is books and genres. Fetched web pages become nested Bronze
snapshot elements, Bronze becomes a deduplicated book dimension and a weekly
appearance fact table (Silver), and Silver is ranked over trailing ISO weeks
and published as Gold runs.

Layout:

- ``functions``: column expressions (ISO weeks, URLs, text parsing).
- ``sources``: table readers and writers (Parquet, JSON snapshots, CSV, JDBC,
  catalog registration).
- ``operators``: ``DataFrame -> DataFrame`` steps (windows, rankings, Silver and
  Gold checks, HTML extraction, the model stage).
- ``plans``: jobs that read a folder of tables, take parameters and write.
- ``streaming``: Structured Streaming jobs over landing snapshot files.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
