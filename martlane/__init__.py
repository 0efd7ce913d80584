"""martlane: Spark-native batch marts for store sales and podcast episodes.

Two flows are built as plain functions from DataFrames to DataFrames:

* sales: landing workbooks are decoded on executors, appended to one fact
  table, rolled up by month, product line and brand, and merged into marts;
* podcasts: recorded API responses are parsed into show and episode
  snapshots, and episodes whose title names a company phrase are merged into
  a mentions table.

Stored tables are external Parquet directories with numbered versions, so a
failed overwrite or merge leaves the previous version readable.
"""

__all__ = ["schemas", "session"]
