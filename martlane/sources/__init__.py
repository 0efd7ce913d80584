"""Inputs: table folders, landing files, recorded API responses, stored tables."""

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
