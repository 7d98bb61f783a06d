"""Readers for the parquet tables that stand in for topics and logs.

Each table lives as ``<folder>/<name>.parquet``.  The declared schema is
applied at the scan, so Catalyst prunes unused columns and pushes filters
into the parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.sources.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one named table as a stream of files with its declared schema.

    The folder may hold many tables, so only files named like the table are
    picked up, and all files of a folder named like it; new files that appear
    later arrive as new micro-batches.
    """
    spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(folder)  # fails if there is no such folder
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(folder, f"{name}*"))
