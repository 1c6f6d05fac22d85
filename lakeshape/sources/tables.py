"""Landed Parquet tables: one ``<name>.parquet`` per table below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` landed under ``base``.

    Nothing is selected here: each job names its columns, and Catalyst prunes the
    Parquet scan down to them and pushes its filters into the reader.
    """
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed table ``name`` as a file stream.

    The glob lets a single landed file act as the stream source; later files that
    match are picked up as new micro-batches.
    """
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path + "*")


def spread_scan(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a batch scan by ``key`` into as many parts as the session setting
    ``spark.lakeshape.parsePartitions`` says, so that costly per-row parsing of a table
    landed as few row groups runs in parallel; a later aggregate or dedup on ``key``
    reuses this partitioning. Without the setting the scan stays as it is."""
    parts = df.sparkSession.conf.get("spark.lakeshape.parsePartitions", None)
    return df.repartition(int(parts), key) if parts else df
