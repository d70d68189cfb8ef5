"""Parquet table writes with replace semantics.

A whole-table write replaces the folder. A partition write uses dynamic partition
overwrite: only the partitions present in the new data are replaced, atomically per
job commit, so a retried job rewrites exactly what it wrote before.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing was written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever storage its URI names."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isDirectory()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in the folder ``path``, in whatever storage its URI names; none if it is missing."""
    if not is_folder(spark, path):
        return []
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(location) if f.isDirectory())


def write_table(df: DataFrame, path: str, partition_by=()) -> None:
    """Replace the whole table at ``path``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, name)
