"""Readers for the raw source tables.

Each source lives at ``<folder>/<name>.parquet`` and is read with its
declared schema, which keeps Parquet column pruning and filter pushdown in
place for every job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cumulus.sources.schemas import SOURCES


def source_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SOURCES[name]).parquet(source_path(folder, name))


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None):
    """Open a Parquet folder (or a single Parquet file) as a file stream.

    The file stream source watches folders; a single file is watched through
    its folder with a name filter, so new files beside it are not picked up.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
