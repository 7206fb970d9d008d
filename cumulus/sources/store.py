"""A folder of Parquet tables with replace-not-append writes.

Every write either replaces a whole table or, for partitioned tables,
replaces exactly the partitions present in the written frame (dynamic
partition overwrite).  A rerun of a day or season therefore replaces that
partition instead of duplicating it, and because Spark commits a write only
when the job finishes, a stopped job leaves no partial partition behind.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_partitions(spark: SparkSession, most: int = 200):
    """Tasks that write in here keep a file open per partition instead of sorting their rows by partition.

    With more than ``most`` partitions in a task, Spark sorts the remaining rows.
    """
    before = spark.conf.get(_OPEN_FILES, None)
    spark.conf.set(_OPEN_FILES, str(most))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_OPEN_FILES)
        else:
            spark.conf.set(_OPEN_FILES, before)


class TableStore:
    """Tables under one root folder, addressed by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    # writing -----------------------------------------------------------------
    def replace(self, df: DataFrame, name: str, partition_by: str | None = None, gathered: bool = False) -> None:
        """Replace the whole table (``gathered`` as in :meth:`replace_partitions`)."""
        if partition_by and not gathered:
            df = df.hint("rebalance", partition_by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        with unsorted_partitions(df.sparkSession):
            writer.parquet(self.path(name))

    def replace_partitions(self, df: DataFrame, name: str, partition_by: str, gathered: bool = False) -> None:
        """Replace only the partitions that ``df`` contains.

        ``gathered`` says that each task of ``df`` already holds few partitions,
        so its rows are written where they are.
        """
        if not gathered:
            df = df.hint("rebalance", partition_by)
        with unsorted_partitions(df.sparkSession):
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(partition_by).parquet(self.path(name)))

    def append(self, df: DataFrame, name: str, partition_by: str | None = None) -> None:
        if partition_by:
            df = df.hint("rebalance", partition_by)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        with unsorted_partitions(df.sparkSession):
            writer.parquet(self.path(name))

    # reading -----------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self._fs_exists(os.path.join(self.path(name), "_SUCCESS")) or bool(
            self._list_dirs(self.path(name)))

    def read(self, name: str, schema: str) -> DataFrame:
        """The table with its columns as declared, or an empty frame when it was never written."""
        empty = self.spark.createDataFrame([], schema)
        if not self.exists(name):
            return empty
        return self.spark.read.schema(schema).parquet(self.path(name)).select(empty.columns)

    def read_partition(self, name: str, schema: str, column: str, value) -> DataFrame:
        """One partition (pruned at planning time), or an empty frame."""
        from pyspark.sql import functions as F
        return self.read(name, schema).where(F.col(column) == F.lit(value))

    def partition_values(self, name: str, column: str) -> list[str]:
        """Committed partition values, as the text of their folder names."""
        prefix = f"{column}="
        return sorted(d[len(prefix):] for d in self._list_dirs(self.path(name))
                      if d.startswith(prefix))

    # file system ---------------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _fs_exists(self, path: str) -> bool:
        hpath, fs = self._fs(path)
        return bool(fs.exists(hpath))

    def _list_dirs(self, path: str) -> list[str]:
        hpath, fs = self._fs(path)
        if not fs.exists(hpath):
            return []
        return [s.getPath().getName() for s in fs.listStatus(hpath)
                if s.isDirectory() and not s.getPath().getName().startswith(("_", "."))]

    def mark_done(self, marker: str) -> None:
        """Record that a named step finished (an empty marker file)."""
        hpath, fs = self._fs(os.path.join(self.root, "_done", marker))
        fs.create(hpath, True).close()

    def is_done(self, marker: str) -> bool:
        return self._fs_exists(os.path.join(self.root, "_done", marker))
