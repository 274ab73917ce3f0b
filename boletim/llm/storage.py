"""Intermediate tables in the shared checkpoint folder.

An operator that uses a result twice, or that loops, writes it here instead of
caching it: executors can be lost at any time, and a written table survives
them.  Each table gets a new folder, and only folders made here are removed.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from boletim.session import checkpoint_root


class Intermediates:
    """Tables that one run of an operator writes, reads again and drops."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/{purpose}-{uuid4().hex}"
        self.written = 0

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the table read from there."""
        path = f"{self.folder}/{self.written:04d}-{uuid4().hex}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.written += 1
        table._intermediate_path = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables written by this object that nothing needs any more."""
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(table._intermediate_path)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
