"""A stored table of many pieces, of which each update replaces some.

An update writes its rows to a new folder and then a new list of the folders
that make up the table.  Spark marks a complete list when it has written it, and
only the newest complete one counts: readers see the table before an update or
after it, a stop at any point leaves the table as it was, and results that were
read from an earlier version stay readable.  Superseded folders stay until the
owner clears them.  One writer at a time may update a table.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


class Piece(NamedTuple):
    part: str  # which part of the table its rows belong to, for instance a month
    source: str  # what they came from, for instance an increment
    folder: str


class PieceTable:
    """Reads and updates one such table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _names(self, folder: str) -> list[str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return sorted(status.getPath().getName() for status in files.listStatus(path)) if files.exists(path) else []

    def pieces(self) -> list[Piece]:
        """The pieces of the newest complete version; none before the first update."""
        lists = f"{self.root}/versions"
        for version in reversed(self._names(lists)):
            if "_SUCCESS" in self._names(f"{lists}/{version}"):
                return [Piece(*row) for row in self.spark.read.parquet(f"{lists}/{version}").select(*Piece._fields).collect()]
        return []

    def read(self, schema: StructType, wanted: Callable[[Piece], bool] = lambda piece: True) -> DataFrame:
        """The rows of the wanted pieces."""
        folders = [piece.folder for piece in self.pieces() if wanted(piece)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def update(self, rows: DataFrame, part: Column, source: str, replaced: Callable[[Piece], bool]) -> None:
        """Add ``rows``, dealt into parts by a short text, in the place of the ``replaced`` pieces."""
        folder = f"{self.root}/rows/{uuid4().hex}"
        # Rows of a part come together, in as many files as their size asks for.
        rows.withColumn("__part", part).hint("rebalance", "__part").write.partitionBy("__part").parquet(folder)
        added = [Piece(name.split("=", 1)[1], source, f"{folder}/{name}") for name in self._names(folder) if name.startswith("__part=")]
        kept = [piece for piece in self.pieces() if not replaced(piece)]
        lists = f"{self.root}/versions"
        number = int((self._names(lists) or ["0"])[-1]) + 1
        table = self.spark.createDataFrame([*kept, *added], "part string, source string, folder string")
        table.coalesce(1).write.parquet(f"{lists}/{number:010d}")
