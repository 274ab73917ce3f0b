"""Session helpers: the shared checkpoint folder, lineage cuts and lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

#: Largest table, in bytes of memory, that is copied whole to every executor.
LOOKUP_BYTES = 192 * 2**20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, incremental state and lineage cuts live under it, so
    they survive the loss of any executor.  The setting is read from the
    session; it must be set (on a cluster it points at shared storage).
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and continue from it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def lookup(df: DataFrame) -> DataFrame | None:
    """``df`` stored and marked for a broadcast join, or None if it is too large to be copied to every executor.

    Its size is measured, not estimated; no more rows are stored than may be copied.
    """
    width = 40 + sum(48 if isinstance(field.dataType, (StringType, BinaryType)) else 8 for field in df.schema)
    most = LOOKUP_BYTES // width
    stored = cut_lineage(df.limit(most + 1))
    return F.broadcast(stored) if stored.count() <= most else None
