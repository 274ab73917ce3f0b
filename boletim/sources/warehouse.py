"""Where relations are published: namespaces, tables and views.

Each version of a table is written as Parquet to a folder of its own, and the
session catalog is pointed at it once it is complete.  Readers of the version
before go on undisturbed, and a stop midway leaves the old table in place.
Superseded folders stay until the warehouse's owner clears them.  The root defaults to the session's
``spark.sql.warehouse.dir``, which a cluster points at shared storage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def schema_name(layer: str | None, target: str, env: str, raw_namespace: str = "raw") -> str:
    """Destination namespace of a model from its layer and the environment.

    Marts always land in ``marts``; in production other layers are prefixed
    with the target name; outside production staging and intermediate models
    use their own layer name, unnamed layers the raw namespace.
    """
    name = (layer or "").strip().lower()
    if name == "marts":
        return "marts"
    if env.strip().lower() == "prod":
        return target if not name else f"{target}_{name}"
    if name in ("staging", "intermediate"):
        return name
    if not name:
        return raw_namespace
    return f"{target}_{name}"


class Warehouse:
    """Namespaces of tables and views in the session catalog, stored under one root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")

    def location(self, namespace: str, name: str) -> str:
        return f"{self.root}/{namespace}.db/{name}"

    def ensure_namespace(self, namespace: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")

    def replace_table(self, df: DataFrame, namespace: str, name: str) -> DataFrame:
        """Write ``df`` in full as a new version of ``namespace.name`` and return that version."""
        self.ensure_namespace(namespace)
        path = f"{self.location(namespace, name)}/{uuid4().hex}"
        df.write.parquet(path)
        written = self.spark.read.schema(df.schema).parquet(path)
        table = f"`{namespace}`.`{name}`"
        if self.exists(namespace, name) and self.table(namespace, name).dtypes == written.dtypes:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.catalog.createTable(f"{namespace}.{name}", path=path, source="parquet", schema=written.schema)
        self.spark.catalog.refreshTable(f"{namespace}.{name}")
        return written

    def replace_view(self, namespace: str, name: str, select_sql: str) -> DataFrame:
        """Publish an always-current view defined by a SELECT over catalog tables."""
        self.ensure_namespace(namespace)
        self.spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {select_sql}")
        return self.table(namespace, name)

    def table(self, namespace: str, name: str) -> DataFrame:
        return self.spark.table(f"`{namespace}`.`{name}`")

    def exists(self, namespace: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{namespace}.{name}")
