"""A warehouse schema of Parquet tables in a shared folder.

Jobs that must create, replace or merge into a named table do it
through this class, which only names tables and issues standard Spark SQL and
DataFrame writes; Spark's catalog keeps the table definitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators.shaping import latest_per_key


class Lakehouse:
    """Tables of one schema (database) whose files live below ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: str = "dbo") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{self.root}'")

    def name(self, table: str) -> str:
        return f"`{self.schema}`.`{table}`"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.schema}.{table}")

    def create_if_absent(self, table: str, columns_ddl: str, partitioned_by: str | None = None) -> None:
        """``CREATE TABLE IF NOT EXISTS``: an existing table and its rows are left alone."""
        part = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns_ddl}) USING parquet{part} "
            f"LOCATION '{self.path(table)}'"
        )

    def read(self, table: str) -> DataFrame:
        """The table as it is now, with what other sessions (streams have their own) wrote to it."""
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def replace(self, df: DataFrame, table: str) -> None:
        """Full refresh: the table afterwards holds exactly ``df``, which may read the table.

        The rows go to a folder of their own, and the table is pointed at it once
        they are all written: a write that fails leaves the table as it was. Earlier
        folders stay for readers still at work on them; remove them on a schedule.
        """
        self.replace_all({table: df})

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables together: none is touched before the rows of all are written."""
        folders = {table: f"{self.path(table)}/{uuid.uuid4().hex}" for table in tables}
        for table, df in tables.items():
            df.write.mode("errorifexists").parquet(folders[table])
        for table, folder in folders.items():
            self._point(table, folder)

    def _point(self, table: str, folder: str) -> None:
        if self.exists(table):
            if self.read(table).schema == self.spark.read.parquet(folder).schema:
                self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
                return
            self.spark.sql(f"DROP TABLE {self.name(table)}")  # an external table: its files stay
        self.spark.catalog.createTable(f"{self.schema}.{table}", path=folder, source="parquet")

    def publish(self, table: str) -> None:
        """Let ``table`` be found by its name alone, as a view in the current schema that later sessions have too."""
        self.spark.sql(f"CREATE OR REPLACE VIEW `{table}` AS SELECT * FROM {self.name(table)}")

    def set_properties(self, table: str, properties: dict[str, str]) -> None:
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ({pairs})")

    def properties(self, table: str) -> DataFrame:
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}")

    def merge_latest(self, updates: DataFrame, table: str, keys: list[str], order: list[str]) -> None:
        """Upsert: per key, keep the greatest row by ``order`` among the table's
        current rows and ``updates``; on a tie the existing row stays, so merging
        the same rows twice changes nothing.
        """
        cols = updates.columns
        candidates = updates.withColumn("_existing", F.lit(0))
        if self.exists(table):
            current = self.read(table).select(*cols).withColumn("_existing", F.lit(1))
            candidates = current.unionByName(candidates)
        self.replace(latest_per_key(candidates, keys, [*order, "_existing"]).select(*cols), table)

    def scratch(self, label: str) -> str:
        """A fresh folder name below the schema's folder for files a job lands."""
        return f"{self.root}/_work/{label}-{uuid.uuid4().hex}"
