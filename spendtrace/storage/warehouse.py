"""Warehouse tables that each run overwrites atomically, and views over them.

Each write goes to a new version folder, and the table switches to it only after the write commits.
A rerun therefore never duplicates rows, and a failed run never loses any.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spendtrace.functions.columns import to_sql_literals
from spendtrace.session import run_concurrently
from spendtrace.storage.files import (
    VersionedFolder,
    committing_writer,
    glob_paths,
    qualify_path,
)
from spendtrace.storage.scratch import scratch_folder

RAW = "raw"
ANALYTICS = "analytics"
QUARANTINE = "quarantine"
REPORTS = "reports"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"Not a valid namespace or table name: {name!r}")
    return name


class Relation(NamedTuple):
    """A DataFrame and the SQL identifier that references it in a view definition."""

    rows: DataFrame
    name: str

    @classmethod
    def of_files(cls, df: DataFrame, path: str) -> "Relation":
        """Create a relation for a DataFrame read from a Parquet file or folder."""
        return cls(
            df, f"parquet.`{qualify_path(df.sparkSession, path).replace('`', '``')}`"
        )


class View(NamedTuple):
    """A SELECT statement and a mapping from its table names to relations."""

    query: str
    inputs: Mapping[str, Relation]


class Warehouse(ABC):
    """Base class for storing tables and views, grouped by namespace."""

    def __init__(self, spark: SparkSession, location: str | None):
        self.spark = spark
        self.location = location

    def replace(self, namespace: str, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table, creating its namespace if needed, and return the stored data."""
        folder = self._versions(namespace, table).new()
        committing_writer(df).save(folder)
        stored_df = self.spark.read.schema(df.schema).parquet(folder)
        self._switch(namespace, table, stored_df, folder)
        return stored_df

    def replace_all(
        self, namespace: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Run `replace` on several tables concurrently. Each table commits independently."""
        writes = {
            name: partial(self.replace, namespace, name, tables[name])
            for name in tables
        }
        return run_concurrently(self.spark, writes)

    def read(self, namespace: str, table: str) -> DataFrame:
        """Read the current version of the table."""
        return self.relation(namespace, table).rows

    def expired_folders(self, namespace: str) -> list[str]:
        """List the namespace's version folders older than each table's last two commits."""
        expired = []
        for table_dir in glob_paths(self.spark, f"{self._folder(namespace)}/*"):
            retained = VersionedFolder(self.spark, table_dir).committed()[-2:]
            expired += [
                path
                for path in glob_paths(self.spark, f"{table_dir}/v*")
                if [path] < retained[:1]
            ]
        return expired

    @abstractmethod
    def relation(self, namespace: str, table: str) -> Relation:
        """Return the table as a `Relation` for use as a view input."""

    @abstractmethod
    def exists(self, namespace: str, table: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def publish_view(self, namespace: str, name: str, view: View) -> Relation:
        """Register a query as a SQL view without materializing it."""

    @abstractmethod
    def _folder(self, namespace: str) -> str:
        """Return the root folder for the namespace's tables."""

    @abstractmethod
    def _switch(
        self, namespace: str, table: str, stored_df: DataFrame, folder: str
    ) -> None:
        """Point the table at a committed version folder."""

    def _versions(self, namespace: str, table: str) -> VersionedFolder:
        return VersionedFolder(
            self.spark, f"{self._folder(namespace)}/{_validate_identifier(table)}"
        )


class FolderWarehouse(Warehouse):
    """A warehouse that reads the latest committed version under `<location>/<namespace>/<table>`.

    There is no catalog, so views are session-scoped temporary views named `<namespace>_<view>`.
    """

    def __init__(self, spark: SparkSession, location: str | None):
        if not location:
            raise ValueError("The parquet target needs a location")
        super().__init__(spark, location)
        self._written: dict[str, DataFrame] = {}

    def relation(self, namespace: str, table: str) -> Relation:
        folder = self._versions(namespace, table).current()
        df = (
            self._written[folder]
            if folder in self._written
            else self.spark.read.parquet(folder)
        )
        return Relation.of_files(df, folder)

    def exists(self, namespace: str, table: str) -> bool:
        return bool(self._versions(namespace, table).committed())

    def publish_view(self, namespace: str, name: str, view: View) -> Relation:
        full_name = f"{_validate_identifier(namespace)}_{_validate_identifier(name)}"
        template = re.sub("[{}]", r"\g<0>\g<0>", view.query)
        df = self.spark.sql(
            _prepend_input_ctes(
                template, {table: f"{{{table}}}" for table in view.inputs}
            ),
            **{table: relation.rows for table, relation in view.inputs.items()},
        )
        df.createOrReplaceTempView(full_name)
        return Relation(df, full_name)

    def _folder(self, namespace: str) -> str:
        return f"{self.location}/{_validate_identifier(namespace)}"

    def _switch(
        self, namespace: str, table: str, stored_df: DataFrame, folder: str
    ) -> None:
        # The commit marker already made this version current. Reuse the DataFrame to avoid a
        # schema inference job on read.
        self._written[qualify_path(self.spark, folder)] = stored_df


class CatalogWarehouse(Warehouse):
    """A warehouse with one session catalog database per namespace, under `location` if given.

    Views are permanent and reflect the contents of their tables at query time.
    """

    def relation(self, namespace: str, table: str) -> Relation:
        name = self._name(namespace, table)
        return Relation(self.spark.table(name), name)

    def exists(self, namespace: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(namespace, table))

    def publish_view(self, namespace: str, name: str, view: View) -> Relation:
        self._create(namespace)
        query = _prepend_input_ctes(
            view.query,
            {table: relation.name for table, relation in view.inputs.items()},
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._name(namespace, name)} AS {query}"
        )
        return self.relation(namespace, name)

    def _folder(self, namespace: str) -> str:
        self._create(namespace)
        return self.spark.catalog.getDatabase(namespace).locationUri

    def _switch(
        self, namespace: str, table: str, stored_df: DataFrame, folder: str
    ) -> None:
        name = self._name(namespace, table)
        location_clause = f"LOCATION {to_sql_literals([folder])}"
        if self.exists(namespace, table):
            # Dropping a managed table would delete data files owned by another writer.
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} exists, and is not an external table")
            if self.spark.table(name).dtypes == stored_df.dtypes:
                self.spark.sql(f"ALTER TABLE {name} SET {location_clause}")
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({stored_df.schema.toDDL()}) USING parquet {location_clause}"
        )

    def _create(self, namespace: str) -> None:
        statement = f"CREATE DATABASE IF NOT EXISTS {_validate_identifier(namespace)}"
        if self.location:
            folder = qualify_path(self.spark, f"{self.location}/{namespace}")
            statement += f" LOCATION {to_sql_literals([folder])}"
        self.spark.sql(statement)

    @staticmethod
    def _name(namespace: str, table: str) -> str:
        return f"{_validate_identifier(namespace)}.{_validate_identifier(table)}"


def _prepend_input_ctes(query: str, relation_names: Mapping[str, str]) -> str:
    ctes = ", ".join(
        f"{alias} AS (SELECT * FROM {name})" for alias, name in relation_names.items()
    )
    return f"WITH {ctes}\n{query}"


TARGETS = {"parquet": FolderWarehouse, "catalog": CatalogWarehouse}


def open_warehouse(
    spark: SparkSession, target: str, location: str | None = None
) -> Warehouse:
    """Return the warehouse for a target, raising `ValueError` if the target is unknown."""
    if target not in TARGETS:
        raise ValueError(f"Target {target!r} is not one of {', '.join(TARGETS)}")
    return TARGETS[target](spark, location)


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch space."""
    return FolderWarehouse(spark, scratch_folder(spark, "warehouse"))
