"""Catalog tables with atomic, idempotent batch writes."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow.schemas import as_struct
from tillflow.storage import catalog
from tillflow.storage.batch import Batch
from tillflow.storage.batch_files import SNAPSHOT_PREFIX, BatchFiles
from tillflow.storage.description import (
    TableMetadata,
    write_table_metadata,
    read_table_metadata,
)


class Table(Protocol):
    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append ``df``, unless ``batch`` is already committed."""

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``. A failure leaves the old data intact."""


def open_table(spark: SparkSession, name: str, schema: StructType | str) -> Table:
    """Open a table in the session's table format, creating it if it does not exist."""
    table_cls = DeltaLakeTable if catalog.uses_delta(spark) else ParquetTable
    return table_cls(spark, name, schema)


def replace_table(name: str, df: DataFrame) -> None:
    """Atomically overwrite a table with ``df``, so readers never see a partial write."""
    open_table(df.sparkSession, name, df.schema).replace(df)


class DeltaLakeTable:
    """A ``Table`` that relies on Delta Lake transactions for atomicity and idempotency."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType | str):
        self.name = name
        catalog.create_if_missing(spark, name, as_struct(schema))

    def append(self, df: DataFrame, batch: Batch) -> None:
        txn_options = {"txnAppId": batch.writer, "txnVersion": batch.number}
        df.write.saveAsTable(self.name, mode="append", mergeSchema=True, **txn_options)

    def replace(self, df: DataFrame) -> None:
        df.write.saveAsTable(self.name, mode="overwrite", overwriteSchema=True)


class ParquetTable(BatchFiles):
    """A ``Table`` backed by ``BatchFiles``, whose catalog entry points to the latest snapshot.

    Unlike a table written by Spark's streaming file sink, it supports existing historical data,
    writes from multiple queries and replays. Opening it with a wider schema adds the new columns;
    existing files are not rewritten and return null for those columns.
    """

    def __init__(self, spark: SparkSession, name: str, schema: StructType | str):
        super().__init__(spark, catalog.default_folder(spark, name).path, schema)
        self.name = name
        if spark.catalog.tableExists(name):
            self._check_location()
        else:
            metadata = read_table_metadata(self._folder) or TableMetadata(self.schema)
            path = self._folder.make(self._snapshot())
            options = {"recursiveFileLookup": "true"}
            spark.catalog.createTable(name, path, "parquet", metadata.schema, **options)
        self._add_new_columns()
        write_table_metadata(self._folder, TableMetadata(self.schema))

    def _announce(self, path: str) -> None:
        catalog.set_location(self.spark, self.name, path)

    def _check_location(self) -> None:
        """Reject an incompatible table, and finish an overwrite whose catalog update failed."""
        catalog_path = catalog.table_folder(self.spark, self.name).path
        if not catalog_path.startswith(self._folder / SNAPSHOT_PREFIX):
            raise ValueError(
                f"{self.name} was made by another kind of writer; choose another name"
            )
        if catalog_path != self._folder / self._snapshot():
            self._announce(self._folder / self._snapshot())

    def _add_new_columns(self) -> None:
        existing_schema = self.spark.table(self.name).schema
        existing_names = {name.lower() for name in existing_schema.names}
        added = [
            field for field in self.schema if field.name.lower() not in existing_names
        ]
        if added:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(added).toDDL()})"
            )
        self.schema = StructType(existing_schema.fields + added)
