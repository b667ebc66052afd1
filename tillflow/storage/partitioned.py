"""Partitioned Parquet tables whose writes touch only the affected partitions.

    sale_date=2025-03-03/batch-<writer>-<number>/part-*.parquet

As in Spark's dynamic partition overwrite, output is staged and its folders are then moved into
place. Unlike Spark's version, the write is crash-safe: a single rename of the staged output
commits it, and the next writer to open the table completes any pending moves.

Replaced data is deleted if this process wrote it. Otherwise it is archived in ``_replaced``.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from tillflow.functions.times import HOUR_MICROS
from tillflow.operators.joins import semi_join
from tillflow.schemas import as_struct
from tillflow.session import default_settings
from tillflow.storage import catalog
from tillflow.storage.batch import Batch
from tillflow.storage.description import (
    TableMetadata,
    PartitionSpec,
    write_table_metadata,
    read_table_metadata,
)
from tillflow.storage.folder import Folder
from tillflow.storage.scratch import write_files

# Session config keys for partition granularity. The values are fixed when a table is created.
PARTITION_HOURS_CONF_KEY = "spark.tillflow.partition.hours"
KEY_DIGITS_CONF_KEY = "spark.tillflow.partition.keyDigits"
MAX_KEY_RANGE_PARTITIONS = 4096

# Summary tables have far fewer rows than invoice tables, so their partitions span more time.
SUMMARY_PERIODS_PER_PARTITION = 14

HIDDEN_PARTITION_COLUMN = "_partition"

# ``amend`` compacts files below this size with the new rows, so small files do not accumulate.
SMALL_FILE_BYTES = 1 << 20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STAGED = "_staged"
_STORED = "_stored"
_REPLACED = "_replaced"
_REPLACES = "_replaces"

# Discover partitions from the file system, so they need not be registered in the catalog.
_PARTITION_DISCOVERY_CONF = {"spark.sql.hive.manageFilesourcePartitions": "false"}

# Keep input splits small: each task sorts the rows it copies, which take about 10x their file size.
_COPY_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


def partition_by_column(name: str) -> PartitionSpec:
    """Partition by a date or integer column that is visible to readers."""
    return PartitionSpec(name, name)


def partition_by_time(
    spark: SparkSession, micros: str, periods: int = 1
) -> PartitionSpec:
    """Partition by epoch microseconds, in buckets of ``periods`` periods (days by default)."""
    bucket_micros = (
        periods * int(spark.conf.get(PARTITION_HOURS_CONF_KEY, "24")) * HOUR_MICROS
    )
    return PartitionSpec(HIDDEN_PARTITION_COLUMN, f"({micros}) div {bucket_micros}")


def partition_by_key_range(spark: SparkSession, key: str) -> PartitionSpec:
    """Partition by key prefix, dropping the last digits (default 4) to colocate sequential keys.

    Prefixes are hashed into a bounded number of partitions in case the keys are not sequential.
    """
    digits = int(spark.conf.get(KEY_DIGITS_CONF_KEY, "4"))
    prefix = f"left({key}, length({key}) - {digits})"
    return PartitionSpec(
        HIDDEN_PARTITION_COLUMN, f"pmod(hash({prefix}), {MAX_KEY_RANGE_PARTITIONS})"
    )


class _PartialRewrite(NamedTuple):
    """The partitions and files targeted by a file-level rewrite, and the rows to insert."""

    partitions: Iterable[str]
    files: Iterable[str]
    added: DataFrame


class PartitionedTable:
    """A partitioned table with atomic, idempotent batch writes.

    Appends may run concurrently with each other and with at most one rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType | str,
        partitioning: PartitionSpec,
    ):
        self.spark = spark
        self.name = name
        self.schema = as_struct(schema).toNullable()
        self._folder = catalog.default_folder(spark, name)
        metadata = read_table_metadata(self._folder)
        is_registered = spark.catalog.tableExists(name)
        if not (metadata and metadata.partitioning) and (
            is_registered or self._folder.names()
        ):
            raise ValueError(
                f"{name} was made by another kind of writer; choose another name"
            )
        self._description = metadata or TableMetadata(self.schema, partitioning)
        self._column, self._partition_sql = self._description.partitioning
        write_table_metadata(self._folder, self._description)
        if not is_registered:
            self._register()
        for label in self._folder.names(_STAGED):
            self._move_into_place(label)

    @staticmethod
    def existing(spark: SparkSession, name: str) -> "PartitionedTable":
        """Open a table from its stored metadata, even if it is no longer in the catalog."""
        metadata = read_table_metadata(catalog.default_folder(spark, name))
        if not metadata:
            raise LookupError(f"there is no table {name}")
        return PartitionedTable(spark, name, *metadata)

    @property
    def is_new(self) -> bool:
        """True if no batch has been committed yet."""
        return not self._folder.names(_STORED)

    def has(self, batch: Batch) -> bool:
        """Return whether ``batch``, or a later batch from the same writer, has been committed."""
        commits = map(Batch.from_label, self._folder.names(_STORED))
        return any(
            commit.writer == batch.writer and commit >= batch for commit in commits
        )

    def partitions(self) -> list[str]:
        return [name.partition("=")[2] for name in self._folder.names()]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        values_df = rows.selectExpr(
            f"nvl(string({self._partition_sql}), '{_NULL_PARTITION}')"
        )
        return sorted(row[0] for row in values_df.distinct().collect())

    def read(self) -> DataFrame:
        """Read the whole table. The DataFrame is valid until one of its partitions is rewritten."""
        return read_partitioned(self.spark, self._folder, self._description)

    def read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        return self._scan(self._batch_folders(partitions))

    def read_with_files(self, partitions: Iterable[str]) -> DataFrame:
        """Like ``read_partitions``, but add each row's source file path as ``_file``."""
        return self._scan(
            self._batch_folders(partitions), "_metadata.file_path AS _file"
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, whose columns must determine the partition."""
        partitions = [] if self.is_new else self.partitions_of(keys_df)
        return semi_join(self.read_partitions(partitions), keys_df)

    def append(self, rows: DataFrame, batch: Batch) -> None:
        """Append ``rows``, unless ``batch`` is already committed."""
        self.rewrite([], lambda _: rows, batch)

    def rewrite(
        self,
        partitions: Iterable[str] | _PartialRewrite,
        transform: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite ``partitions`` with ``transform(df)``, unless ``batch`` is already committed.

        Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        """
        batch = batch or Batch(uuid4().hex)
        if self._folder.exists(f"{_STAGED}/{batch.label}"):
            self._move_into_place(batch.label)
        if self.has(batch):
            return
        if isinstance(partitions, _PartialRewrite):
            self._amend(partitions, transform, batch)
            return
        old_paths = self._batch_folders(partitions)
        df = self._placed(transform(self._scan(old_paths)))
        self._replace(
            old_paths, df.hint("rebalance", self._column) if rebalance else df, batch
        )

    def amend(
        self,
        partitions: Iterable[str],
        files: Iterable[str],
        update: Callable[[DataFrame], DataFrame],
        inserts_df: DataFrame,
        batch: Batch,
    ) -> None:
        """Update rows in ``files`` and add ``inserts_df``, unless ``batch`` is already committed.

        ``files`` are paths from ``read_with_files(partitions)``, and ``update`` must leave rows
        from any other file unchanged. Large files are rewritten only if listed in ``files``, and
        are not rebalanced. Small files in ``partitions`` are compacted with the inserted rows.
        """
        self.rewrite(_PartialRewrite(partitions, files, inserts_df), update, batch)

    def set_aside(self) -> list[str]:
        """List the archive folders of replaced data from earlier runs, which await cleanup."""
        return [
            self._folder / f"{_REPLACED}/{name}"
            for name in self._folder.names(_REPLACED)
        ]

    def _amend(self, scope: _PartialRewrite, update: Callable, batch: Batch) -> None:
        partitions, files, inserts_df = scope
        listing = {
            folder: self._folder.sizes(folder)
            for folder in self._batch_folders(partitions)
        }
        small = {
            f
            for sizes in listing.values()
            for f in sizes
            if sizes[f] < SMALL_FILE_BYTES
        }
        large = {"/".join(unquote(uri).split("/")[-3:]) for uri in files} - small
        old_paths, stale = [], small | large
        for folder, sizes in listing.items():
            old_paths += (
                [folder]
                if stale.issuperset(sizes)
                else sorted(stale.intersection(sizes))
            )

        def apply_update(paths: set[str]) -> DataFrame:
            return self._placed(update(self._scan(sorted(paths))))

        df = (
            apply_update(small)
            .union(self._placed(inserts_df))
            .hint("rebalance", self._column)
        )
        with default_settings(self.spark, _COPY_CONF if large else {}):
            self._replace(old_paths, df.union(apply_update(large)), batch)

    def _placed(self, rows: DataFrame) -> DataFrame:
        typed_df = rows.selectExpr(*map(_cast_to_declared_type, self.schema))
        return typed_df.withColumn(self._column, F.expr(self._partition_sql))

    def _replace(self, old_paths: list[str], rows: DataFrame, batch: Batch) -> None:
        """Replace the batch folders and files in ``old_paths`` with ``rows``."""
        with self._folder.draft() as temp_dir:
            write_files(rows, self._folder / temp_dir, partitionBy=self._column)
            if not all(map(self._folder.exists, old_paths)):
                raise RuntimeError(
                    f"{self.name} was rewritten by another writer meanwhile"
                )
            self._folder.write_text(f"{temp_dir}/{_REPLACES}", "\n".join(old_paths))
            self._folder.make(_STAGED)
            self._folder.move(temp_dir, f"{_STAGED}/{batch.label}")
        self._move_into_place(batch.label)

    def _register(self) -> None:
        visible_schema = self._description.shown
        layout = "OPTIONS (recursiveFileLookup true)"
        if self._column in visible_schema.names:
            layout = f"PARTITIONED BY ({self._column})"
        with default_settings(self.spark, _PARTITION_DISCOVERY_CONF):
            self.spark.sql(
                f"CREATE TABLE {self.name} ({visible_schema.toDDL()}) USING parquet {layout}"
                f" LOCATION {catalog.quote_sql_string(self._folder.path)}"
            )

    def _batch_folders(self, partitions: Iterable[str]) -> list[str]:
        folders = (f"{self._column}={value}" for value in partitions)
        return [
            f"{folder}/{name}"
            for folder in folders
            for name in self._folder.names(folder)
        ]

    def _scan(self, paths: list[str], *extra_columns: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self._folder.path
        )
        df = reader.parquet(*(self._folder / path for path in paths))
        df = df.select(*self.schema.names, *map(F.expr, extra_columns))
        # limit(0) marks the DataFrame as empty, which lets the optimizer eliminate joins with it.
        return df if paths else df.limit(0)

    def _move_into_place(self, label: str) -> None:
        """Publish a staged batch, removing old rows first so readers never see both versions."""
        folder = self._folder
        staging_dir = f"{_STAGED}/{label}"
        for path in filter(
            folder.exists, folder.read_text(f"{staging_dir}/{_REPLACES}").split()
        ):
            if folder.owns(path):
                folder.discard(path)
            else:
                folder.make(f"{_REPLACED}/{label}")
                folder.move(path, f"{_REPLACED}/{label}/{path.replace('/', '-')}")
        for partition in folder.names(staging_dir):
            folder.make(partition)
            folder.move(f"{staging_dir}/{partition}", f"{partition}/{label}")
        folder.make(_STORED)
        folder.move(staging_dir, f"{_STORED}/{label}")
        writer, batch_id = Batch.from_label(label)
        if folder.owns(
            previous_commit := f"{_STORED}/{Batch(writer, batch_id - 1).label}"
        ):
            folder.discard(previous_commit)


def read_partitioned(
    spark: SparkSession, folder: Folder, description: TableMetadata
) -> DataFrame:
    """Read only complete batches, even while a batch is being published or after a crash."""

    def scan(path: str) -> DataFrame:
        df = spark.read.schema(description.schema).parquet(path)
        if replaced_paths:
            file_path = F.substring_index(F.url_decode("_metadata.file_path"), "/", -3)
            batch_dir = F.substring_index(file_path, "/", 2)
            df = df.filter(
                ~batch_dir.isin(replaced_paths) & ~file_path.isin(replaced_paths)
            )
        return df.select(description.schema.names)

    while True:
        committed, staged = folder.names(_STORED), folder.names(_STAGED)
        manifests = (
            folder.read_text(f"{_STAGED}/{label}/{_REPLACES}") for label in staged
        )
        replaced_paths = "\n".join(manifests).split()
        dfs = [
            *(scan(folder / f"{_STAGED}/{label}") for label in staged),
            scan(folder.path),
        ]
        if (staged, committed) == (folder.names(_STAGED), folder.names(_STORED)):
            return reduce(DataFrame.union, dfs)


def _cast_to_declared_type(field: StructField) -> str:
    """Return SQL selecting a column as its declared type, undoing any numeric type widening."""
    name = f"`{field.name}`"
    is_numeric = isinstance(field.dataType, NumericType)
    return (
        f"CAST({name} AS {field.dataType.simpleString()}) AS {name}"
        if is_numeric
        else name
    )
