"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import default_settings, is_local
from tillflow.storage.folder import Folder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

MATERIALIZATION_CONF = {
    # Shuffle files are never read again once the result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session without that setting is given a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def write_files(
    rows: DataFrame, path: str, file_format: str = "parquet", **options
) -> None:
    """Write data files to a new folder without a ``_SUCCESS`` marker."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.save(path, file_format, **options)


class Workspace:
    """Temporary tables in the checkpoint folder for the intermediate results of one computation.

    Writing a table truncates the lineage like ``checkpoint()``. It also gives the planner accurate
    size statistics, so small tables are broadcast and large ones are not. The tables are deleted
    when the ``with`` block exits, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._folder = get_checkpoint_folder(spark)
        self._held: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._discard_all_but(0)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and return a DataFrame backed by the written files."""
        spark = rows.sparkSession
        name = self._folder.fresh_name("scratch-")
        self._held.append(name)
        with default_settings(spark, MATERIALIZATION_CONF):
            write_files(rows, self._folder / name)
        self._folder.discard_at_exit(name)
        return spark.read.schema(rows.schema).parquet(self._folder / name)

    def _discard_all_but(self, num_to_keep: int) -> None:
        while len(self._held) > num_to_keep:
            self._folder.discard(self._held.pop(0))


class IterationWorkspace(Workspace):
    """A workspace for iterative algorithms that retains only the latest result."""

    def store(self, rows: DataFrame) -> DataFrame:
        materialized_df = super().store(rows)
        self._discard_all_but(1)
        return materialized_df


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a temporary table that lasts until the application ends."""
    return Workspace(rows.sparkSession).store(rows)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve the partitioning and the row order within partitions."""
    spark = rows.sparkSession
    folder = get_checkpoint_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder.path)
    with default_settings(spark, MATERIALIZATION_CONF):
        return rows.select("*").checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` within the context, for use in joins or for reuse within one plan.

    Joins are then planned with accurate size statistics, so a small DataFrame is broadcast without
    shuffling the other side. Concurrent branches of a plan also avoid each populating the cache.
    """
    with cached(rows):
        rows.count()
        yield rows
