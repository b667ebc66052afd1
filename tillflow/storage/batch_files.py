"""A Parquet directory with atomic, idempotent batch writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow.schemas import as_struct
from tillflow.storage.batch import Batch
from tillflow.storage.folder import Folder
from tillflow.storage.scratch import write_files

SNAPSHOT_PREFIX = "snapshot-"
_BASE, _EARLIER = "base", "_earlier"


class BatchFiles:
    """Standard Spark outputs, each staged in a hidden directory and committed with one rename.

        snapshot-000000000002/base/                       output of ``replace``
        snapshot-000000000002/batch-<writer>-<number>/    output of one ``append``

    Only the latest snapshot is active. The previous one is retained for in-flight readers, and
    older ones are deleted only if this process wrote them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.schema = as_struct(schema).toNullable()
        self._folder = Folder(spark, path)

    @property
    def is_new(self) -> bool:
        """Whether nothing has been written yet."""
        return self._folder.is_empty(self._snapshot())

    def read(self) -> DataFrame:
        """Read the committed rows. The next write does not affect the returned DataFrame."""
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        rows = reader.parquet(self._folder.make(self._snapshot()))
        # A DataFrame that is known to be empty lets the optimizer eliminate joins against it.
        return rows.limit(0) if self.is_new else rows

    def has(self, batch: Batch) -> bool:
        """Return whether ``batch`` is already committed."""
        snapshot = self._snapshot()
        prior_batches = map(
            Batch.from_label, self._folder.names(f"{snapshot}/{_EARLIER}")
        )
        was_replaced = any(
            last.writer == batch.writer and last >= batch for last in prior_batches
        )
        return was_replaced or self._folder.exists(f"{snapshot}/{batch.label}")

    def last_batches(self) -> dict[str, Batch]:
        """Return the latest committed batch for each writer."""
        snapshot = self._snapshot()
        labels = {
            *self._folder.names(snapshot),
            *self._folder.names(f"{snapshot}/{_EARLIER}"),
        }
        return {
            batch.writer: batch
            for batch in sorted(map(Batch.from_label, labels - {_BASE}))
        }

    def append(self, rows: DataFrame, batch: Batch) -> None:
        """Append ``rows``, unless ``batch`` is already committed."""
        if self.has(batch):
            return
        with self._folder.draft() as staging_dir:
            write_files(rows, self._folder / staging_dir)
            snapshot = self._snapshot()
            self._folder.make(snapshot)
            self._folder.move(staging_dir, f"{snapshot}/{batch.label}")

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite all data with ``rows``, unless ``batch`` is already committed.

        ``rows`` may be derived from the existing data, which is left intact if the write fails.
        """
        if batch and self.has(batch):
            return
        target = self._snapshot(+1)
        expired = self._snapshot(-1)
        committed = self.last_batches()
        with self._folder.draft() as staging_dir:
            write_files(rows, self._folder / f"{staging_dir}/{_BASE}")
            # Keep an empty marker directory for each writer's last batch to detect retries.
            for last in (committed | ({batch.writer: batch} if batch else {})).values():
                self._folder.make(f"{staging_dir}/{_EARLIER}/{last.label}")
            if self.last_batches() != committed:
                raise RuntimeError(
                    f"{self._folder.path} was written to during its replacement"
                )
            self._folder.move(staging_dir, target)
        self._announce(self._folder / target)
        if self._folder.owns(expired):
            self._folder.discard(expired)

    def _announce(self, path: str) -> None:
        """Notify readers of a new snapshot. A no-op here, as they find it by directory listing."""

    def _snapshot(self, offset: int = 0) -> str:
        snapshots = [
            name for name in self._folder.names() if name.startswith(SNAPSHOT_PREFIX)
        ]
        latest_version = (
            int(snapshots[-1].removeprefix(SNAPSHOT_PREFIX)) if snapshots else 0
        )
        return f"{SNAPSHOT_PREFIX}{latest_version + offset:012d}"
