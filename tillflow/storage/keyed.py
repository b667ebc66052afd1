"""Upserts and deletes on plain Parquet, where Spark has no ``MERGE INTO``.

A row's key determines its partition. Each micro-batch reads the affected partitions, joins them
with the incoming rows and rewrites them, leaving other partitions untouched. A table supports only
one writer at a time.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.operators.joins import composite_key, anti_join
from tillflow.storage.batch import Batch
from tillflow.storage.description import PartitionSpec
from tillflow.storage.partitioned import PartitionedTable
from tillflow.storage.scratch import cached, measured


class KeyedTable(PartitionedTable):
    """A table supporting upserts and deletes by ``keys``, matched with null-safe equality."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        partitioning: PartitionSpec,
    ):
        super().__init__(spark, name, schema, partitioning)
        self.keys, self.columns = list(keys), self.schema.names

    @contextmanager
    def beside(self, df: DataFrame) -> Iterator[DataFrame]:
        """Left-join ``df`` (as ``incoming``) to ``stored`` rows; ``is_new`` flags new keys."""
        with cached(df):
            yield self._paired(df, self.lookup(df.select(self.keys)))

    def put(self, df: DataFrame, batch: Batch, delete_if: str = "false") -> None:
        """Replace all stored rows for the keys in ``df``, unless ``batch`` is already committed.

        A key may have multiple rows. Rows matching the SQL predicate ``delete_if`` are tombstones
        and are not written.
        """
        if self.has(batch):
            return
        with cached(
            df.select(*self.columns, F.expr(delete_if).alias("_deleted"))
        ) as changes:
            keys = changes.select(self.keys)
            upserts = changes.filter("NOT _deleted").drop("_deleted")
            partitions = self.partitions_of(changes)
            self.rewrite(
                partitions, lambda stored: anti_join(stored, keys).union(upserts), batch
            )

    def merge(
        self, df: DataFrame, batch: Batch, update_exprs: Mapping[str, str]
    ) -> None:
        """Upsert ``df``, inserting new keys and updating existing ones.

        ``update_exprs`` maps columns to SQL expressions over the ``stored`` and ``incoming``
        aliases. Other columns are taken from ``incoming``. Keys must be unique on both sides.
        """
        if self.has(batch):
            return
        select_exprs = [
            (
                f"IF(is_new, incoming.`{name}`, {update_exprs[name]})"
                if name in update_exprs
                else f"incoming.`{name}`"
            )
            for name in self.columns
        ]

        def apply_upserts(stored: DataFrame) -> DataFrame:
            unchanged = anti_join(stored, df.select(self.keys))
            return unchanged.union(self._paired(df, stored).selectExpr(*select_exprs))

        with cached(df):
            self.rewrite(self.partitions_of(df), apply_upserts, batch)

    def revise(self, before: DataFrame, after: DataFrame, batch: Batch) -> None:
        """Diff the stored rows ``before`` against ``after`` and apply only the changed keys."""
        key = composite_key(self.keys).alias("_key")
        row = composite_key(self.columns)
        changes = (
            after.select(key, row.alias("_after"))
            .join(before.select(key, row.alias("_before")), "_key", "full")
            .filter("NOT _after <=> _before")
            .selectExpr("coalesce(_after, _before) AS _row", "_after IS NULL AS _gone")
        )
        self.put(changes.select("_row.*", "_gone"), batch, delete_if="_gone")

    def _paired(self, incoming: DataFrame, stored: DataFrame) -> DataFrame:
        join_expr = F.expr(
            " AND ".join(f"incoming.`{k}` <=> stored.`{k}`" for k in self.keys)
        )
        flagged = stored.selectExpr("*", "true AS _found").alias("stored")
        joined = incoming.alias("incoming").join(flagged, join_expr, "left")
        return joined.selectExpr("*", "_found IS NULL AS is_new")


class EventHistoryTable(PartitionedTable):
    """Event history for jobs in which a late event changes the results of adjacent events."""

    @contextmanager
    def around(
        self, df: DataFrame, lookup_keys: DataFrame, id_columns: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield the stored rows matching ``lookup_keys``, plus the rows of ``df`` not among them.

        ``is_new`` flags the latter. Incoming rows are deduplicated against the stored ones on
        ``id_columns``, so replaying a feed adds no new rows.
        """
        with measured(df):
            incoming = df.selectExpr("*", "true AS is_new")
            stored = self.lookup(lookup_keys).selectExpr("*", "false AS is_new")
            with measured(
                anti_join(incoming, stored[id_columns]).unionByName(stored)
            ) as combined:
                yield combined

    def append_new(self, df: DataFrame, batch: Batch) -> None:
        """Append the rows that ``around`` flagged as ``is_new``."""
        self.append(df.filter("is_new"), batch)


def build_additive_update(*columns: str) -> dict[str, str]:
    """Build ``merge`` update expressions that add the incoming values to the stored ones."""
    return {name: f"stored.`{name}` + incoming.`{name}`" for name in columns}
