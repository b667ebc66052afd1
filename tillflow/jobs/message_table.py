"""Upsert targets for the bronze message table.

Two messages are duplicates when their keys and decoded values are equal field by field. The
comparison is null-safe, so a message without a key is not reinserted on every delivery.
"""

import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.analytics.sketches import build_bloom_filter, probe_bloom_filter
from tillflow.functions.invoices import content_digest
from tillflow.functions.times import date_to_micros_sql, sale_date
from tillflow.operators.invoices import flatten
from tillflow.operators.joins import anti_join
from tillflow.operators.messages import BRONZE_MESSAGE_COLUMNS
from tillflow.operators.ranking import last_per_key
from tillflow.schemas import INVOICE
from tillflow.storage.batch import Batch
from tillflow.storage.catalog import create_if_missing
from tillflow.storage.partitioned import PartitionedTable, partition_by_time
from tillflow.storage.scratch import cached
from tillflow.storage.tables import ParquetTable

# Duplicates share a sale date, so a merge only touches the date partitions in its micro-batch.
_MERGE_KEYS = ["_sale_date", "_digest"]

# Message columns and merge keys, plus the insert time and whether a merge set the timestamp.
_STORED_SCHEMA = f"""
    key string, value {INVOICE.simpleString()}, topic string, timestamp timestamp,
    _sale_date date, _digest binary, _added_at bigint, _merged boolean
"""

# Whether the incoming message (``sent``) overwrites the topic and timestamp of the matched row.
_UPDATE_CONDITION = "sent IS NOT NULL AND (NOT _merged OR sent.timestamp > timestamp)"

# Maximum digests to broadcast directly, and as a 40 MB Bloom filter. Larger sets are shuffled.
MAX_BROADCAST_DIGESTS = 100_000
MAX_FILTER_DIGESTS = 16_000_000


class MergeTarget(Protocol):
    def merge(self, messages: DataFrame, batch: Batch) -> None:
        """Upsert messages: update matching rows and insert each unmatched message once."""


def _with_merge_keys(messages: DataFrame) -> DataFrame:
    key_exprs = sale_date("value.CreatedTime"), content_digest("key", "value")
    return messages.withColumns(dict(zip(_MERGE_KEYS, key_exprs, strict=True)))


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Return the latest row for each key and value, breaking ties by the greatest topic."""
    return last_per_key(_with_merge_keys(messages), _MERGE_KEYS, ["timestamp", "topic"])


class MessageTable:
    """A ``MergeTarget`` backed by plain Parquet. The table is created on first use."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self.name = spark, name

    @cached_property
    def _table(self) -> PartitionedTable:
        partition_spec = partition_by_time(
            self._spark, date_to_micros_sql("_sale_date")
        )
        return PartitionedTable(self._spark, self.name, _STORED_SCHEMA, partition_spec)

    def read(self) -> DataFrame:
        return self._table.read().select(*BRONZE_MESSAGE_COLUMNS)

    def load_history(self, messages: DataFrame) -> None:
        """Import an append-only table's rows, including duplicates. A second call is a no-op."""
        self._table.append(
            _with_insert_metadata(_with_merge_keys(messages), merged=False),
            Batch("history"),
        )

    def merge(self, messages: DataFrame, batch: Batch) -> None:
        """Insert new messages and update the topic and timestamp of all matching rows.

        The first merge to match a row overwrites its timestamp, even with an earlier one. After
        that the timestamp only increases, so the result does not depend on batch boundaries.

        Matching does not read the stored invoices, and a large file is rewritten only if one of
        its rows changes, so a replay writes nothing.
        """
        if self._table.has(batch):
            return
        with cached(deduplicate_messages(messages)) as incoming:
            partitions, incoming_count = (
                self._table.partitions_of(incoming),
                incoming.count(),
            )
            with self._matches(incoming, incoming_count, partitions) as matches:
                changes_by_file = dict(
                    matches.groupBy("changed_file").count().collect()
                )
                matched_count = sum(changes_by_file.values())
                changed_count = matched_count - changes_by_file.pop(None, 0)
                updates = matches.filter("changed_file IS NOT NULL").select(
                    "_digest", "sent"
                )
                apply_updates = partial(
                    _update_matched_rows,
                    sent=_broadcast_if_small(updates.distinct(), changed_count),
                )
                matched_digests = matches.select("_digest")
                unmatched = anti_join(
                    incoming, _broadcast_if_small(matched_digests, matched_count)
                )
                if (
                    matched_count >= incoming_count
                    and matched_digests.distinct().count() == incoming_count
                ):
                    unmatched, partitions = incoming.limit(0), (
                        partitions if changed_count else []
                    )
                inserts = _with_insert_metadata(unmatched, merged=True)
                self._table.amend(
                    partitions, changes_by_file, apply_updates, inserts, batch
                )

    @contextmanager
    def _matches(
        self, incoming: DataFrame, incoming_count: int, partitions: list[str]
    ) -> Iterator[DataFrame]:
        """Yield matched rows with the incoming ``sent`` and, if it updates them, ``changed_file``."""
        sent = incoming.selectExpr("_digest", "struct(topic, timestamp) AS sent")
        stored = self._table.read_with_files(partitions)
        with ExitStack() as stack:
            if (
                MAX_BROADCAST_DIGESTS < incoming_count <= MAX_FILTER_DIGESTS
                and not self._table.is_new
            ):
                # Prefilter with a Bloom filter to avoid shuffling all earlier batches' digests.
                bloom_filter = stack.enter_context(
                    cached(build_bloom_filter(sent, "_digest"))
                )
                stored = probe_bloom_filter(
                    stored, "_digest", F.broadcast(bloom_filter)
                ).filter("maybe_seen")
            joined = stored.join(_broadcast_if_small(sent, incoming_count), "_digest")
            matches = joined.selectExpr(
                "_digest",
                "sent",
                f"IF({_UPDATE_CONDITION}, _file, NULL) AS changed_file",
            )
            yield stack.enter_context(cached(matches))

    def refresh_silver(self, silver_table: str) -> None:
        """Append the line items of the rows added since the last refresh to a silver table."""
        df = self._table.read()
        silver = ParquetTable(
            self._spark, silver_table, flatten(df.select("value.*")).schema
        )
        high_water_mark = silver.last_batches().get(self.name, Batch(self.name)).number
        new_rows = df.filter(f"_added_at > {high_water_mark}")
        if max_added_at := new_rows.select(F.max("_added_at")).first()[0]:
            silver.append(
                flatten(new_rows.select("value.*")), Batch(self.name, max_added_at)
            )


def _broadcast_if_small(digests: DataFrame, row_count: int) -> DataFrame:
    if not row_count:
        return digests.limit(0)
    return F.broadcast(digests) if row_count <= MAX_BROADCAST_DIGESTS else digests


def _update_matched_rows(stored: DataFrame, sent: DataFrame) -> DataFrame:
    updates = {
        c: F.expr(f"IF({_UPDATE_CONDITION}, sent.{c}, {c})")
        for c in ("topic", "timestamp")
    }
    updates["_merged"] = F.expr("_merged OR sent IS NOT NULL")
    return stored.join(sent, "_digest", "left").withColumns(updates).drop("sent")


def _with_insert_metadata(df: DataFrame, merged: bool) -> DataFrame:
    return df.selectExpr("*", f"{time.time_ns()}L AS _added_at", f"{merged} AS _merged")


@dataclass(frozen=True)
class MergeIntoTable:
    """A ``MergeTarget`` for a catalog table whose format supports ``MERGE INTO``.

    If the table does not exist, it is created in the session's default format.
    """

    name: str

    def merge(self, messages: DataFrame, batch: Batch) -> None:
        """Upsert messages. The merge is idempotent, so retries need no batch tracking."""
        incoming = deduplicate_messages(messages).select(*BRONZE_MESSAGE_COLUMNS)
        create_if_missing(messages.sparkSession, self.name, incoming.schema)
        merge_condition = " AND ".join(
            f"{self.name}.{c} <=> incoming.{c}" for c in ("key", "value")
        )
        writer = incoming.alias("incoming").mergeInto(
            self.name, F.expr(merge_condition)
        )
        writer.whenMatched().updateAll().whenNotMatched().insertAll().merge()
