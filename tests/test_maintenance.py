"""Tests that table maintenance rewrites only affected data, is idempotent and fails safely."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, assert_same_rows, collect_records
from tests.making import (
    InputStream,
    delete_checkpoint_commit,
    make_df,
    invoice,
    minutes_after_noon,
)
from tillflow.jobs import maintenance
from tillflow.operators.invoices import decode_lines
from tillflow.schemas import ADDRESS
from tillflow.sources.recording import Recording
from tillflow.storage import catalog, folder, partitioned
from tillflow.storage.reading import read_table
from tillflow.storage.tables import replace_table
from tillflow.streaming.trigger import AVAILABLE_NOW

MINUTES_PER_DAY = 24 * 60

# The address and contact number are synthetic test data.
HOME = ("1 Mill Lane", "Marsh", "N", "01", "5550100")


class PartitionedBronzeTable:
    """A table partitioned by ingest date, to which a test appends one micro-batch at a time."""

    def __init__(self, spark, root, table):
        columns = "row_id bigint, ingested_at timestamp, CustomerCardNo string, DeliveryAddress"
        self._feed = InputStream(
            spark, root / "feed", f"{columns} {ADDRESS.simpleString()}"
        )
        self.spark = spark
        self.name = table
        self.checkpoint = str(root / "done")
        self._rows = 0

    def add(self, *days_and_cards: tuple[int, str | None]) -> None:
        indexed_rows = enumerate(days_and_cards, start=self._rows)
        self._feed.add(
            *(
                (n, minutes_after_noon(day * MINUTES_PER_DAY), card, HOME)
                for n, (day, card) in indexed_rows
            )
        )
        self._rows += len(days_and_cards)
        self.run()

    def run(self) -> None:
        query = maintenance.start_partitioned_bronze(
            self._feed.stream, self.name, self.checkpoint, AVAILABLE_NOW
        )
        query.awaitTermination()

    def read(self):
        return read_table(self.spark, self.name)

    def files_with(self, card: str) -> list[Path]:
        """Return the table's data files that contain the card number, including hidden ones."""
        root = Path(
            catalog.default_folder(self.spark, self.name).path.removeprefix("file:")
        )
        files = {
            path: pq.ParquetFile(path).read() for path in root.rglob("part-*.parquet")
        }
        return [
            path
            for path, rows in files.items()
            if card in rows["CustomerCardNo"].to_pylist()
        ]

    def files_per_date(self) -> list[int]:
        file_counts = Counter(
            re.search("date=([^/]+)", path)[1] for path in self.read().inputFiles()
        )
        return [file_counts[date] for date in sorted(file_counts)]


@pytest.fixture
def bronze(spark, tmp_path, table) -> PartitionedBronzeTable:
    bronze_table = PartitionedBronzeTable(spark, tmp_path, table)
    bronze_table.add((0, "gone"), (1, "kept"), (2, None))
    bronze_table.add((0, "kept"), (1, "kept"))
    return bronze_table


def test_compaction_is_idempotent_and_ingestion_resumes(spark, bronze):
    rows_before = collect_records(bronze.read())
    assert len(maintenance.compact_date_partitions(spark, bronze.name)) == 2
    assert maintenance.compact_date_partitions(spark, bronze.name) == []
    assert bronze.files_per_date() == [1, 1, 1]

    delete_checkpoint_commit(bronze.checkpoint, 1)
    bronze.run()
    assert_same_rows(collect_records(bronze.read()), rows_before)
    bronze.add((0, "new"))
    assert bronze.files_per_date() == [2, 1, 1]
    assert maintenance.compact_date_partitions(spark, bronze.name, file_bytes=100) == []


def test_failed_compaction_preserves_original_files(spark, bronze, monkeypatch):
    def fail_after_partial_write(df, path, **options):
        df.limit(2).write.parquet(path, **options)
        raise OSError("the disk is full")

    files_before = bronze.read().inputFiles()
    monkeypatch.setattr(partitioned, "write_files", fail_after_partial_write)
    with pytest.raises(OSError, match="disk"):
        maintenance.compact_date_partitions(spark, bronze.name)
    assert sorted(bronze.read().inputFiles()) == sorted(files_before)
    assert bronze.read().count() == 5


def test_compaction_preserves_concurrent_append(spark, bronze, monkeypatch):
    original_write = partitioned.write_files

    def write_with_concurrent_append(*args, **options):
        monkeypatch.undo()
        original_write(*args, **options)
        bronze.add((1, "late"))

    monkeypatch.setattr(partitioned, "write_files", write_with_concurrent_append)
    maintenance.compact_date_partitions(spark, bronze.name)
    assert bronze.files_per_date() == [1, 2, 1]
    assert bronze.read().count() == 6


def test_erasure_rewrites_only_affected_partitions(spark, bronze):
    cards = make_df(
        spark, "CustomerCardNo string", ("gone",), ("gone",), (None,), ("unknown",)
    )
    files_before = set(bronze.read().inputFiles())
    assert (
        maintenance.erase_card_pii(cards, bronze.name)
        == bronze.files_with("gone")
        == []
    )
    assert len(files_before & set(bronze.read().inputFiles())) == 3
    assert_rows(
        bronze.read().select("CustomerCardNo", "DeliveryAddress.*").distinct(),
        (None, None, "Marsh", "N", "01", None),
        (None, *HOME),
        ("kept", *HOME),
    )


def test_erasure_reports_but_does_not_delete_files_from_earlier_runs(
    spark, bronze, monkeypatch
):
    monkeypatch.setattr(folder, "_own_paths", set())
    [reported_path] = maintenance.erase_card_pii(
        make_df(spark, "CustomerCardNo string", ("gone",)), bronze.name
    )
    [pii_file] = bronze.files_with("gone")
    assert pii_file.is_relative_to(reported_path.removeprefix("file:"))
    assert bronze.read().filter("CustomerCardNo = 'gone'").isEmpty()


def test_backfill_appends_only_to_affected_partitions(spark, table):
    def make_invoices(*days: int | None):
        epoch_millis = (day and day * MINUTES_PER_DAY * 60_000 for day in days)
        lines = make_df(
            spark,
            "line_text string",
            *((invoice("A", CreatedTime=ms),) for ms in epoch_millis),
        )
        return decode_lines(lines).select("invoice.*")

    maintenance.backfill_silver(make_invoices(1, 2), table, "first")
    files_before = set(read_table(spark, table).inputFiles())
    for _ in range(2):
        spark.sql(f"DROP TABLE {table}")
        maintenance.backfill_silver(make_invoices(2, None), table, "late")
    silver = spark.table(table)
    assert files_before < set(silver.inputFiles())
    assert len(silver.inputFiles()) == 4
    assert_rows(
        silver.groupBy(F.unix_date("sale_date")).count(), (1, 1), (2, 2), (None, 1)
    )


def test_table_deduplication_is_idempotent(spark, recording, table):
    replace_table(table, Recording(spark, recording).bronze_messages())
    maintenance.deduplicate_table(spark, table)
    deduplicated_rows = collect_records(read_table(spark, table))
    maintenance.deduplicate_table(spark, table)
    assert_same_rows(collect_records(read_table(spark, table)), deduplicated_rows)
