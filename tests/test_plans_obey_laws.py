"""Check invariants of plans whose output depends on batching, file layout or JSON formatting."""

import json
import math
from collections import Counter, defaultdict

from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    collect_records,
    fetch_sql_records,
)
from tillflow.plans import invoice_files, maintenance, publishing, topics
from tillflow.plans.feeds_sql import (
    BRONZE,
    FILE_LINES,
    INVOICE_COLUMNS,
    LINE_COUNT,
    MESSAGES,
)


def drop_null_fields(value):
    if isinstance(value, dict):
        return {
            name: drop_null_fields(item)
            for name, item in value.items()
            if item is not None
        }
    return (
        [drop_null_fields(item) for item in value] if isinstance(value, list) else value
    )


def assert_messages(
    sent: list[dict], invoices: list[dict], key_column: str, **extractors
) -> None:
    """Assert that each invoice has one message whose JSON contains its non-null fields in order."""
    expected = [
        {
            "key": invoice[key_column],
            "value": drop_null_fields(invoice),
            "InvoiceNumber": invoice["InvoiceNumber"],
            "TotalAmount": invoice["TotalAmount"],
            **{name: extract(invoice) for name, extract in extractors.items()},
        }
        for invoice in invoices
    ]
    actual = [{name: row[name] for name in expected[0]} for row in sent]
    decoded = [row | {"value": json.loads(row["value"])} for row in actual]
    assert Counter(map(canonical, decoded)) == Counter(map(canonical, expected))


def canonical(row: dict) -> str:
    return json.dumps(row).replace("-0.0", "0.0")


def lines_of(invoice: dict) -> int:
    return len(invoice["InvoiceLineItems"] or [])


def test_encodes_one_message_per_invoice(spark, recording, database):
    invoices = fetch_sql_records(
        database, f"SELECT {INVOICE_COLUMNS} FROM {FILE_LINES} WHERE NOT blank"
    )
    sent = collect_records(publishing.invoice_messages_encode(spark, recording))
    assert_messages(sent, invoices, "StoreID", line_count=lines_of)
    assert "{}" in {row["value"] for row in sent}


def test_publishes_invoices_for_selected_store(spark, recording, database):
    query = f"SELECT {INVOICE_COLUMNS} FROM {FILE_LINES} WHERE StoreID = 'STR6162'"
    sent = collect_records(publishing.store_invoices_publish(spark, recording))
    invoices = fetch_sql_records(database, query)
    assert_messages(
        sent, invoices, "StoreID", topic=lambda _: "invoices", line_count=lines_of
    )


def test_publishes_home_deliveries(spark, recording, database):
    condition = "DeliveryType = 'HOME' AND TotalAmount >= 1000"
    assert_messages(
        collect_records(publishing.invoices_publish_by_condition(spark, recording)),
        fetch_sql_records(
            database, f"SELECT {INVOICE_COLUMNS} FROM {BRONZE} WHERE {condition}"
        ),
        "CustomerCardNo",
        topic=lambda _: "home_deliveries",
        City=lambda invoice: (invoice["DeliveryAddress"] or {}).get("City"),
    )


def test_progress_report(spark, recording, database):
    query = f"SELECT count(*), sum({LINE_COUNT}) FROM {FILE_LINES} WHERE NOT blank"
    [(invoice_count, item_count)] = database.sql(query).fetchall()
    report = invoice_files.stream_progress_report(spark, recording).collect()
    assert sorted(row[:4] for row in report) == [
        ("bronze-ingestion", invoice_count, invoice_count, False),
        ("silver-ingestion", invoice_count, item_count, False),
    ]
    assert all(row.micro_batches >= 1 for row in report)


def test_archived_files_are_complete(spark, recording, database):
    query = f"""
        SELECT file_id, count(*) FILTER (NOT blank) AS stored_rows, count(*) AS kept_lines
        FROM {FILE_LINES} GROUP BY file_id
    """
    actual = collect_records(invoice_files.invoice_files_archive(spark, recording))
    files_per_folder = Counter(row.pop("folder") for row in actual)
    assert_same_rows(actual, fetch_sql_records(database, query))
    assert files_per_folder["archive"] >= files_per_folder["landing"]
    assert set(files_per_folder) <= {"archive", "landing"}


def test_backlog_ingestion_respects_rate_limit(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    query = f'SELECT "partition", "offset", key, InvoiceNumber FROM {MESSAGES}'
    expected = fetch_sql_records(connect_duckdb(data_dir), query)
    actual = collect_records(topics.topic_rate_limited_ingest(spark, data_dir))

    partition_batches = defaultdict(list)
    for row in sorted(actual, key=lambda row: row["offset"]):
        partition_batches[row["partition"]].append(row.pop("batch_no"))
    batch_sizes = Counter(
        batch_id for batch_ids in partition_batches.values() for batch_id in batch_ids
    )
    assert_same_rows(actual, expected)
    assert sorted(batch_sizes) == list(range(len(batch_sizes)))
    assert len(batch_sizes) <= 16
    assert max(batch_sizes.values()) <= max(100, math.ceil(len(expected) / 8))
    assert all(
        batch_ids == sorted(batch_ids) for batch_ids in partition_batches.values()
    )


def test_compaction_preserves_rows_and_leaves_one_file_per_date(
    spark, recording, database
):
    query = f"""
        SELECT ingested_at::DATE AS ingest_date, count(*) AS row_count,
               sum({LINE_COUNT})::BIGINT AS item_count,
               coalesce(sum(TotalAmount), 0) AS total_amount,
               count(DISTINCT (row_id % 4 + 4) % 4) AS files_before, 1 AS files_after
        FROM {BRONZE} GROUP BY ALL
    """
    compacted = collect_records(maintenance.bronze_compaction(spark, recording))
    assert_same_rows(compacted, fetch_sql_records(database, query))
