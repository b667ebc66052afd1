"""Check that plans with deterministic output match their DuckDB reference SQL."""

import pytest

from tests import awkward
from tests.comparing import assert_matches_sql, connect_duckdb
from tillflow.plans import (
    alerts_sql,
    all_plans,
    corrections_sql,
    customers_sql,
    gold_sql,
    invoice_files_sql,
    maintenance_sql,
    publishing_sql,
    quality_sql,
    routing_sql,
    stored_tables_sql,
    topics_sql,
    words_sql,
)

PLANS = all_plans()

REFERENCE_SQL = {
    "word_count_batch": words_sql.WORD_COUNTS,
    "word_count_stream": words_sql.WORD_COUNTS,
    "word_total_check": words_sql.WORD_TOTALS,
    "word_count_incremental": words_sql.WORD_COUNT_CHANGES,
    "stream_trending_words": words_sql.TRENDING_WORDS,
    "invoice_lines_stream": invoice_files_sql.FILE_LINE_ITEMS,
    "invoice_lines_stream_or_batch": invoice_files_sql.FILE_LINE_ITEMS,
    "invoice_line_count_by_run": invoice_files_sql.LINE_COUNT_BY_RUN,
    "invoice_bronze_ingest": invoice_files_sql.FILE_INVOICES,
    "invoice_silver_from_bronze": invoice_files_sql.BRONZE_LINE_ITEMS,
    "medallion_bronze_silver": invoice_files_sql.ALL_LINE_ITEMS,
    "medallion_control_totals": invoice_files_sql.CONTROL_TOTALS,
    "bronze_schema_upgrade": invoice_files_sql.INVOICES_WITH_COUPONS,
    "bronze_rebuild_from_archive": invoice_files_sql.INVOICES_WITH_ALL_COUPONS,
    "bronze_insert_new_invoices": invoice_files_sql.NEW_INVOICES,
    "invoice_lines_keep_empty": invoice_files_sql.NUMBERED_LINE_ITEMS,
    "topic_batch_read": topics_sql.RAW_MESSAGES,
    "topic_to_bronze_append": topics_sql.DECODED_MESSAGES,
    "topic_to_bronze_upsert": topics_sql.MERGED_MESSAGES,
    "topic_start_latest": topics_sql.MESSAGES_AFTER_BACKLOG,
    "topic_consumer_lag": topics_sql.PENDING_MESSAGES,
    "topic_replay_append": topics_sql.APPEND_REPLAY_COUNTS,
    "topic_replay_upsert": topics_sql.UPSERT_REPLAY_COUNTS,
    "bronze_messages_newest_first": topics_sql.MESSAGES_NEWEST_FIRST,
    "topic_partition_health": topics_sql.PARTITION_HEALTH,
    "topic_watermark_losses": topics_sql.WATERMARK_LOSSES,
    "upsert_action_audit": topics_sql.MERGE_ACTIONS,
    "stream_sql_each_batch": topics_sql.DISTINCT_REFUNDS,
    "stored_tables_query": stored_tables_sql.TABLE_SUMMARIES,
    "files_topic_silver_round_trip": publishing_sql.DISTINCT_INVOICE_LINE_ITEMS,
    "secured_broker_exchange": publishing_sql.EXCHANGED_MESSAGES,
    "invoice_file_quarantine": routing_sql.QUARANTINED_LINES,
    "topic_dead_letters": routing_sql.DEAD_LETTERS,
    "topic_dead_letter_retry": routing_sql.RETRIED_DEAD_LETTERS,
    "topic_fan_out_tables": routing_sql.HEADER_SUMMARIES,
    "files_topic_fan_in": routing_sql.INVOICES_OF_BOTH_ROUTES,
    "stream_late_invoices": routing_sql.LATE_INVOICES,
    "stream_suppress_resends": routing_sql.UNSUPPRESSED_MESSAGES,
    "invoice_current_upsert": corrections_sql.CURRENT_INVOICES,
    "silver_lines_with_corrections": corrections_sql.CURRENT_LINE_ITEMS,
    "invoice_version_history": corrections_sql.INVOICE_VERSIONS,
    "gold_daily_store_taxes": gold_sql.DAILY_STORE_TAXES,
    "medallion_files_to_gold": gold_sql.DAILY_STORE_TAXES_WITH_FILES,
    "stream_customer_totals": gold_sql.CUSTOMER_TOTALS,
    "stream_store_windows": gold_sql.STORE_WINDOWS,
    "stream_payment_sliding_windows": gold_sql.PAYMENT_WINDOWS,
    "stream_closed_hours": gold_sql.CLOSED_HOURS,
    "stream_top_items": gold_sql.TOP_ITEMS,
    "delivery_area_rollup": gold_sql.DELIVERY_AREAS,
    "stream_till_sessions": alerts_sql.TILL_SESSIONS,
    "stream_store_silences": alerts_sql.STORE_SILENCES,
    "stream_card_store_hops": alerts_sql.CARD_STORE_HOPS,
    "stream_topic_file_match": alerts_sql.FILE_CONFIRMATIONS,
    "stream_store_enrichment": alerts_sql.ENRICHED_INVOICES,
    "stream_list_price_check": alerts_sql.PRICE_EXCEPTIONS,
    "stream_amount_anomalies": alerts_sql.UNUSUAL_AMOUNTS,
    "bronze_messages_dedup": maintenance_sql.DISTINCT_MESSAGES,
    "bronze_card_erasure": maintenance_sql.INVOICES_AFTER_ERASURE,
    "silver_late_backfill": maintenance_sql.BACKFILLED_DATES,
    "invoice_rule_validation": quality_sql.RULE_VIOLATIONS,
    "till_clock_faults": quality_sql.CLOCK_FAULTS,
    "invoice_corrected_fields": quality_sql.CORRECTED_FIELDS,
    "invoice_file_audit": quality_sql.FILE_AUDIT,
    "invoice_files_resent": quality_sql.RESENT_FILES,
    "invoice_schema_drift": quality_sql.UNKNOWN_FIELDS,
    "bronze_field_profile": quality_sql.FIELD_PROFILE,
    "files_topic_reconciliation": quality_sql.ROUTE_RECONCILIATION,
    "customer_address_history": customers_sql.ADDRESS_PERIODS,
    "customer_households": customers_sql.HOUSEHOLDS,
    "frequent_item_sets": customers_sql.FREQUENT_ITEM_SETS,
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_edge_case_recording(name, recording, database, outcome):
    result = outcome(lambda spark, name: PLANS[name](spark, recording).toArrow())
    assert result.num_rows > 0
    assert_matches_sql(result, database, REFERENCE_SQL[name])


@pytest.fixture(scope="module")
def empty_recording(data_root, tmp_path_factory) -> str:
    return awkward.write_empty_recording(
        tmp_path_factory.mktemp("empty"), data_root / "sf0.001"
    )


@pytest.mark.parametrize("name", PLANS)
def test_empty_recording(name, empty_recording, outcome):
    result = outcome(lambda spark, name: PLANS[name](spark, empty_recording).toArrow())
    if name in REFERENCE_SQL:
        assert_matches_sql(result, connect_duckdb(empty_recording), REFERENCE_SQL[name])
    elif name == "stream_progress_report":
        assert (
            result["rows_read"].to_pylist()
            == result["rows_stored"].to_pylist()
            == [0, 0]
        )
    else:
        assert result.num_rows == 0


def test_messages_are_sorted_newest_first(spark, recording):
    result = PLANS["bronze_messages_newest_first"](spark, recording).toArrow()
    timestamps = result["timestamp"].to_pylist()
    assert timestamps == sorted(timestamps, reverse=True)


@pytest.mark.parametrize("name", ["word_count_batch", "word_count_stream"])
def test_words_are_sorted_by_count_descending(name, recording, outcome):
    ranked = outcome(lambda spark, name: PLANS[name](spark, recording).collect())
    assert ranked == sorted(ranked, key=lambda row: (-row["count"], row.words))
