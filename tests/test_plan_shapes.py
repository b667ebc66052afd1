"""Physical plan regression tests for column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from tests.comparing import get_physical_plan
from tests.making import invoice, write_landing_file
from tillflow.analytics import deliveries, quality, sketches
from tillflow.jobs.lookups import price_exceptions
from tillflow.operators.invoices import flatten
from tillflow.operators.messages import encode_messages, numbered_topic_invoices
from tillflow.operators.ranking import last_per_key, top_per_group
from tillflow.operators.words import count_words
from tillflow.sources import recording as recorded
from tillflow.sources.files import Landing
from tillflow.sources.message_log import offset_range_predicate


@pytest.fixture
def feeds(spark, recording) -> recorded.Recording:
    return recorded.Recording(spark, recording)


def get_scan_detail(df, name: str) -> str:
    return re.search(
        rf"^{name}: (.*)$", get_physical_plan(df, "formatted"), re.MULTILINE
    ).group(1)


def count_shuffles(df) -> int:
    return len(re.findall(r"(?<!Broadcast)Exchange", get_physical_plan(df)))


@pytest.mark.parametrize(
    ("step", "expected"),
    [
        (flatten, 0),
        (encode_messages, 0),
        (quality.broken_rules, 0),
        (quality.clock_faults, 1),
        (sketches.weekly_customer_sketches, 1),
        (sketches.arrival_lag_quantiles, 1),
        (quality.field_profile, 2),
        (deliveries.area_rollup, 2),
    ],
)
def test_bronze_is_scanned_once_with_expected_shuffle_count(feeds, step, expected):
    result = step(feeds.bronze_invoices())
    assert count_shuffles(result) == expected
    assert get_physical_plan(result).count("FileScan") == 1


def test_hot_keys_are_reduced_before_shuffle(feeds):
    invoices = feeds.bronze_invoices()
    for result, partial_operator in (
        (count_words(feeds.text_files(), "file_text"), "partial_count"),
        (last_per_key(invoices, ["InvoiceNumber"], ["row_id"]), "partial_max_by"),
        (top_per_group(invoices, ["StoreID"], ["row_id"], 10), "Partial"),
    ):
        assert count_shuffles(result) == 1
        assert partial_operator in get_physical_plan(result).partition("Exchange")[2]


def test_topic_filter_is_pushed_down_and_values_are_parsed_once(feeds):
    lines = flatten(numbered_topic_invoices(feeds.messages())).filter("TotalAmount > 0")
    assert "EqualTo(topic,invoices)" in get_scan_detail(lines, "PushedFilters")
    assert get_physical_plan(lines).count("from_json") == 1


def test_publisher_filter_is_pushed_down_to_json_scan(spark, tmp_path):
    write_landing_file(tmp_path, invoice("A"))
    filtered_df = Landing(str(tmp_path)).json_lines(spark, condition="StoreID = 'S1'")
    assert "EqualTo(StoreID,S1)" in get_scan_detail(
        encode_messages(filtered_df), "PushedFilters"
    )


def test_unused_nested_fields_are_pruned(feeds):
    invoices = feeds.bronze_invoices()
    exceptions_df = price_exceptions(invoices, feeds.item_prices())
    for result in (deliveries.area_rollup(invoices), exceptions_df):
        assert not re.search(
            "ItemDescription|AddressLine", get_scan_detail(result, "ReadSchema")
        )


def test_price_list_above_broadcast_threshold_uses_sort_merge_join(spark, recording):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    feeds = recorded.Recording(session, recording)
    plan = get_physical_plan(
        price_exceptions(feeds.bronze_invoices(), feeds.item_prices())
    )
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_feeds_are_read_without_a_shuffle(feeds):
    for feed in (feeds.messages(), feeds.invoice_file_lines(), feeds.text_files()):
        assert count_shuffles(feed) == 0


def test_offset_range_filter_is_pushed_down(feeds):
    pushed_filters = get_scan_detail(
        feeds.messages().filter(offset_range_predicate([(3, 10, 19)])), "PushedFilters"
    )
    assert (
        "GreaterThanOrEqual(msg_offset,10), LessThanOrEqual(msg_offset,19)"
        in pushed_filters
    )
