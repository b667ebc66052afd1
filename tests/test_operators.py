"""Tests comparing operators with plain Python references on data with hot keys, ties and nulls."""

import json
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, get_physical_plan
from tests.making import make_df, invoice
from tillflow.functions.invoices import content_digest
from tillflow.functions.times import sale_date, slot
from tillflow.operators import graphs, item_sets, joins, ranking, sequences
from tillflow.operators.invoices import decode_lines, flatten
from tillflow.operators.messages import encode_messages
from tillflow.operators.spells import merge_intervals
from tillflow.operators.words import count_words
from tillflow.schemas import ADDRESS, LINE_ITEM, SCALAR_FIELDS


def make_decoded_lines(spark, *lines):
    return decode_lines(
        make_df(spark, "line_text string", *((line,) for line in lines))
    )


def test_word_count_tokenization(spark):
    text = "The  the.THE till\n till\r\n.till\n\n \ntill a\tb x1 café it's two\nlines"
    df = make_df(spark, "value string", (text,), (None,), ("",))
    assert_rows(count_words(df), ("the", 3), ("till\n", 1), ("till\r\n", 1))
    assert_rows(count_words(df, strict=True), ("the", 3))


def test_decoding_distinguishes_blank_malformed_and_mistyped_lines(spark):
    # Synthetic lines, most of them intentionally invalid.
    expected = {
        " \t": (False, None, None, None),
        "{}": (True, None, None, None),
        "till jammed": (True, "malformed", None, None),
        '{"InvoiceNumber":"A","TotalAmount":1': (True, "malformed", None, None),
        '{"InvoiceNumber":7,"TotalAmount":2,"Other":[]}': (True, None, "7", 2.0),
        '{"TotalAmount":"much","InvoiceNumber":"B"}': (True, "mistyped", "B", None),
        '{"NumberOfItems":1.5,"TotalAmount":3}': (True, "mistyped", None, 3.0),
        '{"invoicenumber":"C"}': (True, None, None, None),
    }
    select_exprs = (
        "invoice IS NOT NULL",
        "fault",
        "invoice.InvoiceNumber",
        "invoice.TotalAmount",
    )
    df = make_decoded_lines(spark, *expected).selectExpr("line_text", *select_exprs)
    assert_rows(df, *((line, *outcome) for line, outcome in expected.items()))


def test_flatten_keeps_null_elements_and_optionally_empty_invoices(spark):
    lines = (
        invoice("two", 2),
        invoice("none", 0),
        invoice("hole", InvoiceLineItems=[None]),
    )
    invoices = make_decoded_lines(spark, *lines).select("invoice.*")
    items = [("two", "I0"), ("two", "I1"), ("hole", None)]
    assert flatten(invoices).columns == [
        *SCALAR_FIELDS,
        *ADDRESS.names,
        *LINE_ITEM.names,
    ]
    assert_rows(flatten(invoices)["InvoiceNumber", "ItemCode"], *items)
    assert_rows(
        flatten(invoices, True)["InvoiceNumber", "ItemCode"], *items, ("none", None)
    )


def test_message_key_is_cast_to_string(spark):
    df = make_df(spark, "n int, items array<int>, note string", (7, [], None))
    (key, value), *_ = encode_messages(df, "n").collect()
    assert (key, json.loads(value)) == ("7", {"n": 7, "items": []})


def test_digests_match_iff_values_are_equal(spark):
    distinct_values = [
        None,
        (None, None, None),
        ("", None, None),
        (None, 0.0, None),
        (None, None, []),
        (None, None, [None]),
        (None, None, [1, 2]),
        (None, None, [2, 1]),
        ('":0.0,', None, None),
        ('":-0.0,', None, None),
    ]
    values = [*distinct_values, *distinct_values, (None, -0.0, None)]
    df = make_df(
        spark, "v struct<t:string,x:double,l:array<int>>", *((v,) for v in values)
    )
    assert df.select(content_digest("v")).distinct().count() == len(distinct_values)


def test_out_of_range_timestamps_have_null_sale_date(spark):
    epoch_millis = [
        -1,
        0,
        86_399_999,
        253_370_764_799_999,
        253_370_764_800_000,
        2**63 - 1,
    ]
    df = make_df(spark, "CreatedTime bigint", *((ms,) for ms in epoch_millis))
    dates = [row[0] for row in df.select(sale_date().cast("string")).collect()]
    assert dates == [None, "1970-01-01", "1970-01-01", "9998-12-31", None, None]
    buckets = [row[0] for row in df.select(slot(F.col("CreatedTime"), 7)).collect()]
    assert buckets == [ms // 7 for ms in epoch_millis]


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return sorted (key, unique position, value) rows with a null key and a ~50% hot key."""
    choice = random.Random(5).choice
    keys = ["hot"] * 5 + ["a", "b", "c", "d", None]
    values = [None, 1, 1, 1, 1, 1, 2, 9]
    rows = [(choice(keys), position, choice(values)) for position in range(300)]
    constant_rows = [("steady", position, 4) for position in range(300, 400)]
    return sorted(
        [*rows, *constant_rows, ("single", 400, 3)],
        key=lambda row: (str(row[0]), row[1]),
    )


def group_by_key(events):
    return ((key, list(rows)) for key, rows in groupby(events, lambda row: row[0]))


@pytest.fixture(scope="module", params=[1, 7, 90])
def sliced(request, spark, events):
    df = make_df(spark, "k string, place int, v int", *events)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sequences, "LEAST_SLICE_ROWS", 1)
        sliced_df = sequences.slice_hot_keys(df, ["k"], ["place"], slices=request.param)
    assert sliced_df.filter("_slice > 0").isEmpty() == (request.param == 1)
    return sliced_df


def test_running_sums_across_slices(sliced, events):
    expected = [
        (*row, prefix_sum)
        for _, rows in group_by_key(events)
        for row, prefix_sum in zip(
            rows, accumulate((r[2] or 0 for r in rows), initial=0), strict=False
        )
    ]
    summed_df = sequences.with_sum_before(
        sliced, ["k"], ["place"], F.col("v"), "before"
    )
    assert_rows(summed_df.drop("_slice"), *expected)


def test_lag_across_slices(sliced, events):
    expected = [
        (row[1], previous and previous[1], previous and previous[2])
        for _, rows in group_by_key(events)
        for previous, row in zip([None, *rows], rows, strict=False)
    ]
    lagged_df = sequences.with_previous(sliced, ["k"], ["place"], ["v"])
    assert_rows(lagged_df.select("place", "previous.place", "previous.v"), *expected)


def test_collapse_runs_across_slices(sliced, events):
    expected = []
    for key, rows in group_by_key(events):
        runs = [list(run) for _, run in groupby(rows, lambda row: row[2])]
        ends = [run[0][1] for run in runs[1:]] + [None]
        for run_number, (run, end) in enumerate(zip(runs, ends, strict=True), start=1):
            expected.append((key, run_number, run[0][2], run[0][1], end, len(run)))
    assert_rows(sequences.collapse_runs(sliced, ["k"], ["place"], ["v"]), *expected)


def test_hot_key_is_split_into_balanced_slices(spark):
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, -1, id) AS k", "id AS place")
    sliced_df = sequences.slice_hot_keys(df, ["k"], ["place"], slices=12)
    assert (
        sliced_df.groupBy("k", "_slice").count().agg(F.max("count")).first()[0]
        < 300_000 / 6
    )
    assert_rows(sliced_df.filter("_slice IS NOT NULL").select("k").distinct(), (-1,))


def test_collapse_runs_shuffles_once_without_hot_keys(spark):
    df = spark.range(300_000).selectExpr(
        "id DIV 3 AS k", "id AS place", "id DIV 2 AS v"
    )
    sliced_df = sequences.slice_hot_keys(df, ["k"], ["place"])
    assert (
        get_physical_plan(
            sequences.collapse_runs(sliced_df, ["k"], ["place"], ["v"])
        ).count("Exchange")
        == 1
    )


def test_global_row_numbers_across_slices(spark):
    sliced_df = sequences.slice_hot_keys(spark.range(120_000), [], ["id"])
    numbered_df = sequences.with_sum_before(sliced_df, [], ["id"], F.lit(1), "number")
    assert_rows(
        numbered_df.selectExpr("count_if(number = id)", "max(_slice) > 1"),
        (120_000, True),
    )


def test_first_last_and_top_n_rows_per_key(spark, events):
    df = make_df(spark, "k string, place int, v int", *events)
    groups = [group for _, group in group_by_key(events)]
    last_df = ranking.last_per_key(df, ["k"], ["place"], n=F.count("*"))
    assert_rows(last_df, *((*group[-1], len(group)) for group in groups))
    assert_rows(
        ranking.first_per_key(df, ["k"], ["place"]), *(group[0] for group in groups)
    )
    top_rows = [
        (*row, rank) for group in groups for rank, row in enumerate(group[:3], start=1)
    ]
    assert_rows(ranking.top_per_group(df, ["k"], ["place"], 3), *top_rows)


def test_incremental_interval_merge_matches_full_merge(spark):
    gap, rng = 10, random.Random(3)
    times = sorted([*(rng.randrange(-200, 900) for _ in range(120)), 1000, 1010, 1021])
    intervals = [[times[0], times[0], 1]]
    for time in times[1:]:
        if time - intervals[-1][1] > gap:
            intervals.append([time, time, 0])
        intervals[-1][1:] = time, intervals[-1][2] + 1
    expected = [("k", *interval) for interval in intervals]

    schema = "k string, started bigint, ended bigint, n bigint"
    odd_df, even_df = (
        make_df(spark, schema, *(("k", t, t, 1) for t in times[n::2])) for n in (0, 1)
    )
    assert_rows(merge_intervals(odd_df.union(even_df), ["k"], gap, ["n"]), *expected)
    partial_df = merge_intervals(odd_df, ["k"], gap, ["n"])
    assert_rows(
        merge_intervals(partial_df.union(even_df), ["k"], gap, ["n"]), *expected
    )


def test_semi_and_anti_joins_are_null_safe(spark):
    df = make_df(
        spark, "a string, b int", ("x", 1), (None, 1), (None, None), (None, None)
    )
    keys_df = make_df(spark, "a string, b int", (None, None), (None, None), ("x", 2))
    assert_rows(joins.semi_join(df, keys_df), (None, None), (None, None))
    assert_rows(joins.anti_join(df, keys_df), ("x", 1), (None, 1))


def test_salting_preserves_join_results(spark, events):
    left = make_df(spark, "k string, place int, v int", *events)
    right_rows = [row for row in events if row[1] % 9 == 0]
    right = make_df(spark, "k string, other int, v int", *right_rows)
    matches_by_key = defaultdict(list)
    for key, position, value in right_rows:
        matches_by_key[key, value].append(position)
    expected = [
        (*row, other)
        for row in events
        for other in matches_by_key[row[0], row[2]] or [None]
    ]
    assert_rows(
        joins.salted_left_join(left, right, ["k", "v"], rows_per_task=9), *expected
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(8).sample(range(100, 400), 300)
    edges = [*pairwise(chain), *((60, n) for n in range(10, 50)), (2, 1), (5, 5)]
    expected = [
        *((node, 100) for node in range(101, 400)),
        *((node, 10) for node in [*range(11, 50), 60]),
        (2, 1),
    ]
    assert_rows(
        graphs.connected_components(make_df(spark, "a int, b int", *edges)), *expected
    )


def test_frequent_item_sets_match_brute_force(spark):
    rng = random.Random(4)
    codes = ["", "007", "7", "A", "é"]
    baskets = [rng.sample(codes, rng.randint(0, 5)) for _ in range(150)]
    support = Counter(
        s for b in baskets for n in range(2, 6) for s in combinations(sorted(b), n)
    )
    min_support = support[tuple(sorted(codes))] + 4
    actual_df = item_sets.frequent_item_sets(
        make_df(
            spark, "items array<string>", *((basket,) for basket in baskets)
        ).repartition(2),
        min_support,
    )
    assert_rows(
        actual_df,
        *((list(items), n) for items, n in support.items() if n >= min_support),
    )


def test_very_large_basket_counts_toward_support(spark):
    codes = [f"I{n:04d}" for n in range(2000)]
    baskets = make_df(
        spark, "items array<string>", (codes,), *[(codes[:3],)] * 2, (codes[1:3],)
    )
    assert_rows(item_sets.frequent_item_sets(baskets.coalesce(1), 4), (codes[1:3], 4))


def test_tiled_groups_emit_each_edge_once(spark, monkeypatch):
    monkeypatch.setattr(graphs, "TILE_NODES", 2)
    groups = {"all": "abcdefg", "pair": "ab", "alone": "h"}
    members = make_df(
        spark, "grp string, node string", *((g, n) for g in groups for n in groups[g])
    )
    weights = Counter(
        pair for nodes in groups.values() for pair in permutations(nodes, 2)
    )
    assert_rows(
        graphs.build_cooccurrence_edges(members), *((*p, n) for p, n in weights.items())
    )


def test_skew_lookup_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    df = session.range(9000).selectExpr("IF(id < 8000, NULL, id) AS k", "id")
    lookup_df = (
        df.filter("id != 8999")
        .groupBy("k")
        .agg(F.min("id"), F.expr("count(*) AS n_rows"))
    )
    joined_df = joins.skew_lookup_join(
        df, lookup_df.toDF("k", "least", "n_rows"), ["k"], "left"
    )
    rows = joined_df.selectExpr("id", "least", "spark_partition_id()").collect()
    assert [min_id for _, min_id, _ in sorted(rows)] == [
        *[0] * 8000,
        *range(8000, 8999),
        None,
    ]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 3000


def test_skew_lookup_join_evaluates_lookup_once_when_given_counts(spark):
    evaluated_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            evaluated_rows.add(len(batch))
            yield batch

    df = spark.range(2001).selectExpr("id div 2000 AS k", "id")
    counts = df.groupBy("k").agg(F.expr("count(*) AS n_rows"))
    lookup_df = counts.mapInArrow(count_rows, counts.schema).selectExpr(
        "*", "k + 7 AS value"
    )
    rows = joins.skew_lookup_join(df, lookup_df, ["k"], counts=counts).collect()
    assert [row.value for row in sorted(rows)] == [*[7] * 2000, 8]
    assert evaluated_rows.value == 2
