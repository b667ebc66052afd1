"""Data quality checks for invalid, dropped, duplicate or missing invoice data and schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from tillflow.functions.documents import strip_bom
from tillflow.functions.invoices import content_digest, line_count
from tillflow.functions.times import MINUTE_MS, sale_date, utc_date
from tillflow.operators.invoices import decode_lines, extract_file_invoices
from tillflow.operators.messages import numbered_topic_invoices
from tillflow.operators.ranking import first_per_key
from tillflow.operators.sequences import slice_hot_keys, with_previous
from tillflow.schemas import (
    ADDRESS,
    BRONZE_ARRIVAL_ORDER,
    INVOICE,
    INVOICE_FIELDS,
    LINE_ITEM,
    NESTED_FIELDS,
    REQUIRED_FIELDS,
    SCALAR_FIELDS,
    prune_invoice_schema,
)
from tillflow.storage.scratch import materialize

AMOUNT_TOLERANCE = 0.015
CLOCK_TOLERANCE_MS = 5 * MINUTE_MS

# Separates epoch seconds from milliseconds: this is 1973 in milliseconds, but 5138 in seconds.
MIN_EPOCH_MILLIS = 10**11


def _amount_mismatch_sql(left: str, right: str) -> str:
    return f"abs({left} - ({right})) > {AMOUNT_TOLERANCE}"


# The violation condition for each rule. A comparison with a null operand is not a violation.
INVOICE_RULES = {
    "missing_field": " OR ".join(f"{name} IS NULL" for name in REQUIRED_FIELDS),
    "no_lines": "nvl(array_size(InvoiceLineItems), 0) = 0",
    "item_count": "NumberOfItems != array_size(InvoiceLineItems)",
    "line_value": (
        f"exists(InvoiceLineItems, i -> {_amount_mismatch_sql('i.TotalValue', 'i.ItemPrice * i.ItemQty')})"
    ),
    "taxable_amount": _amount_mismatch_sql(
        "TaxableAmount",
        "aggregate(InvoiceLineItems.TotalValue, 0D, (s, v) -> s + coalesce(v, 0))",
    ),
    "total_amount": _amount_mismatch_sql(
        "TotalAmount", "TaxableAmount + CGST + SGST + CESS"
    ),
}


def broken_rules(invoices: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Return one row per invoice and violated ``rule`` in ``INVOICE_RULES``. Supports streaming."""
    checks = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in INVOICE_RULES.items()
    )
    rule_sql = f"explode(array_compact(array({checks}))) AS rule"
    return invoices.selectExpr(*keep, rule_sql, "InvoiceNumber")


def clock_faults(invoices: DataFrame) -> DataFrame:
    """Count invoices per till by type of clock fault. These distort windows and sale dates."""
    state_sql = f"""
        CASE WHEN nvl(CreatedTime, 0) <= 0 THEN 'unset'
             WHEN CreatedTime < {MIN_EPOCH_MILLIS} THEN 'in_seconds'
             WHEN CreatedTime > unix_millis(ingested_at) + {CLOCK_TOLERANCE_MS} THEN 'ahead'
             WHEN pmod(CreatedTime, {MINUTE_MS}) = 0 THEN 'whole_minutes' END AS state
    """
    faults = ("unset", "in_seconds", "ahead", "whole_minutes")
    fault_counts = (
        F.expr(f"count_if(state = '{fault}') AS `{fault}`") for fault in faults
    )
    by_till = invoices.selectExpr("StoreID", "PosID", state_sql).groupBy(
        "StoreID", "PosID"
    )
    return by_till.agg(F.expr("count(*) AS invoices"), *fault_counts)


def find_corrected_fields(invoices: DataFrame) -> DataFrame:
    """Return bronze rows that differ from the invoice's previous version, with the changed fields.

    Most invoice numbers occur only once and are filtered out using that column alone. For the
    rest, the address and line items are compared by digest.
    """
    keys = ["InvoiceNumber"]
    duplicate_keys = materialize(
        invoices.groupBy(keys).count().filter("count > 1").select(keys)
    )
    digests = {name: content_digest(name) for name in NESTED_FIELDS}
    versions = materialize(
        invoices.join(duplicate_keys, keys, "semi").withColumns(digests)
    )
    sliced = slice_hot_keys(versions, keys, BRONZE_ARRIVAL_ORDER)
    changes_sql = ", ".join(
        f"IF({f} <=> previous.{f}, NULL, '{f}')" for f in INVOICE_FIELDS
    )
    return (
        with_previous(sliced, keys, BRONZE_ARRIVAL_ORDER, INVOICE_FIELDS)
        .filter("previous IS NOT NULL")
        .selectExpr(
            "row_id",
            "previous.row_id AS previous_row_id",
            *keys,
            f"array_compact(array({changes_sql})) AS changed_fields",
            "TotalAmount - previous.TotalAmount AS amount_change",
        )
        .filter("size(changed_fields) > 0")
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count blank and malformed lines, invoices with and without items, and item rows per file."""
    decoded = decode_lines(lines, prune_invoice_schema("InvoiceLineItems"))
    return (
        decoded.withColumn("items", line_count("invoice.InvoiceLineItems"))
        .groupBy("file_id")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(invoice IS NULL) AS blank_lines"),
            F.expr("count_if(fault = 'malformed') AS malformed_lines"),
            F.expr(
                "count_if(invoice IS NOT NULL AND NOT fault <=> 'malformed' AND items = 0)"
                " AS lineless_invoices"
            ),
            F.expr("count_if(items > 0) AS flattened_invoices"),
            F.expr("sum(items) AS item_rows"),
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file line for line, each with the first such file.

    A file's fingerprint is the XOR of a 128-bit hash of each line's number and text. XOR supports
    partial aggregation, so a file never has to be collected in one place.
    """
    hash_exprs = (f"bit_xor(xxhash64({seed}, line_no, line_text))" for seed in (1, 2))
    files = lines.groupBy("file_id").agg(
        F.expr("min(landed_at) AS landed_at"),
        F.expr("count(*) AS line_count"),
        F.expr(f"array({', '.join(hash_exprs)}) AS fingerprint"),
    )
    content_keys = ["line_count", "fingerprint"]
    originals = first_per_key(
        files, content_keys, ["landed_at", "file_id"]
    ).withColumnsRenamed({"file_id": "first_file_id", "landed_at": "first_landed_at"})
    return (
        files.join(originals, content_keys)
        .filter("file_id != first_file_id")
        .select(
            "file_id", "landed_at", "line_count", "first_file_id", "first_landed_at"
        )
    )


def compute_control_totals(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile line item counts and unit totals between bronze and silver per sale date."""
    units_sql = "aggregate(InvoiceLineItems.ItemQty, 0L, (s, v) -> s + coalesce(v, 0))"
    date_col = sale_date().alias("sale_date")
    expected = bronze.select(
        date_col,
        line_count("InvoiceLineItems.ItemQty"),
        F.expr(units_sql),
        F.lit(False),
    )
    actual = silver.select(date_col, F.lit(1), "ItemQty", F.lit(True))
    agg_exprs = [
        F.expr(f"nvl(sum({metric}) FILTER (WHERE {condition}), 0) AS {layer}_{metric}")
        for layer, condition in (("bronze", "NOT in_silver"), ("silver", "in_silver"))
        for metric in ("lines", "units")
    ]
    return (
        expected.union(actual)
        .toDF("sale_date", "lines", "units", "in_silver")
        .filter("lines > 0")
        .groupBy("sale_date")
        .agg(*agg_exprs)
        .selectExpr(
            "*",
            "bronze_lines = silver_lines AND bronze_units = silver_units AS balanced",
        )
    )


def find_unknown_fields(lines: DataFrame) -> DataFrame:
    """Report fields not in the invoice schema by ``level``, with first and last landing times."""

    def unknown_fields_sql(
        level: str, keys_sql: str, known_fields: Sequence[str]
    ) -> str:
        return f"'{level}', array_except({keys_sql}, array({', '.join(map(repr, known_fields))}))"

    string_map = MapType(StringType(), StringType())
    nested_schema = StructType().add("DeliveryAddress", string_map)
    nested_schema.add("InvoiceLineItems", ArrayType(string_map))
    item_keys_sql = (
        "flatten(transform(invoice.InvoiceLineItems, i -> nvl(map_keys(i), array())))"
    )
    levels = [
        unknown_fields_sql("invoice", "json_object_keys(line_text)", INVOICE.names),
        unknown_fields_sql(
            "address", "map_keys(invoice.DeliveryAddress)", ADDRESS.names
        ),
        unknown_fields_sql("line_item", item_keys_sql, LINE_ITEM.names),
    ]
    return (
        decode_lines(lines, nested_schema)
        .filter("NOT fault <=> 'malformed'")
        .withColumn("line_text", strip_bom(F.col("line_text")))
        .selectExpr(
            "file_id", "landed_at", f"stack(3, {', '.join(levels)}) AS (level, names)"
        )
        .selectExpr("file_id", "landed_at", "level", "explode(names) AS field_name")
        .groupBy("level", "field_name")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT file_id) AS file_count"),
            F.expr("min(landed_at) AS first_landed"),
            F.expr("max(landed_at) AS last_landed"),
        )
    )


def field_profile(invoices: DataFrame) -> DataFrame:
    """Count rows, nulls, empty strings and exact distinct values per ingest date and scalar field.

    Values are partially aggregated within each task, so only distinct values are shuffled.
    """

    def stack_row_sql(index: int, name: str) -> str:
        data_type = INVOICE[name].dataType
        if isinstance(data_type, StringType):
            return f"{index}, {name}, NULL, NULL"
        is_int = data_type.typeName() != "double"
        return (
            f"{index}, NULL, bigint({name}), NULL"
            if is_int
            else f"{index}, NULL, NULL, {name}"
        )

    stack_rows = ", ".join(
        stack_row_sql(index, name) for index, name in enumerate(SCALAR_FIELDS)
    )
    unpivot_sql = (
        f"stack({len(SCALAR_FIELDS)}, {stack_rows}) AS (field, text, whole, amount)"
    )
    field_names_sql = f"array({', '.join(map(repr, SCALAR_FIELDS))})"
    is_null_sql = "text IS NULL AND whole IS NULL AND amount IS NULL"
    return (
        invoices.withColumn("ingest_date", utc_date("ingested_at"))
        .selectExpr("ingest_date", unpivot_sql)
        .groupBy("ingest_date", "field", "text", "whole", "amount")
        .count()
        .groupBy("ingest_date", F.expr(f"{field_names_sql}[field] AS field_name"))
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr(f"sum(IF({is_null_sql}, count, 0)) AS null_count"),
            F.expr("sum(IF(text = '', count, 0)) AS empty_count"),
            F.expr(f"count_if(NOT ({is_null_sql})) AS distinct_count"),
        )
    )


def reconcile_sources(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Count file and topic records per invoice number and check whether the sources match.

    ``status`` is ``files_only``, ``topic_only``, ``same`` if both sources have the same set of
    distinct payloads, or ``different``.
    """

    def select_digests(invoices: DataFrame, in_file: bool) -> DataFrame:
        digest = content_digest(*INVOICE_FIELDS).alias("digest")
        return invoices.select("InvoiceNumber", digest, F.lit(in_file).alias("in_file"))

    status_sql = """
        CASE WHEN sum(on_topic) = 0 THEN 'files_only'
             WHEN sum(in_files) = 0 THEN 'topic_only'
             WHEN every(in_files > 0 AND on_topic > 0) THEN 'same'
             ELSE 'different' END AS status
    """
    return (
        select_digests(extract_file_invoices(lines), True)
        .unionByName(select_digests(numbered_topic_invoices(messages), False))
        .groupBy("InvoiceNumber", "digest")
        .agg(
            F.expr("count_if(in_file) AS in_files"),
            F.expr("count_if(NOT in_file) AS on_topic"),
        )
        .groupBy("InvoiceNumber")
        .agg(
            F.expr("sum(in_files) AS file_copies"),
            F.expr("sum(on_topic) AS topic_copies"),
            F.expr(status_sql),
        )
    )
