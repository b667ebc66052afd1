"""Serialization of rows to and from keyed JSON messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.operators.decoding import decode_json
from tillflow.schemas import BRONZE_MESSAGE, INVOICE

BRONZE_MESSAGE_COLUMNS = tuple(BRONZE_MESSAGE.names)


def encode_messages(rows: DataFrame, key: str = "StoreID") -> DataFrame:
    """Serialize each row as JSON without null fields, keyed by column ``key`` cast to string."""
    return rows.select(
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct("*"), {"ignoreNullFields": "true"}).alias("value"),
    )


def decode_messages(messages: DataFrame, schema: StructType = INVOICE) -> DataFrame:
    """Decode ``key`` as UTF-8 and parse ``value`` as JSON; a blank value becomes null."""
    decoded = decode_json(messages, F.expr("string(value)"), schema, "value")
    return decoded.withColumn("key", F.expr("string(key)")).drop("fault")


def extract_topic_invoices(
    messages: DataFrame, schema: StructType = INVOICE
) -> DataFrame:
    """Return each message's ``partition``, ``offset``, ``timestamp`` and parsed invoice fields."""
    decoded = decode_messages(messages, schema)
    return decoded.selectExpr("partition", "offset", "timestamp", "value.*")


def numbered_topic_invoices(
    messages: DataFrame, schema: StructType = INVOICE
) -> DataFrame:
    """Like ``extract_topic_invoices``, but drop messages without a parseable invoice number."""
    return extract_topic_invoices(messages, schema).filter("InvoiceNumber IS NOT NULL")


def spread_value(messages: DataFrame) -> DataFrame:
    """Flatten ``value``; ``value_is_null`` distinguishes a null struct from all-null fields."""
    expansions = {"value": ["value IS NULL AS value_is_null", "value.*"]}
    return messages.selectExpr(
        *(e for name in messages.columns for e in expansions.get(name, [name]))
    )
