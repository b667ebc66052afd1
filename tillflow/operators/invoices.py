"""Invoice decoding and flattening, shared by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.operators.decoding import decode_json
from tillflow.operators.lines import with_line_numbers
from tillflow.schemas import INVOICE, SCALAR_FIELDS


def decode_lines(lines: DataFrame, schema: StructType = INVOICE) -> DataFrame:
    """Parse ``line_text`` into ``invoice`` (null for blank lines), with any error in ``fault``."""
    return decode_json(lines, F.col("line_text"), schema, "invoice")


def extract_file_invoices(lines: DataFrame, schema: StructType = INVOICE) -> DataFrame:
    """Parse file lines into invoices with source metadata, dropping null invoice numbers."""
    decoded = decode_lines(with_line_numbers(lines), schema)
    valid_invoices = decoded.filter("invoice.InvoiceNumber IS NOT NULL")
    return valid_invoices.selectExpr("invoice.*", "landed_at", "file_id", "line_no")


def explode_line_items(
    invoices: DataFrame, keep: Sequence[str] = (), keep_empty: bool = False
) -> DataFrame:
    """Explode invoices into one row per line item.

    The output has the ``keep`` columns, a 1-based ``line_pos``, then the scalar, address and item
    fields. An invoice with a null or empty item array is dropped, unless ``keep_empty`` is set, in
    which case it yields one row with ``line_pos`` 0 and null item fields.
    """
    items = invoices.selectExpr(
        "*", "posexplode_outer(InvoiceLineItems) AS (_index, _item)"
    )
    if not keep_empty:
        items = items.filter("_index IS NOT NULL")
    return items.selectExpr(
        *keep,
        "coalesce(_index + 1, 0) AS line_pos",
        *SCALAR_FIELDS,
        "DeliveryAddress.*",
        "_item.*",
    )


def flatten(invoices: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per line item, with the 15 scalar, five address and five item fields."""
    items_expr = f"{'inline_outer' if keep_empty else 'inline'}(InvoiceLineItems)"
    return invoices.selectExpr(*SCALAR_FIELDS, "DeliveryAddress.*", items_expr)
