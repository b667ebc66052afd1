"""Column expressions for invoice fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a JSON field set to negative zero. String contents never match: their quotes are escaped.
_NEGATIVE_ZERO = r'":-0\.0(?=[,}])(?<!\\":-0\.0)'


def line_count(column: str = "InvoiceLineItems") -> Column:
    """Return the size of a line item array, or 0 if it is null."""
    return F.expr(f"coalesce(array_size({column}), 0)")


def has_card(column: str = "CustomerCardNo") -> Column:
    """Check whether the loyalty card number is non-empty."""
    return F.expr(f"{column} != ''")


def total(column: str) -> Column:
    """Sum a column, returning 0 if all values are null."""
    return F.expr(f"coalesce(sum({column}), 0)")


def content_digest(*columns: Column | str) -> Column:
    """Return a SHA-256 digest for testing field-by-field equality of the given columns.

    Equality is null-safe, a null struct differs from a struct of nulls, array order matters and
    numbers compare by value. Joins and aggregations can shuffle 32 bytes instead of whole invoices.
    """
    json_text = F.to_json(F.struct(*columns), {"ignoreNullFields": "true"})
    normalized = F.regexp_replace(json_text, _NEGATIVE_ZERO, '":0.0')
    return F.unhex(F.sha2(normalized, 256))
