"""Column expressions for validating raw JSON strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"


def strip_bom(text: Column) -> Column:
    """Remove a leading byte order mark, as Spark's JSON file reader does."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def is_json_object(text: Column) -> Column:
    """Check whether a string is a single well-formed JSON object."""
    text = strip_bom(text)
    return text.rlike(r"\A[ \t\r\n]*+\{") & F.try_parse_json(text).isNotNull()
