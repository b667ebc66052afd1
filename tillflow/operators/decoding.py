"""Parse JSON text with an explicit schema.

Field names must match exactly, and unknown fields are ignored. A missing or mistyped field becomes
null without affecting other fields. Text that is not a JSON object produces a struct of nulls, and
blank text produces a null struct. A leading byte order mark is ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.functions.documents import is_json_object, strip_bom

CORRUPT_RECORD_COLUMN = "_faulty_text"
PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def parser_schema(schema: StructType) -> StructType:
    """Return ``schema`` with the corrupt record column appended."""
    return StructType(list(schema.fields)).add(CORRUPT_RECORD_COLUMN, "string")


def prevent_pushdown(value: Column) -> Column:
    """Prevent predicate pushdown from duplicating an expensive expression in each filter."""
    return F.explode(F.array(value))


def classify_parse_error(corrupt_record: Column) -> Column:
    """Return ``malformed``, ``mistyped`` or null. Only records flagged as corrupt are rechecked."""
    error_type = F.when(is_json_object(corrupt_record), "mistyped").otherwise(
        "malformed"
    )
    return F.when(corrupt_record.isNotNull(), error_type)


def null_if_malformed(field: str) -> str:
    """Build SQL that nulls a malformed record's field, as the parser may return partial results."""
    return f"IF(fault <=> 'malformed', NULL, {field})"


def decode_json(
    df: DataFrame, text: Column, schema: StructType, output_col: str
) -> DataFrame:
    """Parse ``text`` into the struct column ``output_col``, recording any error in ``fault``."""
    parsed = F.from_json(strip_bom(text), parser_schema(schema), PARSER_OPTIONS)
    fields = ", ".join(
        f"{null_if_malformed(f'_parsed.`{n}`')} AS `{n}`" for n in schema.names
    )
    return (
        df.withColumn("_parsed", prevent_pushdown(parsed))
        .withColumn(
            "fault", classify_parse_error(F.col(f"_parsed.{CORRUPT_RECORD_COLUMN}"))
        )
        .withColumn(output_col, F.expr(f"IF(_parsed IS NULL, NULL, struct({fields}))"))
        .drop("_parsed")
    )
