"""DuckDB relations over the recorded feeds, shared by the other ``*_sql`` modules.

Decoding is implemented field by field here to keep it independent of Spark's parser.
"""

from pyspark.sql.types import ArrayType, DataType, StructType

from tillflow.schemas import ADDRESS, INVOICE, INVOICE_FIELDS, LINE_ITEM, SCALAR_FIELDS

# DuckDB JSON types accepted for each Spark data type.
_ACCEPTED_JSON_TYPES = {
    "string": "'VARCHAR', 'BIGINT', 'UBIGINT'",
    "int": "'BIGINT', 'UBIGINT'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def _decode_sql(json: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = (
            f"{f.name} := " + _decode_sql(_json_field_sql(json, f.name), f.dataType)
            for f in data_type
        )
        return f"CASE WHEN json_type({json}) = 'OBJECT' THEN struct_pack({', '.join(fields)}) END"
    if isinstance(data_type, ArrayType):
        elements = _transform_array_sql(json, _decode_sql("e", data_type.elementType))
        return f"CASE WHEN json_type({json}) = 'ARRAY' THEN {elements} END"
    type_name = data_type.simpleString()
    value = f"TRY_CAST(json_extract_string({json}, '$') AS {type_name})"
    return f"CASE WHEN json_type({json}) IN ({_ACCEPTED_JSON_TYPES[type_name]}) THEN {value} END"


def _type_mismatch_sql(json: str, data_type: DataType) -> str:
    actual_type = f"coalesce(json_type({json}), 'NULL')"
    if isinstance(data_type, StructType):
        mismatches = " OR ".join(
            _type_mismatch_sql(_json_field_sql(json, f.name), f.dataType)
            for f in data_type
        )
        return f"({actual_type} NOT IN ('NULL', 'OBJECT') OR {mismatches})"
    if isinstance(data_type, ArrayType):
        mismatches = _transform_array_sql(
            json, _type_mismatch_sql("e", data_type.elementType)
        )
        return f"({actual_type} NOT IN ('NULL', 'ARRAY') OR coalesce(list_bool_or({mismatches}), false))"
    return f"({actual_type} != 'NULL' AND {_decode_sql(json, data_type)} IS NULL)"


def _json_field_sql(json: str, field_name: str) -> str:
    return f"json_extract({json}, '$.{field_name}')"


def _transform_array_sql(json: str, expression: str) -> str:
    return f"list_transform(json_extract({json}, '$[*]'), lambda e: {expression})"


def _restore_field_case(value: str, data_type: DataType) -> str:
    """Build SQL that restores the schema's casing to a stored value's lowercase field names."""
    if isinstance(data_type, StructType):
        fields = (
            f"{f.name} := " + _restore_field_case(f"{value}.{f.name}", f.dataType)
            for f in data_type
        )
        return (
            f"CASE WHEN {value} IS NOT NULL THEN struct_pack({', '.join(fields)}) END"
        )
    if isinstance(data_type, ArrayType):
        return f"list_transform({value}, lambda e: {_restore_field_case('e', data_type.elementType)})"
    return value


def _with_invoice(source_sql: str) -> str:
    """Parse ``text``, adding ``blank``, ``malformed``, ``doc``, ``invoice`` and its fields."""
    return rf"""(
        SELECT *, invoice.*
        FROM (
            SELECT *, {_decode_sql("doc", INVOICE)} AS invoice
            FROM (
                SELECT *, CASE WHEN malformed THEN '{{}}' WHEN NOT blank THEN text END::JSON AS doc
                FROM (
                    SELECT *,
                           regexp_full_match(text, '[ \t\r\n]*') AS blank,
                           NOT blank AND try(json_type(text)) IS DISTINCT FROM 'OBJECT' AS malformed
                    FROM (SELECT * REPLACE (regexp_replace(text, '^\x{{FEFF}}', '') AS text)
                          FROM ({source_sql}))))))"""


MISTYPED = _type_mismatch_sql("doc", INVOICE)
INVOICE_COLUMNS = ", ".join(INVOICE_FIELDS)
FLAT_COLUMNS = ", ".join([*SCALAR_FIELDS, *ADDRESS.names, *LINE_ITEM.names])
LINE_COUNT = "coalesce(len(InvoiceLineItems), 0)::INTEGER"
TILL_MILLIS = "CASE WHEN CreatedTime BETWEEN 0 AND 253370764799999 THEN CreatedTime END"
SALE_DATE = f"make_timestamp({TILL_MILLIS} * 1000)::DATE"

FILE_LINES = _with_invoice("SELECT *, line_text AS text FROM invoice_file_lines")

MESSAGES = _with_invoice("""
    SELECT msg_partition AS "partition", msg_offset AS "offset", msg_timestamp AS "timestamp",
           topic, msg_key, msg_value, try(decode(msg_key)) AS key,
           coalesce(try(decode(coalesce(msg_value, ''::BLOB))), 'not text') AS text
    FROM topic_messages WHERE topic = 'invoices'
""")

BRONZE = f"""(
    SELECT row_id, ingested_at,
           {", ".join(f"{_restore_field_case(f.name, f.dataType)} AS {f.name}" for f in INVOICE)}
    FROM bronze_invoices)"""

STORED_MESSAGES = f"""(
    SELECT msg_key AS key, {_restore_field_case("msg_value", INVOICE)} AS invoice, topic,
           msg_timestamp AS "timestamp"
    FROM bronze_messages)"""

MESSAGE_OUTPUT_COLUMNS = (
    'key, invoice IS NULL AS value_is_null, invoice.*, topic, "timestamp"'
)


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def line_items(invoices: str) -> str:
    """Build SQL that explodes invoices into one row per line item, numbered in ``line_pos``."""
    return f"""(
        SELECT *, DeliveryAddress.*, item.*
        FROM (SELECT *, unnest(InvoiceLineItems) AS item,
                     generate_subscripts(InvoiceLineItems, 1)::INTEGER AS line_pos
              FROM {invoices}))"""


# Unicode lowercases the dotted capital I to an i with a combining dot; DuckDB would drop the dot.
_TEXT = "replace(file_text, chr(304), 'i' || chr(775))"

WORDS = rf"""(
    SELECT *
    FROM (SELECT {utc_date("landed_at")} AS landed_date,
                 lower(unnest(string_split(replace({_TEXT}, '.', ' '), ' '))) AS words
          FROM text_files)
    WHERE regexp_full_match(words, '[a-z]+(\r\n|[\n\r\x{{85}}\x{{2028}}\x{{2029}}])?'))"""
