"""Explicit schemas for invoices and messages. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Field names, types and order of the invoice JSON sent by POS terminals.
ADDRESS = _struct(
    AddressLine=StringType(),
    City=StringType(),
    State=StringType(),
    PinCode=StringType(),
    ContactNumber=StringType(),
)
LINE_ITEM = _struct(
    ItemCode=StringType(),
    ItemDescription=StringType(),
    ItemPrice=DoubleType(),
    ItemQty=LongType(),
    TotalValue=DoubleType(),
)
INVOICE = _struct(
    InvoiceNumber=StringType(),
    CreatedTime=LongType(),
    StoreID=StringType(),
    PosID=StringType(),
    CashierID=StringType(),
    CustomerType=StringType(),
    CustomerCardNo=StringType(),
    TotalAmount=DoubleType(),
    NumberOfItems=IntegerType(),
    PaymentMethod=StringType(),
    TaxableAmount=DoubleType(),
    CGST=DoubleType(),
    SGST=DoubleType(),
    CESS=DoubleType(),
    DeliveryType=StringType(),
    DeliveryAddress=ADDRESS,
    InvoiceLineItems=ArrayType(LINE_ITEM),
)

# A bronze invoice row, with ingestion metadata that records arrival order.
NUMBERED_INVOICE = StructType(
    [*_struct(row_id=LongType(), ingested_at=TimestampType()), *INVOICE.fields]
)

INVOICE_FIELDS = tuple(INVOICE.names)
NESTED_FIELDS = ("DeliveryAddress", "InvoiceLineItems")
SCALAR_FIELDS = tuple(name for name in INVOICE_FIELDS if name not in NESTED_FIELDS)
REQUIRED_FIELDS = ("InvoiceNumber", "CreatedTime", "StoreID", "TotalAmount")

# The schema of Spark's Kafka source, which every broker in this library returns.
MESSAGE = _struct(
    key=BinaryType(),
    value=BinaryType(),
    topic=StringType(),
    partition=IntegerType(),
    offset=LongType(),
    timestamp=TimestampType(),
    timestampType=IntegerType(),
)

# A decoded message in a bronze table.
BRONZE_MESSAGE = _struct(
    key=StringType(), value=INVOICE, topic=StringType(), timestamp=TimestampType()
)

# Sort keys that define each feed's arrival order.
MESSAGE_ARRIVAL_ORDER = ("timestamp", "partition", "offset")
FILE_ARRIVAL_ORDER = ("landed_at", "file_id", "line_no")
BRONZE_ARRIVAL_ORDER = ("ingested_at", "row_id")


def prune_invoice_schema(*field_names: str) -> StructType:
    """Prune the invoice schema to ``field_names`` so the JSON parser skips all other fields."""
    return StructType([INVOICE[name] for name in field_names])


def as_struct(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
