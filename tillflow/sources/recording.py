"""The retail chain's recorded feeds and tables, each stored as one Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.schemas import INVOICE, MESSAGE
from tillflow.sources.broker import INVOICE_TOPIC, Topics, topic_names
from tillflow.sources.files import MAX_BATCH_BYTES, file_stream

RECORDED_COLUMNS = {
    "text_files": {
        "file_id": "bigint",
        "landed_at": "timestamp",
        "file_text": "string",
    },
    "invoice_file_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "landed_at": "timestamp",
        "line_text": "string",
    },
    "bronze_invoices": {
        "row_id": "bigint",
        "ingested_at": "timestamp",
        **{field.name: field.dataType.simpleString() for field in INVOICE},
    },
    "topic_messages": {
        "msg_key": "binary",
        "msg_value": "binary",
        "topic": "string",
        "msg_partition": "int",
        "msg_offset": "bigint",
        "msg_timestamp": "timestamp",
        "timestamptype": "int",
    },
    "bronze_messages": {
        "msg_key": "string",
        "msg_value": INVOICE.simpleString(),
        "topic": "string",
        "msg_timestamp": "timestamp",
    },
    "stores": {
        "StoreID": "string",
        "store_city": "string",
        "store_state": "string",
        "store_format": "string",
    },
    "item_prices": {
        "ItemCode": "string",
        "valid_from": "timestamp",
        "list_price": "double",
    },
    "erasure_requests": {
        "request_id": "bigint",
        "CustomerCardNo": "string",
        "requested_at": "timestamp",
    },
}


class Recording:
    """Reads recorded tables in place as batch or streaming DataFrames.

    Column names are lowercase in the files; the DataFrames use the invoice schema's casing.
    With ``held_back``, streams emit no rows, simulating a feed whose data has not arrived yet.

    Streams read a table's files in micro-batches of ``max_bytes``. The files are unordered, so a
    job that depends on arrival order must disable this limit and read them in a single batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        streaming: bool = False,
        held_back: bool = False,
        max_bytes: int | None = MAX_BATCH_BYTES,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._streaming = streaming
        self._file_names = "held-back" if held_back else "*"
        self._max_bytes = max_bytes

    def text_files(self) -> DataFrame:
        return self._table("text_files")

    def invoice_file_lines(self) -> DataFrame:
        return self._table("invoice_file_lines")

    def bronze_invoices(self) -> DataFrame:
        return self._table("bronze_invoices")

    def bronze_messages(self) -> DataFrame:
        return self._table("bronze_messages").toDF("key", "value", "topic", "timestamp")

    def stores(self) -> DataFrame:
        return self._table("stores")

    def item_prices(self) -> DataFrame:
        return self._table("item_prices")

    def erasure_requests(self) -> DataFrame:
        return self._table("erasure_requests")

    def all_messages(self) -> DataFrame:
        """Return the messages from all topics, using the broker's column names."""
        return self._table("topic_messages").toDF(*MESSAGE.names)

    def messages(self, topics: Topics = INVOICE_TOPIC) -> DataFrame:
        """Return the messages from the given topics, matched by exact name."""
        return self.all_messages().filter(F.col("topic").isin(topic_names(topics)))

    def _table(self, name: str) -> DataFrame:
        columns = RECORDED_COLUMNS[name]
        schema = ", ".join(f"{column} {dtype}" for column, dtype in columns.items())
        if self._spark.conf.get("spark.sql.caseSensitive") != "true":
            return self._load(name, schema)
        cast_exprs = (
            f"CAST({c.lower()} AS {dtype}) AS {c}" for c, dtype in columns.items()
        )
        return self._load(name, schema.lower()).selectExpr(*cast_exprs)

    def _load(self, name: str, schema: str) -> DataFrame:
        if not self._streaming:
            return self._spark.read.schema(schema).parquet(
                f"{self._data_dir}/{name}.parquet"
            )
        reader = file_stream(self._spark, self._max_bytes).schema(schema)
        # The streaming file source accepts a single file only through a glob pattern.
        return reader.parquet(
            f"{self._data_dir}/{name}[.]parquet", pathGlobFilter=self._file_names
        )
