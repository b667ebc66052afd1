"""Helpers for building small test inputs. All invoices and messages are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.schemas import MESSAGE, as_struct
from tillflow.storage.scratch import write_files

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)


def make_df(spark: SparkSession, schema: StructType | str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def invoice(number: str | None, items: int = 1, **fields) -> str:
    """Return a JSON invoice with ``items`` line items, each with a quantity of one."""
    line_items = [
        {"ItemCode": f"I{n}", "ItemQty": 1, "TotalValue": 2.5} for n in range(items)
    ]
    defaults = {
        "StoreID": "S1",
        "CreatedTime": int(NOON.timestamp()) * 1000,
        "TotalAmount": 2.5,
    }
    return json.dumps(
        {"InvoiceNumber": number, **defaults, "InvoiceLineItems": line_items, **fields}
    )


def message(
    offset: int, value: str | None, key="S1", minute: float = 0, partition=0
) -> tuple:
    key, value = (None if text is None else text.encode() for text in (key, value))
    return key, value, "invoices", partition, offset, minutes_after_noon(minute), 0


def messages(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, MESSAGE, *rows).coalesce(1)


def write_landing_file(landing_dir: Path | str, *lines: str) -> Path:
    """Atomically write a file to the landing directory and return its path."""
    Path(landing_dir).mkdir(parents=True, exist_ok=True)
    temp_file = Path(landing_dir, f"_{uuid4().hex}")
    temp_file.write_bytes("\n".join(lines).encode())
    return temp_file.rename(temp_file.with_name(f"{temp_file.name[1:]}.txt"))


def delete_checkpoint_commit(checkpoint: str, number: int) -> None:
    """Delete a micro-batch's commit files to simulate a crash between its write and its commit."""
    for filename in (str(number), f".{number}.crc"):
        Path(checkpoint, "commits", filename).unlink()


class InputStream:
    """A Parquet-backed streaming source that tests can append rows to."""

    def __init__(self, spark: SparkSession, source_dir: Path, schema: StructType | str):
        source_dir.mkdir(parents=True)
        self._spark = spark
        self._folder = str(source_dir)
        self._schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self._folder)

    def add(self, *rows: tuple) -> None:
        self.add_frame(make_df(self._spark, self._schema, *rows).coalesce(1))

    def add_frame(self, df: DataFrame) -> None:
        write_files(df, self._folder, mode="append")
