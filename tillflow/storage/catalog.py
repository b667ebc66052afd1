"""Helpers for locating, creating and relocating tables in the session catalog."""

from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillflow.storage.folder import Folder


def uses_delta(spark: SparkSession) -> bool:
    """Return whether the default table format is Delta Lake. If not, tables are Parquet."""
    return spark.conf.get("spark.sql.sources.default").lower() == "delta"


def create_if_missing(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create an empty table in the session's default format if it does not exist."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema.toNullable().toDDL()})")


def default_folder(spark: SparkSession, table: str) -> Folder:
    """Return the table's default location under its database directory."""
    database, _, name = table.rpartition(".")
    location = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return Folder(spark, f"{unquote(location)}/{name.lower()}")


def table_folder(spark: SparkSession, table: str) -> Folder:
    """Return the table's location as registered in the catalog."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return Folder(spark, {row[0]: row[1] for row in details}["Location"])


def set_location(spark: SparkSession, table: str, path: str) -> None:
    """Set the table's location to ``path``."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION {quote_sql_string(path)}")


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
