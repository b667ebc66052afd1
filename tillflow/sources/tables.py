"""Streaming reads from catalog tables."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.files import file_stream
from tillflow.storage.catalog import table_folder
from tillflow.storage.folder import Folder

_SOURCE_TABLE_MARKER = "followed-table"


def read_table_stream(spark: SparkSession, table: str, checkpoint: str) -> DataFrame:
    """Stream the rows appended to a table, for the query that uses ``checkpoint``.

    Raises ``ValueError`` if the table was replaced after the checkpoint was created. All its rows
    are then in new files, so the query would reprocess them.
    """
    checkpoint_folder = Folder(spark, checkpoint)
    snapshot = table_folder(spark, table).path.rpartition("/")[2]
    if not checkpoint_folder.exists(_SOURCE_TABLE_MARKER):
        checkpoint_folder.write_text(_SOURCE_TABLE_MARKER, snapshot)
    if checkpoint_folder.read_text(_SOURCE_TABLE_MARKER) != snapshot:
        raise ValueError(
            f"{table} was replaced; follow it into a new table with a new checkpoint"
        )
    return file_stream(spark).table(table)
