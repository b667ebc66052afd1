"""Read job output tables by catalog name or directly from storage."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.storage import catalog
from tillflow.storage.batch_files import SNAPSHOT_PREFIX, BatchFiles
from tillflow.storage.description import TableMetadata, read_table_metadata
from tillflow.storage.folder import Folder
from tillflow.storage.partitioned import read_partitioned


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read all committed batches of a table, refreshing Spark's cached file listing first."""
    spark.catalog.refreshTable(table)
    folder = catalog.default_folder(spark, table)
    metadata = read_table_metadata(folder)
    if metadata and metadata.partitioning:
        return _read_folder(spark, folder, metadata)
    return spark.table(table)


def discover_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Return the tables in a warehouse or database folder by name, bypassing the catalog."""
    root, tables = Folder(spark, location), {}
    for name in root.names():
        folder = Folder(spark, root / name)
        if metadata := read_table_metadata(folder):
            tables[name] = _read_folder(spark, folder, metadata)
    return tables


def query_stored_tables(spark: SparkSession, location: str, sql: str) -> DataFrame:
    """Run ``sql`` in a new session with the tables in ``location`` as temporary views."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone")
    )
    for name, df in discover_tables(session, location).items():
        df.createTempView(f"`{name}`")
    return session.sql(sql)


def _read_folder(
    spark: SparkSession, folder: Folder, metadata: TableMetadata
) -> DataFrame:
    if metadata.partitioning:
        df = read_partitioned(spark, folder, metadata)
    elif folder.exists(f"{SNAPSHOT_PREFIX}{0:012d}"):
        df = BatchFiles(spark, folder.path, metadata.schema).read()
    else:
        df = spark.read.schema(metadata.schema).parquet(folder.path)
    return df.select(metadata.shown.names)
