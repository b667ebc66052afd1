"""Table maintenance jobs: deduplication, backfill, compaction and PII erasure."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.invoices import has_card
from tillflow.functions.times import sale_date, utc_date
from tillflow.operators.invoices import flatten
from tillflow.operators.ranking import last_per_key
from tillflow.storage.batch import Batch
from tillflow.storage.partitioned import PartitionedTable, partition_by_column
from tillflow.storage.reading import read_table
from tillflow.storage.scratch import Workspace, measured
from tillflow.storage.tables import replace_table
from tillflow.streaming.sinks import for_each_batch
from tillflow.streaming.trigger import EVERY_20_SECONDS, Trigger

TARGET_FILE_BYTES = 128 << 20
PERSONAL_ADDRESS_FIELDS = ("AddressLine", "ContactNumber")


def deduplicate_table(spark: SparkSession, table: str) -> None:
    """Rewrite an append-only message table, keeping the latest row for each key and value.

    ``copies`` counts the original rows behind each row and accumulates across runs. The old data
    stays readable until the rewrite succeeds.
    """
    df = read_table(spark, table)
    copies = F.expr("sum(nvl(copies, 1))" if "copies" in df.columns else "count(*)")
    deduplicated = last_per_key(
        df, ["key", "value"], ["timestamp", "topic"], copies=copies
    )
    replace_table(table, deduplicated)


def backfill_silver(invoices: DataFrame, table: str, load: str) -> None:
    """Append the line items of ``invoices`` to a silver table partitioned by ``sale_date``.

    ``load`` identifies the backfill and is also stored as a column. Rerunning the same load is a
    no-op. Files are added only to the affected partitions, and existing files are not modified.
    """
    line_items = flatten(invoices).withColumns(
        {"load": F.lit(load), "sale_date": sale_date()}
    )
    silver = PartitionedTable(
        invoices.sparkSession,
        table,
        line_items.schema,
        partition_by_column("sale_date"),
    )
    silver.append(line_items, Batch(load))


def start_partitioned_bronze(
    invoices: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = EVERY_20_SECONDS,
) -> StreamingQuery:
    """Append bronze rows to a table partitioned by ``ingest_date``, the date of ``ingested_at``.

    Each micro-batch writes its own files. Use ``compact_date_partitions`` to compact them.
    """
    dated = invoices.withColumn("ingest_date", utc_date("ingested_at"))
    bronze = PartitionedTable(
        invoices.sparkSession, table, dated.schema, partition_by_column("ingest_date")
    )
    return for_each_batch(dated, bronze.append, checkpoint, trigger)


def compact_date_partitions(
    spark: SparkSession, table: str, file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact the ``ingest_date`` partitions that have more files than their size requires.

    Returns the compacted partitions, which are all rewritten in one scan and one write. Ingestion
    can run concurrently, because only the files that were read are replaced.
    """
    bronze = PartitionedTable.existing(spark, table)
    files = bronze.read().select(
        "ingest_date", "_metadata.file_path", "_metadata.file_size"
    )
    fragmented = (
        files.distinct()
        .groupBy("ingest_date")
        .agg(
            F.expr(f"ceil(sum(file_size) / {file_bytes}) AS needed"),
            F.expr("count(*) AS files"),
        )
        .filter("needed < files")
    )

    def repartition_by_target_file(df: DataFrame) -> DataFrame:
        target_file_counts = dates.selectExpr("ingest_date AS day", "needed")
        joined = df.join(target_file_counts, F.expr("ingest_date <=> day"))
        return joined.repartition("ingest_date", F.expr("pmod(hash(row_id), needed)"))

    with Workspace(spark) as workspace:
        dates = workspace.store(fragmented)
        if partitions := bronze.partitions_of(dates):
            bronze.rewrite(partitions, repartition_by_target_file, rebalance=False)
    return partitions


def erase_card_pii(cards: DataFrame, table: str) -> list[str]:
    """Null the card number, street and contact number on the invoices of each ``CustomerCardNo``.

    The sales records are retained, and null or empty card numbers match nothing. Only the
    ``ingest_date`` partitions containing a matching card are rewritten. Their old files are deleted
    if this process wrote them. Files from earlier runs are moved to the returned directories, which
    the caller must delete to complete the erasure.
    """
    bronze = PartitionedTable.existing(cards.sparkSession, table)
    join_condition = F.expr("CustomerCardNo = erased")

    def null_if_erased(field: str) -> Column:
        return F.expr(f"IF(erased IS NULL, {field}, NULL)")

    address = F.col("DeliveryAddress")
    for name in PERSONAL_ADDRESS_FIELDS:
        address = address.withField(name, null_if_erased(f"DeliveryAddress.{name}"))
    redacted_columns = {
        "CustomerCardNo": null_if_erased("CustomerCardNo"),
        "DeliveryAddress": address,
    }

    cards_to_erase = (
        cards.filter(has_card()).selectExpr("CustomerCardNo AS erased").distinct()
    )

    def erase_pii(df: DataFrame) -> DataFrame:
        return df.join(cards_to_erase, join_condition, "left").withColumns(
            redacted_columns
        )

    with measured(cards_to_erase):
        if partitions := bronze.partitions_of(
            bronze.read().join(cards_to_erase, join_condition, "semi")
        ):
            bronze.rewrite(partitions, erase_pii)
    return bronze.set_aside()
