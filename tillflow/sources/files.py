"""Readers for text and JSON Lines files in landing directories."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillflow.functions.words import RECORD_SEPARATOR
from tillflow.operators import decoding
from tillflow.operators.lines import with_line_numbers
from tillflow.schemas import INVOICE
from tillflow.storage.folder import Folder

CLEANUP_MODES = ("off", "archive", "delete")

MAX_BATCH_BYTES = 16 << 30

# By default, Spark skips files a week older than the newest one, which can happen after an outage
# or with clock skew. This limit exceeds any realistic gap between file timestamps.
_UNLIMITED_FILE_AGE = "100000000d"


def file_stream(spark: SparkSession, max_bytes: int | None = None) -> DataStreamReader:
    """Return a stream reader with no file age limit and about ``max_bytes`` per micro-batch."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


@dataclass(frozen=True)
class Landing:
    """A landing directory and its streaming read options.

    ``clean_up`` controls whether Spark's file source keeps a processed file, moves it under
    ``archive``, or deletes it. A micro-batch's files are cleaned up when the next one starts.
    Micro-batch size is limited by ``max_files`` if set, otherwise by ``max_bytes``.
    """

    path: str
    clean_up: str = "off"
    archive: str | None = None
    max_files: int | None = None
    max_bytes: int = MAX_BATCH_BYTES

    def __post_init__(self):
        if self.clean_up not in CLEANUP_MODES:
            raise ValueError(
                f"clean_up must be one of {CLEANUP_MODES}, not {self.clean_up!r}"
            )
        if (self.clean_up == "archive") != (self.archive is not None):
            raise ValueError(
                "an archive folder goes with clean_up='archive', and only with that"
            )

    def keep_apart(self, spark: SparkSession, checkpoint: str) -> None:
        """Reject a checkpoint or archive inside this directory, where it could be read as input."""
        folder = Folder(spark, self.path)
        for other_path in filter(None, (checkpoint, self.archive)):
            if folder.holds(Folder(spark, other_path)):
                raise ValueError(
                    f"{other_path} must not lie inside the landing folder {self.path}"
                )

    def archived(self, spark: SparkSession) -> "Landing":
        """Return a source for archived files. Spark preserves their full path under ``archive``."""
        if self.archive is None:
            raise ValueError(f"the files of {self.path} are not archived")
        source_path = re.sub(r"\A[^:]+:(//[^/]*)?/", "", Folder(spark, self.path).path)
        return Landing(Folder(spark, self.archive).make(source_path))

    def text(
        self,
        spark: SparkSession,
        streaming: bool = False,
        separator: str = RECORD_SEPARATOR,
    ) -> DataFrame:
        """Read records into the ``value`` column, splitting on ``separator``, not on newlines."""
        return (
            self._reader(spark, streaming).option("lineSep", separator).text(self.path)
        )

    def json_lines(
        self,
        spark: SparkSession,
        streaming: bool = False,
        schema: StructType = INVOICE,
        condition: Column | str | None = None,
    ) -> DataFrame:
        """Parse each non-blank line into a row using the rules in ``operators.decoding``.

        Unlike a downstream filter, ``condition`` can be pushed down to the JSON parser.
        """
        reader = self._reader(spark, streaming).options(**decoding.PARSER_OPTIONS)
        parsed = reader.schema(decoding.parser_schema(schema)).json(self.path)
        classified = parsed.withColumn(
            "fault",
            decoding.classify_parse_error(F.col(decoding.CORRUPT_RECORD_COLUMN)),
        )
        if condition is not None and _rejects_nulls(spark, schema, condition):
            return (
                classified.filter("NOT fault <=> 'malformed'")
                .select(schema.names)
                .filter(condition)
            )
        documents = classified.selectExpr(
            *(
                f"{decoding.null_if_malformed(f'`{name}`')} AS `{name}`"
                for name in schema.names
            )
        )
        return documents if condition is None else documents.filter(condition)

    def lines(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """Read raw lines with source file metadata, for jobs that track lineage.

        The columns are ``file_id`` (a hash of the file path), ``landed_at``, ``line_text`` and a
        1-based ``line_no``. Because large files are read in splits, a stream has ``split_start``
        instead of ``line_no``, and jobs apply ``with_line_numbers`` to each micro-batch.
        """
        raw_df = self._reader(spark, streaming).text(self.path)
        lines = raw_df.selectExpr(
            "xxhash64(_metadata.file_path) AS file_id",
            "_metadata.file_modification_time AS landed_at",
            "value AS line_text",
            "_metadata.file_block_start AS split_start",
        )
        return lines if streaming else with_line_numbers(lines)

    def _reader(self, spark: SparkSession, streaming: bool):
        if not streaming:
            return spark.read
        options = {
            "cleanSource": self.clean_up,
            "sourceArchiveDir": self.archive,
            "maxFilesPerTrigger": self.max_files,
        }
        reader = file_stream(spark, None if self.max_files else self.max_bytes)
        return reader.options(**{k: v for k, v in options.items() if v is not None})


def _rejects_nulls(
    spark: SparkSession, schema: StructType, condition: Column | str
) -> bool:
    """Return whether ``condition`` filters out the all-null row that a malformed line produces."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.sql("VALUES (0)").select(*null_columns).filter(condition).isEmpty()
