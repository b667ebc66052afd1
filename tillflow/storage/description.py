"""Metadata stored in a table's directory so that the table can be opened without a catalog."""

import json
from typing import NamedTuple

from pyspark.sql.types import StructType

from tillflow.storage.folder import Folder

_METADATA_DIR = "_description"


class PartitionSpec(NamedTuple):
    """A table's partition column and the SQL expression that computes it."""

    column: str
    sql: str


class TableMetadata(NamedTuple):
    schema: StructType
    partitioning: PartitionSpec | None = None

    @property
    def shown(self) -> StructType:
        """The schema exposed to readers, excluding underscore-prefixed internal columns."""
        return StructType(
            [field for field in self.schema if not field.name.startswith("_")]
        )


def read_table_metadata(folder: Folder) -> TableMetadata | None:
    """Return the metadata version with the most columns, or None if ``folder`` is not a table."""
    names = folder.names(_METADATA_DIR)
    if not names:
        return None
    schema, partitioning = json.loads(folder.read_text(f"{_METADATA_DIR}/{names[-1]}"))
    return TableMetadata(
        StructType.fromJson(schema), partitioning and PartitionSpec(*partitioning)
    )


def write_table_metadata(folder: Folder, metadata: TableMetadata) -> None:
    """Write ``metadata``, unless a version with the same number of columns exists."""
    name = f"{_METADATA_DIR}/{len(metadata.schema):05d}.json"
    if not folder.exists(name):
        folder.make(_METADATA_DIR)
        schema = metadata.schema.toNullable().jsonValue()
        folder.write_text(name, json.dumps([schema, metadata.partitioning]))
