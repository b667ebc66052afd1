"""Batch identifiers for idempotent writes."""

from typing import NamedTuple
from urllib.parse import quote, unquote


class Batch(NamedTuple):
    """Identifies a batch by its writer and sequence number.

    For a stream, these are the query ID and the micro-batch ID. The query ID survives restarts,
    so retried micro-batches are detected. A new checkpoint gets a new query ID, so a replay,
    whose batch IDs restart at 0, is not mistaken for a retry.
    """

    writer: str
    number: int = 0

    @property
    def label(self) -> str:
        """The directory name for this batch."""
        return f"batch-{quote(self.writer, safe='')}-{self.number}"

    @classmethod
    def from_label(cls, label: str) -> "Batch":
        writer, _, number = label.removeprefix("batch-").rpartition("-")
        return cls(unquote(writer), int(number))
