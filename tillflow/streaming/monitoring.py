"""Find, monitor and stop streaming queries by name."""

import threading
from collections import Counter

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


def find_query(spark: SparkSession, name: str) -> StreamingQuery | None:
    """Return the active query with the given name, or ``None`` if there is none."""
    return next((query for query in spark.streams.active if query.name == name), None)


def stop_query(spark: SparkSession, name: str, drain: bool = True) -> None:
    """Stop the named query, by default after processing all available input."""
    query = find_query(spark, name)
    if query is None:
        raise LookupError(f"no query named {name!r} is running")
    try:
        if drain:
            query.processAllAvailable()
    finally:
        query.stop()


class ProgressTotals(StreamingQueryListener):
    """A listener that aggregates progress metrics for queries started inside a ``with`` block.

    A query retains only its recent progress updates; these totals, keyed by name, cover them all.
    """

    def __init__(self, spark: SparkSession):
        self._streams = spark.streams
        self._changed = threading.Condition()
        self._running: dict[object, str] = {}
        self.rows_read: Counter[str] = Counter()
        self.micro_batches: Counter[str] = Counter()

    def __enter__(self) -> "ProgressTotals":
        self._streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self._streams.removeListener(self)

    def await_last_report(self, name: str, timeout: float = 300) -> None:
        """Wait for all progress events of a stopped query, which are delivered asynchronously."""
        with self._changed:
            if not self._changed.wait_for(
                lambda: name not in self._running.values(), timeout
            ):
                raise TimeoutError(f"query {name!r} has not reported its end")

    def onQueryStarted(self, event) -> None:
        with self._changed:
            self._running[event.runId] = event.name

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.runId in self._running and progress.numInputRows:
            self.rows_read[progress.name] += progress.numInputRows
            self.micro_batches[progress.name] += 1

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._running.pop(event.runId, None)
            self._changed.notify_all()
