"""Triggers that control when a streaming job polls for input and whether it stops automatically."""

from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter

MODES = ("stream", "batch")


@dataclass(frozen=True)
class Trigger:
    """The run mode of a job. Either mode can resume from the other's checkpoint.

    ``stream`` mode runs until stopped, polling for input every ``interval``, or as often as
    possible if no interval is set. ``batch`` mode processes all available input and then stops.
    """

    mode: str = "stream"
    interval: str | None = None

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"the run mode must be one of {MODES}, not {self.mode!r}")

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.mode == "batch":
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval) if self.interval else writer


AVAILABLE_NOW = Trigger("batch")
AS_SOON_AS_POSSIBLE = Trigger("stream")
EVERY_10_SECONDS = Trigger("stream", "10 seconds")
EVERY_20_SECONDS = Trigger("stream", "20 seconds")
