"""Starting and bounding streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Production cadence of the payment streams.
DEFAULT_TRIGGER = "20 seconds"
AVAILABLE_NOW = "available_now"


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """Apply a trigger: ``available_now`` drains what exists and stops; else a processing interval."""
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for bounded queries to finish, however long their backlog takes; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
