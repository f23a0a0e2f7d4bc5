"""Apply streaming micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forgelens.session import with_settings
from forgelens.sources.scratch import temporary_staging
from forgelens.sources.store import Run, Store


def start_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    batch_handler: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint.

    The query runs at ``trigger_interval``, such as ``"1 minute"``, or until caught up if unset.
    After a restart, Spark replays any uncommitted batch with the same rows and batch number.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(batch_handler)
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def get_batch_number(run: Run) -> int:
    """Return the number of the micro-batch that a :class:`StreamJob` run is processing."""
    return run.progress["batch"]


@dataclass(frozen=True)
class StreamJob:
    """A stream and the handler that applies each of its micro-batches to a store's tables.

    The batch number is committed with the tables, so batches already committed are skipped. Writes
    to catalog tables must be idempotent.
    """

    name: str
    stream: DataFrame
    store: Store
    apply: Callable[[Run, DataFrame], object]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, at an interval such as ``"1 minute"`` or until caught up."""
        stream_df = (
            with_settings(self.stream, self.settings) if self.settings else self.stream
        )
        checkpoint_path = f"{self.store.root}/_streams/{self.name}"
        return start_stream(
            stream_df, checkpoint_path, self._handle, trigger_interval, self.output_mode
        )

    def catch_up(self) -> Store:
        """Process all available data, then stop."""
        self.start().awaitTermination()
        return self.store

    def _handle(self, batch_df: DataFrame, batch_number: int) -> None:
        run = self.store.begin()
        progress_key = f"{self.name}_batch"
        if batch_number <= run.progress.get(progress_key, -1):
            # A stateful query commits its state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        run.progress["batch"] = batch_number
        with temporary_staging():
            self.apply(run, batch_df)
        run.publish(**{progress_key: batch_number})
