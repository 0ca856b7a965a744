"""Exactly-once micro-batch processing from a staging table into a store."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dialstar.sources.inputs import Inputs
from dialstar.sources.literals import literal_table
from dialstar.sources.schemas import Table
from dialstar.sources.scratch import scratch_scope
from dialstar.sources.store import Store

# Process a backlog in batches of roughly this size to limit the work lost on interruption.
BATCH_BYTES = 1 << 40


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that reads ``columns`` from ``source`` and passes each batch to ``apply``.

    Jobs that need the full backlog before producing results can provide a ``settle`` callback. It
    runs whenever the stream has caught up, with a flag indicating whether it is about to stop.
    """

    name: str
    source: Table
    columns: tuple[str, ...]
    apply: Callable[[Store, DataFrame], object]
    settle: Callable[[Store, bool], object] | None = None

    def start(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        batch_bytes: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query. Without a trigger ``interval`` (e.g. '5 minutes'), it stops when idle."""
        store = Store(spark, output_dir)
        if store.version and self._batches_done not in store.properties:
            raise ValueError(
                f"{output_dir} is another job's store; a stream needs its own."
            )
        # A long-running stream is only caught up after each batch if the batch size is unlimited.
        settles = bool(self.settle and interval)
        stream_df = Inputs(spark, data_dir).stream(
            self.source, None if settles else batch_bytes
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.select(*self.columns)
            .writeStream.option(
                "checkpointLocation", f"{output_dir}/_streams/{self.name}"
            )
            .foreachBatch(partial(self._apply_once, data_dir, output_dir, settles))
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        batch_bytes: int | None,
    ) -> Store:
        """Process all available files and return the updated store."""
        root = Store(spark, output_dir).root
        query = self.start(spark, data_dir, root, batch_bytes)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        store = Store(spark, root)
        if self._batches_done not in store.properties:
            # No files have arrived yet, so commit an empty batch to create the tables.
            empty_df = literal_table(spark, [], self.source.schema).select(
                *self.columns
            )
            self._commit_batch(store, empty_df, done=0, settles=False)
        if self.settle:
            with scratch_scope(spark):
                self.settle(store, True)
            store.commit()
        return store

    @property
    def _batches_done(self) -> str:
        return f"{self.name}.batches_done"

    def _apply_once(
        self, data_dir: str, root: str, settles: bool, batch: DataFrame, batch_id: int
    ) -> None:
        """Apply the next batch, skipping the last committed one if a restart replays it."""
        store = Store(batch.sparkSession, root)
        inputs = Inputs(batch.sparkSession, data_dir)
        committed_count = store.properties.get(self._batches_done, 0)
        if batch_id == committed_count - 1:
            return
        if batch_id != committed_count:
            raise RuntimeError(
                f"{root} holds {committed_count} batches, but its stream is at batch {batch_id}."
            )
        position_key = f"{self.name}.append_position"
        appended = inputs.read_appended(
            self.source, store.properties.get(position_key, 0)
        )
        if appended is not None:
            batch = batch.unionByName(appended.select(*self.columns))
        store.properties[position_key] = inputs.append_position(self.source)
        self._commit_batch(store, batch, committed_count + 1, settles)

    def _commit_batch(
        self, store: Store, batch: DataFrame, done: int, settles: bool
    ) -> None:
        with scratch_scope(store.spark):
            self.apply(store, batch)
            if settles:
                self.settle(store, False)
        store.properties[self._batches_done] = done
        store.commit()
