"""The Parquet landing zone source and micro-batch runner shared by all streaming jobs.

Deduplication state lives in the stored tables. There are no watermarks, because a duplicate can arrive years
later and must still be detected.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadledger.schemas import Table
from roadledger.sources.store import Store


@dataclass(frozen=True)
class LandingZone:
    """A landing folder, read recursively. `files_per_batch` splits a large backlog into batches, oldest files first."""

    path: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, table: Table) -> DataFrame:
        reader = spark.readStream.schema(table.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path, recursiveFileLookup=True)


def process_available_batches(
    store: Store,
    name: str,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, str], object],
) -> None:
    """Process all batches that have arrived since the stream `name` last ran on this store, then return.

    `apply_batch` also receives a step name for its writes. A batch replayed after a restart gets the same step
    name, so each write happens exactly once.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs reset if the checkpoint is lost. Each checkpoint's query ID keeps the step names unique.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        apply_batch(batch, f"{name}-{query_id}-{batch_id}")

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    writer.start(
        checkpointLocation=f"{store.root}/checkpoints/{name}"
    ).awaitTermination()
