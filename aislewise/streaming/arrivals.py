"""Helpers for streaming incoming Parquet files and applying each micro-batch to stored tables.

Rows can arrive weeks late and must still be processed, so the streams have no watermarks. State that grows with
the sales history is therefore kept in stored tables, where a batch touches only the affected partitions, rather
than in an unbounded state store. Reprocessing a batch after a restart is idempotent.

A stream uses a snapshot of the other warehouse tables taken at startup. Restart it to pick up new campaigns.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a stream.

    Without a trigger `interval`, such as "5 minutes", the stream processes all available files and stops.
    """

    files_per_batch: int = 1000
    interval: str | None = None

    @classmethod
    def parse(cls, text: str) -> "Pace":
        """Parse a string of the form `files_per_batch` or `files_per_batch,interval`."""
        files_per_batch, _, interval = text.partition(",")
        return cls(int(files_per_batch), interval or None)


DEFAULT_PACE = Pace()


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, pace: Pace
) -> DataFrame:
    """Read the Parquet files arriving in `folder` as a streaming DataFrame."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", pace.files_per_batch)
        .parquet(folder)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    table_folder: str,
    pace: Pace,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch's new or updated rows and its batch ID.

    The checkpoint is stored in the table's directory, since batch IDs are only meaningful for that checkpoint.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{table_folder}/_progress"
    )
