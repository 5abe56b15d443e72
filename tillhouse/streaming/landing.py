"""Read a landing directory as a stream and run streaming queries over the available files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.sources.feed import SCHEMAS, Feed

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class Landing:
    """A landing directory for Parquet files with a declared `schema`."""

    path: str
    schema: str
    files_per_batch: int = FILES_PER_BATCH

    @classmethod
    def of(
        cls, feed: Feed, table: str, files_per_batch: int = FILES_PER_BATCH
    ) -> "Landing":
        """Create a landing source that reads a feed table in place."""
        # A streaming file source accepts a single file only when given as a glob pattern.
        return cls(
            f"{feed.folder}/{{{table}}}.parquet", SCHEMAS[table], files_per_batch
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read all files as a stream, with at most `files_per_batch` files per micro-batch."""
        # The default maxFileAge would skip files that arrive with a timestamp over a week old.
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "36500d")
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )


def run_available_now(writers: dict[str, DataStreamWriter]) -> None:
    """Run streaming queries concurrently until all currently available files are processed.

    `writers` is keyed by checkpoint location. The next run resumes from those checkpoints.
    """
    queries = []
    try:
        for checkpoint, writer in writers.items():
            writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
            queries.append(writer.start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
