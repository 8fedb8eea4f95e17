"""Shared components of the streaming jobs: a file source, a sink table and a checkpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallycast.sources.stored import BatchTable
from tallycast.workspace import get_compute_partition_count

# If this is unset, Spark launches one task per file in a micro-batch just for file listing.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# By default Spark ignores files a week older than the newest, and moved files keep their modification time.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "365000d"}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, **options
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files in ``path``."""
    return spark.readStream.schema(schema).options(**options).parquet(path)


class StreamJob:
    """Base class for jobs that incrementally update ``table`` from a stream.

    The checkpoint is stored inside the table's folder so that the two stay in sync. On restart, Spark
    replays the unfinished micro-batch with the same batch ID, and table writes are idempotent per ID.
    """

    output_mode = "append"

    def __init__(self, table: BatchTable):
        self.table = table

    def source(self, input_dir: str, **options) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``store``."""
        raise NotImplementedError

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def result(self) -> DataFrame:
        return self.table.read()

    def start(
        self, input_dir: str, interval: str | None = None, **options
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If it is unset, process the available files and stop.

        ``options`` are passed to Spark's file source; ``maxFilesPerTrigger`` limits the micro-batch size.
        """
        spark = self.table.spark
        spark.conf.set(
            _LISTING_PARALLELISM_KEY,
            spark.conf.get(
                _LISTING_PARALLELISM_KEY, str(get_compute_partition_count(spark))
            ),
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source(str(input_dir), **(_NO_FILE_AGE_LIMIT_OPTIONS | options))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.table.path}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, input_dir: str, **options) -> DataFrame:
        """Process the files that have arrived since the last run and return the result."""
        self.start(input_dir, **options).awaitTermination()
        return self.result()
