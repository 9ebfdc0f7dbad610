"""Read a landing zone as a stream and write its micro-batches to a table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallymill.operators.conform import with_datetime_formats
from tallymill.session import overridden
from tallymill.sources.files import CSV_READ_OPTIONS
from tallymill.sources.lines import TEXT_OPTIONS, locate_lines


@dataclass(frozen=True)
class LandingZone:
    """A directory where a feed's files arrive, with its trigger and rate limit settings.

    Without a trigger `interval`, such as `1 minute`, a job processes the available files and exits,
    which suits scheduled runs. With one, it polls the directory until it is stopped. See
    `SourceSpec` for `date_layouts`, `time_layouts` and `multiline`.
    """

    folder: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    interval: str | None = None
    date_layouts: Sequence[str] = ()
    time_layouts: Sequence[str] = ()
    multiline: bool = False

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream Parquet files, or CSV files with a header. CSV applies `schema` by position."""
        reader = self._reader(spark).options(
            **CSV_READ_OPTIONS, multiLine=self.multiline
        )
        stream = reader.load(self.folder, self.file_format, schema)
        return with_datetime_formats(stream, self.date_layouts, self.time_layouts)

    def read_text(self, spark: SparkSession) -> DataFrame:
        """Stream text lines with the metadata `number_lines` needs to number each micro-batch."""
        text = self._reader(spark).load(self.folder, "text", **TEXT_OPTIONS)
        return locate_lines(text, self.folder)

    def for_each_batch(
        self,
        stream: DataFrame,
        table_path: str,
        handler: Callable[[DataFrame, str], None],
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Run a stream, passing `handler` each micro-batch and an ID that is stable across replays.

        The checkpoint is stored under `table_path`, so it always stays with the output table.
        `settings` overrides the Spark configuration for this query only.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.foreachBatch(
                lambda df, epoch_id: handler(df, f"stream-{epoch_id}")
            )
            .outputMode("update")
            .trigger(**trigger)
            .option("checkpointLocation", f"{table_path}/_checkpoint")
        )
        with overridden(stream.sparkSession, settings or {}):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # By default, Spark ignores files more than a week older than the newest file.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader
