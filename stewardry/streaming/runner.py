"""Shared infrastructure for streaming jobs: file sources, checkpointing and exactly-once micro-batch writes."""

from collections.abc import Callable, Iterable
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from stewardry.sources.files import HadoopFileSystem, join
from stewardry.sources.lake import Lake
from stewardry.sources.scratch import scratch_scope
from stewardry.sources.tables import (
    COLUMNS,
    read_table,
    create_small_dataframe,
    fingerprint_source,
    table_path,
)
from stewardry.sources.versioned import Load

# Split a single-file table into this many files per batch so that each batch runs as several tasks.
_FILES_PER_BATCH = 4

# Cap the batch size so that progress is committed regularly, even with a large backlog.
_MAX_FILES_PER_BATCH = 10_000

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


class SourceChangedError(RuntimeError):
    """Raised when rows already ingested from a single-file table have been deleted or modified in the source."""


class StreamJob:
    """A named streaming job whose checkpoint is stored in the lake alongside its tables.

    Without an ``interval``, the job processes the available files in about ``batches`` micro-batches and stops; the
    next run resumes from the checkpoint. With a trigger interval, such as '1 minute', it keeps running.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        lake_root: str | None,
        batches: int,
        interval: str | None,
    ):
        self.lake = Lake(spark, lake_root)
        self.name = name
        self._spark = spark
        self._data_dir = data_dir
        self._batches = batches
        self._interval = interval

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read an input table, or a subset of its columns, as a file stream with the declared schema."""
        col_types = COLUMNS[table]
        path = table_path(self._data_dir, table)
        if HadoopFileSystem(self._spark, path).is_file(path):
            path = self._land(table, columns or col_types)
        reader = self._spark.readStream.schema(
            ", ".join(f"{name} {col_types[name]}" for name in columns or col_types)
        )
        options = {
            "maxFilesPerTrigger": self._files_per_batch(path),
            "maxFileAge": _MAX_FILE_AGE,
        }
        return reader.options(**options).parquet(path)

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, Load], object],
        output_mode: str = "append",
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ``Load`` identifier, which is stable across retries."""

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark):
                process_batch(batch, Load(self.name, batch_id))

        checkpoint = self.lake.path(f"checkpoints/{self.name}")
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", checkpoint
        )
        trigger = (
            {"processingTime": self._interval}
            if self._interval
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger).foreachBatch(run_batch).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.lake.files.count(join(checkpoint, "commits")):
            # No data has arrived yet. Process an empty batch to create the tables so that they can be read.
            process_batch(
                create_small_dataframe(self._spark, [], stream.schema.toDDL()),
                Load(f"{self.name} start"),
            )

    def append(self, name: str, df: DataFrame, load: Load) -> None:
        """Append a batch to a table idempotently, compacting when due to limit the number of directories."""
        table = self.lake.table(name)
        table.compact_if_due()
        table.append(df, load=load)

    def _files_per_batch(self, path: str) -> int:
        if self._interval:
            return _MAX_FILES_PER_BATCH
        return min(
            max(
                ceil(HadoopFileSystem(self._spark, path).count(path) / self._batches), 1
            ),
            _MAX_FILES_PER_BATCH,
        )

    def _land(self, table: str, columns: Iterable[str]) -> str:
        """Copy a single-file table's new rows to a landing directory, since a file source can only watch directories."""
        if self._interval:
            raise ValueError(
                f"a job that keeps running needs {table} as a folder, since it cannot watch a file change"
            )
        fs = self.lake.files
        landing_dir = self.lake.path(f"landing/{self.name}/{table}")
        marker = join(landing_dir, "_source")
        fingerprint = fingerprint_source(self._spark, self._data_dir, table)
        if fs.exists(marker) and fs.read_text(marker) == fingerprint:
            return landing_dir
        df = read_table(self._spark, self._data_dir, table).select(*columns)
        if fs.count(landing_dir):
            landed_df = self._spark.read.schema(df.schema).parquet(landing_dir)
            if not landed_df.exceptAll(df).isEmpty():
                raise SourceChangedError(
                    f"{table} no longer holds all the rows that {self.name} has taken from it"
                )
            df = df.exceptAll(landed_df)
        if rows_per_file := ceil(df.count() / (self._batches * _FILES_PER_BATCH)):
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                landing_dir, mode="append"
            )
        fs.write_text(marker, fingerprint)
        return landing_dir
