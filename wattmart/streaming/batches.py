"""Read an input table as a stream and process all available data in micro-batches."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wattmart.plans.workspace import Workspace
from wattmart.sources import files
from wattmart.sources.inputs import INPUT_SCHEMAS, get_input_path

BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 5_000

# Files with fewer rows than this do not justify the overhead of a separate task.
_MIN_ROWS_PER_FILE = 10_000

# By default Spark would skip a file that arrives with a modification time more than a week old.
_MAX_FILE_AGE = "36500d"


class Stream:
    """A named stream that stores its checkpoint under ``<output>/streams/<name>``."""

    def __init__(self, workspace: Workspace, name: str) -> None:
        self._space = workspace
        self._folder = f"{workspace.output_dir}/streams/{name}"

    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Stream the selected columns of an input table, spreading any backlog over several micro-batches.

        A directory is monitored for new files. A single file would yield only one batch, so it is split first.
        """
        spark = self._space.spark
        path = get_input_path(self._space.source_dir, table)
        backlog = self._space.input(table).select(*(columns or INPUT_SCHEMAS[table]))
        reader = spark.readStream.schema(backlog.schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if fingerprint := files.get_file_fingerprint(spark, path):
            path = f"{self._folder}/inbox"
            reader = reader.option("recursiveFileLookup", True)
            backlog = _split_into_files(backlog, f"{path}/{fingerprint}")
        files_per_batch = min(
            math.ceil(len(backlog.inputFiles()) / BACKLOG_BATCHES) or 1,
            MAX_FILES_PER_BATCH,
        )
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    def catch_up(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``process_batch(batch_df, batch_id)`` for each available batch not yet committed to the checkpoint."""
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
            availableNow=True
        )
        writer.option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        ).start().awaitTermination()


def _split_into_files(df: DataFrame, output_dir: str) -> DataFrame:
    """Split ``df`` into multiple Parquet files, unless a previous run already did, and read them back."""
    spark = df.sparkSession
    if not files.exists(spark, f"{output_dir}/_SUCCESS"):
        rows_per_batch = df.count() / BACKLOG_BATCHES
        files_per_batch = min(
            rows_per_batch // _MIN_ROWS_PER_FILE or 1,
            spark.sparkContext.defaultParallelism,
        )
        rows_per_file = math.ceil(rows_per_batch / files_per_batch)
        df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
            output_dir
        )
    return spark.read.schema(df.schema).parquet(output_dir)
