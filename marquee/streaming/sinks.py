"""Stream sources and idempotent micro-batch sinks.

Each micro-batch is written to its own ``batch_id=N`` folder with overwrite,
so a batch replayed after a failure replaces exactly its own output and
never duplicates rows.  Readers combine the batch folders into the final
table.  Checkpoints live under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from marquee.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """``{root}/{name}.parquet`` as a stream, typed with the declared schema.

    The table may be one file or a folder of part files.  New files matching
    the name, or new part files, are picked up by later micro-batches.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return read_folder_stream(spark, f"{root}/{name}.parquet", name, files_per_batch)
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(root)


def read_folder_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet part files of table ``name`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """All written micro-batches (those with id below ``before`` if given),
    or an empty table with ``schema`` when none exist yet."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema + ", batch_id int")
    if before is not None:
        df = df.filter(df["batch_id"] < before)
    return df


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available, and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
