"""Batch and streaming I/O for Parquet tables."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from showledger.sources.folders import (
    join_path,
    escape_glob,
    exists,
    check_not_overwriting_input,
)

BYTES_PER_BATCH = 256 << 30


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet file or folder. The explicit schema defers opening files until an action."""
    return spark.read.schema(schema).parquet(str(path))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at the path and read the result back."""
    check_not_overwriting_input(df, path)
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return read_table(df.sparkSession, path, df.schema).select(*df.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite only the partitions for which `df` has rows."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=partition_column)


def replace_partitions(
    df: DataFrame, path: str, partition_column: str, partition_values: Collection[int]
) -> None:
    """Overwrite only the listed partitions with the matching rows of `df`.

    A listed partition with no matching rows is emptied. `df` is evaluated twice.
    """
    filtered_df = df.filter(col(partition_column).isin(list(partition_values)))
    overwrite_partitions(
        filtered_df.hint("rebalance", partition_column), path, partition_column
    )
    written_values = {
        row[0] for row in filtered_df.select(partition_column).distinct().collect()
    }
    for value in set(partition_values) - written_values:
        partition_path = join_path(path, f"{partition_column}={value:d}")
        if exists(df.sparkSession, partition_path):
            write_table(df.drop(partition_column).limit(0), partition_path)


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that caps micro-batch size to limit rework after a failure."""
    return spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def stream_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table as a stream, processing each file once as it arrives."""
    # A file stream requires a folder or a glob. Adding braces makes a single file work too.
    parent, separator, name = escape_glob(str(path).rstrip("/")).rpartition("/")
    pattern = parent + separator + "{" + name.replace(",", r"\,") + "}"
    return create_stream_reader(spark).schema(schema).parquet(pattern)
