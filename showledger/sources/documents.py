"""Read and write JSON Lines for a search index bulk loader. No server is contacted.

Exports and changes share one format: a line upserts its `_source` under its `_id`, and a line
without a `_source` deletes that ID. Any other fields are informational.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from showledger.operators.joins import flag_matching_keys
from showledger.sources.folders import check_not_overwriting_input

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def to_documents(df: DataFrame, key_column: str) -> DataFrame:
    """Convert each row to a document with its key in `_id` and all its columns in `_source`."""
    return df.select(col(key_column).alias("_id"), struct(*df.columns).alias("_source"))


def load_documents(
    spark: SparkSession, paths: Sequence[str], source_schema: StructType
) -> DataFrame:
    """Apply each folder's upserts and deletes in order and return the remaining documents.

    IDs must be unique per folder. `folder_no` is the zero-based index of a document's folder.
    """

    def apply_changes(index_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = flag_matching_keys(
            index_df, changes_df, "_id", "touched"
        ).filter("NOT touched")
        return unchanged_df.drop("touched").union(changes_df)

    document_schema = StructType().add("_id", "string").add("_source", source_schema)
    folder_dfs = [
        read_json_lines(spark, path, document_schema).withColumn(
            "folder_no", lit(folder_no)
        )
        for folder_no, path in enumerate(paths)
    ]
    return reduce(apply_changes, folder_dfs).filter("_source IS NOT NULL")


def write_json_lines(df: DataFrame, path: str, gzip: bool = False) -> DataFrame:
    """Overwrite the folder with one JSON object per row and read the result back."""
    check_not_overwriting_input(df, path)
    df.write.options(**(_GZIP_OPTIONS if gzip else {})).json(
        path, mode="overwrite", lineSep="\n"
    )
    return read_json_lines(df.sparkSession, path, df.schema)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_json_lines`, failing on malformed lines."""
    return spark.read.schema(schema).json(path, lineSep="\n", mode="FAILFAST")
