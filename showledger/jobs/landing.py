"""Write delivered exports as CSV files, with a manifest for verifying their integrity."""

import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from showledger.sources.exports import register_export_table
from showledger.sources.folders import qualify_path, join_path, make_folder
from showledger.sources.reports import ROWS_PER_FILE, show_reports, write_csv
from showledger.sources.scratch import staged

_CHUNK_BYTES = 1 << 22

_FILE_COUNTS_SQL = """
SELECT
    _metadata.file_name AS stored_name,
    count(*) AS row_count,
    count_if(trim(type) = 'Movie') AS movies,
    count_if(trim(type) = 'TV Show') AS tv_shows
FROM IDENTIFIER(:exported)
GROUP BY 1
"""


def land_files(
    deliveries: DataFrame, output: str, database: str | None = None, show: int = 10
) -> DataFrame:
    """Write each `csv_text` as is to `landing`, register it as a table and write a `manifest`.

    Files are named by `file_id`, so a rerun overwrites them. Sizes, checksums and row counts are
    all computed from the written files. The folder must be on a file system PyArrow can access.
    """
    spark = deliveries.sparkSession
    folder = make_folder(spark, join_path(output, "landing"))
    with staged(
        _write_files(deliveries, quote(qualify_path(spark, folder), safe=":/@"))
    ) as files_df:
        counts_df = spark.sql(
            _FILE_COUNTS_SQL,
            {"exported": register_export_table(spark, folder, "csv", database)},
        )
        file_stats_df = (
            files_df.join(counts_df, "stored_name", "left")
            .drop("stored_name")
            .fillna(0)
        )
        manifest_df = write_csv(
            file_stats_df, join_path(output, "manifest"), ROWS_PER_FILE
        )
    show_reports({"manifest": manifest_df.orderBy(desc("row_count"), "file_id")}, show)
    return manifest_df


def _write_files(deliveries: DataFrame, uri: str) -> DataFrame:
    """Write the files with PyArrow on the executors, as Spark's writers would append a newline."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = FileSystem.from_uri(uri)
        for batch in batches:
            sizes, digests = [], []
            for name, text in zip(batch["stored_name"].to_pylist(), batch["csv_text"]):
                with filesystem.open_output_stream(f"{folder}/{name}") as file:
                    file.write(text.as_buffer())
                with filesystem.open_input_file(f"{folder}/{name}") as file:
                    digest = hashlib.sha256()
                    while chunk := file.read(_CHUNK_BYTES):
                        digest.update(chunk)
                    sizes.append(file.size())
                    digests.append(digest.hexdigest())
            metadata = batch.drop_columns("csv_text")
            metadata = metadata.append_column("byte_count", pa.array(sizes, pa.int64()))
            yield metadata.append_column("sha256", pa.array(digests, pa.string()))

    files_df = deliveries.selectExpr(
        "file_id",
        "file_name AS source",
        "concat(file_id, '.csv') AS stored_name",
        "csv_text",
    )
    return files_df.mapInArrow(
        write_batches,
        "file_id long, source string, stored_name string, byte_count long, sha256 string",
    )
