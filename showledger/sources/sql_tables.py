"""Register files as SQL tables and DataFrames as temporary views.

Tables are created in the session catalog, which is the Hive metastore if one is configured.
They are all external, so dropping or replacing one never modifies its files.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from showledger.functions.text import literal, quoted
from showledger.sources.folders import qualify_path


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    *,
    database: str | None = None,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> str:
    """Register the files as an external table and return its qualified name.

    An existing external table with the same name is replaced. Any other table type raises an
    error, because dropping a managed table would delete its data.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    qualified_name = (
        f"{quoted(database or spark.catalog.currentDatabase())}.{quoted(name)}"
    )
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(f"{qualified_name} exists and is not an external table")
        spark.sql(f"DROP TABLE {qualified_name}")

    columns_ddl = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    clauses = [f"CREATE TABLE {qualified_name} ({columns_ddl}) USING {file_format}"]
    if options:
        options_ddl = ", ".join(
            f"{literal(key)} {literal(value)}" for key, value in options.items()
        )
        clauses.append(f"OPTIONS ({options_ddl})")
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
    spark.sql(" ".join([*clauses, f"LOCATION {literal(qualify_path(spark, path))}"]))
    if partition_by:
        spark.catalog.recoverPartitions(qualified_name)
    return qualified_name


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame under its name as a session-scoped temporary view."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
