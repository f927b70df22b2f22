"""Helpers for starting streaming queries and persisting their reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from showledger.sources.folders import join_path
from showledger.sources.snapshots import SnapshotTable
from showledger.sources.tables import read_table, write_table

SMALL_STATE_PARTITIONS = 8


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Clone the session for a stream whose state is only a few aggregates.

    Shuffle partitions are capped because each one writes a state file in every micro-batch.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set(
        "spark.sql.shuffle.partitions", min(shuffle_partitions, SMALL_STATE_PARTITIONS)
    )
    return session


def start(writer: DataStreamWriter, output: str, every: str | None) -> StreamingQuery:
    """Start a query checkpointed in `output`, triggered at interval `every` or by `availableNow`."""
    trigger_options = {"processingTime": every} if every else {"availableNow": True}
    checkpointed_writer = writer.option(
        "checkpointLocation", join_path(output, "checkpoint")
    )
    return checkpointed_writer.trigger(**trigger_options).start()


def start_report_stream(
    aggregate_df: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Apply `build_report` to a streaming aggregate and publish it to `output` after each batch.

    Complete mode emits the whole aggregate every time, so group by low-cardinality labels, not ids.
    The report depends only on checkpointed state, so replaying a batch is idempotent.
    """
    report_table = get_report_table(aggregate_df.sparkSession, output)
    writer = aggregate_df.writeStream.outputMode("complete")
    return start(
        writer.foreachBatch(lambda df, _: report_table.publish(build_report(df))),
        output,
        every,
    )


def update_running_totals(deltas_df: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Update and return `n`, the running sum of `sign` across batches, grouped by the other columns.

    Zero totals are dropped. Batches write their totals to two alternating subdirectories, so a
    batch replayed after a restart reads the same previous totals.
    """
    group_keys = deltas_df.drop("sign").columns
    counts_df = deltas_df.select(*group_keys, expr("bigint(sign) AS n"))
    if batch_id > 0:
        previous_path = join_path(path, str((batch_id - 1) % 2))
        counts_df = counts_df.union(
            read_table(deltas_df.sparkSession, previous_path, counts_df.schema)
        )
    totals_df = (
        counts_df.groupBy(*group_keys).agg(F.sum("n").alias("n")).filter("n != 0")
    )
    return write_table(totals_df, join_path(path, str(batch_id % 2)))


def get_report_table(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the snapshot table under `output` that holds a stream's report."""
    return SnapshotTable(spark, join_path(output, "report"))


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest report snapshot published under `output`."""
    return get_report_table(spark, output).read()
