"""Streaming reports over the title change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from showledger.functions.dates import to_utc_date
from showledger.operators.cleaning import clean_text
from showledger.plans import audiences
from showledger.plans.catalog import filter_shows
from showledger.plans.changes import VERSION_COLUMNS, is_listed
from showledger.sources.folders import join_path
from showledger.sources.versions import VersionLog
from showledger.streaming.running import update_running_totals, get_report_table, start

LATENESS_THRESHOLD_MICROS = 24 * 3_600_000_000

# Maps each null-count metric in the daily report to its source column.
_NULL_METRIC_COLUMNS = {
    "missing_director": "director",
    "missing_cast": "cast_members",
    "missing_country": "country",
    "missing_duration": "duration",
}


def live_rating_mix(
    updates: DataFrame, buckets: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain the count of active titles by type and audience.

    Each id's versions are stored with only the columns the report needs. A revision or withdrawal
    retracts the superseded version from the counts without recounting any other id.
    """
    version_log = VersionLog(
        updates.sparkSession, join_path(output, "versions"), "show_id", VERSION_COLUMNS
    )
    report_table = get_report_table(updates.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = filter_shows(version_log.record(batch_df, batch_id)).filter(
            is_listed()
        )
        deltas_df = changes_df.select("type", "rating", "sign")
        counts_df = update_running_totals(
            deltas_df, batch_id, join_path(output, "counts")
        )
        report_table.publish(audiences.count_by_type_and_audience(counts_df, buckets))

    projected_df = clean_text(
        updates.select("show_id", *VERSION_COLUMNS, "withdrawn", "type", "rating")
    )
    return start(projected_df.writeStream.foreachBatch(process_batch), output, every)


def daily_quality(
    updates: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily counts of deliveries, late updates, withdrawals and missing values.

    Each update id is stored once, in Parquet, and only its first delivery counts as an update.
    Duplicates within a batch are combined map-side, which limits skew from a hot update id.
    """
    metric_flags = {
        "updates": lit(True),
        "late_updates": (
            unix_micros("received_at") - unix_micros("changed_at")
            > LATENESS_THRESHOLD_MICROS
        ),
        "withdrawals": ~is_listed(),
        **{
            name: is_listed() & isnull(column)
            for name, column in _NULL_METRIC_COLUMNS.items()
        },
    }
    deliveries_df = clean_text(updates).select(
        "update_id",
        to_utc_date(coalesce("changed_at", "received_at")).alias("change_day"),
        *[flag.alias(name) for name, flag in metric_flags.items()],
    )
    # Redeliveries of an update are identical, so they never supersede the first delivery.
    dedup_log = VersionLog(
        updates.sparkSession, join_path(output, "seen"), "update_id", ["change_day"]
    )
    report_table = get_report_table(updates.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_deltas_df = batch_df.selectExpr(
            "change_day", "true AS deliveries", "1 AS sign"
        )
        new_updates_df = dedup_log.record(batch_df, batch_id).drop("update_id")
        deltas_df = delivery_deltas_df.unionByName(
            new_updates_df, allowMissingColumns=True
        )
        counts_df = update_running_totals(
            deltas_df, batch_id, join_path(output, "counts")
        )
        agg_exprs = [
            expr(f"sum(if({name}, n, 0)) AS {name}")
            for name in ("deliveries", *metric_flags)
        ]
        report_table.publish(
            counts_df.groupBy("change_day").agg(*agg_exprs).repartition(1)
        )

    return start(deliveries_df.writeStream.foreachBatch(process_batch), output, every)
