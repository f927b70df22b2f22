"""Check that streams match batch results regardless of batching, input order and restarts."""

import random
from collections import Counter

import pytest

from showledger.queries.folder import read_export_files, read_table_stream, table
from showledger.queries.statements import statement
from showledger.sources.exports import read_files
from showledger.sources.versions import VersionLog
from showledger.streaming import catalog, feed, ingest
from showledger.streaming.running import (
    SMALL_STATE_PARTITIONS,
    update_running_totals,
    create_small_state_session,
    read_report,
)
from tests import awkward
from tests.support import (
    make_df,
    append_parquet_file,
    collect_sorted,
    title,
    update,
    write_data_folder,
)

# One entry per stream: (SQL statement name, source table, streaming job, result reader).
STREAMS = [
    ("stream_csv_ingest", "title_files", ingest.ingest_files, ingest.file_totals),
    (
        "stream_country_contribution",
        "titles",
        catalog.country_contribution,
        read_report,
    ),
    ("stream_yearly_top_genres", "titles", catalog.yearly_top_genres, read_report),
    ("stream_duration_summary", "titles", catalog.duration_summary, read_report),
    ("stream_live_rating_mix", "title_updates", feed.live_rating_mix, read_report),
    ("stream_daily_quality", "title_updates", feed.daily_quality, read_report),
]


def delete_last_checkpoint_commit(output_dir):
    """Delete the last commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def test_running_stream_updates_imputed_values_when_mode_changes(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data", titles=[title(duration=None), title(duration="60 min")]
    )
    query = catalog.duration_summary(
        read_table_stream(spark, data_dir, "titles"), tmp_path, every="1 second"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted(read_report(spark, tmp_path)) == [
            ("Movie", 2, "60 min", 1, 60.0)
        ]
        append_parquet_file(data_dir, "titles", [title(duration="100 min")] * 2)
        query.processAllAvailable()
        assert collect_sorted(read_report(spark, tmp_path)) == [
            ("Movie", 4, "100 min", 1, 90.0)
        ]
    finally:
        query.stop()


def test_small_state_session_limits_state_partitions(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "5000"})
    data_dir = write_data_folder(tmp_path / "data", titles=[title()])

    stream_session = create_small_state_session(spark)
    catalog.country_contribution(
        read_table_stream(stream_session, data_dir, "titles"), tmp_path
    ).awaitTermination()

    assert (
        len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == SMALL_STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    assert stream_session.conf.get("spark.sql.session.timeZone") == "Pacific/Apia"


def test_update_ids_are_deduplicated_without_state_store(spark, tmp_path):
    data_dir = write_data_folder(tmp_path / "data")
    output_dir = tmp_path / "output"
    for update_ids in ([1] * 500 + [2], [1, 2, 3, 3]):
        append_parquet_file(
            data_dir,
            "title_updates",
            [update(update_id, "s1") for update_id in update_ids],
        )
        feed.daily_quality(
            read_table_stream(spark, data_dir, "title_updates"), output_dir
        ).awaitTermination()

    assert collect_sorted(
        read_report(spark, output_dir).select("deliveries", "updates")
    ) == [(505, 3)]
    stored_df = spark.read.parquet(*map(str, output_dir.glob("seen/*/*")))
    assert collect_sorted(stored_df.select("update_id")) == [(1,), (2,), (3,)]
    assert not (output_dir / "checkpoint" / "state").exists()


def test_only_cleaned_shows_are_loaded(spark, tmp_path):
    text = awkward.to_csv_text(
        [title("s1", director=" Ann ", rating=" "), title("s2", type="Clip")]
    )
    data_dir = write_data_folder(
        tmp_path / "data", title_files=[{"file_id": 7, "csv_text": text}]
    )

    ingest.ingest_files(
        read_export_files(spark, data_dir, streaming=True), tmp_path
    ).awaitTermination()

    loaded_df = ingest.read_loaded_titles(spark, tmp_path).drop("file_name")
    assert collect_sorted(loaded_df) == [(7, *title("s1", rating=None).values())]


def test_csv_file_stream_counts_records_in_multiline_and_header_only_files(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    rows = [title(description="Two\nlines"), title(type="Clip")]
    landing_dir.mkdir()
    for name, records in (("full one", rows), ("bare", [])):
        (landing_dir / f"{name}.csv").write_text(awkward.to_csv_text(records))
        ingest.ingest_files(
            read_files(spark, landing_dir, streaming=True), tmp_path
        ).awaitTermination()
    assert collect_sorted(ingest.file_totals(spark, tmp_path).drop("file_id")) == [
        (0, 0, 0),
        (2, 1, 1),
    ]


def test_small_batch_lookup_avoids_full_version_log_scan(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path), "key", ["time"])
    base_df = log.record(
        spark.range(400_000).selectExpr("string(id) AS key", "0 AS time"), 0
    )

    result_df = log.rows_for(
        base_df, make_df(spark, [("17",), ("399999",)], "key string")
    )

    assert len(result_df.collect()) == 2
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000


def test_version_log_stays_consistent_across_compaction_and_replays(spark, tmp_path):
    rng = random.Random(9)
    log = VersionLog(spark, str(tmp_path / "log"), "key", ["time"], steps_per_cycle=2)
    event_times, seen_rows = rng.sample(range(70), 70), []

    for batch_id in range(7):
        rows = [
            (event_times.pop(), rng.randrange(25), rng.choice("abc")) for _ in range(10)
        ]
        batch_df = make_df(spark, rows, "time int, key int, label string")
        for _ in range(2 if batch_id in (3, 4) else 1):
            changes_df = log.record(batch_df, batch_id).select("label", "sign")
            totals_df = update_running_totals(
                changes_df, batch_id, tmp_path / "balance"
            )

        seen_rows += rows
        latest_labels = {key: label for _, key, label in sorted(seen_rows)}
        assert dict(totals_df.collect()) == Counter(latest_labels.values())
        assert dict(log.current().select("key", "label").collect()) == latest_labels
