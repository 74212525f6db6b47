"""Test streaming jobs on synthetic feeds with late data, restarts and crashes."""

import gzip
from dataclasses import replace
from functools import partial

import pytest

from kerbwatch import schemas
from kerbwatch.operators import roads
from kerbwatch.plans.upkeep import open_cache_table
from kerbwatch.sources import csv_records
from kerbwatch.streaming import jobs
from kerbwatch.streaming.feeds import Feed, replay_stored_table
from tests.support import (
    EXPORT_HEADER,
    export_timestamp,
    make_export_line,
    make_lookup,
    rows,
    stage_widths,
    make_df,
    ticket,
    update,
)


class StreamingHarness:
    """Manage the landing, checkpoint and output folders for one streaming job."""

    def __init__(self, spark, folder):
        self.landing = folder / "landing"
        self.output = folder / "output"
        self.commits = folder / "checkpoint" / "commits"
        self.landing.mkdir()
        self.feed = Feed(spark, str(self.landing), str(self.commits.parent))

    def deliver(self, records, schema=schemas.RAW_VIOLATIONS):
        batch_df = make_df(self.feed.spark, records, schema).coalesce(1)
        batch_df.write.mode("append").parquet(self.feed.folder)

    def catch_up(self, job, **options):
        stream = job(self.feed, str(self.output), **options)
        stream.query.awaitTermination()
        self.query = stream.query
        return stream.read()

    def crash(self):
        """Delete the latest checkpoint commit to simulate a crash after writing the last batch."""
        last_batch_id = max(int(path.name) for path in self.commits.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (self.commits / name).unlink(missing_ok=True)


@pytest.fixture
def harness(spark, spark_conf, tmp_path):
    spark_conf({"spark.sql.shuffle.partitions": "2"})
    return StreamingHarness(spark, tmp_path)


def test_replayed_batch_does_not_duplicate_clean_rows(harness):
    harness.deliver([ticket(), ticket(), ticket(id="T2", created_datetime="########")])
    harness.catch_up(jobs.follow_violations)
    harness.crash()

    clean_df = harness.catch_up(jobs.follow_violations)

    assert rows(clean_df, "id", "week") == [("T1", 2), ("T1", 2), ("T2", 0)]


@pytest.mark.parametrize(("max_lateness", "first_hour"), [(None, 2), ("7 days", 1)])
def test_late_ticket_updates_hourly_count_unless_behind_watermark(
    harness, max_lateness, first_hour
):
    for days in ([1, 30], [30], [1]):
        harness.deliver(
            [ticket(created_datetime=export_timestamp(day)) for day in days]
        )
        counts_df = harness.catch_up(
            jobs.follow_hourly_counts, max_lateness=max_lateness
        )

    assert [count for _, count in rows(counts_df, "hour_start", "violations")] == [
        first_hour,
        2,
    ]


@pytest.mark.parametrize("max_lateness", [None, "7 days"])
def test_officers_are_deduplicated_across_batches_and_crash_recovery(
    harness, max_lateness
):
    harness.deliver(
        [ticket(closed_date=export_timestamp(6, 14)), ticket(created_by_id=None)]
    )
    harness.catch_up(jobs.follow_station_load, max_lateness=max_lateness)
    harness.crash()
    harness.deliver(
        [ticket(closed_date=export_timestamp(6, 16)), ticket(created_by_id="OF2")]
    )

    station_load_df = harness.catch_up(
        jobs.follow_station_load, max_lateness=max_lateness
    )

    assert rows(station_load_df.drop("date")) == [("North", 4, 2, 2, 2.0, 3.0)]


def test_running_job_processes_new_files(harness):
    feed = replace(harness.feed, interval="100 milliseconds", files_per_batch=1)
    stream = jobs.follow_weekly_heat(feed, str(harness.output))
    try:
        for day in (6, 12):
            harness.deliver([ticket(created_datetime=export_timestamp(day))])
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()

    counts = [count for _, count in rows(stream.read(), "window_start", "violations")]
    assert counts == [1] * 6 + [2] + [1] * 6


def test_risk_score_is_rescaled_for_junctions_absent_from_batch(harness):
    harness.deliver([ticket(junction_name="a")] * 10 + [ticket(junction_name="b")] * 9)
    initial_scores = rows(
        harness.catch_up(jobs.follow_named_hotspots), "top_junction", "risk_score"
    )
    harness.deliver([ticket(junction_name="b")] * 31)

    updated_scores = rows(
        harness.catch_up(jobs.follow_named_hotspots), "top_junction", "risk_score"
    )

    assert initial_scores == [("a", 100.0)]
    assert updated_scores == [("a", 25.0), ("b", 100.0)]


def test_alert_is_raised_above_threshold_and_then_updated(spark, harness):
    thresholds_df = make_df(
        spark, [("Mill Cross", 2.0)], "junction_name string, alert_threshold double"
    )

    alerts_by_batch = []
    for batch_size in (2, 1, 50):
        harness.deliver([ticket()] * batch_size)
        alerts_df = harness.catch_up(jobs.follow_surges, thresholds=thresholds_df)
        alerts_by_batch.append(rows(alerts_df, "violations", "severity"))

    assert alerts_by_batch == [[], [(3, "Watch")], [(53, "Warning")]]


def test_out_of_order_update_does_not_overwrite_latest_version(harness):
    latest_update = update(1, 30, validation_status=None)
    for batch in (
        [latest_update, update(3, 0, id=None)],
        [update(2, 10), latest_update],
    ):
        harness.deliver(batch, schemas.VIOLATION_UPDATES)
        states_df = harness.catch_up(jobs.follow_violation_states)

    columns = "id", "update_id", "validation_status", "unactioned_violation", "versions"
    assert rows(states_df, *columns) == [("T1", 1, None, False, 2)]


def test_keeps_earliest_lookup_when_out_of_order_and_preserves_original_cache(
    spark, harness
):
    original_df = make_df(
        spark, [("1.0_2.0", "original", None, None)], schemas.GEO_CACHE
    )
    open_cache_table(spark, str(harness.output)).replace(
        roads.to_sourced_cache(original_df)
    )

    for minute, road_class in ((30, "later"), (10, "earlier")):
        lookups = [
            make_lookup(minute + latitude, minute, latitude, road_class)
            for latitude in (1, 3)
        ]
        harness.deliver(lookups, schemas.GEO_LOOKUPS)
        cache_df = harness.catch_up(jobs.follow_lookups)

    assert rows(cache_df, "geo_key", "road_class") == [
        ("1.0_2.0", "original"),
        ("3.0_2.0", "earlier"),
    ]


def test_ingests_each_export_once_and_quarantines_malformed_input(spark, harness):
    content = "\n".join(
        [EXPORT_HEADER, make_export_line("a", '"two\nlines"'), "too,short"]
    )
    (harness.landing / "export_1.csv").write_text(content)
    (harness.landing / "export_2.csv").write_text("")
    harness.catch_up(jobs.follow_exports)
    harness.crash()
    (harness.landing / "export_3.csv").write_text(content)

    clean_df = harness.catch_up(jobs.follow_exports)

    assert rows(clean_df, "file_id", "location") == [
        (1, "two\nlines"),
        (3, "two\nlines"),
    ]
    quarantine_df = spark.read.parquet(str(harness.output / "quarantine"))
    assert rows(quarantine_df, "file_id", "record_no") == [(1, 3), (2, None), (3, 3)]


def test_task_count_is_bounded_when_listing_and_reading_many_small_exports(
    spark, spark_conf, harness
):
    spark_conf({"spark.sql.files.maxPartitionBytes": "4m"})
    max_tasks = max(32, 4 * spark.sparkContext.defaultParallelism)
    file_ids = range(3 * max_tasks)
    for n in file_ids:
        (harness.landing / f"export_{n}.csv").write_text(
            f"{EXPORT_HEADER}\n{make_export_line(str(n))}"
        )

    with stage_widths(spark) as task_counts:
        clean_df = harness.catch_up(jobs.follow_exports)

    assert max(task_counts) <= max_tasks
    assert rows(clean_df, "file_id", "id") == [(n, str(n)) for n in file_ids]


def test_large_and_compressed_exports_are_read_by_literal_path(harness, monkeypatch):
    small_csv = "\n".join([EXPORT_HEADER, make_export_line("a")])
    monkeypatch.setattr(csv_records, "LARGEST_WHOLE_FILE", len(small_csv))
    (harness.landing / "export_1.csv").write_text(small_csv)
    (harness.landing / "sent [again] 100%_2.csv").write_text(
        f"{small_csv}\n{make_export_line('b')}"
    )
    (harness.landing / "export_3.csv.gz").write_bytes(gzip.compress(small_csv.encode()))

    clean_df = harness.catch_up(jobs.follow_exports)

    assert rows(clean_df, "file_id", "id") == [(1, "a"), (2, "a"), (2, "b"), (3, "a")]


@pytest.mark.parametrize(
    ("job", "record", "schema"),
    [
        (jobs.follow_station_load, ticket(), schemas.RAW_VIOLATIONS),
        (jobs.follow_violation_states, update(1, 0), schemas.VIOLATION_UPDATES),
    ],
    ids=["station load", "violation states"],
)
def test_deduplicates_before_shuffle_and_uses_rocksdb_state_store(
    harness, job, record, schema
):
    harness.deliver([record] * 5000, schema)

    harness.catch_up(job)

    node = harness.query._jsq.streamingQuery().lastExecution().executedPlan()
    while not node.nodeName().startswith("StreamingDeduplicate"):
        node = node.children().last()
    assert node.child().metrics().apply("shuffleRecordsWritten").value() == 1
    assert (
        "RocksDBStateStoreProvider"
        in (harness.commits.parent / "offsets" / "0").read_text()
    )


def test_multi_file_table_is_streamed_in_place(spark, harness):
    for day in (1, 2, 1):
        harness.deliver([ticket(created_datetime=export_timestamp(day))])
    feed_configs = []

    def start_job(feed, folder):
        feed_configs.append((feed.folder, feed.files_per_batch))
        return jobs.follow_hourly_counts(feed, folder)

    path = str(harness.landing)
    counts_df = replay_stored_table(
        path, spark.read.parquet(path), partial(start_job, folder=str(harness.output))
    )

    assert feed_configs == [(path, 1)]
    assert rows(counts_df, "violations") == [(1,), (2,)]
