"""Tests for the streaming jobs across micro-batches, restarts and failures."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.schemas import (
    FEED_SCHEMA,
    OBSERVATIONS_SCHEMA,
    PAYLOADS_SCHEMA,
    STATIONS_SCHEMA,
)
from skyledger.sources.inputs import input_location
from skyledger.streaming.ingest import CleanFeed, PayloadIngest
from skyledger.streaming.job import STATE_SETTINGS
from skyledger.streaming.monitoring import ExtremeAlerts, RainEpisodes, SilentStations
from skyledger.streaming.replay import replay_table, watch_folder
from skyledger.streaming.results import AnnualResults, LatestConditions, MonthlySummary
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_rows_equal,
    daily,
    day,
    frame,
    timestamp_at_hour,
    observation,
    make_payload,
    station,
    fail_before_commit,
    collect_tuples,
    update,
)


class LandingZone:
    """Source directory for a file stream. Each delivery restarts the job from its checkpoint."""

    def __init__(self, spark, tmp_path, job_type, schema=FEED_SCHEMA, **job_kwargs):
        self.folder = tmp_path / "landing"
        self.folder.mkdir()
        self.schema = schema
        self.stream = watch_folder(spark, str(self.folder), schema)
        self.new_job = lambda: job_type(spark, str(tmp_path / "job"), **job_kwargs)

    def land(self, *rows):
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, self.schema), self.folder / filename)

    def deliver(self, *rows):
        self.land(*rows)
        return self.new_job().catch_up(self.stream)

    def deliver_with_a_stop(self, *rows):
        """Fail after the batch is written but before Spark commits it, then restart to replay it."""
        self.land(*rows)
        job = self.new_job()
        write_batch = job.write_batch

        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise Stopped

        job.write_batch = write_then_fail
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job.catch_up(self.stream)
        return self.new_job().catch_up(self.stream)


def test_replay_streams_full_table_in_multiple_batches(spark, small_dir, tmp_path):
    location = input_location(small_dir, "observation_feed")
    query = LatestConditions(spark, str(tmp_path)).start(
        replay_table(spark, location, FEED_SCHEMA)
    )
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes) == pq.read_metadata(location).num_rows
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_payload_ingest_separates_clean_rejected_and_malformed(spark, tmp_path):
    stations = frame(spark, [station("A")], STATIONS_SCHEMA)
    landing = LandingZone(
        spark, tmp_path, PayloadIngest, PAYLOADS_SCHEMA, stations=stations
    )
    arrays = daily("2024-01-01", "2024-01-02", surface_pressure_mean=[899.94, 899.95])
    clean_days = landing.deliver_with_a_stop(
        make_payload(1, "A", arrays), make_payload(2, "A", daily("never"))
    )
    job = landing.new_job()
    assert collect_tuples(clean_days.select("seq", "pressure")) == [(2, 900.0)]
    assert collect_tuples(job.rejected_days.read().select("seq", "failed_field")) == [
        (1, "pressure")
    ]
    assert collect_tuples(job.malformed.read().select("payload_id", "verdict")) == [
        (2, "bad_date")
    ]


def test_clean_feed_recovers_from_partial_commit_and_drops_late_duplicates(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path, CleanFeed)
    valid = update(1, 0)
    invalid = update(2, 0, humidity=None, pressure=1.0)
    with fail_before_commit(landing.new_job().quarantine.location):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            landing.deliver(valid, valid, invalid)
    routed_df = landing.deliver(update(3, 9000), valid, invalid)
    assert_rows_equal(
        routed_df.select("update_id", "destination", "failed_field"),
        [(1, "clean", None), (2, "quarantine", "humidity"), (3, "clean", None)],
    )


def test_latest_conditions_ignore_late_rows_and_invalid_corrections(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, LatestConditions)
    landing.deliver(update(1, 0, "A", "2026-01-05"), update(2, 0, "B"))
    latest = landing.deliver_with_a_stop(
        update(3, 1, "A", "2026-01-04"),
        update(4, 1, "A", "2026-01-05", pressure=0.0),
        update(5, 0, "B"),
    )
    assert_rows_equal(latest.select("city", "update_id"), [("A", 1), ("B", 5)])


def test_annual_results_write_only_changed_years(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, AnnualResults, OBSERVATIONS_SCHEMA)
    landing.deliver(observation("A", "2024-03-01", temp_avg=10.2), observation("B"))
    annual_df = landing.deliver_with_a_stop(
        observation("A", temp_avg=10.3, precipitation=60.0)
    )
    assert_rows_equal(
        annual_df.select("city", "avg_temp", "max_temp_date", "heavy_rain_days"),
        [("A", 10.2, day("2024-03-01"), 1), ("B", 10.0, day("2024-01-01"), 0)],
    )
    assert landing.new_job().table.files.read().count() == 3


def test_monthly_summary_updates_and_retracts_readings(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, MonthlySummary)
    first_batch = [
        update(1, 5, precipitation=1.1),
        update(2, 5, lat=31.0),
        update(3, 5, date="2026-02-01"),
    ]
    monthly_df = landing.deliver(*first_batch)
    assert_rows_equal(
        monthly_df, [("A", 2026, 1, 2, 10.0, 1.1), ("A", 2026, 2, 1, 10.0, 0.0)]
    )
    monthly_df = landing.deliver_with_a_stop(
        *first_batch,
        update(4, 5, temp_avg=12.1, precipitation=0.3),
        update(5, 4, lat=31.0, temp_avg=50.0),
        update(6, 6, date="2026-02-01", humidity=None),
    )
    assert_rows_equal(monthly_df, [("A", 2026, 1, 2, 11.0, 0.3)])


def test_alerts_are_emitted_immediately_and_exactly_once(spark, tmp_path):
    stations = frame(spark, [station("A")], STATIONS_SCHEMA)
    landing = LandingZone(spark, tmp_path, ExtremeAlerts, stations=stations)
    alerts = landing.deliver(
        update(1, 0, temp_max=35.1), update(2, 0, "B", temp_max=35.0)
    )
    assert alerts.count() == 1
    alerts = landing.deliver_with_a_stop(
        update(3, 1, temp_max=40.0, precipitation=51.0),
        update(4, 1, "B", temp_min=-11.0),
    )
    assert_rows_equal(
        alerts.select("city", "kind", "lat"),
        [("A", "heat", 30.0), ("A", "heavy_rain", 30.0), ("B", "cold", None)],
    )


def test_late_wet_day_merges_two_rain_episodes(spark, tmp_path):
    def make_rain_update(offset: int, amount: float) -> dict:
        return update(offset, 0, date=day("2025-12-30", offset), precipitation=amount)

    landing = LandingZone(spark, tmp_path, RainEpisodes)
    episodes = landing.deliver(
        make_rain_update(0, 1.0),
        make_rain_update(1, 2.2),
        make_rain_update(2, 0.9),
        make_rain_update(3, 4.0),
        make_rain_update(9, 1.0),
    )
    assert episodes.count() == 3
    assert_rows_equal(
        landing.deliver_with_a_stop(
            make_rain_update(2, 1.1), make_rain_update(1, 1.5), make_rain_update(3, 5.0)
        ),
        [
            ("A", day("2025-12-30"), day("2026-01-02"), 4, 9.3),
            ("A", day("2026-01-08"), day("2026-01-08"), 1, 1.0),
        ],
    )


def test_late_row_shortens_or_removes_reporting_gap(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, SilentStations)
    gaps = landing.deliver(update(1, 0), update(2, 96.5), update(3, 1, "B"))
    assert_rows_equal(
        gaps,
        [
            ("A", timestamp_at_hour(0), timestamp_at_hour(96.5), 96.5),
            ("B", timestamp_at_hour(1), None, 95.5),
        ],
    )
    gaps = landing.deliver_with_a_stop(
        update(4, 48, humidity=None), update(5, 48.5, "B")
    )
    assert_rows_equal(
        gaps, [("A", timestamp_at_hour(48), timestamp_at_hour(96.5), 48.5)]
    )


def test_late_rows_merge_active_intervals_and_extend_their_start(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, SilentStations)
    assert landing.deliver(update(1, 100), update(2, 190), update(3, 300)).count() == 2
    gaps = landing.deliver(update(4, 145), update(5, 60), update(6, 11.5))
    assert_rows_equal(
        gaps,
        [
            ("A", timestamp_at_hour(11.5), timestamp_at_hour(60), 48.5),
            ("A", timestamp_at_hour(190), timestamp_at_hour(300), 110.0),
        ],
    )


@pytest.mark.parametrize(
    "job_type, tables",
    [(MonthlySummary, ["readings", "table"]), (SilentStations, ["table"])],
)
def test_batch_writes_only_changed_rows_regardless_of_history_size(
    spark, tmp_path, job_type, tables
):
    landing = LandingZone(spark, tmp_path, job_type)
    landing.deliver(
        *[update(n, 50 * n, "AB"[n % 2], day("2020-01-01", 9 * n)) for n in range(200)]
    )
    landing.deliver(update(200, 50 * 198 + 1))
    for name in tables:
        files = getattr(landing.new_job(), name).files
        history_count, latest_count = (
            files.read([version]).count() for version in files.versions()
        )
        assert history_count > 100 and latest_count == 1
