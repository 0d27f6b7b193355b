"""Tests that the streaming jobs match their reference SQL regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import random
import time
from datetime import date

import pytest

from emberline.session import settings
from emberline.streaming import duckdb_sql, feed, tagged
from emberline.streaming.job import CountyStreamJob
from tests import awkward
from tests.support import (
    assert_same_rows,
    make_detection,
    utc_timestamp,
    make_raw_detection,
    make_revision,
    run_sql,
    write_rows,
)

SQL_BY_JOB = {
    feed.PreparedDetections: duckdb_sql.PREPARED_DETECTIONS,
    feed.CountyDailyIntensity: duckdb_sql.COUNTY_DAILY_INTENSITY,
    feed.DistinctDetections: duckdb_sql.DISTINCT_DETECTIONS,
    feed.ConfirmedCells: duckdb_sql.CONFIRMED_CELLS,
    tagged.CountyRanking: duckdb_sql.COUNTY_RANKING,
    tagged.BurningEpisodes: duckdb_sql.BURNING_EPISODES,
    tagged.IntensityAlerts: duckdb_sql.INTENSITY_ALERTS,
    tagged.LatestRevisions: duckdb_sql.LATEST_REVISIONS,
}
WATERMARKED_JOBS = [
    feed.CountyDailyIntensity,
    feed.DistinctDetections,
    feed.ConfirmedCells,
]


@pytest.fixture
def job_of(spark, awkward_tables, tmp_path):
    def create_job(job_class):
        county_kwargs = (
            {"counties": f"{awkward_tables}/counties.parquet"}
            if issubclass(job_class, CountyStreamJob)
            else {}
        )
        return job_class(
            spark,
            f"{tmp_path}/inbox",
            f"{tmp_path}/output",
            bytes_per_batch=1,
            **county_kwargs,
        )

    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    ):
        yield create_job


@pytest.fixture
def deliver(tmp_path):
    base_mtime = time.time() - 60

    def write_and_process(job, *batches):
        """Write each batch as a file in the job's inbox, then process them all, one file per micro-batch."""
        for rows in batches:
            file_index = len(list(tmp_path.glob("inbox/*")))
            path = tmp_path / "inbox" / f"{file_index}.parquet"
            write_rows(path, job.source, rows)
            os.utime(path, (base_mtime + file_index,) * 2)
        job.run()

    return write_and_process


@pytest.mark.parametrize("job_class", SQL_BY_JOB)
def test_result_is_unaffected_by_batching_restarts_and_replay(
    awkward_tables, tmp_path, job_of, deliver, job_class
):
    job = job_of(job_class)
    rows = sorted(
        awkward.tables()[job.source], key=lambda row: row.get("received_at", 0)
    )
    batches = [
        rows[len(rows) * part // 4 : len(rows) * (part + 1) // 4] for part in range(4)
    ]
    deliver(job, *batches[:2])
    # Delete the last batch's commit log entry to simulate a crash after the write, so Spark replays the batch.
    for commit_file in [
        *tmp_path.glob("output/checkpoints/*/commits/1"),
        *tmp_path.glob("output/*/*/commits/.1.crc"),
    ]:
        commit_file.unlink()
    deliver(job, *batches[2:])
    assert_same_rows(job.result(), run_sql(SQL_BY_JOB[job_class], awkward_tables))


@pytest.mark.parametrize("job_class", SQL_BY_JOB)
def test_catch_up_matches_sql_on_sample_tables(spark, few_tables, job_class):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert_same_rows(
            job_class.catch_up(spark, few_tables),
            run_sql(SQL_BY_JOB[job_class], few_tables),
        )


def test_repeated_catch_up_processes_unseen_files_regardless_of_age(spark, tmp_path):
    for day in (1, 2):
        rows = [make_detection(acq_date=f"2020-07-0{day}")]
        path = tmp_path / "detections.parquet" / f"{day}.parquet"
        write_rows(path, "detections", rows)
        os.utime(path, (utc_timestamp(f"{2022 - day}-01-01").timestamp(),) * 2)
        episodes_df = tagged.stream_burning_episodes(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        assert_same_rows(
            episodes_df.select("end_date", "detections"), [(date(2020, 7, day), day)]
        )


def test_cluster_uses_rocksdb_state_store(tmp_path, job_of, deliver, monkeypatch):
    monkeypatch.setattr("emberline.streaming.job.is_local", lambda _: False)
    job = job_of(tagged.IntensityAlerts)
    for _ in range(2):
        deliver(job, [make_detection(frp=60.0)])
    assert job.result().count() == 1
    assert "RocksDB" in (tmp_path / "output/checkpoints/alerts/offsets/0").read_text()


@pytest.mark.parametrize("job_class", WATERMARKED_JOBS)
def test_unordered_backlog_is_processed_in_bounded_batches(
    awkward_tables, tmp_path, job_of, job_class
):
    job = job_of(job_class)
    rows = awkward.tables()["raw_detections"]
    random.Random(0).shuffle(rows)
    for part in range(3):
        write_rows(
            path := tmp_path / "inbox" / f"{part}.parquet", job.source, rows[part::3]
        )
        os.utime(path, (1e9, 1e9))
    for query in job.start():
        query.awaitTermination()
        assert query.lastProgress["batchId"] == 2
    assert_same_rows(job.result(), run_sql(SQL_BY_JOB[job_class], awkward_tables))


def make_received_detection(acq_date, received_at, **overrides):
    return make_raw_detection(
        x="-122.6",
        y="35.6",
        acq_date=acq_date,
        received_at=utc_timestamp(received_at),
        **overrides,
    )


@pytest.mark.parametrize(
    ("job_class", "column", "expected"),
    [
        (feed.CountyDailyIntensity, "detections", [1, 3]),
        (feed.DistinctDetections, "frp", ["1", "2", "3"]),
        (feed.ConfirmedCells, "seen_b", [utc_timestamp("2019-07-01 12:00")]),
    ],
)
def test_file_arriving_years_out_of_order_loses_no_rows(
    job_of, deliver, job_class, column, expected
):
    job = job_of(job_class)
    deliver(
        job,
        [make_received_detection("2019-07-01", "2019-07-04", frp="9")],
        [make_received_detection("2021-07-01", "2021-07-02")],
    )
    deliver(
        job,
        [
            make_received_detection("2019-07-01", "2019-07-02", frp=frp, satellite=name)
            for frp, name in zip("23", ("KA", "KB"))
        ],
    )
    assert_same_rows(job.result().select(column), zip(expected))


@pytest.mark.parametrize("job_class", SQL_BY_JOB)
def test_empty_input_produces_empty_table(job_of, deliver, job_class):
    job = job_of(job_class)
    deliver(job, [])
    assert job.result().isEmpty()


@pytest.mark.parametrize(
    "job_class", [feed.CountyDailyIntensity, feed.DistinctDetections]
)
def test_late_rows_are_quarantined(spark, job_of, deliver, job_class):
    job = job_of(job_class)
    deliver(job, [make_received_detection("2020-07-01", "2020-07-02")])
    deliver(
        job,
        [
            make_received_detection(day, "2021-07-02")
            for day in ("2021-07-01", "2020-07-01", None)
        ],
    )
    assert job.result().count() == 2
    assert_same_rows(
        spark.read.parquet(f"{job.output}/set_aside").select("acq_date"),
        [("2020-07-01",), (None,)],
    )


@pytest.mark.parametrize("job_class", WATERMARKED_JOBS)
def test_finalized_days_are_not_kept_in_state_or_reread(
    tmp_path, job_of, deliver, job_class
):
    job = job_of(job_class)
    deliver(job, [make_received_detection("2020-07-01", "2020-07-02")])
    # Corrupt the existing output so that any attempt to read it fails.
    assert [
        file.write_bytes(b"spoiled")
        for file in tmp_path.glob("output/*/parts/*/_year=2020/*.parquet")
    ]
    write_rows(
        tmp_path / "inbox" / "later.parquet",
        job.source,
        [make_received_detection("2021-07-01", "2021-07-02")],
    )
    for query in job.start():
        query.awaitTermination()
        assert (
            query.lastProgress["numInputRows"]
            and not query.lastProgress["stateOperators"]
        )


def test_detection_confirmation_can_arrive_a_week_late(job_of, deliver):
    job = job_of(feed.ConfirmedCells)
    deadline = utc_timestamp("2020-07-08 23:59:59")
    deliver(job, [make_raw_detection(acq_date="2020-07-02", acq_time="30")])
    deadline_fields = {
        "acq_date": "2020-07-08",
        "acq_time": "2359",
        "received_at": deadline,
    }
    deliver(
        job,
        [
            make_raw_detection(x="1", **deadline_fields),
            make_raw_detection(x="2", satellite="KB", **deadline_fields),
        ],
    )
    deliver(
        job,
        [
            make_raw_detection(satellite="KB", acq_time=acq_time, received_at=deadline)
            for acq_time in ("2329", "2330")
        ],
    )
    assert_same_rows(
        job.result(),
        [
            (
                64,
                64,
                utc_timestamp("2020-07-02 00:30"),
                utc_timestamp("2020-07-01 23:30"),
            )
        ],
    )


def test_late_row_merges_two_episodes(job_of, deliver):
    job = job_of(tagged.BurningEpisodes)
    deliver(
        job,
        [make_detection(acq_date="2020-07-01"), make_detection(acq_date="2020-07-05")],
    )
    assert job.result().count() == 2
    deliver(job, [make_detection(acq_date="2020-07-03")])
    assert_same_rows(
        job.result(), [("06001", date(2020, 7, 1), date(2020, 7, 5), 3, 3, 3.0)]
    )


def test_late_row_corrects_alert(job_of, deliver):
    job = job_of(tagged.IntensityAlerts)
    deliver(
        job,
        [
            make_detection(acq_date="2020-07-01", frp=60.0),
            make_detection(acq_date="2020-07-09", frp=60.0),
        ],
    )
    assert_same_rows(job.result(), [("06001", 2020, 100, date(2020, 7, 9), 120.0)])
    deliver(job, [make_detection(acq_date="2020-01-01", frp=40.0)])
    assert_same_rows(job.result(), [("06001", 2020, 100, date(2020, 7, 1), 100.0)])


def test_only_newer_upsert_overrides_retraction(job_of, deliver):
    job = job_of(tagged.LatestRevisions)
    deliver(
        job,
        [make_revision(2, "retract", "2021-01-02")],
        [make_revision(9, "upsert", "2021-01-01")],
    )
    assert job.result().isEmpty()
    deliver(job, [make_revision(3, "upsert", "2021-01-02")])
    assert_same_rows(job.result().select("revision_id"), [(3,)])
