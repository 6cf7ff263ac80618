"""Replays of landed tables: windows of many files, results equal to the batch jobs across restarts."""

from __future__ import annotations

import os
import tempfile

import pytest

from streamenrich.plans import enrich, sum as sum_jobs
from streamenrich.sources import landed
from streamenrich.streaming import replay


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def replies(df):
    return sorted((row["delivery_id"], row["value"]) for row in df.collect())


def test_windows_span_many_files_and_lose_no_row(spark, small):
    work = "file://" + tempfile.mkdtemp(prefix="replay-")
    seen = 0
    for name in replay.windows(spark, small, ["sum_deliveries"], work):
        day = name.removeprefix("window=")
        rows = spark.read.parquet(os.path.join(work, "landing", "sum_deliveries", day))
        assert len(rows.inputFiles()) > 1
        assert {str(row["arrived_at"].date()) for row in rows.select("arrived_at").collect()} == {day}
        seen += rows.count()
    assert seen == landed.sum_deliveries(spark, small).count()


def test_replayed_adding_job_equals_batch(spark, small):
    want = replies(sum_jobs.sum_job_batch(spark, small))
    assert replies(replay.sum_job_stream(spark, small)) == want
    assert replies(replay.sum_job_restart(spark, small)) == want


def test_restarted_enrich_job_equals_batch(spark, small):
    assert replies(replay.resume_enrichment(spark, small)) == replies(enrich.enrich_job_batch(spark, small))


def test_strict_streams_answer_what_strict_batch_jobs_answer(spark, small):
    got = sorted(tuple(row) for row in replay.stream_fail_fast(spark, small).collect())
    want = [("enrich", *row) for row in replies(enrich.enrich_job_fail_fast(spark, small))]
    assert got == want + [("sum", *row) for row in replies(sum_jobs.sum_job_fail_fast(spark, small))]


def test_batch_adding_job_records_its_processing_time(spark, small):
    work = tempfile.mkdtemp(prefix="sum-batch-") + "/run"
    answered = spark.read.parquet(sum_jobs.run_batch(spark, small, work)).count()
    rows, written, duration = spark.read.parquet(os.path.join(work, "metrics")).first()
    assert (rows, written) == (landed.sum_deliveries(spark, small).count(), answered) and duration > 0
