"""Test that streaming results are independent of arrival order, batch size, restarts and failure timing."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from termweave.functions.analyzer import Analyzer
from termweave.operators.labels import labeled
from termweave.plans.classifier import score_documents
from termweave.queries import streams, streams_sql
from termweave.queries.inputs import Inputs
from termweave.sources import paths, segments
from termweave.sources.models import load_analyzer, load_model
from termweave.sources.segments import SegmentedTables
from termweave.streaming.job import UpsertJob
from termweave.streaming.monitoring import MatchTruthJob
from tests.awkward_tables import (
    build_tables,
    timestamp_at_hour,
    write_table,
    write_tables,
)
from tests.support import assert_matches_sql, assert_same_rows


def write_incremental_batches(data_dir: Path, streamed: list[str]):
    """Write the static tables, then write the shuffled streaming tables in three batches, yielding after each."""
    tables = build_tables()
    data_dir.mkdir()
    for name, rows in tables.items():
        random.Random(1).shuffle(rows)
        if name in streamed:
            (data_dir / f"{name}.parquet").mkdir()
        else:
            write_table(data_dir / f"{name}.parquet", name, rows)
    for batch_id in range(3):
        for name in streamed:
            write_table(
                data_dir / f"{name}.parquet" / f"{batch_id}.parquet",
                name,
                tables[name][batch_id::3],
            )
        yield batch_id


def run_with_restarts(spark, tmp_path, monkeypatch, job, streamed):
    """Fail the second batch just before its commit and the third just after, restarting the job each time.

    A newer model and different stop words are written after the first batch; an existing job must ignore both.
    """
    create_marker = paths.create_marker
    inputs = Inputs(spark, f"{tmp_path}/data")
    monkeypatch.setattr(UpsertJob, "max_versions", 2)
    monkeypatch.setattr(segments, "FAN_IN", 2)
    for batch_id in write_incremental_batches(tmp_path / "data", streamed):

        def inject_failure(*marker_args, after_commit=batch_id == 2):
            if after_commit:
                create_marker(*marker_args)
            raise RuntimeError("stopped on purpose")

        if batch_id:
            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException, match="on purpose"
            ):
                patched.setattr(paths, "create_marker", inject_failure)
                streams.JOBS[job](inputs, f"{tmp_path}/job").catch_up()
        result_df = streams.JOBS[job](inputs, f"{tmp_path}/job").catch_up()
        if (tmp_path / "job/base-model").exists():
            write_table(
                tmp_path / "data/saved_models.parquet", "saved_models", [(9, 5.0)]
            )
            write_table(
                tmp_path / "data/stop_words.parquet", "stop_words", [("great",)]
            )
    return result_df


@pytest.mark.parametrize(
    ("job", "streamed", "sql"),
    [
        pytest.param(job, streamed, sql, id=job)
        for job, streamed, sql in [
            ("scores", ["test_files"], streams_sql.STREAM_SCORE_DOCUMENTS),
            ("daily-classes", ["test_files"], streams_sql.STREAM_DAILY_CLASSES),
            ("vocabulary", ["train_files"], streams_sql.STREAM_VOCABULARY),
            ("grades", ["prediction_lines"], streams_sql.STREAM_GRADE_SUBMISSIONS),
            (
                "truth-matches",
                ["test_files", "folder_listing"],
                streams_sql.STREAM_MATCH_TRUTH,
            ),
        ]
    ],
)
def test_result_matches_sql_after_restarts(
    spark, tmp_path, monkeypatch, configure, awkward_dir, job, streamed, sql
):
    configure(
        {
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    assert_matches_sql(
        run_with_restarts(spark, tmp_path, monkeypatch, job, streamed), sql, awkward_dir
    )


def test_model_trains_on_each_file_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch
):
    inputs = Inputs(spark, f"{tmp_path}/calm")
    for _ in write_incremental_batches(tmp_path / "calm", ["train_files"]):
        baseline_job = streams.JOBS["model"](inputs, f"{tmp_path}/calm-job")
        expected_df = baseline_job.catch_up()
    assert (
        baseline_job.stored().filter("term = ''").first().n_docs
        == labeled(inputs.read("train_files")).count()
    )
    assert_same_rows(
        run_with_restarts(spark, tmp_path, monkeypatch, "model", ["train_files"]),
        expected_df,
    )


def test_late_label_scans_only_state_segments_for_matching_weeks(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(segments, "FAN_IN", 2)
    files = [
        (
            i,
            "a",
            f"{i}.txt",
            "great",
            timestamp_at_hour(0),
            timestamp_at_hour(1 if i < 4 else 1000 * i),
        )
        for i in range(8)
    ]
    listing = [
        ("0.txt", "neg", timestamp_at_hour(2)),
        ("7.txt", "pos", timestamp_at_hour(7001)),
    ]
    inputs = Inputs(
        spark, write_tables(tmp_path, test_files=files, folder_listing=listing)
    )
    job = MatchTruthJob(
        *map(inputs.read, ("test_files", "folder_listing")),
        inputs.model(),
        Analyzer(),
        f"{tmp_path}/job",
    )
    for batch_id in range(8):
        job.commit(job.stream.filter(F.col("doc_id") == batch_id), batch_id)

    scanned_segments = []
    original_scan = SegmentedTables._scan
    with monkeypatch.context() as patched:
        patched.setattr(
            SegmentedTables,
            "_scan",
            lambda *args: scanned_segments.extend(args[2]) or original_scan(*args),
        )
        job.commit(job.stream.filter("label IS NOT NULL"), 8)
    assert sorted(segment.level for segment in scanned_segments) == [0, 2]
    assert_matches_sql(job.result(), streams_sql.STREAM_MATCH_TRUTH, inputs.folder)
