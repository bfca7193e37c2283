"""Tests for grading behaviour not covered by the SQL definitions: reports, resuming and bootstrap intervals."""

import math
from itertools import accumulate

import pytest

from termweave.operators import grading, leaderboard
from termweave.plans import submissions, vector_models
from termweave.queries.inputs import Inputs
from termweave.sources.predictions import read_prediction_lines
from termweave.sources.versioned import VersionedFolder
from tests.support import assert_same_rows, write_files


@pytest.fixture(scope="module")
def truth(spark):
    return spark.createDataFrame(
        [("1", 1), ("2", 1), ("3", 0), ("4", 0), ("5", 0)], "name string, label int"
    )


def test_grading_reports_unknown_names_and_malformed_lines(spark, tmp_path, truth):
    write_files(tmp_path, {"predictions.txt": "1,1\r\n2,0\n3,0.0\n9,1\n1,1\n\n4,pos\n"})
    lines_df = read_prediction_lines(spark, f"{tmp_path}/predictions.txt")
    output_path = f"{tmp_path}/grading"
    assert_same_rows(
        submissions.grade_submissions(lines_df, truth, output_path),
        [(0, 5, 6, 1, 1, 1, 3, 0.6)],
    )
    assert_same_rows(
        VersionedFolder(spark, output_path).read("unknown"), [(0, "9", 1, 4)]
    )
    assert_same_rows(
        VersionedFolder(spark, output_path).read("malformed"), [(0, 7, "4,pos")]
    )


def test_run_resumes_after_write_without_reclassifying(
    spark, tmp_path, truth, monkeypatch
):
    predictions_df = spark.createDataFrame(
        [("1", 1), ("3", 1)], "name string, prediction int"
    )
    write_files(
        tmp_path,
        {"predictions/00000000-full-0a0a0a0a/lines/part-0.txt": "half,1\nwritten,"},
    )

    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(submissions, "grade_submissions", interrupt)
        submissions.classify_and_grade(lambda: predictions_df, truth, str(tmp_path))
    resumed_df = submissions.classify_and_grade(
        lambda: pytest.fail("classified again"), truth, str(tmp_path)
    )
    assert_same_rows(resumed_df, [(5, 2, 0, 0, 1, 0.2)])


def test_empty_predictions_are_graded(spark, tmp_path, truth):
    empty_df = spark.createDataFrame([], "name string, prediction int")
    assert_same_rows(
        submissions.classify_and_grade(lambda: empty_df, truth, str(tmp_path)),
        [(5, 0, 0, 0, 0, 0.0)],
    )


def test_rejected_examples_are_quarantined_unchanged(spark, tmp_path, awkward_dir):
    vectors_df = Inputs(spark, awkward_dir).read("labeled_vectors")
    invalid_df = (
        vector_models.quarantine_examples(vectors_df, str(tmp_path))
        .filter("status != 'ok'")
        .drop("n_nonzero")
    )
    rejected_df = VersionedFolder(spark, str(tmp_path)).read("rejected")
    assert rejected_df.count() == invalid_df.count() > 0
    assert rejected_df.exceptAll(vectors_df.join(invalid_df, "example_id")).isEmpty()


def test_comparison_is_independent_of_matrix_block_size(spark, truth, monkeypatch):
    lines = [
        (submission, i, f"{i + 1},{submission >> i & 1}")
        for submission in range(7)
        for i in range(5)
    ]
    raw_df = spark.createDataFrame(
        lines, "submission_id long, line_no long, line string"
    )
    aggregated_df = grading.aggregate_predictions(grading.parse_lines(raw_df))
    single_block_result = leaderboard.compare_submissions(
        aggregated_df, truth
    ).toArrow()
    monkeypatch.setattr(leaderboard, "CELLS_PER_PRODUCT", 14)
    assert len(single_block_result) == 21
    assert_same_rows(
        leaderboard.compare_submissions(aggregated_df, truth), single_block_result
    )


def binomial_quantile(n, n_correct, level):
    scaled_cdf = accumulate(
        math.comb(n, k) * n_correct**k * (n - n_correct) ** (n - k)
        for k in range(n + 1)
    )
    return next(k for k, mass in enumerate(scaled_cdf) if mass / n**n >= level) / n


@pytest.mark.parametrize("n", [0, 1, 7, 1000])
def test_intervals_match_exact_bootstrap_quantiles(spark, n):
    correct_counts = sorted({0, min(1, n), n // 2, max(n - 1, 0), n})
    lines = [
        (n_correct, i, f"{i},{int(i < n_correct)}")
        for n_correct in correct_counts
        for i in range(n + 1)
    ]
    raw_df = spark.createDataFrame(
        lines, "submission_id long, line_no long, line string"
    )
    aggregated_df = grading.aggregate_predictions(grading.parse_lines(raw_df))
    truth_df = spark.range(n).selectExpr("string(id) AS name", "1 AS label")
    expected = [
        (
            (
                n_correct,
                n,
                n_correct / n,
                binomial_quantile(n, n_correct, 0.025),
                binomial_quantile(n, n_correct, 0.975),
            )
            if n
            else (n_correct, 0, None, None, None)
        )
        for n_correct in correct_counts
    ]
    assert_same_rows(leaderboard.accuracy_intervals(aggregated_df, truth_df), expected)
