"""Tests for empty input tables and corpora with an empty vocabulary."""

import pytest

from termweave.cli import QUERIES
from termweave.operators.labels import MissingClassError
from tests.awkward_tables import build_tables, write_tables
from tests.support import assert_matches_sql
from tests.test_sql_definitions import SQL_DEFINITIONS

STATIC_TABLES = ("stop_words", "saved_models", "saved_terms")
QUERIES_REQUIRING_BOTH_CLASSES = """
    chi2_scores select_top_features selection_report approx_select_features build_examples top_separating_words
    reduce_matrix evaluate_classifier evaluate_split_first evaluate_matrix_classifier classify_corpus classify_and_grade
    publish_model tune_classifier compare_classifiers train_logistic train_linear_svm train_naive_bayes
    word_vector_classifier holdout_predictions release_model
""".split()
EMPTY_INPUT_ROW_COUNTS = {
    "cross_validate": 5,
    "learning_curve": 4,
    "compare_term_sets": 4,
    "retrain_with_truth": 2,
    "approx_vocabulary_size": 1,
    "stream_update_classifier": 9,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{t: [] for t in build_tables() if t not in STATIC_TABLES}
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, for_each_name, name):
    @for_each_name
    def check(name):
        if name in QUERIES_REQUIRING_BOTH_CLASSES:
            with pytest.raises(MissingClassError):
                QUERIES[name](spark, empty_dir)
        elif name in SQL_DEFINITIONS:
            assert_matches_sql(
                QUERIES[name](spark, empty_dir), SQL_DEFINITIONS[name], empty_dir
            )
        else:
            assert len(
                QUERIES[name](spark, empty_dir).collect()
            ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "name",
    [
        "grade_submissions",
        "submission_leaderboard",
        "compare_submissions",
        "stream_grade_submissions",
    ],
)
def test_empty_ground_truth(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, folder_listing=[])
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_DEFINITIONS[name], data_dir)


def test_empty_vocabulary_predicts_majority_class(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        train_files=[
            (*row[:4], "the", row[5]) for row in build_tables()["train_files"]
        ],
    )
    for name in ("selection_report", "semi_supervised_naive_bayes"):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), SQL_DEFINITIONS[name], data_dir
        )
    assert (
        len(
            {
                row.n_correct
                for row in QUERIES["compare_classifiers"](spark, data_dir).collect()
            }
        )
        == 1
    )
