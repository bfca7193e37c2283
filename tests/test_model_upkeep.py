"""Tests for releasing, comparing and calibrating saved models, and for explaining predictions."""

from collections import defaultdict

import numpy as np
import pytest

from termweave.queries import features, features_sql, scoring, scoring_sql, training
from tests import plain_classifier as plain
from tests.awkward_tables import write_tables
from tests.support import assert_matches_sql, run_sql, sample_dir


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return sample_dir("sf0.01") if request.param == "sample" else awkward_dir


def test_queries_handle_no_saved_models(spark, tmp_path):
    data_dir = write_tables(tmp_path, saved_models=[])
    assert scoring.export_predictions(spark, data_dir).isEmpty()
    assert scoring.compare_saved_models(spark, data_dir).isEmpty()
    assert training.release_model(spark, data_dir).first().n_correct_old == 0


def test_comparison_is_empty_for_single_saved_model(spark, tmp_path):
    assert scoring.compare_saved_models(
        spark, write_tables(tmp_path, saved_models=[(3, 0.0)])
    ).isEmpty()


def test_calibration_matches_isotonic_min_max_formula(spark, data_dir, as_if_large):
    sql = "SELECT doc_id, round(margin, 6) AS level, label FROM scored LEFT JOIN truth USING (name)"
    files = run_sql(f"{scoring_sql.SCORED_CTES} {sql}", data_dir).to_pylist()
    margins, labels = np.array(
        [(file["level"], file["label"]) for file in files if file["label"] is not None]
    ).T
    margins, inverse = np.unique(margins, return_inverse=True)
    sums, counts = (
        np.append(0, np.bincount(inverse, weights).cumsum())
        for weights in (labels, None)
    )
    fitted = [
        ((sums[i:] - sums[:i, None]) / (counts[i:] - counts[:i, None]))
        .min(axis=1)
        .max()
        for i in range(1, len(sums))
    ]
    actual = {
        row.doc_id: row
        for row in scoring.calibrate_probabilities(spark, data_dir).collect()
    }
    assert {doc_id: row.label for doc_id, row in actual.items()} == {
        file["doc_id"]: file["label"] for file in files
    }
    expected = np.interp([file["level"] for file in files], margins, fitted)
    assert [actual[file["doc_id"]].calibrated for file in files] == pytest.approx(
        expected, abs=1e-9
    )


def test_calibration_is_null_without_ground_truth(spark, tmp_path):
    result_df = scoring.calibrate_probabilities(
        spark, write_tables(tmp_path, folder_listing=[])
    )
    assert {(row.label, row.calibrated) for row in result_df.collect()} == {
        (None, None)
    }


def test_nearest_labeled_documents_approximate_brute_force_search(spark, data_dir):
    docs = plain.labeled_docs(data_dir)
    files = plain.read_rows(data_dir, "test_files")
    space = plain.FeatureSpace(docs)
    doc_index = {doc.doc_id: i for i, doc in enumerate(docs)}
    query_matrix = plain.to_dense_matrix(
        [space.weights(plain.terms_of(file["text"])) for file in files], space.selected
    )
    similarities = query_matrix @ space.matrix(docs).T
    neighbors = defaultdict(list)
    for row in features.nearest_labeled_documents(spark, data_dir).collect():
        neighbors[row.doc_id].append(row)
    for file, exact in zip(files, similarities):
        rows = sorted(
            neighbors[file["doc_id"]],
            key=lambda row: (-round(row.similarity, 9), row.neighbor_id),
        )
        assert [row.rank for row in rows] == list(
            range(1, 1 + min(10, np.count_nonzero(exact)))
        )
        assert [row.similarity for row in rows] == pytest.approx(
            [exact[doc_index[row.neighbor_id]] for row in rows]
        )
        assert all(row.label == docs[doc_index[row.neighbor_id]].label for row in rows)
    assert (
        sum(row.similarity for rows in neighbors.values() for row in rows)
        >= 0.97 * np.sort(similarities)[:, -10:].sum()
    )


@pytest.mark.parametrize("name", ["select_top_features", "build_examples"])
def test_selection_when_vocabulary_exceeds_feature_limit(spark, name):
    large_dir = sample_dir("sf0.1")
    assert_matches_sql(
        getattr(features, name)(spark, large_dir),
        getattr(features_sql, name.upper()),
        large_dir,
    )


def test_published_model_keeps_unselected_terms_with_null_coefficient(spark):
    model_terms = training.publish_model(spark, sample_dir("sf0.1")).toArrow()
    selected_terms = run_sql(features_sql.SELECT_TOP_FEATURES, sample_dir("sf0.1"))[
        "term"
    ].to_pylist()
    assert len(model_terms) > len(selected_terms) == 100_000
    assert sorted(
        model_terms["term"].filter(model_terms["is_selected"]).to_pylist()
    ) == sorted(selected_terms)
    assert (
        model_terms["coef"].is_valid().to_pylist()
        == model_terms["is_selected"].to_pylist()
    )
