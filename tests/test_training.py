"""Compare trained classifiers with exact reference solutions on the sample and edge-case corpora."""

from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from termweave.operators.labels import MissingClassError
from termweave.plans.vector_models import fit_coefficients
from termweave.queries import (
    features,
    grading_sql,
    matrix,
    matrix_sql,
    text_sql,
    training,
)
from tests import plain_classifier as plain
from tests.awkward_tables import build_tables, write_tables
from tests.support import run_sql, sample_dir


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return sample_dir("sf0.01") if request.param == "sample" else awkward_dir


def assert_metrics_match(row, expected):
    """Assert that counts and totals match. A few predictions may differ, as the solver only approximates the optimum."""
    actual = row.asDict()
    exact_metrics = (actual.keys() & expected.keys()) - {"n_correct"}
    assert {name: actual[name] for name in exact_metrics} == pytest.approx(
        {name: expected[name] for name in exact_metrics}
    )
    if expected["n_correct"] is None:
        assert (row.n_correct, row.accuracy) == (None, None)
    else:
        assert row.n_correct == pytest.approx(
            expected["n_correct"], abs=max(1, 0.01 * row.n_test)
        )
        assert row.accuracy == pytest.approx(row.n_correct / row.n_test)


def assert_metrics_match_by_key(result_df, expected):
    rows = {row[0]: row for row in result_df.collect()}
    assert rows.keys() == expected.keys()
    for key, row in rows.items():
        assert_metrics_match(row, expected[key])


def evaluate_holdout_after_selection(vectors, labels, split_values):
    is_train = vectors.any(axis=1) & (split_values < 0.6)
    is_test = vectors.any(axis=1) & (split_values >= 0.6)
    return {
        "n_train": is_train.sum(),
        "n_test": is_test.sum(),
        "n_selected": vectors.shape[1],
        "n_correct": plain.count_correct(
            vectors[is_train], labels[is_train], vectors[is_test], labels[is_test]
        ),
        "majority_share": np.bincount(labels[is_test]).max() / is_test.sum(),
    }


def vectorize_full_corpus(data_dir):
    docs = plain.labeled_docs(data_dir)
    feature_space = plain.FeatureSpace(docs)
    vectors = feature_space.matrix(docs)
    return (
        feature_space,
        vectors[vectors.any(axis=1)],
        plain.get_labels(docs)[vectors.any(axis=1)],
    )


def compute_optimal_predictions(data_dir):
    feature_space, vectors, labels = vectorize_full_corpus(data_dir)
    coefs, intercept = plain.solve_optimum(vectors, labels)
    files = plain.read_rows(data_dir, "test_files")
    weights = [
        feature_space.weights(plain.terms_of(file["text"], clean=False))
        for file in files
    ]
    margins = plain.to_dense_matrix(weights, feature_space.selected) @ coefs + intercept
    return {
        (file["doc_id"], file["file_name"].partition(".")[0]): int(margin > 0)
        for file, term_weights, margin in zip(files, weights, margins)
        if term_weights
    }


def load_truth_labels(data_dir):
    return {
        row["name"]: row["label"]
        for row in run_sql(grading_sql.READ_TRUTH_LABELS, data_dir).to_pylist()
    }


def test_evaluation_with_feature_selection_on_full_corpus(spark, data_dir):
    docs = plain.labeled_docs(data_dir)
    feature_space = plain.FeatureSpace(docs)
    expected = evaluate_holdout_after_selection(
        feature_space.matrix(docs),
        plain.get_labels(docs),
        np.array([doc.u for doc in docs]),
    )
    expected |= {
        "n_docs": len(docs),
        "n_features": len(feature_space.idf),
        "chi2_total": sum(feature_space.chi2.values()),
    }
    assert_metrics_match(
        training.evaluate_classifier(spark, data_dir).first(), expected
    )


def test_holdout_margins_correlate_with_optimal_margins(spark, data_dir):
    feature_space, vectors, labels = vectorize_full_corpus(data_dir)
    docs = [
        doc for doc in plain.labeled_docs(data_dir) if feature_space.weights(doc.terms)
    ]
    is_train = np.array([doc.u < 0.6 for doc in docs])
    coefs, intercept = plain.solve_optimum(vectors[is_train], labels[is_train])
    expected = {
        (d.doc_id, d.label): margin
        for d, margin in zip(docs, vectors @ coefs + intercept)
        if d.u >= 0.6
    }
    actual = {
        row[:2]: row for row in training.holdout_predictions(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    assert all(row.prediction == (row.margin > 0) for row in actual.values())
    assert (
        np.corrcoef([actual[key].margin for key in expected], list(expected.values()))[
            0, 1
        ]
        > 0.99
    )


def test_evaluation_with_split_before_feature_selection(spark, data_dir):
    expected = plain.evaluate_holdout(*plain.split(plain.labeled_docs(data_dir)))
    assert_metrics_match(
        training.evaluate_split_first(spark, data_dir).first(), expected
    )


def test_evaluation_from_stored_matrix(spark, data_dir):
    examples = run_sql(matrix_sql.COO_TO_EXAMPLES, data_dir).to_pylist()
    weights_by_row = {
        row["row_id"]: dict(zip(row["col_ids"], row["weights"])) for row in examples
    }
    label_rows = plain.read_rows(data_dir, "matrix_labels")
    labels_by_row = {
        row["row_id"]: row["label"] for row in label_rows if row["label"] in (0, 1)
    }
    rows = [weights_by_row.get(row_id, {}) for row_id in labels_by_row]
    labels = np.array(list(labels_by_row.values()), int)
    scores = plain.compute_chi2(rows, labels)
    expected = evaluate_holdout_after_selection(
        plain.to_dense_matrix(rows, scores),
        labels,
        np.array(list(map(plain.draw, labels_by_row))),
    )
    assert_metrics_match(
        training.evaluate_matrix_classifier(spark, data_dir).first(),
        expected | {"n_columns": len(scores)},
    )


def test_classification_skips_text_cleaning_at_inference(spark, data_dir):
    expected = compute_optimal_predictions(data_dir)
    actual = {
        (row.doc_id, row.name): row.prediction
        for row in training.classify_corpus(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    assert np.mean([actual[key] == expected[key] for key in actual]) >= 0.98


def test_grades_written_predictions(spark, awkward_dir):
    truth_labels = load_truth_labels(awkward_dir)
    predictions = compute_optimal_predictions(awkward_dir)
    lines = [
        (name, prediction)
        for (_, name), prediction in predictions.items()
        if not {",", "\n"} & set(name)
    ]
    names = [name.lstrip() for name, _ in lines]
    n_correct = sum(
        truth_labels.get(name.lstrip()) == prediction for name, prediction in lines
    )
    assert training.classify_and_grade(spark, awkward_dir).first().asDict() == {
        "n_truth": len(truth_labels),
        "n_lines": len(lines),
        "n_unknown": sum(name not in truth_labels for name in names),
        "n_duplicates": len(names) - len(set(names)),
        "n_correct": n_correct,
        "accuracy": n_correct / len(truth_labels),
    }


def test_published_model_is_nearly_optimal(spark, data_dir):
    feature_space, vectors, labels = vectorize_full_corpus(data_dir)
    model_rows = {
        row.term: row for row in training.publish_model(spark, data_dir).collect()
    }
    assert model_rows.keys() == feature_space.idf.keys()
    assert np.allclose(
        [row.idf for row in model_rows.values()],
        [feature_space.idf[term] for term in model_rows],
    )
    (intercept,) = {row.intercept for row in model_rows.values()}
    actual_loss = plain.compute_objective(
        vectors,
        labels,
        np.array([model_rows[term].coef for term in feature_space.selected]),
        intercept,
    )
    assert actual_loss <= 1.001 * plain.compute_objective(
        vectors, labels, *plain.solve_optimum(vectors, labels)
    )


def test_cross_validation(spark, data_dir):
    docs = plain.labeled_docs(data_dir)
    expected = {
        fold: plain.evaluate_holdout(
            [d for d in docs if int(5 * d.u) != fold],
            [d for d in docs if int(5 * d.u) == fold],
        )
        for fold in range(5)
    }
    assert_metrics_match_by_key(training.cross_validate(spark, data_dir), expected)


def test_cross_validation_on_large_table_code_paths(spark, awkward_dir, as_if_large):
    test_cross_validation(spark, awkward_dir)


def test_learning_curve(spark, data_dir):
    train, test = plain.split(plain.labeled_docs(data_dir))
    expected = {
        percent: plain.evaluate_holdout([d for d in train if d.u < percent / 100], test)
        for percent in (10, 20, 40, 60)
    }
    assert_metrics_match_by_key(training.learning_curve(spark, data_dir), expected)


def compute_site_metrics(data_dir):
    docs = plain.labeled_docs(data_dir)
    return {
        site: plain.evaluate_holdout(*plain.split([d for d in docs if d.site == site]))
        for site in {d.site for d in docs}
    }


def test_site_models(spark, data_dir):
    assert_metrics_match_by_key(
        training.evaluate_site_models(spark, data_dir), compute_site_metrics(data_dir)
    )


def test_site_models_on_large_table_code_paths(spark, awkward_dir, as_if_large):
    assert_metrics_match_by_key(
        training.evaluate_site_models(spark, awkward_dir),
        compute_site_metrics(awkward_dir),
    )


def test_retraining_with_ground_truth_labels(spark, data_dir):
    (train, test), truth_labels = plain.split(
        plain.labeled_docs(data_dir)
    ), load_truth_labels(data_dir)
    newly_labeled_docs = [
        plain.Doc(
            file["doc_id"],
            file["site"],
            truth_labels[name],
            file["text"],
            plain.terms_of(file["text"]),
        )
        for file in plain.read_rows(data_dir, "test_files")
        if (name := file["file_name"].partition(".")[0]) in truth_labels
    ]
    expected = {
        "before": plain.evaluate_holdout(train, test),
        "after": plain.evaluate_holdout(train + newly_labeled_docs, test),
    }
    assert_metrics_match_by_key(training.retrain_with_truth(spark, data_dir), expected)


def test_term_set_comparison(spark, data_dir):
    phrases = defaultdict(list)
    for sql in (text_sql.FREQUENT_COLLOCATIONS, text_sql.TRIGRAM_COLLOCATIONS):
        for row in run_sql(sql, data_dir).to_pylist():
            phrases[row["doc_id"]].append(
                " ".join(
                    row[word_col] for word_col in ("w1", "w2", "w3") if word_col in row
                )
            )
    term_extractors = {
        "tokens": lambda doc: plain.tokenize(doc.text),
        "stems": lambda doc: map(plain.stem, plain.tokenize(doc.text)),
        "pairs": lambda doc: doc.terms,
        "phrases": lambda doc: [
            *map(plain.stem, plain.tokenize(doc.text)),
            *phrases[doc.doc_id],
        ],
    }
    expected = {
        name: plain.evaluate_holdout(
            *plain.split(
                [
                    replace(d, terms=Counter(extract(d)))
                    for d in plain.labeled_docs(data_dir)
                ]
            )
        )
        for name, extract in term_extractors.items()
    }
    assert_metrics_match_by_key(training.compare_term_sets(spark, data_dir), expected)


def test_hyperparameter_tuning(spark, data_dir):
    rows = training.tune_classifier(spark, data_dir).collect()
    assert len({(row.k, row.reg) for row in rows}) == 9
    for row in rows:
        assert_metrics_match(
            row,
            plain.evaluate_holdout(
                *plain.split(plain.labeled_docs(data_dir)), row.k, reg=float(row.reg)
            ),
        )
    assert [row for row in rows if row.is_best] == [
        min(rows, key=lambda row: (-row.n_correct, row.k, -row.reg))
    ]


def test_classifier_comparison(spark, data_dir):
    train, test = plain.split(plain.labeled_docs(data_dir))
    rows = {
        row.classifier: row
        for row in training.compare_classifiers(spark, data_dir).collect()
    }
    assert_metrics_match(rows["logistic"], plain.evaluate_holdout(train, test))
    optimal_accuracy = plain.evaluate_holdout(train, test, hinge=True)[
        "n_correct"
    ] / len(test)
    assert rows["linear_svm"].accuracy == pytest.approx(optimal_accuracy, abs=0.05)

    feature_space = plain.FeatureSpace(train)
    train_labels = plain.get_labels(train)
    test_labels = plain.get_labels(test)
    smoothed_sums = np.stack(
        [
            feature_space.matrix(train)[train_labels == label].sum(axis=0) + 1
            for label in (0, 1)
        ]
    )
    scores = feature_space.matrix(test) @ np.log(
        smoothed_sums / smoothed_sums.sum(axis=1, keepdims=True)
    ).T + np.log(np.bincount(train_labels) + 1)
    assert rows["naive_bayes"].n_correct == (scores.argmax(axis=1) == test_labels).sum()
    assert (
        rows["majority"].n_correct
        == (np.bincount(train_labels).argmax() == test_labels).sum()
    )


def compute_actual_and_optimal_objective(spark, data_dir, hinge):
    valid_rows = run_sql(
        f"{matrix_sql.VALIDATED_VECTORS_CTES} SELECT * FROM checked WHERE status = 'ok'",
        data_dir,
    ).to_pylist()
    rows = [
        {i: weight for i, weight in zip(row["indices"], row["weights"]) if weight > 0}
        for row in valid_rows
    ]
    active_indices = sorted(set().union(*rows))
    labels = np.array([row["label"] for row in valid_rows])
    vectors = plain.to_dense_matrix(rows, active_indices)
    coefs = dict(
        (training.train_linear_svm if hinge else training.train_logistic)(
            spark, data_dir
        ).collect()
    )
    assert sorted(coefs) == [-1, *active_indices]
    actual_loss = plain.compute_objective(
        vectors,
        labels,
        np.array([coefs[i] for i in active_indices]),
        coefs[-1],
        hinge=hinge,
    )
    return actual_loss, plain.compute_objective(
        vectors, labels, *plain.solve_optimum(vectors, labels, hinge=hinge), hinge=hinge
    )


@pytest.mark.parametrize("hinge", [False, True], ids=["logistic", "svm"])
def test_vector_model_coefficients_are_nearly_optimal(spark, data_dir, hinge):
    actual_loss, optimal_loss = compute_actual_and_optimal_objective(
        spark, data_dir, hinge
    )
    assert actual_loss <= (optimal_loss + 0.002 if hinge else optimal_loss * 1.001)


def test_coefficients_are_independent_of_feature_index_spacing(spark):
    def fit_with_spacing(spacing):
        rows = [
            (
                i,
                float(i % 2),
                (2**31 - 1, [i % 3 * spacing, 4 * spacing], [1.0 + i % 2, 1.0]),
            )
            for i in range(30)
        ]
        schema = "example_id long, label double, features struct<width int, indices array<int>, weights array<double>>"
        return sorted(
            fit_coefficients(
                spark.createDataFrame([*rows, (99, 1.0, (1, [], []))], schema)
            ).collect()
        )

    compact_coefs = fit_with_spacing(1)
    sparse_coefs = fit_with_spacing(500_000_000)
    assert [row.feature for row in sparse_coefs] == [
        -1,
        0,
        500_000_000,
        1_000_000_000,
        2_000_000_000,
    ]
    assert [row.coef for row in sparse_coefs] == pytest.approx(
        [row.coef for row in compact_coefs], abs=1e-3
    )


@pytest.mark.parametrize(
    "query",
    [
        features.chi2_scores,
        features.top_separating_words,
        matrix.reduce_matrix,
        training.evaluate_classifier,
        training.evaluate_split_first,
        training.train_logistic,
        training.train_naive_bayes,
    ],
)
def test_single_class_input_raises_missing_class_error(spark, tmp_path, query):
    tables = build_tables()
    single_class_dir = write_tables(
        tmp_path,
        train_files=[row for row in tables["train_files"] if row[2] != "neg"],
        **{
            t: [row for row in tables[t] if row[1] != 0]
            for t in ("labels", "matrix_labels", "labeled_vectors")
        },
    )
    with pytest.raises(MissingClassError):
        query(spark, single_class_dir)
