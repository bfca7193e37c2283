"""Reference classifier in plain Python and dense NumPy, solved to optimality, used to validate the Spark jobs."""

import hashlib
import math
import re
import string
from collections import Counter
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq

from termweave.functions.analyzer import ENGLISH_STOP_WORDS
from tests import plain_porter

CLEANING_TRANSLATION_TABLE = {
    ord(char): " " for char in string.digits + string.punctuation if char not in "?!."
}

stem = cache(plain_porter.stem)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def tokenize(text, clean=True):
    text = text or ""
    if clean:
        text = re.sub(r"<[^>\n]*>", " ", text).translate(CLEANING_TRANSLATION_TABLE)
    tokens = re.findall(r"\S+", re.sub("[?!.]", "", text.lower()), re.ASCII)
    return [token for token in tokens if token not in ENGLISH_STOP_WORDS]


def terms_of(text, clean=True):
    stems = [stem(token) for token in tokenize(text, clean)]
    unigrams = Counter(stems)
    bigrams = Counter(pairwise(stems))
    top_bigrams = sorted(
        bigrams,
        key=lambda pair: (
            -Fraction(bigrams[pair], unigrams[pair[0]] * unigrams[pair[1]]),
            pair,
        ),
    )[:20]
    return unigrams + Counter(" ".join(pair) for pair in top_bigrams)


def draw(key):
    return int(hashlib.md5(f"0:{key}".encode()).hexdigest()[:8], 16) / 2**32


@dataclass
class Doc:
    doc_id: int
    site: str
    label: int
    text: str
    terms: Counter

    @property
    def u(self):
        return draw(self.doc_id)


@cache
def labeled_docs(data_dir):
    return [
        Doc(
            row["doc_id"],
            row["site"],
            int(row["folder"] == "pos"),
            row["text"],
            terms_of(row["text"]),
        )
        for row in read_rows(data_dir, "train_files")
        if row["folder"] in ("pos", "neg")
    ]


def split(docs):
    return [doc for doc in docs if doc.u < 0.6], [doc for doc in docs if doc.u >= 0.6]


def get_labels(docs):
    return np.array([doc.label for doc in docs])


def compute_chi2(rows, labels):
    """Return the chi-squared score of each feature, given one ``{feature: weight}`` dictionary per row."""
    class_sums = [Counter(), Counter()]
    priors = np.bincount(labels) / len(labels)
    for row, label in zip(rows, labels):
        class_sums[label].update(row)
    totals = class_sums[0] + class_sums[1]
    return {
        feature: sum(
            (class_sums[c][feature] - total * priors[c]) ** 2 / (total * priors[c])
            for c in (0, 1)
        )
        for feature, total in totals.items()
    }


def select_top_k(scores, k):
    return sorted(scores, key=lambda feature: (-round(scores[feature], 9), feature))[:k]


def to_dense_matrix(rows, features):
    feature_index = {feature: j for j, feature in enumerate(features)}
    matrix = np.zeros((len(rows), len(features)))
    for i, row in enumerate(rows):
        for feature in row.keys() & feature_index.keys():
            matrix[i, feature_index[feature]] = row[feature]
    return matrix


class FeatureSpace:
    """TF-IDF vocabulary and chi-squared feature selection fitted on the given documents."""

    def __init__(self, docs, k=100_000):
        doc_freq = Counter(term for doc in docs for term in doc.terms)
        self.idf = {
            term: math.log((1 + len(docs)) / (1 + n)) + 1
            for term, n in doc_freq.items()
        }
        self.chi2 = compute_chi2(
            [self.weights(doc.terms) for doc in docs], get_labels(docs)
        )
        self.selected = select_top_k(self.chi2, k)

    def weights(self, terms):
        tfidf = {
            term: tf * self.idf[term] for term, tf in terms.items() if term in self.idf
        }
        norm = math.hypot(*tfidf.values())
        return {term: weight / norm for term, weight in tfidf.items()}

    def matrix(self, docs):
        return to_dense_matrix([self.weights(doc.terms) for doc in docs], self.selected)


def compute_objective(matrix, labels, coefs, intercept, reg=0.01, hinge=False):
    margins = (2 * labels - 1) * (matrix @ coefs + intercept)
    losses = np.maximum(0, 1 - margins) if hinge else np.logaddexp(0, -margins)
    return losses.mean() + reg / 2 * ((matrix.std(axis=0, ddof=1) * coefs) ** 2).sum()


def solve_optimum(matrix, labels, reg=0.01, hinge=False):
    """Return the optimal coefficients and intercept, using Newton's method in the span of the examples.

    The hinge loss is approximated by a sequence of increasingly sharp softplus losses.
    """
    std = matrix.std(axis=0, ddof=1)
    scale = np.divide(1, std, out=np.zeros_like(std), where=std > 1e-12)
    scaled = matrix * scale
    eigenvalues, eigenvectors = np.linalg.eigh(scaled @ scaled.T)
    eigenvalues, eigenvectors = (
        eigenvalues[eigenvalues > 1e-8],
        eigenvectors[:, eigenvalues > 1e-8],
    )
    design = (
        np.c_[eigenvectors * np.sqrt(eigenvalues), np.ones(len(labels))]
        * (2 * labels - 1)[:, None]
    )
    penalty = np.append(np.full(len(eigenvalues), reg), 1e-12)
    params = np.zeros(len(penalty))
    for sharpness in (1, 4, 16, 64, 256, 1024) if hinge else (1,):

        def objective(x):
            return (
                np.logaddexp(0, sharpness * (hinge - design @ x)).mean() / sharpness
                + penalty @ x**2 / 2
            )

        for _ in range(60):
            residuals = np.exp(-np.logaddexp(0, sharpness * (design @ params - hinge)))
            gradient = penalty * params - residuals @ design / len(labels)
            hessian = (
                design.T * (sharpness * residuals * (1 - residuals))
            ) @ design / len(labels) + np.diag(penalty)
            step = np.linalg.solve(hessian, gradient)
            if gradient @ step < 1e-13:
                break
            while objective(params - step) > objective(params):
                step /= 2
            params -= step
    return (
        scale * (scaled.T @ (eigenvectors @ (params[:-1] / np.sqrt(eigenvalues)))),
        params[-1],
    )


def count_correct(train_matrix, train_labels, test_matrix, test_labels, **options):
    coefs, intercept = solve_optimum(train_matrix, train_labels, **options)
    return int(((test_matrix @ coefs + intercept > 0) == test_labels).sum())


def evaluate_holdout(train, test, k=100_000, **options):
    """Return holdout metrics for a classifier fitted only on ``train``."""
    metrics = {
        "n_train": len(train),
        "n_test": len(test),
        "n_features": len({t for doc in train for t in doc.terms}),
    }
    metrics |= {"n_selected": min(k, metrics["n_features"]), "n_correct": None}
    if test and len(set(get_labels(train))) == 2:
        space = FeatureSpace(train, k)
        train_test_data = (
            space.matrix(train),
            get_labels(train),
            space.matrix(test),
            get_labels(test),
        )
        metrics["n_correct"] = count_correct(*train_test_data, **options)
        metrics["chi2_selected"] = sum(space.chi2[term] for term in space.selected)
    return metrics
