"""The stored corpus and vocabulary must reach the same state when uploads are reordered, replayed or interrupted."""

import pytest
from pyspark.sql import functions as F

from termweave.operators import uploads as upload_checks
from termweave.plans import maintenance
from termweave.plans.maintenance import StoredCorpus, StoredVocabulary
from termweave.queries import corpus_sql
from termweave.queries.inputs import Inputs
from termweave.sources import paths
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture
def files(spark, awkward_dir):
    return Inputs(spark, awkward_dir).read("train_files")


@pytest.fixture
def uploads(spark, awkward_dir):
    return Inputs(spark, awkward_dir).read("file_uploads")


@pytest.fixture
def corpus(spark, tmp_path, files):
    stored_corpus = StoredCorpus.at(spark, f"{tmp_path}/corpus")
    stored_corpus.initialize(files)
    return stored_corpus


def test_uploads_are_idempotent_and_order_independent(
    spark, tmp_path, awkward_dir, corpus, files, uploads
):
    vocabulary = StoredVocabulary.at(spark, f"{tmp_path}/vocabulary")
    vocabulary.refresh(corpus)
    corpus.apply(uploads.filter("is_deleted"))
    vocabulary.refresh(corpus)
    corpus.apply(uploads.filter("upload_id > 40"))
    corpus.compact()
    corpus.initialize(files)
    for _ in range(2):
        corpus.apply(uploads)
        vocabulary.refresh(corpus)
    vocabulary.refresh(corpus)

    assert_matches_sql(corpus.read(), corpus_sql.MERGE_UPLOADS, awkward_dir)
    assert_matches_sql(vocabulary.read(), corpus_sql.REFRESH_VOCABULARY, awkward_dir)
    rejected_df = upload_checks.rejected(upload_checks.validate_uploads(uploads))
    assert_same_rows(corpus.quarantine.read("rejected"), rejected_df)


def test_interrupt_before_commit_leaves_corpus_unchanged(
    awkward_dir, corpus, files, uploads, monkeypatch
):
    create_marker = paths.create_marker

    def interrupt_corpus_commit(spark, path):
        if "quarantine" not in path:
            raise KeyboardInterrupt
        create_marker(spark, path)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(paths, "create_marker", interrupt_corpus_commit)
        corpus.apply(uploads)
    assert_same_rows(corpus.read(), files)
    corpus.apply(uploads)
    assert_matches_sql(corpus.read(), corpus_sql.MERGE_UPLOADS, awkward_dir)


def test_refresh_analyses_changed_documents_only(
    spark, tmp_path, corpus, uploads, monkeypatch
):
    vocabulary = StoredVocabulary.at(spark, f"{tmp_path}/vocabulary")
    vocabulary.refresh(corpus)
    corpus.apply(uploads.filter((F.col("doc_id") == 50) & ~F.col("is_deleted")))
    doc_counts = []
    with_terms = maintenance.with_terms

    def spy_with_terms(docs, analyzer):
        doc_counts.append(docs.count())
        return with_terms(docs, analyzer)

    monkeypatch.setattr(maintenance, "with_terms", spy_with_terms)
    vocabulary.refresh(corpus)
    assert doc_counts == [2]
