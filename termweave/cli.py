"""Command-line interface. Run ``python -m termweave <command> --help`` for details on each job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from termweave.functions.analyzer import Analyzer
from termweave.operators import labels
from termweave.plans import classifier, release, submissions
from termweave.plans.classifier import Settings
from termweave.plans.maintenance import StoredCorpus, StoredVocabulary
from termweave.queries import (
    corpus,
    embeddings,
    features,
    grading,
    matrix,
    scoring,
    streams,
    text,
    training,
)
from termweave.queries.inputs import Inputs
from termweave.session import get_session
from termweave.sources import predictions
from termweave.sources.corpus import (
    read_labeled_corpus,
    read_truth_labels,
    read_unlabeled_corpus,
    store_documents,
)
from termweave.sources.models import load_analyzer, load_model, save_model
from termweave.sources.tables import read_stop_words
from termweave.sources.versioned import VersionedFolder

QUERIES = {
    name: query
    for module in (
        text,
        features,
        matrix,
        training,
        scoring,
        grading,
        corpus,
        streams,
        embeddings,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

OPTIONS = {
    "--corpus": {
        "required": True,
        "help": "a folder with pos/ and neg/, a .parquet table, or a stored corpus",
    },
    "--unlabeled": {
        "required": True,
        "help": "documents to classify: a folder of files, or a .parquet table",
    },
    "--truth": {
        "required": True,
        "help": "true classes: a folder with pos/ and neg/, or a .parquet listing",
    },
    "--predictions": {
        "required": True,
        "help": "name,class lines: a file, a folder, or a .parquet table of lines",
    },
    "--model": {"required": True, "help": "where a model was published"},
    "--folder": {"required": True, "help": "a folder with one document per file"},
    "--files": {
        "required": True,
        "help": "Parquet table with the corpus's first state; read on the first run only",
    },
    "--uploads": {"required": True, "help": "Parquet table of changes"},
    "--data": {
        "required": True,
        "help": "folder that holds the tables as <name>.parquet",
    },
    "--output": {"required": True, "help": "where to keep the job's results"},
    "--save": {"help": "where to store the whole result, as the table 'result'"},
    "--vocabulary": {
        "help": "also keep the document frequencies at this location current"
    },
    "--stop-words": {
        "help": "Parquet table with a column 'word' (default: the built-in English list)"
    },
    "--pairs": {
        "type": int,
        "default": Analyzer.n_pairs,
        "help": "stem pairs per document (default: %(default)s)",
    },
    "--triples": {
        "type": int,
        "default": Analyzer.n_triples,
        "help": "stem triples per document (default: none)",
    },
    "--min-count": {
        "type": int,
        "default": Analyzer.min_count,
        "help": "uses of a pair or triple in its document",
    },
    "--features": {
        "type": int,
        "default": Settings.k,
        "help": "terms to select (default: %(default)s)",
    },
    "--reg": {
        "type": float,
        "default": Settings.reg,
        "help": "strength of the L2 penalty (default: %(default)s)",
    },
    "--seed": {
        "type": int,
        "default": Settings.seed,
        "help": "picks the split (default: %(default)s)",
    },
    "--every": {
        "help": "keep running and look for input at this interval, such as '1 minute'"
    },
    "--split-first": {
        "action": "store_true",
        "help": "fit vocabulary and selection on the training side only",
    },
    "--clean-input": {
        "action": "store_true",
        "help": "clean the unlabelled text like the training text",
    },
    "--keep-unknown": {
        "action": "store_true",
        "help": "also label documents that have no known term",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write all lines into one file, for small outputs",
    },
    "--compact": {
        "action": "store_true",
        "help": "afterwards fold all changes into a new full copy",
    },
    "--flat": {
        "action": "store_true",
        "help": "the folder holds unlabelled files, not pos/ and neg/",
    },
    "job": {"choices": sorted(streams.JOBS)},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}
_TERM_OPTIONS = ("--stop-words", "--pairs", "--triples", "--min-count")
_MODEL_OPTIONS = (*_TERM_OPTIONS, "--features", "--reg")
_LABELING_OPTIONS = (
    "--corpus",
    "--unlabeled",
    "--output",
    *_MODEL_OPTIONS,
    "--clean-input",
    "--keep-unknown",
)


def profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report the size of the corpus's document-term matrix."""
    return classifier.profile_corpus(
        _read_labeled_docs(spark, args), _build_analyzer(spark, args)
    )


def evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train on a 60/40 train/test split of the corpus and report test accuracy."""
    job = (
        classifier.evaluate_split_first
        if args.split_first
        else classifier.evaluate_classifier
    )
    return job(
        _read_labeled_docs(spark, args), _build_settings(spark, args, seed=args.seed)
    )


def classify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on the full corpus, classify the unlabeled documents and write name,class lines."""
    predictions.write_predictions(
        _predict_unlabeled(spark, args), args.output, args.single_file
    )


def grade(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Grade predictions against the ground truth, and report unknown names and malformed lines."""
    lines_df = predictions.read_prediction_lines(spark, args.predictions)
    return submissions.grade_submissions(
        lines_df, read_truth_labels(spark, args.truth), args.output
    )


def classify_and_grade(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, classify and grade in one run. Rerunning with the same output reuses completed predictions."""
    truth_df = read_truth_labels(spark, args.truth)
    return submissions.classify_and_grade(
        lambda: _predict_unlabeled(spark, args), truth_df, args.output
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on the full corpus and save the model."""
    settings = _build_settings(spark, args)
    save_model(
        classifier.train_classifier(_read_labeled_docs(spark, args), settings),
        settings.analyzer,
        args.output,
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Classify documents with a published model and write name,class lines."""
    docs = read_unlabeled_corpus(spark, args.unlabeled)
    scored_df = classifier.score_documents(
        docs, load_model(spark, args.model), load_analyzer(spark, args.model)
    )
    predictions.write_predictions(scored_df, args.output, args.single_file)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the latest output of classify or score to a plain directory, overwriting any previous export."""
    predictions.export_predictions(spark, args.predictions, args.output)


def release_model(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain, and promote the new model if it outperforms the live one."""
    docs = read_unlabeled_corpus(spark, args.unlabeled)
    truth_df = read_truth_labels(spark, args.truth)
    return release.release_model(
        _read_labeled_docs(spark, args),
        docs,
        truth_df,
        args.model,
        args.output,
        _build_settings(spark, args),
    )


def calibrate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and save a calibration that maps a published model's margins to probabilities."""
    docs = read_unlabeled_corpus(spark, args.unlabeled)
    truth_df = read_truth_labels(spark, args.truth)
    model = load_model(spark, args.model)
    analyzer = load_analyzer(spark, args.model)
    return release.calibrate_model(docs, truth_df, model, analyzer, args.output)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a directory of small files into one table, which other commands accept in place of the directory."""
    read_corpus = read_unlabeled_corpus if args.flat else read_labeled_corpus
    store_documents(read_corpus(spark, args.folder), args.output)


def merge_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge file inserts, updates, label changes and deletes into a stored corpus."""
    stored_corpus = StoredCorpus.at(spark, args.output)
    stored_corpus.initialize(spark.read.parquet(args.files))
    stored_corpus.apply(spark.read.parquet(args.uploads))
    if args.compact:
        stored_corpus.compact()
    if args.vocabulary:
        StoredVocabulary.at(
            spark, args.vocabulary, _build_analyzer(spark, args)
        ).refresh(stored_corpus)


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job, resuming from its last checkpoint."""
    job = streams.JOBS[args.job](Inputs(spark, args.data), args.output)
    job.start(args.every).awaitTermination()
    return job.result()


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a directory of tables."""
    result_df = QUERIES[args.name](spark, args.data)
    if not args.save:
        return result_df
    output_folder = VersionedFolder(spark, args.save)
    output_folder.write({"result": result_df})
    return output_folder.read("result")


COMMANDS: dict[
    Callable[[SparkSession, argparse.Namespace], DataFrame | None], Sequence[str]
] = {
    profile: ("--corpus", *_TERM_OPTIONS),
    evaluate: ("--corpus", *_MODEL_OPTIONS, "--seed", "--split-first"),
    classify: (*_LABELING_OPTIONS, "--single-file"),
    grade: ("--predictions", "--truth", "--output"),
    classify_and_grade: (*_LABELING_OPTIONS, "--truth"),
    publish: ("--corpus", "--output", *_MODEL_OPTIONS),
    score: ("--model", "--unlabeled", "--output", "--single-file"),
    export: ("--predictions", "--output"),
    release_model: (
        "--corpus",
        "--unlabeled",
        "--truth",
        "--model",
        "--output",
        *_MODEL_OPTIONS,
    ),
    calibrate: ("--model", "--unlabeled", "--truth", "--output"),
    ingest: ("--folder", "--output", "--flat"),
    merge_uploads: (
        "--files",
        "--uploads",
        "--output",
        "--vocabulary",
        *_TERM_OPTIONS,
        "--compact",
    ),
    stream: ("job", "--data", "--output", "--every"),
    query: ("name", "--data", "--save"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="termweave", description="Two-class text classification on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.description = command.__doc__
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("termweave").setLevel(logging.INFO)
    result_df = args.command(get_session(), args)
    if result_df is not None:
        result_df.show(100, truncate=80)


def _read_labeled_docs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    stored_corpus = StoredCorpus.at(spark, args.corpus)
    return (
        labels.labeled(stored_corpus.read())
        if stored_corpus.exists()
        else read_labeled_corpus(spark, args.corpus)
    )


def _build_analyzer(spark: SparkSession, args: argparse.Namespace) -> Analyzer:
    analyzer = Analyzer(
        n_pairs=args.pairs, n_triples=args.triples, min_count=args.min_count
    )
    return (
        replace(analyzer, stop_words=read_stop_words(spark, args.stop_words))
        if args.stop_words
        else analyzer
    )


def _build_settings(
    spark: SparkSession, args: argparse.Namespace, **kwargs
) -> Settings:
    return Settings(
        _build_analyzer(spark, args), k=args.features, reg=args.reg, **kwargs
    )


def _predict_unlabeled(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    labeled_df = _read_labeled_docs(spark, args)
    unlabeled_df = read_unlabeled_corpus(spark, args.unlabeled)
    return classifier.classify_corpus(
        labeled_df,
        unlabeled_df,
        _build_settings(spark, args),
        args.clean_input,
        args.keep_unknown,
    )
