"""Input loaders shared across queries."""

from pyspark.sql import DataFrame

from termweave.functions.analyzer import Analyzer
from termweave.functions.text import file_stem
from termweave.operators import grading
from termweave.operators.analysis import with_terms
from termweave.operators.labels import labeled, truth_labels
from termweave.operators.matrix import clean_cells
from termweave.operators.scoring import LinearModel
from termweave.operators.tfidf import Corpus
from termweave.plans.classifier import Settings, analyze
from termweave.sources.models import load_model, pin_model
from termweave.sources.tables import Tables, read_stop_words


class Inputs(Tables):
    """Loads the tables in a data directory and prepares them as job inputs."""

    def analyzer(self) -> Analyzer:
        return Analyzer(read_stop_words(self.spark, self.path("stop_words")))

    def settings(self) -> Settings:
        return Settings(self.analyzer())

    def texts(self) -> DataFrame:
        """Return ``(doc_id, text)`` for all training documents, regardless of folder."""
        return self.read_texts("train_files").select("doc_id", "text")

    def labeled(self) -> DataFrame:
        """Return ``(doc_id, site, label, text)`` for the training documents in a class folder."""
        return labeled(self.read_texts("train_files")).select(
            "doc_id", "site", "label", "text"
        )

    def unlabeled(self) -> DataFrame:
        """Return ``(doc_id, site, name, text)`` for the test documents."""
        return self.read_texts("test_files").select(
            "doc_id", "site", file_stem("file_name").alias("name"), "text"
        )

    def corpus(self) -> Corpus:
        return analyze(self.labeled(), self.analyzer())

    def unlabeled_terms(self, *columns: str) -> DataFrame:
        """Return ``doc_id``, the given columns and ``terms`` for the test documents."""
        return with_terms(
            self.unlabeled().select("doc_id", *columns, "text"), self.analyzer()
        )

    def model(self) -> LinearModel:
        return load_model(self.spark, self.folder)

    def pinned_model(self, job_location: str) -> tuple[LinearModel, Analyzer]:
        """Return the model and analyzer pinned on the job's first run, so restarts do not pick up newer versions."""
        return pin_model(self.spark, self.folder, f"{job_location}/base-model")

    def truth(self) -> DataFrame:
        return truth_labels(self.read("folder_listing"))

    def tallies(self) -> DataFrame:
        return grading.aggregate_predictions(
            grading.parse_distinct_lines(self.read("prediction_lines"))
        )

    def cells(self) -> DataFrame:
        return clean_cells(self.read("matrix_cells"))
