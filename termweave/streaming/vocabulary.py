"""Maintain running document frequencies over a stream of labelled files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.analyzer import Analyzer
from termweave.operators.analysis import with_terms
from termweave.operators.labels import labeled
from termweave.operators.tfidf import term_presence, with_running_idf
from termweave.streaming.job import UpsertJob


class RunningVocabularyJob(UpsertJob):
    """Maintains ``(term, df_pos, df_neg, idf)``. Counts are kept in Spark's state store; only updated rows are emitted."""

    keys = ("term",)
    output_mode = "update"

    def __init__(self, files: DataFrame, analyzer: Analyzer, location: str):
        docs = labeled(files).select("label", "text")
        frequencies = (
            term_presence(with_terms(docs, analyzer))
            .groupBy("term")
            .agg(
                F.expr("count_if(label = 1) AS df_pos"),
                F.expr("count_if(label = 0) AS df_neg"),
            )
        )
        super().__init__(frequencies, location)

    def changed_rows(self, batch: DataFrame) -> DataFrame:
        return batch

    def result(self) -> DataFrame:
        return with_running_idf(self.stored(), F.col("df_pos") + F.col("df_neg"))
