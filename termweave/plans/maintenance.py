"""Incremental updates to a stored corpus and its vocabulary; cost scales with the changes, not the corpus size."""

from dataclasses import dataclass, replace
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.analyzer import Analyzer
from termweave.operators import uploads
from termweave.operators.analysis import with_terms
from termweave.operators.joins import with_join_hint
from termweave.operators.labels import labeled
from termweave.operators.measured import checkpoint, materialize
from termweave.operators.tfidf import term_presence, with_running_idf
from termweave.sources import paths
from termweave.sources.versioned import VersionedFolder


def validate_and_store_uploads(raw_uploads: DataFrame, path: str) -> DataFrame:
    """Write the ``accepted`` and ``rejected`` tables; return ``(upload_id, doc_id, status, n_chars)`` for both."""
    validated = checkpoint(uploads.validate_uploads(raw_uploads))
    output = VersionedFolder(raw_uploads.sparkSession, path)
    output.write(
        {
            "accepted": uploads.accepted(validated),
            "rejected": uploads.rejected(validated),
        }
    )
    n_chars = F.char_length(uploads.decoded_text()).cast("long")
    return validated.select("upload_id", "doc_id", "status", n_chars.alias("n_chars"))


@dataclass(frozen=True)
class StoredCorpus:
    """A corpus stored as a full snapshot plus deltas of upserts and deletes, merged on read.

    Deletes are kept as tombstones so that an older, late-arriving upload cannot restore a deleted document.
    """

    folder: VersionedFolder

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "StoredCorpus":
        return cls(VersionedFolder(spark, path))

    @property
    def quarantine(self) -> VersionedFolder:
        """The folder whose ``rejected`` table holds all rejected uploads, without duplicates."""
        return VersionedFolder(self.folder.spark, f"{self.folder.path}/quarantine")

    def exists(self) -> bool:
        return not self.folder.is_empty() and paths.exists(
            self.folder.spark, self.folder.locations("files")[0]
        )

    def as_of(self, version: int) -> "StoredCorpus":
        return StoredCorpus(replace(self.folder, until=version))

    def initialize(self, files: DataFrame) -> None:
        """Write the initial snapshot, unless one already exists."""
        if self.folder.is_empty():
            default_cols = {
                "upload_id": F.lit(None).cast("long"),
                "is_deleted": F.lit(False),
            }
            self.folder.write(
                {"files": files.select(*uploads.FILE_COLUMNS).withColumns(default_cols)}
            )

    def apply(self, raw_uploads: DataFrame) -> None:
        """Atomically upsert the uploads that are newer than the stored records. This is idempotent."""
        validated = checkpoint(uploads.validate_uploads(raw_uploads))
        self._set_aside(uploads.rejected(validated))
        uploaded_ids = materialize(validated.select("doc_id").distinct())
        stored = self.folder.read("files").join(
            with_join_hint(uploaded_ids), "doc_id", "left_semi"
        )
        max_precedence = stored.groupBy("doc_id").agg(
            F.max(uploads.precedence_key()).alias("to_beat")
        )
        candidates = uploads.get_latest_versions(uploads.accepted(validated)).join(
            max_precedence, "doc_id", "left"
        )
        upserts = candidates.filter(
            F.col("to_beat").isNull() | (uploads.precedence_key() > F.col("to_beat"))
        )
        self.folder.write({"files": upserts.drop("to_beat")}, full=False)

    def read(self) -> DataFrame:
        """Return the latest version of each file, excluding deleted files."""
        return self._newest().filter("NOT is_deleted").select(*uploads.FILE_COLUMNS)

    def compact(self) -> None:
        """Merge the deltas into a new snapshot so that reads are a plain scan again."""
        self.folder.write({"files": self._newest()})

    def changed_since(self, version: int) -> DataFrame:
        """Return the ``doc_id`` of each document inserted, updated or deleted after ``version``."""
        later_versions = takewhile(lambda v: v.number > version, self.folder.history())
        delta_paths = [f"{v.path}/files" for v in later_versions if not v.is_full]
        files = (
            self.folder.spark.read.parquet(*delta_paths)
            if delta_paths
            else self.folder.read("files").limit(0)
        )
        return files.select("doc_id").distinct()

    def _newest(self) -> DataFrame:
        """Return the latest record for each document, including tombstones.

        The snapshot is only filtered, so its text is not shuffled as long as the changed keys can be broadcast.
        """
        snapshot_path, *delta_paths = self.folder.locations("files")
        snapshot = self.folder.spark.read.parquet(snapshot_path)
        if not delta_paths:
            return snapshot
        deltas = self.folder.spark.read.schema(snapshot.schema).parquet(*delta_paths)
        unchanged = snapshot.join(
            with_join_hint(materialize(deltas.select("doc_id"))), "doc_id", "left_anti"
        )
        return unchanged.unionByName(
            uploads.get_latest_versions(deltas) if len(delta_paths) > 1 else deltas
        )

    def _set_aside(self, rejected: DataFrame) -> None:
        if not self.quarantine.is_empty():
            rejected = rejected.join(
                self.quarantine.read("rejected"), "upload_id", "left_anti"
            )
        self.quarantine.write({"rejected": rejected}, full=False)


@dataclass(frozen=True)
class StoredVocabulary:
    """The document frequencies of a :class:`StoredCorpus`, stored as initial counts plus deltas.

    Each version is numbered after the corpus version it reflects, so changes are never double-counted.
    """

    folder: VersionedFolder
    analyzer: Analyzer

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, analyzer: Analyzer = Analyzer()
    ) -> "StoredVocabulary":
        return cls(VersionedFolder(spark, path), analyzer)

    def refresh(self, corpus: StoredCorpus) -> None:
        """Update to the latest corpus version. After the first run, only changed files' old and new text is analysed."""
        vocab_version = self.folder.last_number()
        corpus_version = corpus.folder.last_number()
        if vocab_version >= corpus_version:
            return
        files = corpus.as_of(corpus_version).read().withColumn("sign", F.lit(1))
        if vocab_version >= 0:
            files = files.unionByName(
                corpus.as_of(vocab_version).read().withColumn("sign", F.lit(-1))
            )
            files = files.join(
                with_join_hint(materialize(corpus.changed_since(vocab_version))),
                "doc_id",
                "left_semi",
            )
        presence = term_presence(
            with_terms(labeled(files).select("sign", "text"), self.analyzer)
        )
        delta = (
            presence.groupBy("term")
            .agg(F.sum("sign").alias("change"))
            .filter("change != 0")
        )
        self.folder.write(
            {"frequencies": delta.withColumn("version", F.lit(corpus_version))},
            full=vocab_version < 0,
            number=corpus_version,
        )

    def read(self, baseline_version: int = 0) -> DataFrame:
        """Return ``(term, df_before, df, idf)``, with ``df_before`` as of ``baseline_version``.

        Terms that no longer occur have a null ``idf``.
        """
        frequencies = (
            self.folder.read("frequencies")
            .groupBy("term")
            .agg(
                F.expr(
                    f"sum(if(version <= {baseline_version}, change, 0)) AS df_before"
                ),
                F.expr("sum(change) AS df"),
            )
        )
        return with_running_idf(
            frequencies.filter("df_before > 0 OR df > 0"), F.nullif("df", F.lit(0))
        )
