"""Validate uploaded changes to the corpus and resolve the latest version of each document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.operators.labels import CLASS_FOLDERS
from termweave.operators.ranking import top_k

ACCEPTED_STATUSES = ("ok", "deleted")
FILE_COLUMNS = ("doc_id", "site", "folder", "file_name", "text", "modified_at")
VERSION_COLUMNS = (*FILE_COLUMNS, "upload_id", "is_deleted")
# A stored file has a null ``upload_id``, which sorts lowest, so an upload takes precedence when ``modified_at`` ties.
PRECEDENCE_COLUMNS = ("modified_at", "upload_id")


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Deduplicate uploads and add a ``status``: ``deleted``, ``no_content``, ``bad_utf8``, ``bad_folder`` or ``ok``."""
    status = (
        F.when(F.col("is_deleted"), "deleted")
        .when(F.col("content").isNull(), "no_content")
        .when(~F.is_valid_utf8(F.col("content").cast("string")), "bad_utf8")
        .when(F.col("folder").isin(*CLASS_FOLDERS), "ok")
        .otherwise("bad_folder")
    )
    return uploads.dropDuplicates(["upload_id"]).withColumn("status", status)


def decoded_text() -> Column:
    """Return a validated upload's content as text, or null unless its status is ``ok``."""
    return F.when(F.col("status") == "ok", F.col("content").cast("string"))


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid uploads and deletions as document versions."""
    return (
        validated.filter(F.col("status").isin(*ACCEPTED_STATUSES))
        .withColumn("text", decoded_text())
        .select(*VERSION_COLUMNS)
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the uploads that failed validation, with their raw content unchanged."""
    return validated.filter(~F.col("status").isin(*ACCEPTED_STATUSES))


def precedence_key() -> Column:
    """Return a sort key that is greatest for a document's latest version."""
    return F.struct(*PRECEDENCE_COLUMNS)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each document, including deletions."""
    return top_k(
        versions, 1, [F.desc(name) for name in PRECEDENCE_COLUMNS], ["doc_id"]
    ).drop("rank")
