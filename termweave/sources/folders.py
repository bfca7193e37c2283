"""List and read folders that contain one document per file.

Spark's file readers silently skip empty files and names that start with ``_`` or ``.``, and they keep the entire
listing in driver memory. This module streams the listing instead, shuffles the file names across partitions, and
reads each partition's files through Arrow's file systems (local or mounted, HDFS, S3, GCS, Azure).
"""

import os
from collections.abc import Iterator, Sequence
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.session import get_max_parallelism
from termweave.sources import paths

NAMES_PER_BATCH = 100_000
BYTES_PER_BATCH = 32 << 20

_LISTING = "folder string, file_name string"


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and the path within it."""
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def list_files(
    spark: SparkSession, root: str, folders: Sequence[str] = ("",)
) -> DataFrame:
    """List ``(folder, file_name)`` non-recursively for the given subfolders of ``root`` (default: ``root`` itself)."""
    root = paths.qualify_path(spark, root)
    folders = list(folders)
    for folder in folders:
        if not paths.exists(spark, _join_path(root, folder)):
            raise FileNotFoundError(f"no folder {_join_path(root, folder)}")
    return (_list_mounted if root.startswith("file:") else _list_remote)(
        spark, root, folders
    )


def read_files(
    spark: SparkSession, root: str, folders: Sequence[str] = ("",)
) -> DataFrame:
    """Read whole files as ``(folder, file_name, text)``. The job fails if a file is not valid UTF-8."""
    root = paths.qualify_path(spark, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_filesystem(root)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, file in enumerate(batch.to_pylist(), start=1):
                with file_system.open_input_file(
                    _join_path(base_path, file["folder"], file["file_name"])
                ) as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    listing_df = list_files(spark, root, folders).repartition(
        get_max_parallelism(spark), "file_name"
    )
    files_df = listing_df.mapInArrow(
        read_partition, "folder string, file_name string, content binary"
    )
    error_message = F.concat(
        F.lit("not valid UTF-8: "), F.concat_ws("/", F.lit(root), "folder", "file_name")
    )
    text = F.coalesce(
        F.try_validate_utf8(F.col("content").cast("string")),
        F.raise_error(error_message),
    )
    return files_df.select("folder", "file_name", text.alias("text"))


def _list_mounted(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """Stream each directory's listing in a single task, since the OS can only scan a directory sequentially."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, base_path = resolve_filesystem(root)
        for folder in (
            folders[i] for batch in batches for i in batch["id"].to_pylist()
        ):
            yield from _iter_listing_batches(
                folder,
                (
                    entry.name
                    for entry in os.scandir(_join_path(base_path, folder))
                    if entry.is_file()
                ),
            )

    return spark.range(len(folders), numPartitions=len(folders)).mapInArrow(
        list_folders, _LISTING
    )


def _list_remote(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """Stage the listing in a table page by page, using Hadoop's client because Arrow's does not paginate."""
    listing_path = paths.new_scratch_path(spark, "listing")
    for folder in folders:
        for page in _iter_listing_batches(
            folder, paths.iter_file_names(spark, _join_path(root, folder))
        ):
            spark.createDataFrame(pa.table(page)).coalesce(1).write.mode(
                "append"
            ).parquet(listing_path)
    return spark.read.schema(_LISTING).parquet(
        *([listing_path] if paths.exists(spark, listing_path) else [])
    )


def _iter_listing_batches(
    folder: str, file_names: Iterator[str]
) -> Iterator[pa.RecordBatch]:
    for page in batched(file_names, NAMES_PER_BATCH):
        yield pa.record_batch({"folder": [folder] * len(page), "file_name": page})


def _join_path(*parts: str) -> str:
    return "/".join(filter(None, parts))
