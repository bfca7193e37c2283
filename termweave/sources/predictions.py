"""Read and write predictions files: UTF-8 ``name,class`` lines with no header, quoting or guaranteed order."""

import logging
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators.measured import materialize
from termweave.sources import paths
from termweave.sources.corpus import is_table
from termweave.sources.folders import resolve_filesystem
from termweave.sources.versioned import VersionedFolder

LINES = "lines"
SKIPPED = "skipped"
STATUS = "_STATUS"
LINES_PER_FILE = 1_000_000

log = logging.getLogger(__name__)


def write_predictions(
    predictions: DataFrame, location: str, single_file: bool = False
) -> DataFrame:
    """Replace the predictions at ``location`` with one line per ``(name, prediction, ...)`` row.

    Names containing a comma or a line break could not be parsed back, so those rows are quarantined in the
    ``skipped`` table of the same version. Returns all input rows, materialized to avoid recomputation.
    """
    has_invalid_name = F.col("name").rlike("[,\r\n]")
    materialized = materialize(predictions, n_skipped=F.count_if(has_invalid_name))
    df = materialized.rows
    n_skipped = materialized.totals["n_skipped"]
    with VersionedFolder(df.sparkSession, location).new_version() as version_path:
        lines_df = df.filter(~has_invalid_name).select(
            F.concat_ws(",", "name", "prediction")
        )
        writer = (
            lines_df.coalesce(1).write
            if single_file
            else lines_df.write.option("maxRecordsPerFile", LINES_PER_FILE)
        )
        writer.text(f"{version_path}/{LINES}")
        df.filter(has_invalid_name).write.parquet(f"{version_path}/{SKIPPED}")
    log.info(
        "wrote %d predictions to %s/%s",
        materialized.n_rows - n_skipped,
        version_path,
        LINES,
    )
    if n_skipped:
        log.warning(
            "%d files got no line because of their names; see %s/%s",
            n_skipped,
            version_path,
            SKIPPED,
        )
    return df


def export_predictions(spark: SparkSession, location: str, path: str) -> None:
    """Export the latest output of :func:`write_predictions` to the folder ``path`` as plain text files.

    Nothing is deleted: part files from a previous export are overwritten in place and may end up empty. Raises
    ``FileExistsError`` if the folder has any other non-hidden entries. The ``_STATUS`` file reads ``complete`` only
    after all part files have been written.
    """
    path = paths.qualify_path(spark, path)
    existing_names = [
        name
        for name in paths.iter_names_descending(spark, path)
        if not name.startswith(("_", "."))
    ]
    part_matches = [re.fullmatch(r"part-(\d{8})\.txt", name) for name in existing_names]
    if paths.is_file(spark, path) or not all(part_matches):
        raise FileExistsError(f"{path} holds something other than an earlier export")
    lines = materialize(
        read_exact_lines(spark, *VersionedFolder(spark, location).locations(LINES))
    )
    n_partitions = max(
        1,
        math.ceil(lines.n_rows / LINES_PER_FILE),
        *(int(match[1]) + 1 for match in part_matches),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = resolve_filesystem(path)
        with file_system.open_output_stream(
            f"{folder}/part-{TaskContext.get().partitionId():08d}.txt"
        ) as stream:
            for batch in batches:
                stream.write(
                    "".join(
                        f"{line}\n" for line in batch["line"].drop_null().to_pylist()
                    ).encode()
                )
        return iter(())

    # Pad each partition with a null line so its task always runs. Sort so that task retries write identical bytes.
    bucketed_df = lines.rows.select(
        F.pmod(
            F.xxhash64("line", F.monotonically_increasing_id()), F.lit(n_partitions)
        ),
        "line",
    )
    padded_df = (
        spark.range(n_partitions)
        .select("id", F.lit(None).cast("string").alias("line"))
        .union(bucketed_df)
    )
    sorted_df = padded_df.repartitionById(
        n_partitions, F.col("id").cast("int")
    ).sortWithinPartitions("line")
    _write_status(path, "writing")
    sorted_df.mapInArrow(write_partition, "line string").write.format("noop").mode(
        "append"
    ).save()
    _write_status(path, "complete")


def read_exact_lines(spark: SparkSession, *locations: str) -> DataFrame:
    """Read each non-empty ``line`` from text files small enough to load whole.

    Avoids Spark's line reader, which would strip a byte order mark from the first line.
    """
    contents_df = spark.read.text(list(locations), wholetext=True)
    return contents_df.select(F.explode(F.split("value", "\n")).alias("line")).filter(
        "line != ''"
    )


def read_prediction_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read raw ``(submission_id, line_no, line)`` rows.

    ``location`` is either a table with these columns or a single submission: a text file, a folder of text files or
    the output of :func:`write_predictions`. Line numbers have gaps when the input spans multiple splits. A blank
    line 0 is added to a single submission so that an empty file is still graded.
    """
    if is_table(location):
        return spark.read.parquet(location).select("submission_id", "line_no", "line")
    versioned_folder = VersionedFolder(spark, location)
    if paths.is_file(spark, location) or versioned_folder.is_empty():
        text_df = spark.read.text(location, lineSep="\n").toDF("line")
        if not text_df.inputFiles():
            raise FileNotFoundError(f"{location} holds no complete predictions")
    else:
        text_df = read_exact_lines(spark, *versioned_folder.locations(LINES))
    lines_df = text_df.select(
        (F.monotonically_increasing_id() + 1).alias("line_no"), "line"
    )
    blank_line_df = spark.range(1, numPartitions=1).select(
        F.col("id").alias("line_no"), F.lit("").alias("line")
    )
    return blank_line_df.union(lines_df).select(
        F.lit(0).cast("long").alias("submission_id"), "line_no", "line"
    )


def _write_status(path: str, status: str) -> None:
    file_system, folder = resolve_filesystem(path)
    file_system.create_dir(folder)
    with file_system.open_output_stream(f"{folder}/{STATUS}") as stream:
        stream.write(f"{status}\n".encode())
