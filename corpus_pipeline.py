"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the ``labels`` and ``benchmark``
tables. Every stage except the last preserves its input columns, whatever their names. All stages accept an empty
table. Null and duplicate handling is documented on each operator in ``termweave.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.decontamination import find_leaks, drop_contaminated
from termweave.llm.jaccard import jaccard_components, deduplicate_by_component
from termweave.llm.packing import pack_documents
from termweave.llm.quality import calibrate, measure_quality
from termweave.llm.queries import (
    read_table,
    repartition_if_needed,
    resolve_tokenizer_path,
)
from termweave.llm.substrings import remove_duplicate_substrings
from termweave.operators.measured import checkpoint
from termweave.sources.paths import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Metrics are computed twice, to calibrate and to filter, which is cheaper than shuffling the text for a join.
    """
    metrics_df = measure_quality(
        repartition_if_needed(docs).select(
            "doc_id", "text", "lang", F.struct("*").alias("document")
        )
    )
    thresholds = calibrate(
        checkpoint(metrics_df.drop("text", "document")),
        read_table(spark, sf_dir, "labels"),
    )
    return thresholds.judge(metrics_df).filter("kept").select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster of exact and near duplicates. Rows with a null ID are dropped."""
    return deduplicate_by_component(docs, jaccard_components(docs, count_links=False))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 20+ words, keeping the first. Update ``n_chars`` and drop documents this empties."""
    deduped_df = remove_duplicate_substrings(
        docs.select(
            "doc_id",
            "text",
            F.struct("*").withField("text", F.lit("")).alias("document"),
        )
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(document.alias("document"))
        .select("document.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs,
        find_leaks(repartition_if_needed(docs), read_table(spark, sf_dir, "benchmark")),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in the 1024-token sequences."""
    return pack_documents(
        repartition_if_needed(docs),
        resolve_tokenizer_path(),
        payload={"ids_crc32": F.crc32("ids"), "ids": F.col("ids")},
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, with each stage reading the Parquet output of the previous one.

    Outputs are written to the new directory ``output_dir``, which defaults to a path under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
