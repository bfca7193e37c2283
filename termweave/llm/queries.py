"""Queries that run each operator with its production settings on a full table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.chat import format_chats
from termweave.llm.decontamination import build_contamination_report, find_leaks
from termweave.llm.jaccard import jaccard_components
from termweave.llm.licenses import scan_licenses
from termweave.llm.main_text import extract_main_text
from termweave.llm.packing import pack_documents
from termweave.llm.quality import calibrate, measure_quality
from termweave.llm.substrings import remove_duplicate_substrings
from termweave.llm.toxicity import fit_toxicity
from termweave.llm.url_rules import (
    ALLOW,
    BLOCK,
    classify_urls,
    mine_rules,
    create_rules_df,
)
from termweave.operators.measured import checkpoint

# Static allowlist and blocklist rules for hosts and paths. These take precedence over mined rules.
LISTED_URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_needed(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition by ``key`` if the scan has too few files and row groups to use all cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    has_enough_splits = (
        len(df.inputFiles()) >= n_cores
        or df.select(F.spark_partition_id()).distinct().count() >= n_cores
    )
    return df if has_enough_splits else df.repartition(n_cores, key)


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the packing tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return os.path.join(tokenizer_dir, TOKENIZER_FILE)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word windows from each document.

    Returns the original and removed word counts, and the SHA-256 of the remaining words joined by spaces.
    """
    deduped_df = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL. Rule mining treats pages labelled toxic or low quality as unwanted."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"),
        F.expr("quality = 0 OR toxic = 1").alias("is_unwanted"),
    )
    return classify_urls(
        pages,
        create_rules_df(spark, LISTED_URL_RULES),
        mine_rules(pages.join(labels, "page_id")),
    ).drop("url")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and its near-duplicate cluster at a Jaccard threshold of 0.8."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), count_links=False
    ).drop("n_rows")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and its language's thresholds."""
    metrics_df = checkpoint(
        measure_quality(_read_documents(spark, data_dir, "lang")).drop("text")
    )
    evaluated_df = calibrate(metrics_df, read_table(spark, data_dir, "labels")).judge(
        metrics_df
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "severity")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's token id checksum and its position in the packed 1024-token sequences."""
    return pack_documents(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(),
        payload={"ids_crc32": F.crc32("ids")},
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence mention positions, the labels of those mentions, and all detected labels."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's extracted article text and its length in characters."""
    articles_df = extract_main_text(
        repartition_if_needed(read_table(spark, data_dir, "pages"), "page_id")
    )
    return articles_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, holding out 20% of the labels from training."""
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _read_documents(spark, data_dir)
    scored_df = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    ).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML after a minimum-cost role repair, and include the assistant spans."""
    rendered_df = format_chats(read_table(spark, data_dir, "conversations"))
    span_cols = {
        f"assistant_{bound}s": F.col(f"assistant_spans.{bound}")
        for bound in ("start", "stop")
    }
    return rendered_df.withColumns(span_cols).drop("assistant_spans")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document leaks a benchmark item and which, even if numbers, names or units were changed."""
    leaks = find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return build_contamination_report(read_table(spark, data_dir, "documents"), leaks)


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)
    )
