"""Tests for operators that avoid single-task bottlenecks from key skew and global sorts, and for physical plans."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from termweave.operators import joins, ranking, selection
from termweave.operators.matrix import build_inverted_index
from termweave.operators.measured import BROADCAST_BYTES_CONF, materialize
from termweave.queries import corpus, scoring, text, training
from termweave.sources.tables import repartition_if_needed
from tests.support import assert_same_rows, sample_dir


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and about a tenth have a null key."""
    return spark.range(30_000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 5000 END AS key",
        "pmod(hash(id), 50) AS score",
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_materialize_collects_metrics_during_checkpoint(spark):
    words_df = spark.createDataFrame([("a" * 1000,), (None,)], "word string")
    materialized = materialize(words_df, longest=F.max(F.length("word")))
    assert (materialized.n_rows, materialized.totals) == (2, {"longest": 1000})
    assert 1000 < materialized.n_bytes < 1200
    assert materialize(words_df.limit(0)).n_rows == 0
    assert not materialize(words_df.select(F.array("word").alias("words"))).is_small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_on_large_table_matches_regular_join(
    spark, skewed, as_if_large, how
):
    lookup_df = spark.range(0, 5000, 2).selectExpr("int(id) AS key", "-id AS value")
    assert_same_rows(
        joins.skew_aware_join(skewed, materialize(lookup_df), ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_skew_aware_join_balances_matched_and_unmatched_hot_keys(
    spark, skewed, as_if_large, configure, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 100)
    configure({BROADCAST_BYTES_CONF: "5000", "spark.sql.shuffle.partitions": "16"})
    joined_df = joins.skew_aware_join(
        skewed.repartition(16),
        materialize(spark.range(5000).toDF("key")),
        ["key"],
        "left",
    )
    partition_sizes = [
        row[1]
        for row in joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("id"))
        .collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 2000


@pytest.mark.parametrize("by", [[], ["half"]])
@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_matches_full_sort(skewed, as_if_large, monkeypatch, by, k):
    monkeypatch.setattr(ranking, "FAN_IN", 2)
    df = skewed.withColumn("half", F.expr("key <=> 0"))
    order = [F.desc("score"), "id"]
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    expected_df = df.withColumn("rank", rank).filter(f"rank <= {k}")
    assert_same_rows(ranking.top_k(df, k, order, by), expected_df)


@pytest.mark.parametrize("by", [[], ["half"]])
def test_histogram_pruning_keeps_all_top_k_candidates(skewed, as_if_large, by):
    scores_df = skewed.selectExpr(
        "id AS term", "id % 2 AS half", "double(score * key) AS merit"
    )
    feature_index = (
        F.row_number().over(
            Window.partitionBy(*by).orderBy(*selection.feature_sort_order())
        )
        - 1
    )
    for k in (700, 12_000):
        expected_df = (
            scores_df.withColumn("feature", feature_index)
            .filter(f"feature < {k}")
            .drop("merit")
        )
        assert_same_rows(
            selection.select_top_features(scores_df, k, by=by), expected_df
        )


def test_row_indexes_and_running_totals_match_window_functions(skewed, as_if_large):
    order = [F.desc("score"), "id"]
    global_window = Window.orderBy(*order)
    key_window = Window.partitionBy("key")
    assert_same_rows(
        ranking.with_global_index(skewed, order, "n"),
        skewed.withColumn("n", F.row_number().over(global_window) - 1),
    )
    assert_same_rows(
        ranking.with_running_totals(skewed, order, {"total": F.col("score")}),
        skewed.withColumn("total", F.sum("score").over(global_window)),
    )
    non_null_df = skewed.dropna()
    assert_same_rows(
        ranking.with_group_index(non_null_df, ["key"], order, "n").select(
            "id", "n", "group_size"
        ),
        non_null_df.select(
            "id",
            F.row_number().over(key_window.orderBy(*order)) - 1,
            F.count("*").over(key_window),
        ),
    )


def test_long_posting_lists_are_split_into_fixed_size_blocks(spark, as_if_large):
    lengths = {1: 25, 2: 10, 3: 11, 4: 1}
    cells = [
        (-row, col, row + 0.5)
        for col, length in lengths.items()
        for row in range(length)
    ]
    expected = [
        (
            col,
            start // 10,
            length,
            row_ids[start : start + 10],
            [0.5 - row for row in row_ids[start : start + 10]],
        )
        for col, length in lengths.items()
        for row_ids in [list(range(1 - length, 1))]
        for start in range(0, length, 10)
    ]
    matrix_df = spark.createDataFrame(cells, "row_id long, col_id long, weight double")
    assert_same_rows(build_inverted_index(matrix_df, block_size=10), expected)


@pytest.mark.parametrize(
    "query",
    [
        text.stem_corpus,
        text.extract_terms,
        text.top_collocations,
        text.trigram_collocations,
    ],
)
def test_text_is_analysed_once_without_shuffling_tokens(spark, query):
    plan = get_executed_plan(query(spark, sample_dir("sf0.001")))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan
    assert "ENSURE_REQUIREMENTS" not in plan


@pytest.mark.parametrize(
    "query", [training.evaluate_classifier, training.compare_term_sets]
)
def test_large_corpus_is_analysed_and_checkpointed_once(
    spark, awkward_dir, as_if_large, monkeypatch, query
):
    dataframe_cls = type(spark.range(0))
    checkpoints = []
    checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        checkpoints.append((df.columns, get_executed_plan(df)))
        return checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    query(spark, awkward_dir)
    assert sum("terms" in columns for columns, _ in checkpoints) == 1
    assert sum(plan.count("analyze(") for _, plan in checkpoints) == 1
    assert not any(
        "Sample" in plan and "explode(terms" in plan for _, plan in checkpoints
    )


def test_scoring_shuffles_one_row_per_document(spark):
    plan = get_executed_plan(scoring.score_documents(spark, sample_dir("sf0.001")))
    _, map_side_plan = plan.split("ENSURE_REQUIREMENTS")
    assert "HashAggregate(keys=[doc_id" in map_side_plan.splitlines()[1]
    assert plan.count("ArrowEvalPython") == 1


def test_repartitions_only_scans_with_low_parallelism(spark, tmp_path, configure):
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(50_000).toDF("doc_id")
    df.coalesce(1).write.parquet(f"{tmp_path}/one_row_group")
    df.repartition(2 * n_cores).write.parquet(f"{tmp_path}/many_files")
    configure({"spark.sql.files.maxPartitionBytes": "10000"})
    assert "Exchange" in get_executed_plan(
        repartition_if_needed(spark.read.parquet(f"{tmp_path}/one_row_group"))
    )
    assert "Exchange" not in get_executed_plan(
        repartition_if_needed(spark.read.parquet(f"{tmp_path}/many_files"))
    )


def test_split_uses_column_pruning_and_predicate_pushdown(spark):
    plan = get_executed_plan(corpus.train_test_split(spark, sample_dir("sf0.001")))
    assert "ReadSchema: struct<doc_id:bigint,folder:string>" in plan
    assert "PushedFilters: [In(folder" in plan
