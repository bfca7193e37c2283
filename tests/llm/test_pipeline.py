import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from termweave.llm.queries import read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    prose,
    read_sample_rows,
    table,
    words_of,
)
from tests.llm.test_jaccard import brute_force_components
from tests.llm.test_packing import split_token_chunks
from tests.llm.test_substrings import expected_deduplicated_words
from tests.support import assert_same_rows, sample_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    packed = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/run")
    outputs = [
        spark.read.parquet(f"{tmp_path}/run/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.dtypes == read_table(spark, data_dir, "documents").dtypes
        for output in outputs
    )
    filtered, doc_deduped, substring_deduped, decontaminated = (
        {i: row.text for i, row in index_by_id(output).items()} for output in outputs
    )

    labels = {row["doc_id"]: row["quality"] for row in read_sample_rows("labels")}
    assert sum(labels.get(i) == 1 for i in filtered) >= 0.95 * sum(labels.values())
    assert sum(labels.get(i) == 0 for i in filtered) <= 0.15 * (
        len(labels) - sum(labels.values())
    )
    assert doc_deduped == {
        i: filtered[i]
        for i, _, component_id, _ in brute_force_components(filtered)
        if i == component_id
    }
    assert {i: words_of(text) for i, text in substring_deduped.items()} == {
        i: w for i, w in expected_deduplicated_words(doc_deduped).items() if w
    }
    assert outputs[2].filter("n_chars != length(text)").isEmpty()
    benchmark_texts = [item["text"] for item in read_sample_rows("benchmark")]
    assert decontaminated == {
        i: text
        for i, text in substring_deduped.items()
        if not any(item in text for item in benchmark_texts)
    }
    assert (
        len(filtered) > len(doc_deduped) >= len(substring_deduped) > len(decontaminated)
    )
    expected = [
        (i, start, ids.tobytes())
        for i, text in decontaminated.items()
        for start, ids in split_token_chunks(text, 1024)
    ]
    assert_same_rows(packed.select("doc_id", "start", "ids"), expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_tables(spark, name, stage):
    text = " ".join(prose(random.Random(10), 80))
    rows = [
        (i, edge_case, None, None, None) for i, edge_case in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(doc_id, text, "en", "s", len(text)) for doc_id in (20, 20, 21, None)]
    conflicting_columns = "document row block n_words n_removed kept stratum slack component_id words length".split()
    docs = table(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("mine"))
    )
    result = stage(spark, docs, sample_dir("sf0.001"))
    expected = {
        "quality_rules": [20, 20, 21, None],
        "jaccard_join": [0, 1, 2, 3, 5, 6, 7, 8, 9, 20],
        "substring_dedup": [*range(10), 20],
    }.get(name, [row[0] for row in rows])
    if name == "best_fit_packing":
        assert_same_rows(
            result.filter("piece = 0").select("doc_id"), [(i,) for i in expected]
        )
    else:
        assert result.dtypes == docs.dtypes
        assert_same_rows(
            result.select("doc_id", *conflicting_columns),
            [(i, *["mine"] * len(conflicting_columns)) for i in expected],
        )
    assert stage(spark, docs.limit(0), sample_dir("sf0.001")).collect() == []
