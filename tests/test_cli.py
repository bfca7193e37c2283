"""End-to-end tests of the CLI commands on folders of synthetic documents."""

import pytest

from termweave.cli import main
from termweave.plans.maintenance import StoredCorpus, StoredVocabulary
from termweave.queries import corpus_sql
from termweave.sources.models import load_analyzer
from termweave.sources.predictions import read_prediction_lines
from termweave.sources.versioned import VersionedFolder
from tests.support import assert_matches_sql, assert_same_rows, write_files

REVIEWS_BY_CLASS = {
    "pos": "A <b>wonderful</b> film, loved the music!",
    "neg": "Dreadful acting; boring film.",
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    write_files(
        tmp_path / "train",
        {
            f"{folder}/{i}.txt": REVIEWS_BY_CLASS[folder]
            for folder in REVIEWS_BY_CLASS
            for i in range(10)
        },
    )
    write_files(
        tmp_path / "new",
        {"1.txt": "Loved it.", "2.txt": "So boring!", "3.txt": "<i>dreadful</i>"},
    )
    write_files(
        tmp_path / "truth", dict.fromkeys(["pos/1.txt", "neg/2.txt", "neg/3.txt"], "")
    )

    def run_command(command_line):
        main([arg.replace("@", f"{tmp_path}/") for arg in command_line.split()])
        stdout_lines = capsys.readouterr().out.replace(" ", "").splitlines()
        table = [row.strip("|").split("|") for row in stdout_lines if "|" in row]
        return [dict(zip(table[0], row)) for row in table[1:]]

    return run_command


def read_written_lines(spark, location):
    return sorted(
        row.line
        for row in read_prediction_lines(spark, str(location)).collect()
        if row.line
    )


def test_profile_and_evaluate_ingested_folder(run):
    run("ingest --folder @train --output @table")
    (profile,) = run("profile --corpus @table")
    assert profile == {
        "n_docs": "20",
        "n_features": "13",
        "n_nonzero": "140",
        "dense_gib": "0",
    }
    (report,) = run("evaluate --corpus @table --features 8")
    assert (report["n_selected"], report["accuracy"]) == ("8", "1.0")


def test_classify_then_grade(spark, tmp_path, run, caplog):
    run("classify --corpus @train --unlabeled @new --output @predictions")
    assert "selected 13 of 13 terms" in caplog.text
    assert read_written_lines(spark, tmp_path / "predictions") == ["1,1", "2,0"]
    (grade,) = run("grade --predictions @predictions --truth @truth --output @grading")
    assert (grade["n_truth"], grade["n_correct"]) == ("3", "2")


def test_classify_and_grade_with_cleaned_input(run):
    (grade,) = run(
        "classify-and-grade --corpus @train --unlabeled @new --truth @truth --output @run --clean-input"
    )
    assert grade["accuracy"] == "1.0"


def test_publish_then_score(spark, tmp_path, run):
    run("publish --corpus @train --output @model")
    run("score --model @model --unlabeled @new --output @predictions")
    assert read_written_lines(spark, tmp_path / "predictions") == ["1,1", "2,0", "3,0"]


def test_release_promotes_only_better_model_with_its_analyzer_options(
    spark, tmp_path, run
):
    release_command = "release-model --corpus @train --unlabeled @new --truth @truth --model @live --output @release"
    (first,) = run(f"{release_command} --pairs 1 --triples 2")
    assert (first["n_features"], first["n_correct_old"], first["is_released"]) == (
        "13",
        "0",
        "true",
    )
    (second,) = run(f"{release_command} --min-count 2")
    assert (second["n_features"], second["n_correct_old"], second["is_released"]) == (
        "7",
        "3",
        "false",
    )
    assert load_analyzer(spark, f"{tmp_path}/live").n_triples == 2
    assert load_analyzer(spark, f"{tmp_path}/release/candidates").min_count == 2

    run("score --model @live --unlabeled @new --output @predictions")
    run("export --predictions @predictions --output @export")
    assert_same_rows(
        spark.read.text(f"{tmp_path}/export"), [("1,1",), ("2,0",), ("3,0",)]
    )
    calibrated = run(
        "calibrate --model @live --unlabeled @new --truth @truth --output @calibration"
    )
    assert {row["doc_id"]: row["calibrated"] for row in calibrated} == {
        "1.txt": "1.0",
        "2.txt": "0.0",
        "3.txt": "0.0",
    }
    assert (
        VersionedFolder(spark, f"{tmp_path}/calibration")
        .read("mapping")
        .first()
        .model_id
        == 0
    )


def test_commands_accept_parquet_tables(spark, tmp_path, awkward_dir, run):
    merge_args = f"--files {awkward_dir}/train_files.parquet --uploads {awkward_dir}/file_uploads.parquet"
    run(
        f"merge-uploads {merge_args} --output @corpus --vocabulary @vocabulary --compact"
    )
    corpus_df = StoredCorpus.at(spark, f"{tmp_path}/corpus").read()
    assert_matches_sql(corpus_df, corpus_sql.MERGE_UPLOADS, awkward_dir)
    (profile,) = run("profile --corpus @corpus")
    assert (
        int(profile["n_features"])
        == StoredVocabulary.at(spark, f"{tmp_path}/vocabulary").read().count()
    )

    grade_args = f"--predictions {awkward_dir}/prediction_lines.parquet --truth {awkward_dir}/folder_listing.parquet"
    run(f"grade {grade_args} --output @grading")
    run(f"query grade_submissions --data {awkward_dir} --save @saved")
    grades_df = VersionedFolder(spark, f"{tmp_path}/grading").read("grades")
    assert_same_rows(
        VersionedFolder(spark, f"{tmp_path}/saved").read("result"), grades_df
    )
    assert (
        len(run(f"stream grades --data {awkward_dir} --output @running"))
        == grades_df.count()
    )
