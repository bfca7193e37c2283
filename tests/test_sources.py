"""Tests for document folders, prediction files and versioned outputs. The corrupt input is synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from termweave.functions.analyzer import Analyzer
from termweave.operators.measured import materialize
from termweave.operators.scoring import LinearModel
from termweave.sources import corpus, folders, models, paths, predictions, versioned
from termweave.sources.predictions import (
    export_predictions,
    read_prediction_lines,
    write_predictions,
)
from termweave.sources.versioned import VersionedFolder
from tests.support import assert_same_rows, write_files


def test_reads_all_labeled_files_verbatim(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "BYTES_PER_BATCH", 4)
    files = {
        "pos/1.txt": "\ufeff l1\r\nl2\n",
        "neg/1.txt": "é",
        "neg/empty": "",
        "neg/_u": "u",
        "pos/.h.gz": "h",
    }
    files |= {f"pos/many{i}": "x" * (i % 7) for i in range(60)}
    root = write_files(
        tmp_path / "a b%20#?",
        files | {"pos/sub/n.txt": "nested", "other/o.txt": "stray"},
    )
    expected = [
        (path, int(path.startswith("pos")), text) for path, text in files.items()
    ]
    assert_same_rows(corpus.read_labeled_corpus(spark, root), expected)


def test_remote_folder_listing_is_paginated(spark, tmp_path, monkeypatch):
    """Use Hadoop's ``viewfs`` to simulate a remote filesystem that is not mounted locally."""
    monkeypatch.setattr(folders, "NAMES_PER_BATCH", 4)
    names = [".hidden", "_u", "a b%20é", *map(str, range(7))]
    write_files(
        tmp_path,
        dict.fromkeys(
            [*(f"pos/{name}" for name in names), "pos/sub/n", "neg/sub/n"], ""
        ),
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./corpus", tmp_path.as_uri()
    )
    listing_df = folders.list_files(spark, "viewfs://remote/corpus", ["pos", "neg"])
    assert_same_rows(listing_df, [("pos", name) for name in names])
    assert len(listing_df.inputFiles()) == 3
    assert folders.list_files(spark, "viewfs://remote/corpus/neg").isEmpty()


def test_document_name_is_truncated_at_first_dot(spark, tmp_path):
    names = {
        "a+b c%20.v2.txt": "a+b c%20",
        ".7.txt": "",
        "_u": "_u",
        "Zér.TXT": "Zér",
        "x:y.txt": "x:y",
    }
    root = write_files(tmp_path, dict.fromkeys(names, "text"))
    assert_same_rows(
        corpus.read_unlabeled_corpus(spark, root).drop("text"), list(names.items())
    )


def test_invalid_utf8_raises_with_file_name(spark, tmp_path):
    (tmp_path / "broken.txt").write_bytes(b"caf\xff")
    with pytest.raises(PySparkException, match=r"not valid UTF-8: .*broken\.txt"):
        corpus.read_unlabeled_corpus(spark, str(tmp_path)).collect()


def test_missing_class_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="neg"):
        corpus.read_labeled_corpus(spark, write_files(tmp_path, {"pos/1.txt": "text"}))


def test_conflicting_truth_labels_resolve_to_negative(spark, tmp_path):
    root = write_files(
        tmp_path,
        dict.fromkeys(["pos/1.txt", "pos/5.txt", "neg/3.txt", "neg/5.old"], ""),
    )
    assert_same_rows(
        corpus.read_truth_labels(spark, root),
        [("1", 1, False), ("3", 0, False), ("5", 0, True)],
    )


def test_predictions_are_written_verbatim_and_replace_previous_version(spark, tmp_path):
    location = str(tmp_path)
    schema = "name string, prediction int"
    write_predictions(spark.createDataFrame([("earlier", 1)], schema), location)
    rows = [
        ('"q"', 1),
        (" pad ", 0),
        ("", 1),
        ("é", 0),
        ("é", 0),
        ("x,y", 1),
        ("a\rb", 0),
    ]
    write_predictions(spark.createDataFrame(rows, schema), location, single_file=True)

    output = VersionedFolder(spark, location)
    (part_file,) = Path(output.locations("lines")[0]).glob("part-*")
    assert sorted(part_file.read_text().splitlines(keepends=True)) == [
        " pad ,0\n",
        '"q",1\n',
        ",1\n",
        "é,0\n",
        "é,0\n",
    ]
    assert_same_rows(output.read("skipped"), rows[-2:])
    assert read_prediction_lines(spark, location).filter("line != ''").count() == 5


def test_export_contains_only_current_predictions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(predictions, "LINES_PER_FILE", 3)
    source_dir = f"{tmp_path}/stored"
    export_dir = tmp_path / "export"
    for names in (list("abcdefghij"), [" é ", "x", "x"], []):
        write_predictions(
            spark.createDataFrame(
                [(name, 1) for name in names], "name string, prediction int"
            ),
            source_dir,
        )
        export_predictions(spark, source_dir, str(export_dir))
        assert_same_rows(
            spark.read.text(str(export_dir)), [(f"{name},1",) for name in names]
        )
        contents = {file.name: file.read_text() for file in export_dir.iterdir()}
        export_predictions(spark, source_dir, str(export_dir))
        assert {
            file.name: file.read_text() for file in export_dir.iterdir()
        } == contents
        assert contents["_STATUS"] == "complete\n"
    with pytest.raises(FileExistsError):
        export_predictions(
            spark, source_dir, write_files(tmp_path / "other", {"notes.txt": "mine"})
        )


def test_byte_order_mark_in_first_name_round_trips(spark, tmp_path):
    write_predictions(
        spark.createDataFrame([("\ufeffa", 1)], "name string, prediction int"),
        str(tmp_path),
    )
    assert_same_rows(
        read_prediction_lines(spark, str(tmp_path)).select("line"),
        [("",), ("\ufeffa,1",)],
    )


@pytest.mark.parametrize(
    "analyzer", [Analyzer(), Analyzer(frozenset(), stem=False, n_pairs=None)]
)
def test_saved_model_and_analyzer_round_trip(spark, tmp_path, analyzer):
    terms_df = spark.createDataFrame(
        [("fine", 1.5, 0.25), ("plain", 1.0, None)],
        "term string, idf double, coef double",
    )
    for intercept in (9.0, -0.5):
        models.save_model(
            LinearModel(materialize(terms_df), intercept), analyzer, str(tmp_path)
        )
    latest_model = models.load_model(spark, str(tmp_path))
    assert (latest_model.intercept, models.load_analyzer(spark, str(tmp_path))) == (
        -0.5,
        analyzer,
    )
    assert_same_rows(latest_model.terms.rows, terms_df)


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))

    def simulate_interrupted_write():
        with pytest.raises(KeyboardInterrupt), output.new_version() as folder:
            spark.range(9).write.parquet(f"{folder}/numbers")
            raise KeyboardInterrupt

    simulate_interrupted_write()
    with pytest.raises(FileNotFoundError):
        output.read("numbers")
    with pytest.raises(FileNotFoundError):
        read_prediction_lines(spark, output.path)
    output.write({"numbers": spark.range(1)})
    output.write({"numbers": spark.range(5, 6)}, full=False)
    simulate_interrupted_write()
    assert_same_rows(output.read("numbers"), [(0,), (5,)])


def test_live_versions_are_sorted_numerically_from_latest_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MARKERS_PER_FOLDER", 5)
    output = VersionedFolder(spark, str(tmp_path))
    for number in range(13):
        with output.new_version(full=number % 9 == 0):
            pass
    assert [version.number for version in output.live_versions()] == [9, 10, 11, 12]
    assert len(VersionedFolder(spark, output.path, until=8).live_versions()) == 9


def make_session_stub(master, conf):
    context = SimpleNamespace(
        master=master, folder=None, getCheckpointDir=lambda: context.folder
    )
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        paths.get_shared_folder(
            make_session_stub("yarn", {paths.CHECKPOINT_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert Path(paths.get_shared_folder(make_session_stub("local[2]", {}))).is_dir()
    with pytest.raises(ValueError, match=paths.CHECKPOINT_SETTING):
        paths.get_shared_folder(make_session_stub("yarn", {}))
