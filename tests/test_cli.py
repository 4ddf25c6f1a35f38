"""Tests for the command-line interface, using synthetic input files."""

import json
from pathlib import Path

import pytest

from tests.support import assert_same_rows
from tidecast.cli import main
from tidecast.models.tree import Tree
from tidecast.plans.runs import epoch_summary


@pytest.fixture
def labelled_files(tmp_path):
    input_dir = tmp_path / "input"
    input_dir.mkdir()
    for index, label in enumerate("abc"):
        (input_dir / f"{label}.csv").write_text(
            f"{label},{index},0,0,0\n" * 5 + "broken,1\n"
        )
    return str(input_dir)


def test_list_prints_available_jobs(capsys):
    assert main(["list"]) == 0
    assert "epoch_summary" in capsys.readouterr().out


def test_run_writes_job_result(spark, awkward, workspace):
    assert (
        main(["run", "epoch_summary", "--data", awkward, "--output", workspace.path])
        == 0
    )
    assert_same_rows((workspace / "result").load(), epoch_summary(spark, awkward))


def test_ingest_reads_files_in_path_order(labelled_files, workspace):
    assert (
        main(
            ["ingest", "labeled", "--input", labelled_files, "--output", workspace.path]
        )
        == 0
    )
    labels = [
        row.label for row in (workspace / "rows").load().orderBy("position").collect()
    ]
    assert labels == [label for name in "abc" for label in [name] * 5 + ["broken"]]


@pytest.mark.parametrize(
    ("hyperparameters", "leaves"), [({}, 3), ({"max_leaf_nodes": "2"}, 2)]
)
def test_train_tree_reads_leaf_cap_from_hyperparameters_file(
    labelled_files, tmp_path, workspace, hyperparameters, leaves
):
    (tmp_path / "settings.json").write_text(json.dumps(hyperparameters))
    options = [
        "--input",
        labelled_files,
        "--hyperparameters",
        str(tmp_path / "settings.json"),
    ]
    assert main(["train-tree", *options, "--output", workspace.path]) == 0
    assert len(Tree.load(workspace / "model").leaf_classes) == leaves
    assert (workspace / "malformed").load().count() == 3 and not (
        workspace / "failure"
    ).exists()


def test_score_files_writes_one_output_line_per_input_line(
    labelled_files, tmp_path, workspace
):
    requests_dir = tmp_path / "requests"
    requests_dir.mkdir()
    (requests_dir / "2.csv").write_text("0,0,0,0\n")
    (requests_dir / "1.csv").write_text("2,0,0,0\n2,0\n1,0,0,0\n")
    assert (
        main(["train-tree", "--input", labelled_files, "--output", workspace.path]) == 0
    )
    options = ["--input", str(requests_dir), "--model", (workspace / "model").path]
    assert main(["score-files", *options, "--output", workspace.path]) == 0
    files = sorted(Path((workspace / "predictions").current().path).glob("*.txt"))
    assert "".join(file.read_text() for file in files) == "c\n\nb\na\n"


def test_each_failure_writes_error_file_and_exits_with_255(tmp_path, workspace):
    for name in ("failure", "failure-2"):
        assert (
            main(
                [
                    "train-tree",
                    "--input",
                    str(tmp_path / "absent"),
                    "--output",
                    workspace.path,
                ]
            )
            == 255
        )
        assert (workspace / name).read_bytes().startswith(b"There are no files in")
