"""Tests for output directories, incremental tables, text file readers and model storage."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from tests.support import NAN, assert_same_rows, make_df
from tidecast import limits
from tidecast.session import session_setting, shared_folder
from tidecast.sources.labels import read_label_dictionary_file
from tidecast.sources.lines import read_lines
from tidecast.sources.model_store import (
    ModelError,
    load_model,
    load_tensors,
    save_model,
)
from tidecast.sources.tables import SCHEMAS, read_table

KEY_VALUE_SCHEMA = "key int, value bigint"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_output_is_replaced_atomically(spark, workspace):
    with pytest.raises(FileNotFoundError):
        workspace.load()
    workspace.store(spark.range(1))
    with pytest.raises(KeyboardInterrupt), workspace.new_version() as version:
        spark.range(2).write.parquet(version.path)
        raise KeyboardInterrupt
    assert workspace.load().count() == 1
    workspace.store(spark.range(3))
    assert workspace.load().count() == 3


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path, set_limit):
    lines = ["" if line_no % 7 == 0 else f"line {line_no} é" for line_no in range(3000)]
    (tmp_path / "large.txt").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "small.txt").write_bytes(b"only\n")
    set_limit(limits.WHOLE_FILE_BYTES, 100)
    set_limit(limits.HOT_KEY_ROWS, 100)
    non_empty_lines = [(line_no, line) for line_no, line in enumerate(lines, 1) if line]
    expected = [
        (line_no, row_no, line, "", lines[1])
        for row_no, (line_no, line) in enumerate(non_empty_lines)
    ]
    expected.append((1, 0, "only", "only", "only"))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 4096):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        assert_same_rows(read_lines(spark, str(tmp_path)).drop("file_path"), expected)


@pytest.mark.parametrize("whole_file_bytes", [1, 1000])
def test_read_lines_handles_gzip_bom_and_line_endings_at_any_file_size(
    spark, tmp_path, set_limit, whole_file_bytes
):
    content = "\ufeffMnemonic,Volume\r\nA\r,4\nA,5\r".encode()
    (tmp_path / "plain.csv").write_bytes(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content))
    set_limit(limits.WHOLE_FILE_BYTES, whole_file_bytes)
    lines_df = read_lines(spark, str(tmp_path)).select("line_no", "line")
    assert_same_rows(lines_df, [(1, "Mnemonic,Volume"), (2, "A\r,4"), (3, "A,5")] * 2)


def test_label_dictionary_uses_line_index_as_class_id(spark, tmp_path):
    (tmp_path / "labels.txt").write_text("n01 sun  hat\n\nn03 clog, wooden\n")
    assert_same_rows(
        read_label_dictionary_file(spark, str(tmp_path / "labels.txt")),
        [(0, "sun hat"), (2, "clog, wooden")],
    )


def test_saved_model_is_readable_as_weights_table(spark, workspace):
    tensors = {"w": np.arange(6.0).reshape(2, 3) / 7}
    shapes = {"w": (2, 3)}
    save_model(workspace, "net", tensors, {})
    weights_df = read_table(spark, workspace.current().path, "model_weights")
    for loaded in (
        load_model(workspace, "net", shapes),
        load_tensors(weights_df, "net", shapes),
    ):
        np.testing.assert_array_equal(loaded["w"], tensors["w"])
    assert Path(workspace.current().path, "description.json").exists()


@pytest.mark.parametrize(
    ("row", "message"),
    [
        (("other.w", [1, 2], [1, 2]), "is missing"),
        (("net.w", [2, 1], [1, 2]), "has shape"),
        (("net.w", [1, 2], [1]), "as many weights"),
        (("net.w", [1, 2], [1, None]), "missing weights"),
        (("net.w", [1, 2], [1, NAN]), "missing weights"),
    ],
)
def test_load_tensors_rejects_invalid_tensor(spark, row, message):
    with pytest.raises(ModelError, match=message):
        load_tensors(
            make_df(spark, [row], SCHEMAS["model_weights"]), "net", {"w": (1, 2)}
        )
