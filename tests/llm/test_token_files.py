"""Round-trip tests for the rANS entropy coder and token files, using the tokenizer as the reference."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import documents, make_edge_case_rows
from tidecast.llm import token_files
from tidecast.llm.rans import FrequencyTable
from tidecast.llm.token_files import read_token_files, write_token_files
from tidecast.sources.workspace import Location


@pytest.mark.parametrize("n_symbols", [0, 1, 511, 512, 513, 200_001])
@pytest.mark.parametrize(
    "counts", [[7], [1, 0, 10**9], list(range(70_000))], ids=["one", "skewed", "wide"]
)
def test_rans_coding_is_lossless_and_near_entropy_bound(counts, n_symbols):
    probabilities = np.divide(counts, sum(counts))
    symbols = np.random.default_rng(0).choice(len(counts), n_symbols, p=probabilities)
    symbols[:1] = np.flatnonzero(counts)[0]
    table = FrequencyTable.from_counts(np.array(counts))
    states, words = table.encode(symbols)
    np.testing.assert_array_equal(table.decode(states, words, n_symbols), symbols)
    assert 32 * len(words) <= 1.01 * -np.log2(probabilities[symbols]).sum() + 32


def test_encode_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError, match="missing"):
        FrequencyTable.from_counts(np.array([1, 0, 1])).encode(np.array([1]))


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_files_round_trip_ids_in_order(spark, workspace, name, by_word):
    tokenizer_file = Location(spark, os.environ["TOKENIZER_DIR"]) / name
    rows = [
        *make_edge_case_rows(),
        (18, "ΟΔΟΣ İ é ́x it's a<|endoftext|>b 1234\x1c\x85\0  "),
    ]
    manifest = write_token_files(
        documents(spark, rows), workspace, tokenizer_file, 2, by_word, block_tokens=500
    )
    assert manifest.count() > 8

    tokenizer = Tokenizer.from_file(tokenizer_file.path)
    expected, start = [], 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert sorted(read_token_files(workspace).collect()) == expected
    assert (
        sorted(read_token_files(workspace, from_token=expected[40][1] + 1).collect())
        == expected[40:]
    )

    files = sorted(Path(workspace.current().path).glob("*.rans"))
    assert sum(path.stat().st_size for path in files) < 1.2 * start
    corrupted_bytes = bytearray(files[0].read_bytes())
    corrupted_bytes[-9] ^= 1
    files[0].write_bytes(corrupted_bytes)
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(workspace).collect()


def test_per_word_encoding_matches_tokenizer():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text("aZs'.,!1 \nİé\u0301\xa0") | st.text(), max_size=4))
    def assert_ids_match(texts):
        encoded = token_files._get_cached_encoder(tokenizer_json, True)(
            pa.array(texts, pa.string())
        )
        assert encoded.lists().to_pylist() == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark, workspace):
    tokenizer_file = Location(spark, os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    with pytest.raises(PythonException, match="white space"):
        write_token_files(
            documents(spark, [(1, "two words")]),
            workspace,
            tokenizer_file,
            2,
            by_word=True,
        )
