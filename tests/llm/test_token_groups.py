"""Tests for aligned spans and token translations against a byte-by-byte comparison of full-text encodings."""

from itertools import groupby
from operator import itemgetter

import pytest

from tests.llm.corpora import documents, make_edge_case_rows
from tests.llm.test_token_alignment import (
    encode_reference,
    expected_alignment,
    files,
    compute_links_and_groups,
)
from tests.support import assert_same_rows, read_input, get_sample_data_dir
from tidecast.llm import jobs
from tidecast.llm.token_groups import aligned_spans
from tidecast.sources.workspace import Location


def expected_spans(doc_id, text):
    a_tokens, b_tokens = encodings = encode_reference(text)
    _, groups = compute_links_and_groups(
        *([length for _, length in tokens] for tokens in encodings)
    )
    group_ends, n_bytes = [], -1
    for a_indices, b_indices in groups:
        n_bytes += sum(a_tokens[index][1] for index in a_indices)
        group_ends.append((n_bytes, max(a_indices) + 1, max(b_indices) + 1))
    return (
        doc_id,
        [token_id for token_id, _ in a_tokens],
        [token_id for token_id, _ in b_tokens],
        group_ends,
    )


@pytest.mark.parametrize(
    "rows",
    [
        [
            *make_edge_case_rows(),
            (500, "a▁b"),
            (501, "<|endoftext|> <s> "),
            (502, "語彙" * 500),
            (503, " "),
        ],
        [(1, None), (2, "")],
    ],
    ids=["odd", "without_tokens"],
)
def test_groups_end_at_shared_token_boundaries(spark, rows):
    spans = aligned_spans(
        documents(spark, rows), *(Location(spark, str(file)) for file in files())
    ).collect()
    actual = [(*row[:-1], list(map(tuple, row.groups))) for row in spans]
    assert sorted(actual, key=repr) == sorted(
        (expected_spans(*row) for row in rows), key=repr
    )


def test_token_translations_are_weighted_by_link_frequency(spark):
    table = read_input(get_sample_data_dir("sf0.001"), "documents")
    _, pairs = expected_alignment(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    )
    expected = []
    for b_id, candidates in groupby(
        sorted((b_id, -count, a_id) for a_id, b_id, count, _ in pairs), itemgetter(0)
    ):
        counts = {a_id: -count for _, count, a_id in candidates}
        total = sum(counts.values())
        expected += [
            (b_id, rank, a_id, count, count / total)
            for rank, (a_id, count) in enumerate(counts.items(), 1)
        ]
    assert_same_rows(
        jobs.token_translations(spark, get_sample_data_dir("sf0.001")), expected
    )
