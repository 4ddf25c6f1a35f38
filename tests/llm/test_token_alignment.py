"""Tests for cross-tokenizer alignment against a reference that encodes full texts and compares tokens byte by byte."""

import hashlib
import os
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_rows, read_input, get_sample_data_dir
from tidecast import limits
from tidecast.llm import jobs
from tidecast.llm.galloping import galloping_search, find_token_overlaps
from tidecast.llm.token_alignment import align_tokens
from tidecast.llm.tokenizer_pair import tokenizer_pair
from tidecast.sources.workspace import Location

CHARACTERS = " \t\n\r\x00\x1c\x85\xa0\u180e\u2003\u3000▁é😀語.1"
FRAGMENTS = [
    *CHARACTERS,
    " ",
    "  ",
    "the",
    "'s",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
    "ab" * 40,
]


def files():
    return [Path(os.environ["TOKENIZER_DIR"], name) for name in jobs.ALIGNED_TOKENIZERS]


@cache
def tokenizers():
    a_tokenizer = Tokenizer.from_file(str(files()[0]))
    b_tokenizer = SentencePieceProcessor(model_file=str(files()[1]))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, b_tokenizer


def encode_reference(text):
    """Return (token ID, byte length) pairs for each tokenizer. Byte-level tokens have one character per byte."""
    a_tokenizer, b_tokenizer = tokenizers()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(b_tokenizer.id_to_piece, b_ids))
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return [], []
    return list(zip(a_encoding.ids, map(len, a_encoding.tokens))), list(
        zip(b_ids, map(len, pieces))
    )


def compute_links_and_groups(a_lengths, b_lengths):
    """Link tokens that overlap in at least one byte, and group consecutive links that share a token."""
    token_index_by_byte = (
        np.repeat(np.arange(len(lengths)), lengths).tolist()
        for lengths in (a_lengths, b_lengths)
    )
    links = [link for link, _ in groupby(zip(*token_index_by_byte))]
    groups = []
    for a_index, b_index in links:
        if not groups or (
            a_index not in groups[-1][0] and b_index not in groups[-1][1]
        ):
            groups.append((set(), set()))
        groups[-1][0].add(a_index)
        groups[-1][1].add(b_index)
    return links, groups


def expected_alignment(rows):
    alignments = []
    for doc_id, text in rows:
        a_tokens, b_tokens = encodings = encode_reference(text)
        links, groups = compute_links_and_groups(
            *([length for _, length in tokens] for tokens in encodings)
        )
        ids_by_group = (
            [
                ",".join(str(tokens[i][0]) for i in sorted(indices))
                for tokens, indices in zip(encodings, group)
            ]
            for group in groups
        )
        doc_stats = doc_id, len(a_tokens), len(b_tokens), len(groups), len(links)
        alignments.append(
            (
                doc_stats,
                [(a_tokens[i][0], b_tokens[j][0]) for i, j in links],
                ";".join(map("|".join, ids_by_group)),
            )
        )
    pair_counts = Counter(pair for _, pairs, _ in alignments for pair in pairs)
    max_count_by_b_id = defaultdict(int)
    for (_, b_id), count in pair_counts.items():
        max_count_by_b_id[b_id] = max(max_count_by_b_id[b_id], count)
    report = [
        (
            *doc_stats,
            sum(pair_counts[pair] == max_count_by_b_id[pair[1]] for pair in pairs),
            sum(map(pair_counts.get, pairs)),
            serialized_groups,
        )
        for doc_stats, pairs, serialized_groups in alignments
    ]
    return report, [
        (*pair, count, count == max_count_by_b_id[pair[1]])
        for pair, count in pair_counts.items()
    ]


def test_galloping_search_matches_binary_search():
    rng = np.random.default_rng(0)
    values = np.cumsum(rng.integers(1, 5, 3000))
    low = rng.integers(0, 3000, 500)
    targets = rng.integers(0, values[-1] + 1, 500)
    assert (
        galloping_search(values, low, np.full(500, 2999), targets)
        == np.maximum(np.searchsorted(values, targets), low)
    ).all()


@given(
    st.lists(
        st.tuples(st.integers(0, 400), st.floats(0, 1), st.floats(0, 1)),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None)
def test_find_token_overlaps_with_unbalanced_token_counts(text_specs):
    rng = np.random.default_rng(0)
    boundary_masks = [
        [
            np.append(rng.random(n) < split_probs[side], True)[1:]
            for n, *split_probs in text_specs
        ]
        for side in (0, 1)
    ]
    end_offsets = [
        [np.flatnonzero(mask) + 1 for mask in side] for side in boundary_masks
    ]
    token_counts = np.array(
        [[len(offsets) for offsets in side] for side in end_offsets]
    )
    overlaps = find_token_overlaps(
        np.concatenate(end_offsets[0] + end_offsets[1]), token_counts
    )
    group_end_indices = set()
    for text_index, starts in enumerate(
        (np.cumsum(token_counts).reshape(2, -1) - token_counts).T
    ):
        links, groups = compute_links_and_groups(
            *(np.diff(side[text_index], prepend=0) for side in end_offsets)
        )
        link_slice = slice(*overlaps.link_offsets[text_index : text_index + 2])
        assert (
            list(
                zip(
                    overlaps.a[link_slice] - starts[0],
                    overlaps.b[link_slice] - starts[1],
                )
            )
            == links
        )
        group_end_indices |= {
            start + max(indices)
            for group in groups
            for start, indices in zip(starts, group)
        }
    assert set(np.flatnonzero(overlaps.closes)) == group_end_indices


@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=8,
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encodings = tokenizer_pair(tuple(file.read_bytes() for file in files())).encode(
        pa.array(texts, pa.string())
    )
    assert list(zip(*(encoding.to_pylist() for encoding in encodings))) == [
        tuple([token_id for token_id, _ in tokens] for tokens in encode_reference(text))
        for text in texts
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 25, 0], ids=["broadcast", "joined"])
def test_aligns_edge_case_rows(spark, set_limit, broadcast_bytes):
    set_limit(limits.MAX_BROADCAST_BYTES, broadcast_bytes)
    rows = [
        *make_edge_case_rows(),
        (500, "a▁b"),
        (501, "<|endoftext|> <s> "),
        (502, "語彙" * 5000),
        (503, " "),
    ]
    alignment = align_tokens(
        documents(spark, rows), *(Location(spark, str(file)) for file in files())
    )
    for actual_df, expected in zip(alignment, expected_alignment(rows)):
        assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_tokens(spark, rows):
    alignment = align_tokens(
        documents(spark, rows), *(Location(spark, str(file)) for file in files())
    )
    assert_same_rows(
        alignment.documents, [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows]
    )


def test_alignment_job_reports_group_digests(spark):
    table = read_input(get_sample_data_dir("sf0.001"), "documents")
    report, _ = expected_alignment(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    )
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in report
    ]
    assert_same_rows(
        jobs.cross_tokenizer_alignment(spark, get_sample_data_dir("sf0.001")), expected
    )
