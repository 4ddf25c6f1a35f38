"""Tests for deduplication of repeated word windows and byte sequences against brute force."""

import os
import random
from itertools import compress

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import compute_repeat_masks, find_marked_spans
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    deduplicate_texts_by_id,
    split_words,
)
from tests.support import assert_same_rows
from tidecast import limits
from tidecast.llm import repeats
from tidecast.llm.substring_dedup import remove_repeated_windows
from tidecast.llm.suffix_dedup import (
    ANCHOR_SEGMENTS,
    longest_previous_factors,
    remove_repeated_bytes,
)
from tidecast.llm.texts import merge_ranges, rolling_hashes, mix64


def make_small_alphabet_rows() -> list[tuple[int, str]]:
    """Generate random texts from a small alphabet to produce many overlapping short repeats."""
    rng = random.Random(0)
    return [
        (doc_id, "".join(rng.choices("ab é", k=rng.randrange(120))))
        for doc_id in rng.sample(range(999), 150)
    ]


@pytest.mark.parametrize(
    ("rows", "window"),
    [(make_edge_case_rows(), 20), (make_small_alphabet_rows(), 3)],
    ids=["odd", "dense"],
)
def test_repeated_windows_are_removed(spark, rows, window):
    words_by_id = {
        doc_id: tuple(split_words(text))
        for doc_id, text in deduplicate_texts_by_id(rows).items()
    }
    repeat_masks = compute_repeat_masks(words_by_id, window)
    result = remove_repeated_windows(documents(spark, rows), window).collect()
    assert sorted(row.doc_id for row in result) == list(words_by_id)
    assert any(row.n_removed for row in result)
    for row in result:
        mask = repeat_masks[row.doc_id]
        assert (row.n_words, row.n_removed, row.spans) == (
            len(mask),
            sum(mask),
            find_marked_spans(mask),
        )
        assert split_words(row.text) == list(
            compress(words_by_id[row.doc_id], np.logical_not(mask))
        )
        assert row.n_removed or row.text == deduplicate_texts_by_id(rows)[row.doc_id]


@pytest.mark.parametrize(
    ("rows", "length", "crowd"),
    [
        (make_edge_case_rows(), 100, 30_000),
        (make_edge_case_rows(), 100, 3),
        (make_small_alphabet_rows(), 9, 500),
    ],
    ids=["odd", "crowded", "dense"],
)
def test_repeated_bytes_are_removed(spark, set_limit, rows, length, crowd):
    set_limit(ANCHOR_SEGMENTS, crowd)
    set_limit(limits.MAX_BROADCAST_BYTES, 1000)
    bytes_by_id = {
        doc_id: text.encode() for doc_id, text in deduplicate_texts_by_id(rows).items()
    }
    repeat_masks = compute_repeat_masks(bytes_by_id, length)
    result = remove_repeated_bytes(documents(spark, rows), length).collect()
    assert sorted(row.doc_id for row in result) == list(bytes_by_id)
    assert any(row.spans for row in result)
    for row in result:
        mask = repeat_masks[row.doc_id]
        assert (row.n_bytes, row.spans) == (len(mask), find_marked_spans(mask))
        assert row.kept == bytes(
            compress(bytes_by_id[row.doc_id], np.logical_not(mask))
        )
        assert row.text == row.kept.decode(errors="replace")


@given(st.text("abc", min_size=1, max_size=40), st.integers(1, 4))
def test_longest_previous_factors(text, min_length):
    suffixes = [text[start:] for start in range(len(text))]
    padded_suffixes = np.array(
        [list(suffix.encode().ljust(len(text), b"\0")) for suffix in suffixes], np.uint8
    )
    lcp_lengths = [
        [len(os.path.commonprefix([suffix, previous])) for previous in suffixes[:i]]
        for i, suffix in enumerate(suffixes)
    ]
    expected = [
        max((length for length in lengths if length >= min_length), default=0)
        for lengths in lcp_lengths
    ]
    assert longest_previous_factors(padded_suffixes, min_length).tolist() == expected


@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 5))
def test_rolling_hashes_are_equal_iff_windows_are_equal(symbols, width):
    hashes = rolling_hashes(mix64(mix64(np.array(symbols, np.int64))), width).tolist()
    windows = [tuple(symbols[i : i + width]) for i in range(len(symbols) - width + 1)]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


@given(st.lists(st.tuples(st.integers(-1, 1), st.integers(0, 20), st.integers(1, 6))))
def test_merge_ranges_returns_maximal_spans(ranges):
    doc_ids, starts, lengths = np.array(ranges, np.int64).reshape(-1, 3).T
    covered_positions = {
        (doc_id, start + i) for doc_id, start, length in ranges for i in range(length)
    }
    expected = [
        (doc_id, *span)
        for doc_id in (-1, 0, 1)
        for span in find_marked_spans(
            [(doc_id, i) in covered_positions for i in range(30)]
        )
    ]
    assert list(zip(*merge_ranges(doc_ids, starts, starts + lengths))) == expected


@pytest.mark.parametrize(
    ("remove", "length"), [(remove_repeated_windows, 3), (remove_repeated_bytes, 9)]
)
def test_multi_stage_shuffle_matches_single_stage(spark, set_limit, remove, length):
    def collect_spans():
        return (
            remove(documents(spark, make_small_alphabet_rows()), length)
            .selectExpr("doc_id", "inline(spans)")
            .toArrow()
        )

    single_stage_spans = collect_spans()
    set_limit(repeats.FAN_OUT, 2 if remove is remove_repeated_windows else 3)
    assert_same_rows(collect_spans(), single_stage_spans)


@pytest.mark.parametrize("buckets", [50, 100_000, 10_000_000])
def test_blocks_per_chunk_are_bounded_by_fan_out(spark, buckets):
    router = repeats._Router.first(spark.range(0), buckets)
    positions = np.arange(200_000)
    blocks = list(
        router.deal(router.bucket_of(mix64(positions)), mix64(positions), positions)
    )
    assert len(blocks) <= repeats.FAN_OUT.default and all(
        0 <= block[0] < buckets for block in blocks
    )
