"""Tests for fuzzy matching of benchmark items, checked against a dynamic-programming edit distance."""

import random

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import min_substring_distance
from tests.llm.corpora import documents, generate_text
from tests.support import make_df
from tidecast.llm.corpus import SCHEMAS
from tidecast.llm.decontamination import (
    BENCHMARK_BLOCK_BYTES,
    min_substring_edit_distance,
    find_benchmark_items,
)


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == min_substring_distance(
        pattern, text
    )


def test_finds_all_items_within_edit_threshold_regardless_of_block_size(
    spark, set_limit
):
    rng = random.Random(0)
    items = {
        item_id: generate_text(item_id, rng.randint(5, 70)).split()
        for item_id in range(8)
    }
    texts = {}
    for doc_id in range(100):
        words = list(items[doc_id % 8])
        for _ in range(rng.randint(0, len(words) // 2)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["edit"] * rng.randint(
                0, 1
            )
        texts[doc_id] = [
            *generate_text(doc_id + 50, rng.randrange(9)).split(),
            *words,
            *["more"] * rng.randrange(3),
        ]
    expected = {}
    for doc_id, text in texts.items():
        distances = {
            item_id: min_substring_distance(item, text)
            for item_id, item in items.items()
        }
        expected[doc_id] = [
            (item_id, n)
            for item_id, n in distances.items()
            if 5 * n <= len(items[item_id])
        ]
    assert 20 < sum(map(bool, expected.values())) < 90

    docs = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    )
    benchmark = make_df(
        spark,
        [(item_id, " ".join(item)) for item_id, item in items.items()],
        SCHEMAS["benchmark"],
    )
    for block_bytes in (1 << 20, 1000):
        set_limit(BENCHMARK_BLOCK_BYTES, block_bytes)
        assert {
            row.doc_id: row.matches
            for row in find_benchmark_items(docs, benchmark).collect()
        } == expected


def test_handles_edge_case_documents_and_items(spark):
    question = "Which river runs through the old town of Bern, and where does it end?"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, ""),
        (4, "the old"),
        (None, "哪条河流经伯尔尼老城"),
    ]
    rows = [
        (1, "WHICH river\nruns through the old-town of Ｂｅｒｎ and where does it end"),
        (2, f"{generate_text(1, 100_000)} {question}"),
        (3, "Which river runs through the old town"),
        (4, "of Bern, and where does it end?"),
        (5, None),
        (6, ""),
        (7, "clean"),
        (7, question),
        (None, "请问哪条河流经伯尔尼的老城？"),
    ]
    result = find_benchmark_items(
        documents(spark, rows), make_df(spark, items, SCHEMAS["benchmark"])
    ).collect()
    assert len(result) == 8
    matches_by_doc = {row.doc_id: row.matches for row in result if row.contaminated}
    assert matches_by_doc == dict.fromkeys((1, 2, 7), [(1, 0), (4, 0)]) | {
        3: [(4, 0)],
        None: [(None, 1)],
    }
