"""Tests for SimHash grouping, Hamming-distance search and connected components against brute force."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    deduplicate_texts_by_id,
    generate_text,
)
from tests.support import make_df
from tidecast import limits
from tidecast.llm import components
from tidecast.llm.components import connected_components
from tidecast.llm.simhash import find_hamming_pairs, near_duplicate_groups
from tidecast.session import session_setting


def test_near_duplicate_groups_for_edge_case_documents(spark, as_if_large):
    rows = make_edge_case_rows() + [
        (500 + i, f"{generate_text(11, 1500)} {generate_text(i, 3)}") for i in range(20)
    ]
    fingerprints = {
        doc_id: brute_force.fingerprint(text)
        for doc_id, text in deduplicate_texts_by_id(rows).items()
    }
    groups = brute_force.label_components(fingerprints, 2)
    assert any(
        fingerprints[doc_id] != fingerprints[group_id]
        for doc_id, group_id in groups.items()
    )
    result = near_duplicate_groups(documents(spark, rows)).collect()
    actual = sorted(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in result
    )
    assert actual == [
        (doc_id, fingerprint, groups[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]


@pytest.mark.parametrize(
    ("max_distance", "segments"), [(2, 2), (1, 1), (3, 2), (4, 3), (2, 4)]
)
def test_finds_all_hamming_pairs_with_skewed_buckets(spark, max_distance, segments):
    rng = random.Random(max_distance)

    def flip_random_bits(center: int, bit_positions: range, n: int) -> set[int]:
        return {
            center
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 4)))
            for _ in range(n)
        }

    base_hash = rng.getrandbits(64)
    fingerprints = list(
        flip_random_bits(base_hash, range(32), 600)
        | flip_random_bits(base_hash, range(64), 100)
        | flip_random_bits(~base_hash % 2**64, range(64), 100)
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges_df = find_hamming_pairs(
        make_df(
            spark, enumerate(signed_fingerprints), "node bigint, fingerprint bigint"
        ),
        max_distance,
        segments,
    )
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    expected = {
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }
    assert {
        (min(a, b), max(a, b))
        for a, b in zip(*edges_df.toArrow().to_pydict().values())
        if a != b
    } == expected


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((1100, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
        (-1, -2),
    ]
    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys(range(1000, 1101), 1000)
        | {-1: -2, -2: -2}
    )
    assert (
        dict(
            connected_components(make_df(spark, edges, "a bigint, b bigint")).collect()
        )
        == expected
    )


def test_hot_node_edges_are_spread_across_partitions(spark, set_limit):
    set_limit(limits.HOT_KEY_ROWS, 100)
    edges_df = make_df(
        spark, [(0, leaf) for leaf in range(1, 2000)] + [(-1, -2)], "a bigint, b bigint"
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(2000), 0
    ) | {-1: -2, -2: -2}

    leaders_df = components._select_leaders(edges_df, 0)
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", False),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        relabelled_df = components._replace_with_leaders(
            edges_df, "a", leaders_df, components._build_hot_node_predicate(leaders_df)
        )
        assert (
            max(
                size
                for _, size in relabelled_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 1000
        )
