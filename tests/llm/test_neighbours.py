"""Tests for cross-polytope LSH nearest-neighbour search against brute-force k-NN."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMNS
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_df,
    read_input,
    get_sample_data_dir,
)
from tidecast.llm import jobs
from tidecast.llm.cross_polytope import HashTable, apply_hadamard_transform
from tidecast.llm.neighbours import CELL_BYTES, audit_neighbours, nearest_neighbours


def embeddings(spark, rows):
    extra_columns = dict.fromkeys(
        (*CONFLICTING_COLUMNS, "id", "vector", "cell", "is_query"), F.lit("extra")
    )
    return make_df(spark, rows, "vec_id bigint, embedding array<double>").withColumns(
        extra_columns
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_knn(vectors, query_ids, k=5):
    """Return exact (query_id, rank, vec_id, score) rows, using each vector's index as its ID."""
    unit_vectors = normalize_vectors(vectors)
    rows = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        ranked_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return rows


def compute_recall(neighbours_df, vectors, query_ids):
    """Return recall@5, asserting that every query has five neighbours with exact scores, nearest first."""
    rows = sorted(neighbours_df.collect())
    unit_vectors = normalize_vectors(vectors)
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    cosines = [unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in rows]
    assert [row.score for row in rows] == pytest.approx(cosines, abs=1e-14)
    true_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors, query_ids)
    }
    return len({(row.query_id, row.vec_id) for row in rows} & true_pairs) / len(
        true_pairs
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.eye(16)
    apply_hadamard_transform(matrix)
    assert (
        matrix
        == [[(-1) ** (i & j).bit_count() / 4 for j in range(16)] for i in range(16)]
    ).all()


def test_query_probes_exactly_the_cells_with_a_bucket_within_radius():
    rng = np.random.default_rng(0)
    unit_vectors = normalize_vectors(rng.normal(size=(30, 20)))
    table = HashTable.draw(20, 9, rng)
    probes = table.probes(unit_vectors)
    costs = np.array([probes.cost_of(key) for key in range(512)])
    assert (
        table.bits == (6, 3)
        and (costs.argmin(axis=0) == table.keys(unit_vectors)).all()
        and not costs.min(axis=0).any()
    )
    for prefix_bits in (0, 4, 6, 8):
        expected = {
            (query_id, key >> 9 - prefix_bits)
            for key, query_id in zip(*np.nonzero(costs <= 0.2))
        }
        assert sorted(zip(*probes.prefixes_within(0.2, prefix_bits))) == sorted(
            expected
        )


def test_recall_on_sample_table(spark):
    table = read_input(get_sample_data_dir("sf0.1"), "embeddings").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(
            jobs.embedding_neighbours(spark, get_sample_data_dir("sf0.1")),
            vectors,
            range(0, len(table), 50),
        )
        >= 0.9
    )


def test_recall_holds_for_out_of_sample_queries(spark):
    vectors = np.random.default_rng(1).normal(size=(6000, 48))
    df = embeddings(spark, enumerate(vectors))
    assert (
        0.9
        <= compute_recall(
            nearest_neighbours(df, df.filter("vec_id % 3 = 0")),
            vectors,
            range(0, 6000, 3),
        )
        < 1
    )


def test_splitting_skewed_cells_does_not_change_result(spark, set_limit):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 8))
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + rng.normal(0, 1e-3, (300, 8))
    df = embeddings(spark, enumerate(vectors))
    unsplit_df = nearest_neighbours(df, df.filter("vec_id % 5 = 0"))
    skewed_query_ids = [query_id for query_id in range(0, 900, 5) if query_id % 3 < 2]
    assert_same_rows(
        unsplit_df.filter("query_id % 3 < 2"),
        brute_force_knn(vectors, skewed_query_ids),
    )
    set_limit(CELL_BYTES, 8 * 8 * 40)
    assert_same_rows(
        nearest_neighbours(df.repartition(5), df.filter("vec_id % 5 = 0")),
        unsplit_df,
        tolerance=0,
    )


def test_audit_reports_missed_true_neighbours(spark):
    vectors = np.random.default_rng(4).normal(size=(500, 16))
    vectors[:20] = vectors[0]
    df = embeddings(
        spark, [*enumerate(vectors), (500, None), (501, [0.0]), (None, [1.0])]
    )
    neighbours_df = nearest_neighbours(df, df, recall=0.6)
    audit = audit_neighbours(neighbours_df, df, df, sample_size=100).toArrow()
    sampled_ids = set(audit["query_id"].to_pylist())
    found_pairs = {(row.query_id, row.vec_id) for row in neighbours_df.collect()}
    assert_same_rows(
        audit,
        [
            (*row, (row[0], row[2]) in found_pairs)
            for row in brute_force_knn(vectors, sampled_ids)
        ],
    )
    assert len(sampled_ids) == 100 and 0.5 < np.mean(audit["is_found"]) < 0.8


def test_queries_with_too_few_candidates_probe_more_buckets(spark):
    vectors = np.random.default_rng(3).normal(size=(64, 4))
    df = embeddings(spark, enumerate(vectors))
    assert (
        compute_recall(
            nearest_neighbours(df, df, recall=0, n_tables=1, bucket_size=1),
            vectors,
            range(64),
        )
        > 0.3
    )


def test_edge_case_vectors(spark):
    invalid_rows = enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [-INF, 1.0]], 10
    )
    edge_case_rows = [
        (1, [3e300, 4e300]),
        (2, [3e-310, 4e-310]),
        (-3, [-2.0]),
        (4, [0.0, 1.0]),
        (4, [5.0, 0.0]),
        (None, [1.0]),
    ]
    df = embeddings(spark, [*edge_case_rows, *invalid_rows])
    neighbours_df = nearest_neighbours(
        df, df.filter("vec_id NOT IN (2, 4) OR vec_id IS NULL"), k=9
    )
    assert_same_rows(
        neighbours_df.filter("query_id = 1"),
        [(1, 1, 2, 1.0), (1, 2, 4, 0.8), (1, 3, -3, -0.6)],
    )
    assert_same_rows(neighbours_df.groupBy("query_id").count(), [(1, 3), (-3, 3)])


def test_no_queries_or_candidates_returns_empty_result(spark):
    single_row_df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    for vectors_df, queries_df in (
        (single_row_df, single_row_df),
        (empty_df, single_row_df),
        (single_row_df, empty_df),
    ):
        neighbours_df = nearest_neighbours(vectors_df, queries_df)
        assert (
            neighbours_df.columns == ["query_id", "rank", "vec_id", "score"]
            and neighbours_df.isEmpty()
        )
        assert audit_neighbours(neighbours_df, vectors_df, queries_df).isEmpty()
