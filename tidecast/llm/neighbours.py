"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Every vector is indexed in every hash table. Buckets that share a key prefix form a cell, which is processed by one
task, and the number of cells grows with the number of vectors. A query is shuffled once to each cell it probes, where
it is scored exactly against the vectors in the probed buckets, and the task emits only its top matches. Only the
tables' signs and a bounded sample are broadcast, and vector pairs are never materialized as rows.

The probe radius depends on how much closer true neighbours are than other vectors, so it is calibrated: a sample of the
queries is searched by brute force, and the smallest radius that reaches the target recall on that sample is used.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.arrays import all_finite
from tidecast.limits import Limit
from tidecast.llm.corpus import map_batches, deduplicate_by_id, materialize_to_storage
from tidecast.llm.cross_polytope import HashTable
from tidecast.llm.texts import enumerate_group_members, run_starts
from tidecast.operators.skew import broadcast_if_small
from tidecast.session import (
    checkpoint_to_shared_folder,
    shuffle_partitions,
    create_local_dataframe,
)

logger = logging.getLogger(__name__)

# A cell whose vectors or queries exceed this many bytes is searched in parts. This does not affect the results.
CELL_BYTES = Limit("spark.tidecast.neighbourCellBytes", 32 << 20)

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RANKED_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_ROWS_PER_BATCH = 128
_PAIRS_PER_BATCH = 1 << 16
_PROBED_CELLS_PER_BATCH = 1 << 18
# Well above the rounding error of a matrix product of unit vectors, or of a sum of costs.
_ROUNDING_TOLERANCE = 1e-9


class _Vectors(NamedTuple):
    """Valid vectors: batch indices (``rows``), ``ids``, ``values`` scaled by a power of two, ``norms`` and ``units``."""

    rows: np.ndarray
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, dims: int) -> "_Vectors":
        lengths = batch["vector"].value_lengths().fill_null(0).to_numpy()
        values = np.zeros((len(lengths), dims))
        values[np.arange(dims) < lengths[:, None]] = (
            batch["vector"].flatten().to_numpy(zero_copy_only=False)
        )
        max_abs = np.abs(values).max(axis=1)
        rows = np.flatnonzero(np.isfinite(max_abs) & (max_abs > 0))
        # Scaling by a power of two preserves the cosine exactly and prevents overflow or underflow when squaring.
        values = np.ldexp(values[rows], -np.frexp(max_abs[rows])[1][:, None])
        norms = np.sqrt(np.square(values).sum(axis=1))
        return cls(
            rows, batch["id"].to_numpy()[rows], values, norms, values / norms[:, None]
        )

    def take(self, indices: np.ndarray | slice) -> "_Vectors":
        return _Vectors(*(column[indices] for column in self))

    def with_copies_up_to(self, max_copies: int) -> "_Vectors":
        """Keep the ``max_copies`` smallest ids among identical vectors. The rest would always lose the tie-break."""
        _, group_ids = np.unique(
            self.values.view(f"V{self.values.shape[1] * 8}").ravel(),
            return_inverse=True,
        )
        return self.take(
            _first_n_per_group(group_ids, np.lexsort((self.ids, group_ids)), max_copies)
        )


def _first_n_per_group(group_ids: np.ndarray, order: np.ndarray, n: int) -> np.ndarray:
    """Return the first ``n`` indices of each group from ``order``, which must sort by group."""
    return order[enumerate_group_members(np.bincount(group_ids))[1] < n]


def _find_nearest(
    queries: _Vectors,
    vectors: _Vectors,
    scans: Iterable[tuple[np.ndarray, int, int]],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` among the vectors it scans, as query indices, vector indices and scores.

    Each scan holds query indices and the start and stop of a vector range. Candidates are prefiltered with matrix
    products, whose rounding depends on the matrix shapes, and then rescored pair by pair so that identical vectors get
    identical scores in any task.
    """
    top_scores = np.full((len(queries.ids), k), -2.0)
    empty_idx = np.empty(0, np.int64)
    candidates, n_pending = [(empty_idx, empty_idx, np.empty(0))], 0

    def rerank() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, vec_idx, scores = map(np.concatenate, zip(*candidates))
        query_idx, vec_idx = (
            idx[scores >= top_scores[query_idx, 0] - _ROUNDING_TOLERANCE]
            for idx in (query_idx, vec_idx)
        )
        chunks = np.array_split(
            np.arange(len(vec_idx)),
            len(vec_idx) * vectors.values.shape[1] // _PAIRS_PER_BATCH + 1,
        )
        dot_products = [
            (queries.values[query_idx[chunk]] * vectors.values[vec_idx[chunk]]).sum(
                axis=1
            )
            for chunk in chunks
        ]
        scores = np.concatenate(dot_products) / (
            queries.norms[query_idx] * vectors.norms[vec_idx]
        )
        top_idx = _first_n_per_group(
            query_idx, np.lexsort((vectors.ids[vec_idx], -scores, query_idx)), k
        )
        return query_idx[top_idx], vec_idx[top_idx], scores[top_idx]

    for scan_query_idx, start, stop in scans:
        for block_start in range(start, stop, _ROWS_PER_BATCH):
            block = slice(block_start, min(block_start + _ROWS_PER_BATCH, stop))
            scores = queries.units[scan_query_idx] @ vectors.units[block].T
            scores[queries.ids[scan_query_idx, None] == vectors.ids[block]] = -np.inf
            top_scores[scan_query_idx] = top = np.partition(
                np.hstack([top_scores[scan_query_idx], scores]), -k, axis=1
            )[:, -k:]
            query_idx, vec_idx = np.nonzero(scores >= top[:, :1] - _ROUNDING_TOLERANCE)
            candidates.append(
                (
                    scan_query_idx[query_idx],
                    block_start + vec_idx,
                    scores[query_idx, vec_idx],
                )
            )
            n_pending += len(vec_idx)
            if n_pending > _PAIRS_PER_BATCH + 4 * top_scores.size:
                candidates, n_pending = [rerank()], 0
    return rerank()


def _brute_force_search(
    queries: _Vectors, batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[tuple[np.ndarray, _Vectors, np.ndarray]]:
    """Yield each query's exact ``k`` nearest neighbours in each batch, as query indices, vectors and scores."""
    for batch in batches:
        vectors = _Vectors.of(batch, queries.values.shape[1]).with_copies_up_to(k + 1)
        query_idx, vec_idx, scores = _find_nearest(
            queries, vectors, [(np.arange(len(queries.ids)), 0, len(vectors.ids))], k
        )
        yield query_idx, vectors.take(vec_idx), scores


@dataclass(frozen=True)
class _LshSearch:
    """LSH ``tables`` and search parameters. Keys are ``key_bits`` long, and the first ``cell_bits`` identify a cell."""

    tables: list[HashTable]
    dims: int
    key_bits: int
    cell_bits: int
    k: int
    radius: float = 0.0

    def probes_everything(self) -> bool:
        """Return whether the radius covers every bucket. Each hash of a unit vector costs at most 2."""
        return self.radius > 2 * len(self.tables[0].bits)

    def _cells(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and their target cells: one per table for a vector, and every probed cell for a query."""
        vectors = _Vectors.of(batch, self.dims)
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)[vectors.rows]
        indexed = vectors.take(~is_query).with_copies_up_to(self.k + 1)
        queries = vectors.take(is_query)
        chunk_size = max(_PROBED_CELLS_PER_BATCH >> self.cell_bits, 1)
        for table_idx, table in enumerate(self.tables):
            yield indexed.rows, table_idx << self.cell_bits | table.keys(
                indexed.units
            ) >> self.key_bits - self.cell_bits
            for chunk in (
                queries.take(slice(i, i + chunk_size))
                for i in range(0, len(queries.ids), chunk_size)
            ):
                query_idx, cells = table.probes(chunk.units).prefixes_within(
                    self.radius + _ROUNDING_TOLERANCE, self.cell_bits
                )
                yield chunk.rows[query_idx], table_idx << self.cell_bits | cells

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield from (
                [cells, *batch.take(rows).columns]
                for rows, cells in self._cells(batch)
                if len(rows)
            )

    def count_routed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for rows, cells in self._cells(batch):
                cells, first_idx, counts = np.unique(
                    cells, return_index=True, return_counts=True
                )
                yield [cells, batch["is_query"].take(rows[first_idx]), counts]

    def search_cell(self, cell: pa.Table) -> pa.Table:
        (batch,) = cell.combine_chunks().to_batches()
        table = self.tables[batch["cell"][0].as_py() >> self.cell_bits]
        vectors = _Vectors.of(batch, self.dims)
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        queries = vectors.take(is_query)
        indexed = vectors.take(~is_query).with_copies_up_to(self.k + 1)
        keys, probes = table.keys(indexed.units), table.probes(queries.units)
        indexed, keys = indexed.take(np.argsort(keys)), np.sort(keys)
        buckets = pairwise([*np.flatnonzero(run_starts(keys)).tolist(), len(keys)])
        scans = (
            (
                np.flatnonzero(probes.cost_of(int(keys[bounds[0]])) <= self.radius),
                *bounds,
            )
            for bounds in buckets
        )
        query_idx, vec_idx, scores = _find_nearest(
            queries, indexed, (scan for scan in scans if len(scan[0])), self.k
        )
        return pa.table(
            {
                "query_id": queries.ids[query_idx],
                "vec_id": indexed.ids[vec_idx],
                "score": scores,
            }
        )

    def search_exhaustively(
        self, batches: Iterator[pa.RecordBatch], sample: pa.RecordBatch
    ) -> Iterator[list]:
        """Yield the sample's exact neighbours in each batch, with their minimum probe ``cost`` across all tables."""
        queries = _Vectors.of(sample, self.dims)
        probes = [table.probes(queries.units) for table in self.tables]
        for query_idx, neighbours, scores in _brute_force_search(
            queries, batches, self.k
        ):
            costs = [
                probe.cost_of(table.keys(neighbours.units), query_idx)
                for table, probe in zip(self.tables, probes)
            ]
            yield [
                queries.ids[query_idx],
                neighbours.ids,
                scores,
                np.min(costs, axis=0),
            ]


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` candidates per query, deduplicating vectors found by multiple tables.

    Spark applies the rank limit within each task before the shuffle.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .dropDuplicates(["query_id", "rank"])
    )


def _calibrate_radius(
    recall: float, search: _LshSearch, vectors: DataFrame, sample: pa.RecordBatch
) -> float:
    exact = map_batches(
        vectors,
        partial(search.search_exhaustively, sample=sample),
        f"{_CANDIDATE_SCHEMA}, cost double",
    )
    costs = _top_k_per_query(exact, search.k).toArrow()["cost"].to_numpy()
    return (
        float(np.quantile(costs, recall, method="higher") if len(costs) else 0.0)
        + _ROUNDING_TOLERANCE
    )


def _salt_skewed_cells(
    entries: DataFrame, counts: DataFrame, max_vectors: int, max_queries: int
) -> DataFrame:
    """Salt the vectors and queries of oversized cells, replicating rows so each pair of salts gets its own ``part``."""
    is_query, row_parts, query_parts = map(
        F.col, ("is_query", "row_parts", "query_parts")
    )
    part_counts = counts.groupBy("cell").agg(
        F.ceil(F.sum(F.when(~is_query, F.col("n"))) / max_vectors).alias("row_parts"),
        F.ceil(F.sum(F.when(is_query, F.col("n"))) / max_queries).alias("query_parts"),
    )
    skewed_cells = checkpoint_to_shared_folder(
        part_counts.filter(F.greatest(row_parts, query_parts) > 1)
    )
    if skewed_cells.isEmpty():
        return entries.withColumn("part", F.lit(0))
    with_part_counts = entries.join(
        broadcast_if_small(skewed_cells), "cell", "left"
    ).fillna(1, ["row_parts", "query_parts"])
    salt = F.pmod(F.xxhash64("id"), F.when(is_query, query_parts).otherwise(row_parts))
    other_salts = F.sequence(
        F.lit(0), F.when(is_query, row_parts).otherwise(query_parts) - 1
    )
    replicated = with_part_counts.withColumn("other", F.explode(other_salts))
    part = F.when(is_query, salt * row_parts + F.col("other")).otherwise(
        F.col("other") * row_parts + salt
    )
    return replicated.select(*entries.columns, part.alias("part"))


def _probe_cells(
    search: _LshSearch,
    vectors: DataFrame,
    queries: DataFrame,
    max_vectors: int,
    max_queries: int,
) -> DataFrame:
    combined = vectors.withColumn("is_query", F.lit(False)).union(
        queries.withColumn("is_query", F.lit(True))
    )
    entries = map_batches(
        combined, search.route, f"cell bigint, {combined.schema.toNullable().toDDL()}"
    )
    counts = map_batches(
        combined, search.count_routed, "cell bigint, is_query boolean, n bigint"
    )
    n_partitions = max(
        shuffle_partitions(vectors.sparkSession),
        len(search.tables) << search.cell_bits >> 1,
    )
    cells = _salt_skewed_cells(entries, counts, max_vectors, max_queries).repartition(
        n_partitions, "cell", "part"
    )
    return _top_k_per_query(
        cells.groupBy("cell", "part").applyInArrow(
            lambda cell: search.search_cell(cell), _CANDIDATE_SCHEMA
        ),
        search.k,
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_float32 = df.schema["embedding"].dataType.simpleString() == "array<float>"
    vector = df["embedding"].cast("array<float>" if is_float32 else "array<double>")
    return deduplicate_by_id(
        df.select(df["vec_id"].cast("bigint").alias("id"), vector.alias("vector")),
        "id",
        "vector",
    )


def _prepare_valid_queries(df: DataFrame) -> DataFrame:
    return _prepare_vectors(df).filter(
        all_finite("vector") & F.exists("vector", lambda x: x != 0)
    )


def _sample_queries(
    queries: DataFrame, size: int, seed: int, from_end: bool = False
) -> pa.Table:
    sort_key = F.xxhash64(F.lit(seed), "id")
    return (
        queries.orderBy(sort_key.desc() if from_end else sort_key)
        .limit(size)
        .toArrow()
        .combine_chunks()
    )


def _get_max_dim_and_count(vectors: DataFrame, queries: DataFrame) -> tuple[int, int]:
    """Return the maximum dimension of any vector or query, and the number of vectors."""
    lengths = (
        vectors.select(F.size("vector"), F.lit(1))
        .union(queries.select(F.size("vector"), F.lit(0)))
        .toDF("dims", "n")
    )
    return tuple(lengths.select(F.max("dims"), F.sum("n")).first())


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    n_tables: int = 4,
    bucket_size: int = 16,
    sample_size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine similarity as ``score``.

    Both inputs have ``vec_id`` and ``embedding`` and may be of any size; other columns are dropped. A query never
    matches its own id, and ties go to the smaller ``vec_id``. The probe radius is calibrated to reach the target
    ``recall`` on a hash-based sample of ``sample_size`` queries. Queries with fewer than ``k`` matches are retried with
    an increasing radius, so they get all other vectors if fewer than ``k`` exist. More tables mean more shuffled data
    but fewer comparisons. Buckets hold between one and two times ``bucket_size`` vectors on average.

    Vectors that are NULL, empty or zero, or have a NULL or non-finite component, are ignored. Shorter vectors are
    zero-padded. Rows without an id are dropped, and for duplicate ids the vector that sorts first is kept. If either
    input has no valid vector, the result is empty.
    """
    if min(k, n_tables, bucket_size, sample_size) < 1 or not 0 <= recall <= 1:
        raise ValueError(
            "k, n_tables, bucket_size and sample_size must be positive, and recall must lie in [0, 1]."
        )
    spark = vectors.sparkSession
    prepared_vectors = _prepare_vectors(vectors)
    pending_queries = _prepare_valid_queries(queries)
    sample = _sample_queries(pending_queries, sample_size, seed)
    results = create_local_dataframe(spark, [], _RANKED_SCHEMA)
    if not len(sample):
        return results

    dims, n_vectors = _get_max_dim_and_count(prepared_vectors, pending_queries)
    cell_capacity = max(CELL_BYTES.of(spark) // (8 * dims), 1)
    key_bits = max((n_vectors // bucket_size).bit_length() - 1, 0)
    target_n_cells = max(
        2 * n_vectors / cell_capacity,
        2 * spark.sparkContext.defaultParallelism / n_tables,
        1,
    )
    rng = np.random.default_rng(seed)
    tables = [HashTable.draw(dims, key_bits, rng) for _ in range(n_tables)]
    search = _LshSearch(
        tables, dims, key_bits, min(math.ceil(math.log2(target_n_cells)), key_bits), k
    )
    search = replace(
        search,
        radius=_calibrate_radius(
            recall, search, prepared_vectors, *sample.to_batches()
        ),
    )
    max_vectors = min(cell_capacity, 2 * (n_vectors >> search.cell_bits) + 1)

    while True:
        logger.info(
            "Probing %d tables of %d buckets up to a cost of %.4f",
            n_tables,
            1 << key_bits,
            search.radius,
        )
        neighbours = materialize_to_storage(
            _probe_cells(
                search, prepared_vectors, pending_queries, max_vectors, cell_capacity
            )
        )
        completed_ids = neighbours.filter(F.col("rank") == k).select("query_id")
        pending_queries = pending_queries.join(
            completed_ids.toDF("id"), "id", "left_anti"
        )
        if search.probes_everything() or pending_queries.isEmpty():
            return results.unionByName(neighbours)
        results = results.unionByName(
            neighbours.join(completed_ids, "query_id", "left_semi")
        )
        search = replace(search, radius=2 * search.radius + dims**-0.5)


def audit_neighbours(
    neighbours: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    sample_size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of ``sample_size`` queries. Recall is the fraction marked ``is_found``.

    The search makes one pass over the vectors without shuffling them. Queries are sampled from the opposite end of the
    hash order that ``nearest_neighbours`` uses for the same ``seed``, so given enough queries, they are disjoint from
    the calibration sample. The other columns and the handling of invalid rows match ``nearest_neighbours``.
    """
    if min(k, sample_size) < 1:
        raise ValueError("k and sample_size must be positive.")
    prepared_vectors = _prepare_vectors(vectors)
    valid_queries = _prepare_valid_queries(queries)
    sample = _sample_queries(valid_queries, sample_size, seed, from_end=True)
    if not len(sample):
        return create_local_dataframe(
            vectors.sparkSession, [], f"{_RANKED_SCHEMA}, is_found boolean"
        )
    dims, _ = _get_max_dim_and_count(prepared_vectors, valid_queries)
    sampled_queries = _Vectors.of(*sample.to_batches(), dims)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for query_idx, nearest, scores in _brute_force_search(
            sampled_queries, batches, k
        ):
            yield [sampled_queries.ids[query_idx], nearest.ids, scores]

    found_pairs = neighbours.select("query_id", "vec_id", F.lit(True).alias("is_found"))
    audited = _top_k_per_query(
        map_batches(prepared_vectors, search, _CANDIDATE_SCHEMA), k
    ).join(found_pairs, ["query_id", "vec_id"], "left")
    return audited.select(
        "query_id", "rank", "vec_id", "score", F.isnotnull("is_found").alias("is_found")
    )
