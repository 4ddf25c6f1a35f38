"""Count hashed text fragments across a corpus to find the positions of duplicates.

There are about as many fragments as words, so one row per fragment would shuffle several times the corpus size. They
are shuffled in packed blocks instead, at about ten bytes per fragment. Each task pre-aggregates its fragments and emits
a key once per text chunk, so a fragment that appears in a large share of the documents does not skew one bucket.

The bucket count grows with the corpus, but no task writes to more than ``FAN_OUT`` buckets, or its blocks would shrink
to a few fragments each. Above that limit it writes to bucket groups, whose tasks merge and repartition the blocks.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby, pairwise, tee
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.limits import Limit
from tidecast.llm.corpus import map_batches
from tidecast.llm.texts import (
    SPANS_TYPE,
    iter_chunks,
    merge_ranges,
    run_starts,
    mix64,
    build_span_lists,
)

# Maximum number of blocks a task splits its fragments into at a time (at least 2). Does not affect results.
FAN_OUT = Limit("spark.tidecast.repeatFanOut", 256)

_PASSTHROUGH_BYTES = 16 << 20
# A block of fragments being shuffled to a ``bucket``. Blocks still to be counted have ``keys`` and include a count in
# ``columns``. ``targets`` holds the final buckets, as offsets within the bucket group, if another shuffle is needed.
_BLOCK_SCHEMA = "bucket int, keys binary, columns binary, targets binary"


class Occurrences(NamedTuple):
    """Text fragments and their positions (``places``) in documents. Equal fragments share ``keys`` and ``routes``.

    The route is the partitioning hash that selects a fragment's bucket, and the key identifies it within that bucket.
    """

    keys: np.ndarray
    routes: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray


def aggregate_to_first_occurrence(
    keys: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    counts: np.ndarray | None = None,
) -> np.ndarray:
    """Assign each key's total count to its first occurrence, and 0 to all later occurrences."""
    totals = np.ones(len(keys), np.int64) if counts is None else counts.copy()
    order = np.argsort(keys)
    is_run_start = run_starts(keys[order])
    dup_indices = order[~(is_run_start & np.roll(is_run_start, -1))]
    dup_indices = dup_indices[
        np.lexsort((positions[dup_indices], doc_ids[dup_indices], keys[dup_indices]))
    ]
    group_starts = np.flatnonzero(run_starts(keys[dup_indices]))
    sums = np.add.reduceat(totals[dup_indices], group_starts)
    totals[dup_indices] = 0
    totals[dup_indices[group_starts]] = sums
    return totals


def _compress_columns(*columns: np.ndarray) -> bytes:
    """Compress columns of slowly changing integers with delta encoding, byte shuffling and Zstandard."""
    deltas = np.diff(np.array(columns, "<i8"), prepend=0)
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _decompress_columns(blocks: Iterable[bytes], n_columns: int) -> np.ndarray:
    columns = [np.empty((n_columns, 0), np.int64)]
    for block in blocks:
        byte_planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(
            8, -1
        )
        columns.append(
            np.stack(list(byte_planes), axis=1)
            .view("<i8")
            .reshape(n_columns, -1)
            .cumsum(axis=1)
        )
    return np.concatenate(columns, axis=1)


class _Router(NamedTuple):
    """Partitions fragments into groups of ``span`` consecutive buckets."""

    buckets: int
    fan_out: int
    span: int = 1

    @classmethod
    def first(cls, df: DataFrame, n_buckets: int) -> "_Router":
        fan_out = max(FAN_OUT.of(df.sparkSession), 2)
        span = 1
        while span * fan_out < n_buckets:
            span *= fan_out
        return cls(n_buckets, fan_out, span)

    def bucket_of(self, routes: np.ndarray) -> np.ndarray:
        return ((routes >> np.uint64(32)) % np.uint64(self.buckets)).astype(np.int64)

    def deal(
        self, targets: np.ndarray, keys: np.ndarray | None, *columns: np.ndarray
    ) -> Iterator[tuple]:
        """Yield a ``_BLOCK_SCHEMA`` row per non-empty group. A content hash picks which of its tasks relays the row."""
        groups = (targets // self.span).astype(
            np.min_scalar_type(self.buckets // self.span)
        )
        order = np.argsort(groups, kind="stable")
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(groups[order])), len(order)]
        ):
            indices, first_bucket = (
                order[start:stop],
                int(groups[order[start]]) * self.span,
            )
            compressed = _compress_columns(*(column[indices] for column in columns))
            bucket = first_bucket + zlib.crc32(compressed) % min(
                self.span, self.buckets - first_bucket
            )
            offsets = (targets[indices] - first_bucket).astype(
                np.min_scalar_type(self.span - 1)
            ).tobytes() * (self.span > 1)
            yield bucket, (
                None if keys is None else keys[indices].tobytes()
            ), compressed, offsets

    def _relay(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        next_router = self._replace(span=self.span // self.fan_out)
        blocks, blocks_for_sizing = tee(
            block for batch in batches for block in batch.to_pylist()
        )
        cumulative_bytes = accumulate(
            len(block["columns"]) + len(block["keys"] or b"")
            for block in blocks_for_sizing
        )
        for _, chunk in groupby(
            zip(blocks, cumulative_bytes), lambda entry: entry[1] // _PASSTHROUGH_BYTES
        ):
            for subset in filter(
                None, _split_keyed_blocks([block for block, _ in chunk])
            ):
                offsets = np.frombuffer(
                    b"".join(block["targets"] for block in subset),
                    np.min_scalar_type(self.span - 1),
                )
                targets = (
                    offsets.astype(np.int64)
                    + subset[0]["bucket"] // self.span * self.span
                )
                yield list(
                    zip(
                        *next_router.deal(
                            targets,
                            *_decode_blocks(subset, subset[0]["keys"] is not None),
                        )
                    )
                )

    def deliver(self, blocks_df: DataFrame) -> DataFrame:
        """Shuffle the fragments in ``blocks_df`` to the partitions of their final buckets."""
        shuffled_df = blocks_df.repartitionById(self.buckets, "bucket")
        if self.span == 1:
            return shuffled_df
        return self._replace(span=self.span // self.fan_out).deliver(
            map_batches(shuffled_df, self._relay, _BLOCK_SCHEMA)
        )


def _split_keyed_blocks(blocks: list[dict]) -> list[list[dict]]:
    """Split blocks into those with keys and those without."""
    return [
        [block for block in blocks if (block["keys"] is not None) == has_keys]
        for has_keys in (True, False)
    ]


def _decode_blocks(blocks: list[dict], has_keys: bool) -> tuple[np.ndarray | None, ...]:
    """Return the decoded keys and columns. The keys are popped from the blocks to free memory."""
    keys = (
        np.frombuffer(b"".join(block.pop("keys") for block in blocks), np.uint64)
        if has_keys
        else None
    )
    return keys, *_decompress_columns(
        (block["columns"] for block in blocks), 2 + has_keys
    )


def _pre_aggregate(
    batches: Iterator[pa.RecordBatch],
    find: Callable[[pa.RecordBatch], Occurrences],
    router: _Router,
) -> Iterator[list]:
    """Count keys within each chunk. Duplicates already found there need no key and are partitioned by document."""
    for keys, routes, doc_ids, positions in map(find, iter_chunks(batches)):
        counts = aggregate_to_first_occurrence(keys, doc_ids, positions)
        is_first, is_duplicate = counts > 0, counts == 0
        rows = [
            *router.deal(
                router.bucket_of(routes[is_first]),
                keys[is_first],
                doc_ids[is_first],
                positions[is_first],
                counts[is_first],
            ),
            *router.deal(
                router.bucket_of(mix64(doc_ids[is_duplicate])),
                None,
                doc_ids[is_duplicate],
                positions[is_duplicate],
            ),
        ]
        if rows:
            yield list(zip(*rows))


def _count(
    batches: Iterator[pa.RecordBatch],
    router: _Router,
    with_first: bool,
    crowd: int | None,
) -> Iterator[list]:
    keyed_blocks, duplicate_blocks = _split_keyed_blocks(
        [block for batch in batches for block in batch.to_pylist()]
    )
    keys, *columns = _decode_blocks(keyed_blocks, has_keys=True)
    totals = aggregate_to_first_occurrence(keys, *columns)
    duplicates = [
        column[totals != 1 if with_first else totals == 0] for column in columns[:2]
    ]
    doc_ids, positions = np.concatenate(
        [duplicates, _decode_blocks(duplicate_blocks, has_keys=False)[1:]], axis=1
    )
    rows = [
        (*block, None)
        for block in router.deal(
            router.bucket_of(mix64(doc_ids)), None, doc_ids, positions
        )
    ]
    if crowd is not None:
        rows += [
            (None, None, None, None, key)
            for key in keys[totals > crowd].view(np.int64).tolist()
        ]
    if rows:
        yield list(zip(*rows))


def _merge_spans(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[list]:
    doc_ids, positions = _decompress_columns(
        (block for batch in batches for block in batch["columns"].to_pylist()), 2
    )
    doc_ids, starts, stops = merge_ranges(doc_ids, positions, positions + width)
    unique_doc_ids, row_indices = np.unique(doc_ids, return_inverse=True)
    yield [
        unique_doc_ids,
        build_span_lists(row_indices, starts, stops, len(unique_doc_ids)),
    ]


def count_occurrences(
    texts_df: DataFrame,
    find: Callable[[pa.RecordBatch], Occurrences],
    n_buckets: int,
    with_first: bool = False,
    crowd: int | None = None,
) -> DataFrame:
    """Count the fragments that ``find`` extracts from ``texts_df``, using one task per bucket.

    The result is the input to ``repeated_spans`` and ``get_hot_keys``. An occurrence is a duplicate if its key also
    occurs earlier (by ``doc_id``, then position) or, if ``with_first`` is set, anywhere else. A key is hot if it occurs
    more than ``crowd`` times.
    """
    router = _Router.first(texts_df, n_buckets)
    blocks_df = map_batches(
        texts_df, partial(_pre_aggregate, find=find, router=router), _BLOCK_SCHEMA
    )
    count_bucket = partial(_count, router=router, with_first=with_first, crowd=crowd)
    return map_batches(
        router.deliver(blocks_df), count_bucket, f"{_BLOCK_SCHEMA}, crowded bigint"
    )


def repeated_spans(counted_df: DataFrame, n_buckets: int, width: int) -> DataFrame:
    """Return the merged ``spans`` for each ``doc_id`` with duplicates, where a duplicate covers ``width`` positions."""
    by_document_df = _Router.first(counted_df, n_buckets).deliver(
        counted_df.filter(F.isnotnull("columns"))
    )
    return map_batches(
        by_document_df,
        partial(_merge_spans, width=width),
        f"doc_id bigint, spans {SPANS_TYPE}",
    )


def get_hot_keys(counted_df: DataFrame) -> DataFrame:
    """Return each hot ``key`` found by ``count_occurrences``."""
    return counted_df.filter(F.isnotnull("crowded")).select(
        F.col("crowded").alias("key")
    )
