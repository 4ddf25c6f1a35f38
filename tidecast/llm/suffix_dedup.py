"""Deduplicate byte substrings using suffix arrays and longest previous factors.

The longest previous factor of a position is the longest substring starting there that also starts earlier. In a
suffix array it is found at the nearest entry on either side with a smaller position (Crochemore and Ilie, 2008).

The full suffix array is too large for one task, so it is built in independent partitions. A suffix's *anchor* is its
minimizer: the n-gram with the smallest hash in its first ``min_length`` bytes. Suffixes with a common prefix of that
length have the same anchor, and only those need to be co-located. Consecutive suffixes with the same anchor are
shuffled together as one *segment* of text.

1. Count the anchors. A segment whose anchor occurs only once contains no duplicates and is not shuffled.
2. Sort the remaining segments by anchor and position. Segments with a hot anchor are first split into individual
   suffixes, which are partitioned by their own prefixes.
3. In each task, concatenate the segments, sort their suffixes and compute the longest previous factors.

Hashes only determine where bytes are compared, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.limits import Limit
from tidecast.llm import texts
from tidecast.llm.corpus import Corpus, map_batches, map_texts, materialize_to_storage
from tidecast.llm.repeats import (
    Occurrences,
    count_occurrences,
    get_hot_keys,
    repeated_spans,
    aggregate_to_first_occurrence,
)
from tidecast.operators.skew import broadcast_if_small

# Skew threshold: anchors with more segments have their suffixes spread across all tasks. Does not affect results.
ANCHOR_SEGMENTS = Limit("spark.tidecast.maxAnchorSegments", 30_000)

_TEXT_BYTES_PER_TASK = 24 << 20
_SUFFIXES_PER_SORT = 1 << 13
_SEGMENTS_PER_BATCH = 1 << 16
# Anchors are selected one slice at a time, with each n-gram's offset in the slice packed into its hash's low bits.
_SLICE_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class _Segments(NamedTuple):
    """Runs of suffixes that share an anchor, as ``[starts, stops)`` offsets into a chunk's concatenated texts."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray


def _hash_ngrams(data: bytes, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` bytes, starting from machine words and doubling the covered length."""
    covered = min(size, 8)
    hashes = np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,)) << np.uint64(
        64 - 8 * covered
    )
    while covered < size:
        step = min(covered, size - covered)
        hashes = texts.mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return texts.mix64(hashes[: len(data) - size + 1])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_segments(data: bytes, offsets: np.ndarray, min_length: int) -> _Segments:
    ngram_size = max(1, min(32, min_length // 3))
    n_suffixes = len(data) - min_length + 1
    slice_runs = [np.empty((3, 0), np.int64)]
    for slice_start in range(0, n_suffixes, _SLICE_SIZE):
        hashes = _hash_ngrams(
            data[slice_start : slice_start + _SLICE_SIZE + min_length - 1], ngram_size
        )
        minimizers = _sliding_minimum(
            hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
            min_length - ngram_size + 1,
        )
        starts = np.flatnonzero(texts.run_starts(minimizers))
        positions = (minimizers[starts] & _POSITION_MASK).view(np.int64)
        slice_runs.append(
            np.array(
                [
                    slice_start + starts,
                    slice_start + positions,
                    hashes[positions].view(np.int64),
                ]
            )
        )
    runs = np.concatenate(slice_runs, axis=1)
    starts, _, anchors = runs[:, texts.run_starts(runs[1])]
    stops = np.append(starts, n_suffixes)[1:]
    # A run is too short to contain full-length suffixes from two texts, so its last suffix identifies its row.
    rows = np.searchsorted(offsets, stops - 1, side="right") - 1
    starts, stops = np.maximum(starts, offsets[rows]), np.minimum(
        stops, offsets[rows + 1] - min_length + 1
    )
    return _Segments(
        *(column[starts < stops] for column in (rows, starts, stops, anchors))
    )


def _anchor_occurrences(chunk: pa.RecordBatch, min_length: int) -> Occurrences:
    """Return each segment's anchor, using the segment's index within its document as the position."""
    rows, _, _, anchors = _find_segments(*texts.concat_bytes(chunk["text"]), min_length)
    _, segment_indices = texts.enumerate_group_members(np.bincount(rows))
    return Occurrences(
        anchors.view(np.uint64),
        texts.mix64(anchors),
        chunk["doc_id"].to_numpy()[rows],
        segment_indices,
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[list]:
    """Yield the segments whose indices fall within ``spans``.

    Only the first of a batch's identical segments needs to be sorted. The rest are emitted as ranges with NULL
    content, so a heavily duplicated segment's content is shuffled only once per batch.
    """
    for chunk in texts.iter_chunks(batches):
        data, offsets = texts.concat_bytes(chunk["text"])
        segments = _find_segments(data, offsets, min_length)
        span_rows, span_starts, span_stops = texts.flatten_spans(chunk["spans"])
        span_indices, offsets_in_span = texts.enumerate_group_members(
            span_stops - span_starts
        )
        indices = (np.searchsorted(segments.rows, span_rows) + span_starts)[
            span_indices
        ] + offsets_in_span
        for begin in range(0, len(indices), _SEGMENTS_PER_BATCH):
            rows, starts, stops, anchors = (
                column[indices[begin : begin + _SEGMENTS_PER_BATCH]]
                for column in segments
            )
            stops = stops + min_length - 1
            content = pa.array(
                [
                    data[start:stop]
                    for start, stop in zip(starts.tolist(), stops.tolist())
                ],
                pa.binary(),
            )
            doc_ids, starts, stops = (
                chunk["doc_id"].to_numpy()[rows],
                starts - offsets[rows],
                stops - offsets[rows],
            )
            is_first = (
                aggregate_to_first_occurrence(
                    content.dictionary_encode().indices.to_numpy(), doc_ids, starts
                )
                > 0
            )
            yield [
                anchors[is_first],
                doc_ids[is_first],
                starts[is_first],
                stops[is_first],
                content.filter(is_first),
            ]
            doc_ids, starts, stops = texts.merge_ranges(
                doc_ids[~is_first], starts[~is_first], stops[~is_first]
            )
            yield [doc_ids, doc_ids, starts, stops, pa.nulls(len(doc_ids), pa.binary())]


def _split_skewed_segments(
    segments: DataFrame, hot_keys: DataFrame, min_length: int
) -> DataFrame:
    """Split segments with hot anchors into individual suffixes, each keyed by the hash of its own prefix."""
    flagged = segments.join(
        broadcast_if_small(hot_keys.withColumn("crowded", F.lit(True))), "key", "left"
    )
    shifts = F.when(
        F.col("crowded"), F.sequence(F.lit(0), F.length("content") - min_length)
    )
    shift = F.col("shift")
    suffix = F.substring("content", shift + 1, min_length)
    return flagged.withColumn("shift", F.explode_outer(shifts)).select(
        F.when(shift.isNull(), F.col("key")).otherwise(F.xxhash64(suffix)).alias("key"),
        "doc_id",
        F.coalesce(F.col("start") + shift, "start").alias("start"),
        F.coalesce(F.col("start") + shift + min_length, "stop").alias("stop"),
        F.coalesce(suffix, "content").alias("content"),
    )


def _lcp_with_previous_smaller(
    positions: np.ndarray, adjacent_lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix array entry's LCP with the nearest preceding entry that has a smaller text position.

    ``adjacent_lcp`` holds the longest common prefix (LCP) lengths of adjacent entries. The search uses vectorised
    pointer jumping, and an entry stops with a result of 0 once its LCP drops below ``min_length``.
    """
    pointers = np.arange(len(positions)) - 1
    lcp = np.concatenate([[0], adjacent_lcp])
    active = np.flatnonzero(lcp >= min_length)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        lcp[active], pointers[active] = (
            np.minimum(lcp[active], lcp[skipped]),
            pointers[skipped],
        )
        active = active[lcp[active] >= min_length]
    return np.where(lcp >= min_length, lcp, 0)


def longest_previous_factors(suffixes: np.ndarray, min_length: int = 1) -> np.ndarray:
    """Return each suffix's longest common prefix length with any earlier suffix, or 0 if below ``min_length``.

    ``suffixes`` has one row of leading bytes per suffix, in text order.
    """
    n, depth = suffixes.shape
    as_strings = pa.Array.from_buffers(
        pa.binary(depth), n, [None, pa.py_buffer(np.ascontiguousarray(suffixes))]
    )
    suffix_array = pc.sort_indices(as_strings).to_numpy().view(np.int64)
    sorted_suffixes = suffixes.take(suffix_array, axis=0)
    mismatches = sorted_suffixes[1:] != sorted_suffixes[:-1]
    lcp = mismatches.argmax(axis=1)
    lcp[(lcp == 0) & ~mismatches[:, 0]] = depth
    previous_smaller = _lcp_with_previous_smaller(suffix_array, lcp, min_length)
    next_smaller = _lcp_with_previous_smaller(
        suffix_array[::-1], lcp[::-1], min_length
    )[::-1]
    factors = np.empty(n, np.int64)
    factors[suffix_array] = np.maximum(previous_smaller, next_smaller)
    return factors


def _flag_repeated_suffixes(
    content: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each suffix's segment index and offset, and whether its first ``min_length`` bytes occur earlier."""
    data, offsets = texts.concat_bytes(content)
    depth = int(np.diff(offsets).max())
    segments, shifts = texts.enumerate_group_members(np.diff(offsets) - min_length + 1)
    positions = offsets[segments] + shifts
    suffixes = sliding_window_view(np.frombuffer(data + bytes(depth), np.uint8), depth)
    # Bucket by prefix so that each sort fits in the CPU cache.
    n_buckets = len(positions) // _SUFFIXES_PER_SORT + 1
    buckets = (
        _hash_ngrams(data, min(8, min_length))[positions] % np.uint64(n_buckets)
    ).astype(np.uint16)
    repeated = np.zeros(len(positions), bool)
    for indices in np.split(
        np.argsort(buckets, kind="stable"), np.cumsum(np.bincount(buckets))
    ):
        if len(indices) > 1:
            repeated[indices] = (
                longest_previous_factors(suffixes[positions[indices]], min_length) > 0
            )
    return segments, shifts, repeated


def _find_repeated_ranges(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[list]:
    """Yield the byte ranges that duplicate earlier ones, given segments sorted by key and position.

    A key can span chunks, so the last key's segments are carried over if they contain any first occurrence.
    """
    carryover = []
    for chunk in texts.iter_chunks(batches, "content"):
        yield chunk.filter(chunk["content"].is_null()).select(
            ["doc_id", "start", "stop"]
        ).columns
        rows = pa.concat_batches(
            [*carryover, chunk.filter(chunk["content"].is_valid())]
        )
        if not rows.num_rows:
            continue
        segments, shifts, repeated = _flag_repeated_suffixes(
            rows["content"], min_length
        )
        is_boundary = texts.run_starts(repeated) | (shifts == 0)
        is_start = repeated & is_boundary
        is_end = repeated & np.roll(is_boundary, -1)
        offsets = rows["start"].to_numpy()[segments[is_start]]
        yield [
            rows["doc_id"].take(segments[is_start]),
            offsets + shifts[is_start],
            offsets + shifts[is_end] + min_length,
        ]
        keys = rows["key"].to_numpy()
        carryover = [
            rows.filter(
                (keys == keys[-1])
                & (np.bincount(segments[~repeated], minlength=len(keys)) > 0)
            )
        ]


def _remove_ranges(chunk: pa.RecordBatch) -> list:
    data, offsets = texts.concat_bytes(chunk["text"])
    rows, starts, stops = texts.merge_ranges(*texts.flatten_spans(chunk["spans"]))
    kept_bytes = texts.remove_byte_ranges(
        data, offsets, offsets[rows] + starts, offsets[rows] + stops
    )
    return [
        chunk["doc_id"],
        kept_bytes,
        texts.build_span_lists(rows, starts, stops, chunk.num_rows),
        np.diff(offsets),
    ]


def remove_repeated_bytes(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove every sequence of ``min_length`` UTF-8 bytes that also occurs earlier in the corpus.

    "Earlier" means a smaller ``doc_id`` or a smaller start offset in the same text, including overlapping matches.
    Matches never cross document boundaries and are found in the original input, so the first occurrence is kept.
    Returns one row per document with ``doc_id``, the ``kept`` bytes, the maximal removed ``spans``, the input size
    ``n_bytes``, and the kept bytes decoded as ``text``, with partially removed characters replaced by U+FFFD.

    NULL texts become empty, and texts shorter than ``min_length`` are unchanged. Texts are never truncated.
    Missing and duplicate ids are handled as in ``deduplicate_by_id``.
    Other columns are dropped, and empty input produces empty output.
    """
    if not 1 <= min_length <= _SLICE_SIZE:
        raise ValueError(f"min_length must lie between 1 and {_SLICE_SIZE}.")
    corpus = Corpus.by_id(docs.select(docs["doc_id"].cast("bigint"), "text"))
    n_tasks = corpus.tasks(_TEXT_BYTES_PER_TASK)

    find_anchors = partial(_anchor_occurrences, min_length=min_length)
    skew_threshold = ANCHOR_SEGMENTS.of(docs.sparkSession)
    anchors = materialize_to_storage(
        count_occurrences(
            corpus.rows, find_anchors, n_tasks, with_first=True, crowd=skew_threshold
        )
    )
    segments = map_batches(
        corpus.rows.join(
            repeated_spans(anchors, n_tasks, width=1).hint("shuffle_hash"), "doc_id"
        ),
        partial(_extract_segments, min_length=min_length),
        "key bigint, doc_id bigint, start int, stop int, content binary",
    )
    partitioned = _split_skewed_segments(
        segments, get_hot_keys(anchors), min_length
    ).repartition(n_tasks, "key")
    ranges = map_batches(
        partitioned.sortWithinPartitions("key", "doc_id", "start"),
        partial(_find_repeated_ranges, min_length=min_length),
        "doc_id bigint, start int, stop int",
    )
    spans_by_doc = ranges.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )
    with_spans = corpus.rows.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left")
    cleaned = map_texts(
        with_spans,
        _remove_ranges,
        f"doc_id bigint, kept binary, spans {texts.SPANS_TYPE}, n_bytes bigint",
    )
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
