"""Vectorised text operations on a single Arrow batch: word splitting, hashing and range merging."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
SPANS_TYPE = "array<struct<start: int, stop: int>>"

# The rolling hash base must be odd so that it is invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_WORDS_PER_BATCH = 1 << 15


def slice_by_weight(weights: np.ndarray, size: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total weight, excluding the last item, is less than ``size``."""
    group_ids = offsets_of(weights)[:-1] // size
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_starts(group_ids)).tolist(), len(weights)]
        )
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``size`` bytes in ``column``, to bound memory usage."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_weight(byte_lengths(batch[column]), size)
        )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for NULL."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def concat_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the total length."""
    return b"".join(
        texts.cast(pa.binary()).drop_null().to_numpy(zero_copy_only=False)
    ), offsets_of(byte_lengths(texts))


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each item, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def enumerate_group_members(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each member's group index and position within that group."""
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return group_ids, np.arange(len(group_ids)) - offsets_of(group_sizes)[group_ids]


def merge_ranges(
    keys: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges per key, and return the sorted keys, starts and stops."""
    order = np.lexsort((starts, keys))
    keys = keys[order]
    starts = starts[order]
    stops = stops[order]
    # Offset each key's ranges past the previous key's so that one running maximum works for all keys.
    key_offsets = np.cumsum(run_starts(keys)) << 32
    max_stops = np.maximum.accumulate(key_offsets + stops)
    is_new_range = key_offsets + starts > np.concatenate([[0], max_stops])[:-1]
    return (
        keys[is_new_range],
        starts[is_new_range],
        (max_stops - key_offsets)[np.roll(is_new_range, -1)],
    )


def build_span_lists(
    row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray, n_rows: int
) -> pa.Array:
    """Build a ``SPANS_TYPE`` column from ranges sorted by row index."""
    spans = pa.StructArray.from_arrays(
        [pa.array(starts, pa.int32()), pa.array(stops, pa.int32())], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)), spans
    )


def flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a ``SPANS_TYPE`` column into row indices, starts and stops."""
    row_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, stops = (field.to_numpy() for field in spans.flatten().flatten())
    return row_indices, starts, stops


def remove_byte_ranges(
    data: bytes, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Remove sorted byte ranges from the texts concatenated in ``data``. Ranges must not cross text boundaries."""
    retained = b"".join(
        data[start:stop]
        for start, stop in zip([0, *stops.tolist()], [*starts.tolist(), len(data)])
    )
    new_offsets = offsets - offsets_of(stops - starts)[np.searchsorted(starts, offsets)]
    buffers = [None, pa.py_buffer(new_offsets.astype(np.int32)), pa.py_buffer(retained)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that maps similar inputs to dissimilar outputs."""
    mixed = values.view(np.uint64) * np.uint64(_HASH_BASE)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute the Rabin-Karp hash modulo 2^64 of each window of ``width`` symbols. Symbols must be well mixed."""
    n_windows = max(0, len(symbols) - width + 1)
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(
        symbols * np.full(len(symbols), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(
        n_windows, pow(_HASH_BASE, -1, 1 << 64), np.uint64
    ).cumprod()
    return (prefix_sums[width:] - prefix_sums[:n_windows]) * inverse_powers


class Words(NamedTuple):
    """The flattened words of multiple texts: text ``i`` has ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        is_nonempty = byte_lengths(parts.values) > 0
        return cls(
            parts.values.filter(is_nonempty),
            offsets_of(is_nonempty)[parts.offsets.to_numpy()],
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position within that text of each sliding window of ``width`` words."""
        return enumerate_group_members(np.maximum(np.diff(self.offsets) - width + 1, 0))

    def with_final_marks_apart(self) -> "Words":
        """Split a trailing full stop or comma after an ASCII letter into its own word, greatly reducing cardinality."""
        bounds = offsets_of(byte_lengths(self.values))
        buffer = pa.concat_arrays([self.values]).buffers()[2]
        last, prev = (
            np.frombuffer(buffer, np.uint8)[bounds[1:] - distance]
            for distance in (1, 2)
        )
        is_split = (
            (np.diff(bounds) > 1)
            & ((last == ord(".")) | (last == ord(",")))
            & ((prev | 0x20) - ord("a") < 26)
        )
        bounds = np.insert(
            bounds, np.flatnonzero(is_split) + 1, bounds[1:][is_split] - 1
        ).astype(np.int32)
        values = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), buffer
        )
        return Words(values, self.offsets + offsets_of(is_split)[self.offsets])

    def lists(self) -> pa.Array:
        """Return one list of words per text."""
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(self.lists(), " ")


class CachedWordMapper:
    """Maps each word to a list of values, calling ``map_fn`` only on cache misses.

    Words repeat often, so caching amortises an expensive per-word operation. The cache holds the first ``capacity``
    distinct words and never evicts, since frequent words tend to appear early.
    """

    def __init__(self, map_fn: Callable[[pa.Array], Words], capacity: int):
        self._translate = map_fn
        self._capacity = capacity
        self._places: dict[bytes, int] = {}
        self._results = map_fn(pa.array([], pa.string())).lists()

    def __call__(self, words: Words) -> Words:
        encoded = words.values.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        result_indices = np.fromiter(
            map(self._places.get, distinct, repeat(-1)), np.int32, len(distinct)
        )
        cache_misses = np.flatnonzero(result_indices < 0)
        result_indices[cache_misses] = len(self._results) + np.arange(len(cache_misses))
        miss_batches = np.split(
            cache_misses, range(_WORDS_PER_BATCH, len(cache_misses), _WORDS_PER_BATCH)
        )
        new_results = (
            self._translate(encoded.dictionary.take(batch)).lists()
            for batch in miss_batches
        )
        results = pa.concat_arrays([self._results, *new_results])
        self._places.update(
            zip(distinct[cache_misses], range(len(self._results), self._capacity))
        )
        self._results = results[: self._capacity]
        mapped = results.take(result_indices).take(encoded.indices)
        return Words(
            mapped.values, mapped.offsets.to_numpy()[words.offsets].astype(np.int64)
        )
