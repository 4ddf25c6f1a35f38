"""Cross-polytope locality-sensitive hashing (Andoni et al., 2015) for a batch of unit vectors.

Each hash function rotates a vector and returns the nearest signed axis. Three rounds of random sign flips and the fast
Hadamard transform approximate a random rotation in ``d log d`` operations instead of ``d²``. A table's key
concatenates several hashes. The last hash may use only a subset of the axes, so keys can have any number of bits.

A near neighbour that hashes to a different axis most likely hashes to one that is almost as close. The *cost* of a
bucket for a query is the difference between the query's largest coordinate and its coordinate on the bucket's axis,
summed over the hashes. Multiprobe search visits all buckets up to a cost threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_ROUNDS = 3
# With fewer dimensions, there are too few sign patterns to produce distinct rotations.
_MIN_WIDTH = 32


def apply_hadamard_transform(columns: np.ndarray) -> None:
    """Apply the orthonormal Walsh-Hadamard transform to each column in place. Column length must be a power of two."""
    width, n_columns = columns.shape
    for level in range(width.bit_length() - 1):
        low, high = columns.reshape(width >> level + 1, 2, n_columns << level).swapaxes(
            0, 1
        )
        low[:], high[:] = low + high, low - high
    columns *= width**-0.5


class Probes(NamedTuple):
    """Multiprobe costs for ``count`` queries: each hash's ``costs``, shaped (signed axis, query), and its ``bits``."""

    costs: list[np.ndarray]
    bits: tuple[int, ...]
    count: int

    def cost_of(
        self, key: int | np.ndarray, query_indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the cost of bucket ``key`` for each query. An array of keys is paired element-wise with queries."""
        total = np.zeros(self.count)[query_indices]
        for costs, bits in zip(reversed(self.costs), reversed(self.bits)):
            key, axis = divmod(key, 1 << bits)
            total += costs[axis, query_indices]
        return total

    def prefixes_within(
        self, radius: float, prefix_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and key prefixes where some bucket with that prefix costs at most ``radius``."""
        query_indices = np.arange(self.count)
        prefixes = np.zeros(self.count, np.int64)
        prefix_costs = np.zeros(self.count)
        for costs, bits in zip(self.costs, self.bits):
            used_bits = min(bits, prefix_bits)
            prefix_bits -= used_bits
            totals = (
                prefix_costs
                + costs.reshape(1 << used_bits, 1 << bits - used_bits, self.count).min(
                    axis=1
                )[:, query_indices]
            )
            axes, matches = np.nonzero(totals <= radius)
            query_indices = query_indices[matches]
            prefixes = prefixes[matches] << used_bits | axes
            prefix_costs = totals[axes, matches]
        return query_indices, prefixes


class HashTable(NamedTuple):
    """An LSH table: its rotations' random ``signs``, shaped (hash, round, coordinate), and each hash's ``bits``."""

    signs: np.ndarray
    bits: tuple[int, ...]

    @classmethod
    def draw(cls, dims: int, key_bits: int, rng: np.random.Generator) -> "HashTable":
        """Create a random table with ``2 ** key_bits`` buckets for ``dims``-dimensional vectors."""
        width = max(1 << (dims - 1).bit_length(), _MIN_WIDTH)
        bits = tuple(
            min(width.bit_length(), remaining)
            for remaining in range(key_bits, 0, -width.bit_length())
        )
        return cls(rng.choice(np.float32([-1, 1]), (len(bits), _ROUNDS, width)), bits)

    def _rotations(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        for hash_signs, bits in zip(self.signs, self.bits):
            columns = np.zeros((hash_signs.shape[1], len(unit_vectors)), np.float32)
            columns[: unit_vectors.shape[1]] = unit_vectors.T
            for round_signs in hash_signs:
                columns *= round_signs[:, None]
                apply_hadamard_transform(columns)
            yield columns[: 1 << bits - 1]

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each row. A signed axis is encoded as twice its index, plus 1 if negative."""
        keys = np.zeros(len(unit_vectors), np.int64)
        for rotated, bits in zip(self._rotations(unit_vectors), self.bits):
            axes = np.abs(rotated).argmax(axis=0)
            keys = (
                keys << bits
                | axes << 1
                | (rotated[axes, np.arange(len(unit_vectors))] < 0)
            )
        return keys

    def probes(self, unit_vectors: np.ndarray) -> Probes:
        """Compute the probe cost of every signed axis, treating each row as a query."""
        signed_coords = (
            np.stack([rotated, -rotated], axis=1).reshape(
                2 * len(rotated), len(unit_vectors)
            )
            for rotated in self._rotations(unit_vectors)
        )
        return Probes(
            [coords.max(axis=0) - coords for coords in signed_coords],
            self.bits,
            len(unit_vectors),
        )
