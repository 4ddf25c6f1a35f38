"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved states (Giesen, 2014).

Symbol ``i`` of a block is assigned to state ``i mod n_lanes``, so one array operation advances all lanes by a symbol.
States are 64 bits wide and renormalise by emitting 32-bit words to a stream shared by all lanes.
"""

from functools import cached_property

import numpy as np

_STATE_LOWER_BOUND = np.uint64(1 << 31)
_WORD_BITS = np.uint64(32)
_MIN_PRECISION = 20
# Each lane adds eight bytes of overhead, so give it enough symbols to make that negligible.
_SYMBOLS_PER_LANE = 512
_MAX_LANES = 4096


class FrequencyTable:
    """Symbol frequencies that sum to a power of two. A symbol with frequency 0 cannot be encoded."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        total = int(self.frequencies.sum())
        if total.bit_count() != 1 or total > _STATE_LOWER_BOUND:
            raise ValueError("Frequencies must sum to a power of two of at most 2^31.")
        self.precision = np.uint64(total.bit_length() - 1)
        self.starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalise counts, giving every observed symbol a nonzero frequency. At least one count must be positive."""
        is_observed = counts > 0
        total = 1 << max(_MIN_PRECISION, int(is_observed.sum()).bit_length() + 4)
        frequencies = is_observed + (
            counts / counts.sum() * (total - is_observed.sum())
        ).astype(np.int64)
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def _symbol_at(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the final lane states and the 32-bit word stream. Encoding runs in reverse so decoding runs forward."""
        n_lanes = min(len(symbols) // _SYMBOLS_PER_LANE + 1, _MAX_LANES)
        states = np.full(n_lanes, _STATE_LOWER_BOUND)
        emitted_words = [np.empty(0, np.uint32)]
        for offset in reversed(range(0, len(symbols), n_lanes)):
            lane_symbols = symbols[offset : offset + n_lanes].astype(np.intp)
            frequencies = self.frequencies[lane_symbols]
            active_states = states[: len(lane_symbols)]
            if not frequencies.all():
                raise ValueError("A symbol is missing from the frequency table.")
            overflow_lanes = np.flatnonzero(
                active_states >> (np.uint64(63) - self.precision) >= frequencies
            )
            emitted_words.append(active_states[overflow_lanes].astype(np.uint32))
            active_states[overflow_lanes] >>= _WORD_BITS
            quotients, remainders = np.divmod(active_states, frequencies)
            active_states[:] = (
                (quotients << self.precision) + remainders + self.starts[lane_symbols]
            )
        return states, np.concatenate(emitted_words[::-1])

    def decode(
        self, states: np.ndarray, words: np.ndarray, n_symbols: int
    ) -> np.ndarray:
        """Decode ``n_symbols`` symbols from the states and words returned by ``encode``."""
        states = states.copy()
        symbols = np.empty(n_symbols, "<u4")
        position = 0
        for offset in range(0, n_symbols, len(states)):
            active_states = states[: n_symbols - offset]
            slots = active_states & ((np.uint64(1) << self.precision) - np.uint64(1))
            lane_symbols = symbols[offset : offset + len(active_states)] = (
                self._symbol_at[slots.view(np.int64)].astype(np.intp)
            )
            active_states[:] = (
                self.frequencies[lane_symbols] * (active_states >> self.precision)
                + slots
                - self.starts[lane_symbols]
            )
            underflow_lanes = np.flatnonzero(active_states < _STATE_LOWER_BOUND)
            active_states[underflow_lanes] = (
                active_states[underflow_lanes] << _WORD_BITS
                | words[position : position + len(underflow_lanes)]
            )
            position += len(underflow_lanes)
        if position != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError("The stream was not coded with this frequency table.")
        return symbols
