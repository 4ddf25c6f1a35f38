"""Align two tokenizations of the same texts by galloping intersection of their end offsets (Demaine et al., 2000).

For each text, the shorter list of end offsets is the probe side. Each of its offsets is located in the longer list by
exponential search from the previous result, followed by binary search. An offset present in both lists ends a group,
and the ranks of two consecutive offsets bound the tokens that overlap the probe token between them. The search is
vectorized across all texts in a batch, and long texts are split into lanes that are searched simultaneously.
"""

from typing import NamedTuple

import numpy as np

from tidecast.llm.texts import enumerate_group_members

_LANE_LENGTH = 64


def galloping_search(
    values: np.ndarray, low: np.ndarray, last: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the first index from ``low`` with a value >= each target. Requires ``values[last] >= targets``."""
    low, high = low.copy(), low.copy()
    galloping = np.flatnonzero(values[high] < targets)
    stride = 1
    while len(galloping):
        low[galloping] = high[galloping] + 1
        high[galloping] = np.minimum(high[galloping] + stride, last[galloping])
        galloping = galloping[values[high[galloping]] < targets[galloping]]
        stride = 2 * stride
    bisecting = np.flatnonzero(low < high)
    while len(bisecting):
        middle = (low[bisecting] + high[bisecting]) >> 1
        below_target = values[middle] < targets[bisecting]
        low[bisecting[below_target]] = middle[below_target] + 1
        high[bisecting[~below_target]] = middle[~below_target]
        bisecting = bisecting[low[bisecting] < high[bisecting]]
    return low


class TokenOverlaps(NamedTuple):
    """Overlapping token pairs. Tokens are indexed across all texts, with side A before side B.

    ``closes`` marks the last token of each side in every group. Link ``i`` connects tokens ``a[i]`` and ``b[i]``, and
    the links of text ``t`` are in the range ``link_offsets[t]:link_offsets[t + 1]``.
    """

    closes: np.ndarray
    a: np.ndarray
    b: np.ndarray
    link_offsets: np.ndarray


def find_token_overlaps(ends: np.ndarray, counts: np.ndarray) -> TokenOverlaps:
    """Align texts with ``counts[side, text]`` tokens. Per text, both sides' ``ends`` must ascend to the same offset."""
    text_idx = np.arange(counts.shape[1])
    starts = (np.cumsum(counts) - counts.ravel()).reshape(counts.shape)
    probe_side = counts.argmin(axis=0)
    n_probes = counts[probe_side, text_idx]
    probe_offsets = np.concatenate([[0], np.cumsum(n_probes)])
    probes = np.arange(probe_offsets[-1]) + np.repeat(
        starts[probe_side, text_idx] - probe_offsets[:-1], n_probes
    )
    first = starts[1 - probe_side, text_idx]
    last = (starts + counts - 1)[1 - probe_side, text_idx]
    targets = ends[probes]

    lane_texts, lane_idx = enumerate_group_members(-(-n_probes // _LANE_LENGTH))
    remaining = n_probes[lane_texts] - lane_idx * _LANE_LENGTH
    longest_first = np.argsort(-np.minimum(remaining, _LANE_LENGTH), kind="stable")
    lane_texts = lane_texts[longest_first]
    remaining = remaining[longest_first]
    lane_starts = probe_offsets[lane_texts + 1] - remaining
    cursors = first[lane_texts]
    limits = last[lane_texts]
    ranks = np.empty(len(probes), np.int64)
    for step in range(min(_LANE_LENGTH, remaining.max(initial=0))):
        n = np.count_nonzero(remaining > step)
        ranks[lane_starts[:n] + step] = cursors = galloping_search(
            ends, cursors[:n], limits[:n], targets[lane_starts[:n] + step]
        )
        # Advance past an exact match, since the next end offset must be larger.
        cursors += ends[cursors] == targets[lane_starts[:n] + step]

    is_common = ends[ranks] == targets
    is_group_end = np.zeros(len(ends), bool)
    is_group_end[probes[is_common]] = is_group_end[ranks[is_common]] = True
    first_overlap = np.roll(ranks + is_common, 1)
    first_overlap[probe_offsets[:-1][n_probes > 0]] = first[n_probes > 0]
    n_links = ranks - first_overlap + 1
    link_offsets = np.concatenate([[0], np.cumsum(n_links)])
    probe_idx = np.repeat(probes, n_links)
    match_idx = np.arange(link_offsets[-1]) + np.repeat(
        first_overlap - link_offsets[:-1], n_links
    )
    return TokenOverlaps(
        is_group_end,
        np.minimum(probe_idx, match_idx),
        np.maximum(probe_idx, match_idx),
        link_offsets[probe_offsets],
    )
