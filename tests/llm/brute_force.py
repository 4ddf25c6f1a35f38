"""Brute-force reference implementations of the corpus operators."""

from collections import Counter
from collections.abc import Sequence
from itertools import groupby

from xxhash import xxh64_intdigest

from tests.llm.corpora import split_words


def compute_repeat_masks(
    sequences: dict[int, Sequence], width: int
) -> dict[int, list[bool]]:
    seen, masks = set(), {}
    for doc_id, sequence in sorted(sequences.items()):
        masks[doc_id] = [False] * len(sequence)
        for start in range(len(sequence) - width + 1):
            if (window := sequence[start : start + width]) in seen:
                masks[doc_id][start : start + width] = [True] * width
            seen.add(window)
    return masks


def find_marked_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(indices)
        for marked, indices in groupby(range(len(mask)), mask.__getitem__)
        if marked
    )
    return [(indices[0], indices[-1] + 1) for indices in runs]


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_components(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    labels = {}
    for root in sorted(fingerprints):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in labels:
                labels[node] = root
                node_bits = fingerprints[node]
                frontier += [
                    other
                    for other, bits in fingerprints.items()
                    if (bits ^ node_bits).bit_count() <= max_distance
                ]
    return labels


def min_substring_distance(pattern: Sequence, text: Sequence) -> int:
    column = list(range(len(pattern) + 1))
    min_distance = len(pattern)
    for symbol in text:
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_symbol != symbol),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def compute_base_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def compute_mix_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def passes_luhn(number: str) -> bool:
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def count_whole_copies(doc_words: int, sampled_words: int, target: float) -> int:
    """Round the words an exact mix samples from a document to the copy count that best fits the source's ``target``."""
    other_words = int(target + 0.5) - sampled_words
    candidates = (
        (-(-sampled_words // doc_words), sampled_words // doc_words)
        if doc_words
        else (0,)
    )
    return min(
        candidates, key=lambda copies: abs(other_words + copies * doc_words - target)
    )
