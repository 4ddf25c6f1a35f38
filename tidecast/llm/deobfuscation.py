"""Restore words obfuscated by leetspeak ("1d10t"), spacing ("i d i o t") or repetition ("idiooot").

Obfuscation is modelled as a noisy channel. Each input character may decode to itself, a look-alike letter, a word
boundary or nothing, each at a cost, forming a lattice. The Viterbi algorithm finds the path with the lowest combined
cost under the channel and a character language model of the corpus. Decoding is vectorized across all words in a
batch, one character at a time. Long words are split only where all paths converge on a single state, and each segment
starts from that state, so splitting does not affect the result.

The model keeps every n-gram in the corpus. If there are too many to broadcast, the rare ones stay in a DataFrame that
is joined to the lattices of the distinct ambiguous words. The restored text is the same either way.
"""

import math
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.limits import MAX_BROADCAST_BYTES
from tidecast.llm.corpus import map_batches, map_texts, materialize_to_storage
from tidecast.llm.texts import (
    Words,
    CachedWordMapper,
    iter_chunks,
    enumerate_group_members,
    offsets_of,
    run_starts,
)
from tidecast.operators.skew import lookup_join, estimate_task_count
from tidecast.session import checkpoint_to_shared_folder

# Maps each leetspeak character to the letters it may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
    "<": "c",
    "€": "e",
    "£": "l",
}
# Ordinary punctuation, which is never decoded as a letter at the start or end of a word.
PUNCTUATION = ".,;:?\"')[]{}«»“”„‘’…¿¡"

# Channel costs, as negative log-probabilities.
_HOMOGLYPH_COST = 1.5
_FINAL_HOMOGLYPH_COST = 8.0
_SPACING_COST = 1.0
_ELONGATION_COST = 0.5
_DOUBLING_COST = 8.0

_NGRAM_ORDER = 5
_SYMBOL_BITS = 12
_CONTEXT_BITS = _SYMBOL_BITS * (_NGRAM_ORDER - 1)
_BACKOFF_COST = -math.log(0.2)
_UNSEEN_COST = 14.0
_WORD_BOUNDARY = ord(" ")
_EPSILON = 0
# Target segment length. Longer words are split, where the result is unaffected, so they do not stall their batch.
_PART_LENGTH = 128
# Longer runs of one character are always treated as elongation, regardless of the language model.
_MAX_RUN_LENGTH = 32
_LATTICES_PER_BATCH = 1 << 13
_TEXT_BYTES_PER_BATCH = 1 << 19
_MAX_NGRAMS_IN_MEMORY = 1 << 19
# Broadcast size of one n-gram and its cost.
_NGRAM_BYTES = 12
# Target size of a bucket of words. A rare n-gram shared by many words is looked up only once per bucket.
_BUCKET_BYTES = 1 << 16
_BUCKETS_PER_TASK = 32

_CostFn = Callable[[np.ndarray], np.ndarray]


def _to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the length of each string."""
    string_lists = Words(strings, np.array([0, len(strings)])).lists()
    codes = np.frombuffer(
        pc.binary_join(string_lists, "")[0].as_py().encode("utf-32-le"), "<i4"
    )
    return codes.astype(np.int64), pc.utf8_length(strings).to_numpy()


def _to_symbols(codes: np.ndarray) -> np.ndarray:
    """Map code points to model symbols. Those below U+0800 are unchanged; the rest may collide in the upper half."""
    half = 1 << (_SYMBOL_BITS - 1)
    return np.where(codes < half, codes, half | codes & (half - 1))


def _last(ngrams: np.ndarray, n_symbols: int | np.ndarray) -> np.ndarray:
    return ngrams & ((1 << _SYMBOL_BITS * n_symbols) - 1)


def _is_letter(character: str) -> bool:
    """Return whether the character is a letter or a combining mark."""
    return unicodedata.category(character)[0] in "LM"


def _extract_ngrams(texts: pa.Array) -> np.ndarray:
    """Pack each letter and each word end into one integer together with its preceding context within the word.

    Digits count as word boundaries; otherwise the model would learn the corpus's leetspeak as ordinary spelling.
    """
    codes, _ = _to_code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.fill_null("")), "", " ")
    )
    symbol_table = np.bincount(codes)
    present = np.flatnonzero(symbol_table)
    symbol_table[present] = np.where(
        [_is_letter(chr(code)) for code in present],
        _to_symbols(present),
        _WORD_BOUNDARY,
    )
    symbols = symbol_table[codes]
    ngrams = symbols.copy()
    in_word = symbols != _WORD_BOUNDARY
    for _ in range(_NGRAM_ORDER - 1):
        ngrams[1:] = (
            np.where(in_word, ngrams, _WORD_BOUNDARY)[:-1] << _SYMBOL_BITS | symbols[1:]
        )
    return ngrams[1:][in_word[1:] | in_word[:-1]]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Pre-aggregate n-gram counts within a task, flushing them whenever they exceed the in-memory limit."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by("gram", use_threads=False)
        return groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    partials = []
    for chunk in iter_chunks(batches, size=_TEXT_BYTES_PER_BATCH):
        partials.append(
            pa.table(
                list(np.unique(_extract_ngrams(chunk["text"]), return_counts=True)),
                ["gram", "n"],
            )
        )
        if sum(map(len, partials)) > 3 * _MAX_NGRAMS_IN_MEMORY:
            partials = [merge_counts(partials)]
            if len(partials[0]) > _MAX_NGRAMS_IN_MEMORY:
                yield from (batch.columns for batch in partials.pop().to_batches())
    if partials:
        yield from (batch.columns for batch in merge_counts(partials).to_batches())


def _compute_ngram_costs(counts: np.ndarray, context_counts: np.ndarray) -> np.ndarray:
    return np.log(context_counts / counts).astype(np.float32)


def _min_count_for_broadcast(counts_df: DataFrame) -> int:
    """Return the smallest power-of-two count threshold at which the retained n-grams fit in a broadcast."""
    capacity = MAX_BROADCAST_BYTES.of(counts_df.sparkSession) // _NGRAM_BYTES
    for bit_length, n_ngrams in sorted(
        counts_df.groupBy(F.length(F.bin("n"))).count().collect(), reverse=True
    ):
        capacity -= n_ngrams
        if capacity < 0:
            return 1 << bit_length
    return 1


class CharacterModel(NamedTuple):
    """A character 5-gram model of lower-case words with stupid backoff (Brants et al., 2007).

    ``grams`` and ``costs`` are held in memory. ``rare`` holds any remaining n-grams, with the columns ``gram``,
    ``n`` (its count) and ``n_context`` (the count of its context).
    """

    grams: np.ndarray
    costs: np.ndarray
    rare: DataFrame | None = None

    @classmethod
    def fit(cls, texts: DataFrame) -> "CharacterModel":
        """Count the n-grams in ``text`` without pruning, collecting only as many as fit in a broadcast."""
        top_order = map_batches(
            texts.select("text"), _count_ngrams, "gram bigint, n bigint"
        )
        top_order = checkpoint_to_shared_folder(
            top_order.groupBy("gram").agg(F.sum("n").alias("n"))
        )
        total = top_order.select(F.sum("n")).first()[0] or 1
        suffixes = (
            F.col("gram").bitwiseAND((1 << _SYMBOL_BITS * order) - 1)
            for order in range(1, _NGRAM_ORDER + 1)
        )
        all_orders = top_order.withColumn(
            "gram", F.explode(F.array_distinct(F.array(*suffixes)))
        )
        counts_df = checkpoint_to_shared_folder(
            all_orders.groupBy("gram").agg(F.sum("n").alias("n"))
        )
        min_count = _min_count_for_broadcast(counts_df)
        frequent = counts_df.filter(F.col("n") >= min_count).toArrow().sort_by("gram")
        # The empty n-gram (0) is the context of unigrams. A context is at least as frequent as its n-grams.
        ngrams = np.append(0, frequent["gram"].to_numpy())
        counts = np.append(total, frequent["n"].to_numpy())
        costs = _compute_ngram_costs(
            counts, counts[np.searchsorted(ngrams, ngrams >> _SYMBOL_BITS)]
        )
        if min_count == 1:
            return cls(ngrams, costs)
        contexts = counts_df.select(
            F.col("gram").alias("context"), F.col("n").alias("n_context")
        )
        rare = counts_df.filter(F.col("n") < min_count).withColumn(
            "context", F.shiftright("gram", _SYMBOL_BITS)
        )
        rare = rare.join(contexts, "context", "left").withColumn(
            "n_context", F.coalesce("n_context", F.lit(total))
        )
        return cls(ngrams, costs, materialize_to_storage(rare.drop("context")))

    def in_memory(self) -> "CharacterModel":
        """Return the in-memory part of the model, which can be broadcast."""
        return self._replace(rare=None)

    def including(self, rare: pa.Table) -> "CharacterModel":
        """Return a model that combines the in-memory n-grams with the given rare n-grams."""
        ngrams = np.append(self.grams, rare["gram"].to_numpy())
        costs = np.append(
            self.costs,
            _compute_ngram_costs(rare["n"].to_numpy(), rare["n_context"].to_numpy()),
        )
        order = np.argsort(ngrams, kind="stable")
        return CharacterModel(ngrams[order], costs[order])

    def cost(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log-score of each n-gram's last symbol given its context."""
        if self.rare is not None:
            raise ValueError(
                "Part of this model is a table; restore texts with map_restored."
            )
        distinct, inverse = np.unique(ngrams, return_inverse=True)
        costs = np.zeros(len(distinct))
        unmatched = np.arange(len(distinct))
        for order in range(_NGRAM_ORDER, 0, -1):
            suffixes = _last(distinct[unmatched], order)
            idx = np.searchsorted(self.grams, suffixes, side="right") - 1
            found = self.grams[idx] == suffixes
            costs[unmatched] += np.where(
                found,
                self.costs[idx],
                _BACKOFF_COST * (suffixes > _last(suffixes, order - 1)),
            )
            unmatched = unmatched[~found]
        costs[unmatched] += _UNSEEN_COST
        return costs[inverse]


@lru_cache(maxsize=1 << 16)
def readings(
    character: str, repeats: int, final: bool
) -> tuple[tuple[int, float], ...]:
    """Return the candidate decodings of a character as ``(code point, cost)`` pairs.

    ``repeats`` is 0 for the first in a run of identical characters, 1 for the second in a run of two, and 2 for any
    but the first in a longer run. ``final`` marks a word-final run, where an exclamation mark is rarely a letter.
    """
    is_alphanumeric = _is_letter(character) or character.isnumeric()
    candidates = [(ord(character) if is_alphanumeric else _WORD_BOUNDARY, 0.0)]
    if not is_alphanumeric:
        candidates.append((_EPSILON, _SPACING_COST))
    elif repeats:
        candidates.append(
            (_EPSILON, _ELONGATION_COST if repeats == 2 else _DOUBLING_COST)
        )
    cost = _FINAL_HOMOGLYPH_COST if final and character == "!" else _HOMOGLYPH_COST
    return (
        *candidates,
        *((ord(letter), cost) for letter in HOMOGLYPHS.get(character, "")),
    )


class _Lattices(NamedTuple):
    """Flattened lattices: character ``i`` has ``n_arcs[i]`` (output, cost) arcs starting at ``first_arc[i]``."""

    first_arc: np.ndarray
    n_arcs: np.ndarray
    outputs: np.ndarray
    costs: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, lengths: np.ndarray) -> "_Lattices":
        """Build lattices from concatenated code points and word lengths."""
        is_word_start = enumerate_group_members(lengths)[1] == 0
        is_run_start = run_starts(codes) | is_word_start
        run_ids = np.cumsum(is_run_start) - 1
        repeats = np.where(
            is_run_start, 0, np.minimum(np.bincount(run_ids)[run_ids] - 1, 2)
        )
        is_final = np.roll(is_word_start[is_run_start], -1)[run_ids]
        keys = pa.array(codes << 3 | repeats << 1 | is_final).dictionary_encode()
        candidates = [
            readings(chr(key >> 3), key >> 1 & 3, bool(key & 1))
            for key in keys.dictionary.to_pylist()
        ]
        n_arcs = np.array([len(arcs) for arcs in candidates], np.int64)
        outputs, costs = (
            np.array([arc for arcs in candidates for arc in arcs]).reshape(-1, 2).T
        )
        indices = keys.indices.to_numpy()
        return cls(
            offsets_of(n_arcs)[indices],
            n_arcs[indices],
            outputs.astype(np.int64),
            costs,
        )


def _viterbi(
    lattices: _Lattices,
    starts: np.ndarray,
    lengths: np.ndarray,
    contexts: np.ndarray,
    cost: _CostFn,
    decoded: np.ndarray,
) -> None:
    """Decode segments from their initial ``contexts``, writing the lowest-cost outputs to ``decoded`` in place.

    A state packs a segment index with the last symbols emitted. Only the lowest-cost path to each state is kept.
    """
    states = np.arange(len(starts)) << _CONTEXT_BITS | contexts
    costs = np.zeros(len(starts))
    backpointers = []
    for step in range(lengths.max() + 1):
        segments = states >> _CONTEXT_BITS
        in_segment = step < lengths[segments]
        at_end = step == lengths[segments]
        positions = np.where(in_segment, starts[segments] + step, 0)
        parents, arc_offsets = enumerate_group_members(
            np.where(in_segment, lattices.n_arcs[positions], at_end)
        )
        segments = segments[parents]
        at_end = at_end[parents]
        contexts = _last(states[parents], _NGRAM_ORDER - 1)
        arcs = lattices.first_arc[positions[parents]] + arc_offsets
        outputs = np.where(at_end, _WORD_BOUNDARY, lattices.outputs[arcs])
        costs = costs[parents] + np.where(at_end, 0, lattices.costs[arcs])

        emits = (outputs != _EPSILON) & (
            (outputs != _WORD_BOUNDARY) | (_last(contexts, 1) != _WORD_BOUNDARY)
        )
        ngrams = contexts[emits] << _SYMBOL_BITS | _to_symbols(outputs[emits])
        costs[emits] += cost(ngrams)
        contexts[emits] = np.where(
            outputs[emits] == _WORD_BOUNDARY,
            _WORD_BOUNDARY,
            _last(ngrams, _NGRAM_ORDER - 1),
        )

        states = segments << _CONTEXT_BITS | contexts
        order = np.lexsort((costs, states))
        best = order[run_starts(states[order])]
        states, costs = states[best], costs[best]
        backpointers.append(
            (
                segments[best].astype(np.int16),
                parents[best].astype(np.int32),
                outputs[best].astype(np.int32),
            )
        )

    # The final word boundary leaves one state per segment, from which the best path is backtracked.
    path = np.empty(0, np.int64)
    for step, (segments, parents, outputs) in reversed(list(enumerate(backpointers))):
        decoded[starts[segments[path]] + step] = outputs[path]
        path = parents[
            np.concatenate([path, np.flatnonzero(lengths[segments] == step)])
        ]


def _join_spaced_letters(words: Words) -> Words:
    """Merge three or more consecutive single-character words into one word, keeping the spaces between them."""
    is_single = (
        pc.utf8_length(pc.utf8_trim(words.values, f"{PUNCTUATION}(!")).to_numpy() <= 1
    )
    continues_run = np.append(is_single & np.roll(is_single, 1), False)
    continues_run[words.offsets] = False
    should_merge = continues_run & (
        np.roll(continues_run, 1) | np.roll(continues_run, -1)
    )
    starts = np.flatnonzero(~should_merge)
    return Words(
        Words(words.values, starts).joined(), np.searchsorted(starts, words.offsets)
    )


def _tokenize_words(texts: pa.Array) -> Words:
    return _join_spaced_letters(
        Words.of(pc.ascii_lower(texts))
    ).with_final_marks_apart()


def _build_word_lattices(
    raw_words: pa.Array,
) -> tuple[_Lattices, np.ndarray, np.ndarray]:
    """Return the word lattices, each word's offset into them, and a mask of the ambiguous words."""
    words = pc.utf8_trim(pc.utf8_lower(raw_words), PUNCTUATION)
    codes, lengths = _to_code_points(words)
    offsets = offsets_of(lengths)
    # Words without letters (numbers or symbols) and single-path lattices need no search.
    has_letter = pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)
    if lengths.max(initial=0) > _MAX_RUN_LENGTH:
        word_idx, char_idx = enumerate_group_members(lengths)
        run_ids = np.cumsum(run_starts(codes) | (char_idx == 0))
        keep_mask = (
            enumerate_group_members(np.bincount(run_ids))[1] < _MAX_RUN_LENGTH
        ) | ~has_letter[word_idx]
        codes = codes[keep_mask]
        offsets = offsets_of(keep_mask)[offsets]
    lattices = _Lattices.of(codes, np.diff(offsets))
    return (
        lattices,
        offsets,
        has_letter & (np.diff(offsets_of(lattices.n_arcs > 1)[offsets]) > 0),
    )


def _split_ambiguous_segments(
    lattices: _Lattices, offsets: np.ndarray, ambiguous: np.ndarray
) -> np.ndarray:
    """Split ambiguous words into segments and return their starts, lengths and contexts, shortest first.

    A word can be split after a full context of unambiguous characters, because only one state remains there.
    """
    lengths = np.diff(offsets)
    word_idx, char_idx = enumerate_group_members(
        np.maximum(lengths - _PART_LENGTH, 0) * ambiguous
    )
    positions = offsets[word_idx] + _PART_LENGTH + char_idx
    positions = positions[
        np.all(
            [lattices.n_arcs[positions - lag] == 1 for lag in range(1, _NGRAM_ORDER)],
            axis=0,
        )
    ]
    splits = positions[run_starts(positions // _PART_LENGTH)]
    symbols = (
        _to_symbols(lattices.outputs[lattices.first_arc[splits - 1 - lag]])
        for lag in range(_NGRAM_ORDER - 1)
    )
    contexts = sum(symbol << _SYMBOL_BITS * lag for lag, symbol in enumerate(symbols))
    starts = np.append(splits, offsets[:-1][ambiguous])
    bounds = np.sort(np.append(splits, offsets))
    sizes = bounds[np.searchsorted(bounds, starts, side="right")] - starts
    return np.array(
        [starts, sizes, np.append(contexts, np.full(ambiguous.sum(), _WORD_BOUNDARY))]
    )[:, np.argsort(sizes)]


def _decode(raw_words: pa.Array, cost: _CostFn) -> pa.Array:
    """Return the most likely decoding of each word under the n-gram ``cost`` function."""
    lattices, offsets, ambiguous = _build_word_lattices(raw_words)
    decoded = lattices.outputs[lattices.first_arc]
    segments = _split_ambiguous_segments(lattices, offsets, ambiguous)
    for start in range(0, segments.shape[1], _LATTICES_PER_BATCH):
        _viterbi(
            lattices, *segments[:, start : start + _LATTICES_PER_BATCH], cost, decoded
        )

    lines = np.insert(decoded, offsets[1:], ord("\n"))
    text = lines[lines != _EPSILON].astype("<i4").tobytes().decode("utf-32-le")
    return pc.split_pattern(pa.array([text]), "\n").values[:-1]


class Deobfuscator:
    """Decodes texts into their most likely lower-case words, without punctuation."""

    def __init__(self, model: CharacterModel):
        self._model = model
        self._corrections = None
        self._translate = CachedWordMapper(self._restore, capacity=1 << 18)

    def __call__(self, texts: pa.Array, corrections: pa.Array | None = None) -> Words:
        """Decode ``texts``. ``corrections`` holds per-text overrides for words whose decoding rare n-grams change."""
        self._corrections = corrections
        return self._translate(_tokenize_words(texts))

    def _restore(self, raw_words: pa.Array) -> Words:
        restored = _decode(raw_words, self._model.cost)
        if self._corrections is not None:
            words, corrected = self._corrections.flatten().flatten()
            restored = pc.coalesce(
                corrected.take(pc.index_in(raw_words, words)), restored
            )
        return Words.of(restored)


def _list_ambiguous_words(chunk: pa.RecordBatch) -> list:
    """Return ``text_key`` and word columns, with one row per distinct ambiguous word in each text."""
    words = _tokenize_words(chunk["text"])
    encoded = words.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    positions = np.flatnonzero(_build_word_lattices(encoded.dictionary)[2][word_ids])
    pairs = np.unique(
        (np.searchsorted(words.offsets, positions, side="right") - 1) << 32
        | word_ids[positions]
    )
    return [
        chunk["text_key"].take(pairs >> 32),
        encoded.dictionary.take(pairs.astype(np.int32)),
    ]


def _extract_lattice_ngrams(raw_words: pa.Array) -> np.ndarray:
    """Return the n-grams on all lattice paths and their suffixes. The search visits them all regardless of cost."""
    visited = [np.empty(0, np.int64)]

    def record_ngrams(ngrams: np.ndarray) -> np.ndarray:
        visited.append(pc.unique(ngrams).to_numpy())
        return np.zeros(len(ngrams))

    _decode(raw_words, record_ngrams)
    return pc.unique(
        _last(np.concatenate(visited)[:, None], np.arange(1, _NGRAM_ORDER + 1)).ravel()
    ).to_numpy()


def _corrections(
    words: DataFrame, broadcast_model: Broadcast, rare: DataFrame
) -> DataFrame:
    """Return each distinct ``word`` whose ``restored`` form differs between the full and the broadcast model."""

    def find_missing_ngrams(bucket: pa.Table) -> pa.Table:
        ngrams = _extract_lattice_ngrams(bucket["word"].combine_chunks())
        known = broadcast_model.value.grams
        ngrams = ngrams[
            known[np.searchsorted(known, ngrams, side="right") - 1] != ngrams
        ]
        return pa.table(
            {"bucket": pa.repeat(bucket["bucket"][0], len(ngrams)), "gram": ngrams}
        )

    def find_corrections(bucket: pa.Table, rare_ngrams: pa.Table) -> pa.Table:
        raw_words = bucket["word"].combine_chunks()
        approx, exact = (
            _decode(raw_words, model.cost)
            for model in (
                broadcast_model.value,
                broadcast_model.value.including(rare_ngrams),
            )
        )
        return pa.table({"word": raw_words, "restored": exact}).filter(
            pc.not_equal(approx, exact)
        )

    words = materialize_to_storage(words.select("word").distinct())
    n_buckets = (
        words.select(F.sum(F.octet_length("word"))).first()[0] or 0
    ) // _BUCKET_BYTES + 1
    n_partitions = estimate_task_count(words, n_buckets, _BUCKETS_PER_TASK)
    words = words.withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(n_buckets)))
    buckets = words.repartition(n_partitions, "bucket").groupBy("bucket")
    matched = (
        buckets.applyInArrow(find_missing_ngrams, "bucket bigint, gram bigint")
        .join(rare, "gram")
        .repartition(n_partitions, "bucket")
    )
    return buckets.cogroup(matched.groupBy("bucket")).applyInArrow(
        find_corrections, "word string, restored string"
    )


def _with_corrections(
    texts: DataFrame, broadcast_model: Broadcast, rare: DataFrame
) -> DataFrame:
    """Add a ``corrections`` column. Entries are keyed by word, so a text hash collision only adds unused ones."""
    keyed = texts.withColumn("text_key", F.xxhash64("doc_id", "text"))
    text_words = materialize_to_storage(
        map_texts(
            keyed.select("text_key", "text"),
            _list_ambiguous_words,
            "text_key bigint, word string",
        )
    )
    corrected = lookup_join(
        text_words,
        _corrections(text_words, broadcast_model, rare),
        ["word"],
        ["text_key"],
    )
    per_text = corrected.groupBy("text_key").agg(
        F.collect_set(F.struct("word", "restored")).alias("corrections")
    )
    return lookup_join(keyed, per_text, ["text_key"], ["doc_id"], "left")


def map_restored(
    texts: DataFrame,
    model: CharacterModel,
    map_fn: Callable[[pa.RecordBatch, Words], Sequence],
    schema: str,
) -> DataFrame:
    """Map each chunk of ``doc_id`` and ``text`` rows, with its restored words, to the columns of ``schema``."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model.in_memory())
    has_rare = model.rare is not None

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        deobfuscate = Deobfuscator(broadcast_model.value)
        for chunk in iter_chunks(batches):
            yield map_fn(
                chunk,
                deobfuscate(chunk["text"], chunk["corrections"] if has_rare else None),
            )

    return map_batches(
        _with_corrections(texts, broadcast_model, model.rare) if has_rare else texts,
        map_partition,
        schema,
    )
