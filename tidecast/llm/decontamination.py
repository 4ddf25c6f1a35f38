"""Detect benchmark contamination in documents, tolerating word substitutions, insertions and deletions.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so at least one piece must match exactly. Each task
searches its partition for the pieces and verifies the window around each hit with Myers' bit-parallel edit distance
(1999). The texts are never shuffled; the benchmark is broadcast in blocks of bounded size.

Edit distance is measured in words. Comparison ignores case, punctuation and Unicode compatibility forms. In scripts
that are written without spaces, each character counts as a word.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.limits import Limit
from tidecast.llm import texts
from tidecast.llm.corpus import Corpus, map_batches, exclude_doc_ids
from tidecast.llm.texts import Words, CachedWordMapper
from tidecast.session import checkpoint_to_shared_folder

# Larger benchmarks are matched in multiple passes over the documents. This does not affect the results.
BENCHMARK_BLOCK_BYTES = Limit("spark.tidecast.benchmarkBlockBytes", 16 << 20)

# Maximum number of leading words in a piece's lookup key, which bounds the number of hashing passes.
_KEY_WORDS = 8
_HITS_PER_BATCH = 1 << 20


def min_substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    One column of the distance matrix is stored as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    row_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vertical_pos, vertical_neg = row_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = (vertical_neg | ~(diagonal_zero | vertical_pos)) & row_mask
        horizontal_neg = vertical_pos & diagonal_zero
        distance += (horizontal_pos >> last_row) - (horizontal_neg >> last_row)
        min_distance = min(min_distance, distance)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & row_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & row_mask
    return min_distance


def _normalize_words(strings: pa.Array) -> Words:
    normalized = pc.utf8_lower(pc.utf8_normalize(strings, "NFKD"))
    spaced = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )
    return Words.of(pc.replace_substring_regex(spaced, r"[^\pL\pN\pM]+", " "))


def _compute_key_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    return texts.rolling_hashes(
        texts.mix64(texts.mix64(symbols.astype(np.int64))), length
    )


class _PieceIndex:
    """A block of benchmark items encoded as word IDs, with their pieces indexed by hash."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int):
        words = _normalize_words(items["text"].combine_chunks())
        encoded = words.values.dictionary_encode()
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.symbols = encoded.indices.to_numpy()
        self.offsets = words.offsets
        self.lengths = np.diff(words.offsets)
        self.budgets = (self.lengths * error_rate + 1e-9).astype(np.int64)

        n_pieces = np.where(self.lengths >= min_words, self.budgets + 1, 0)
        item_idx, piece_idx = texts.enumerate_group_members(n_pieces)
        starts, stops = (
            self.lengths[item_idx] * idx // n_pieces[item_idx]
            for idx in (piece_idx, piece_idx + 1)
        )
        key_lengths = np.minimum(stops - starts, _KEY_WORDS)
        self.pieces = {}
        for length in np.unique(key_lengths).tolist():
            selected = np.flatnonzero(key_lengths == length)
            hashes = _compute_key_hashes(self.symbols, length)[
                self.offsets[item_idx[selected]] + starts[selected]
            ]
            keys, counts = np.unique(hashes, return_counts=True)
            selected = selected[np.argsort(hashes)]
            self.pieces[length] = (
                pa.array(keys),
                texts.offsets_of(counts),
                item_idx[selected],
                starts[selected],
            )

    def encode(self, strings: pa.Array) -> Words:
        """Encode strings as word IDs, using -1 for out-of-vocabulary words."""
        words = _normalize_words(strings)
        return words._replace(
            values=pc.index_in(words.values, self.vocabulary).fill_null(-1)
        )

    def _hits(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text positions, item indices and in-item offsets of piece hits. Items may share a piece."""
        for length, (keys, key_offsets, item_idx, starts) in self.pieces.items():
            key_idx = (
                pc.index_in(pa.array(_compute_key_hashes(symbols, length)), keys)
                .fill_null(-1)
                .to_numpy()
            )
            positions = np.flatnonzero(key_idx >= 0)
            counts = np.diff(key_offsets)[key_idx[positions]]
            for batch_slice in texts.slice_by_weight(counts, _HITS_PER_BATCH):
                hit_idx, local_idx = texts.enumerate_group_members(counts[batch_slice])
                hit_positions = positions[batch_slice][hit_idx]
                piece_idx = key_offsets[key_idx[hit_positions]] + local_idx
                yield hit_positions, item_idx[piece_idx], starts[piece_idx]

    def matches(self, docs: Words) -> Iterator[tuple[int, int, int]]:
        """Yield ``(row, item, distance)`` for each span of an encoded text that is within an item's edit budget."""
        symbols = docs.values.to_numpy()
        for positions, items, starts in self._hits(symbols):
            rows = np.searchsorted(docs.offsets, positions, side="right") - 1
            begins = np.maximum(
                positions - starts - self.budgets[items], docs.offsets[rows]
            )
            ends = np.minimum(
                positions - starts + self.lengths[items] + self.budgets[items],
                docs.offsets[rows + 1],
            )
            for pair_key, begin, end in zip(
                *texts.merge_ranges(rows * len(self.lengths) + items, begins, ends)
            ):
                row, item = divmod(pair_key, len(self.lengths))
                pattern = self.symbols[self.offsets[item] : self.offsets[item + 1]]
                if (
                    distance := min_substring_edit_distance(
                        pattern.tolist(), symbols[begin:end].tolist()
                    )
                ) <= self.budgets[item]:
                    yield row, item, distance


def _match_texts(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[list]:
    """Emit one row per match, plus a placeholder row with a NULL distance for each document."""
    index = shared.value
    encode = CachedWordMapper(index.encode, capacity=1 << 18)
    for chunk in texts.iter_chunks(batches):
        matches = list(index.matches(encode(Words.of(chunk["text"]))))
        rows, items, distances = np.array(matches, np.int64).reshape(-1, 3).T
        yield [chunk["doc_id"].take(rows), index.item_ids.take(items), distances]
        yield [chunk["doc_id"], pa.nulls(chunk.num_rows), pa.nulls(chunk.num_rows)]


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2, min_words: int = 1
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag and its ``matches`` (``item_id`` and ``distance``).

    An item of ``m`` words matches if any span of the text is within ``floor(error_rate * m)`` word edits of it, so
    short items must match exactly. Only items with fewer than ``min_words`` words (by default, NULL or blank ones)
    are skipped. NULL and empty texts are never contaminated, and long texts are not truncated. Rows that share a
    ``doc_id`` are reported as one document, and likewise for ``item_id``; NULL is treated as a regular ID. Other
    columns are dropped. Empty input returns no rows, and an empty benchmark flags no documents.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must lie in [0, 1), and min_words must be positive."
        )
    spark = docs.sparkSession
    valid_text = F.make_valid_utf8("text").alias("text")
    corpus = Corpus.of(docs.select(docs["doc_id"].cast("bigint"), valid_text))
    items = benchmark.select(benchmark["item_id"].cast("bigint"), valid_text).distinct()
    n_bytes = items.select(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    n_blocks = n_bytes // BENCHMARK_BLOCK_BYTES.of(spark) + 1

    block_dfs = []
    for block in range(n_blocks):
        block_items = items.filter(
            F.isnotnull("text")
            & (F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block)
        )
        broadcast_index = spark.sparkContext.broadcast(
            _PieceIndex(block_items.toArrow(), error_rate, min_words)
        )
        match_fn = partial(_match_texts, shared=broadcast_index)
        block_dfs.append(
            checkpoint_to_shared_folder(
                map_batches(
                    corpus.rows, match_fn, "doc_id bigint, item_id bigint, distance int"
                )
            )
        )
        broadcast_index.unpersist()

    min_distances = (
        reduce(DataFrame.union, block_dfs)
        .groupBy("doc_id", "item_id")
        .agg(F.min("distance").alias("distance"))
    )
    matches = F.sort_array(
        F.collect_list(F.when(F.isnotnull("distance"), F.struct("item_id", "distance")))
    )
    return min_distances.groupBy("doc_id").agg(
        (F.count("distance") > 0).alias("contaminated"), matches.alias("matches")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2, min_words: int = 1
) -> DataFrame:
    """Drop the documents flagged by ``find_benchmark_items``, preserving all input columns."""
    return exclude_doc_ids(
        docs,
        find_benchmark_items(docs, benchmark, error_rate, min_words).filter(
            "contaminated"
        ),
    )
