"""Deduplicate passages using Rabin-Karp hashes over sliding windows of words.

Each window gets two independent 64-bit hashes: one selects the bucket it is counted in, and the other is its key
within that bucket. Buckets have a fixed size, so the collision probability per window stays around 1e-13 regardless
of corpus size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tidecast.llm.corpus import Corpus, map_texts, materialize_to_storage
from tidecast.llm.repeats import Occurrences, count_occurrences, repeated_spans
from tidecast.llm.texts import (
    SPANS_TYPE,
    Words,
    remove_byte_ranges,
    concat_bytes,
    flatten_spans,
    rolling_hashes,
)

_TEXT_BYTES_PER_BUCKET = 6 << 20


def _hash_windows(chunk: pa.RecordBatch, width: int) -> Occurrences:
    words = Words.of(chunk["text"])
    encoded = words.values.cast(pa.binary()).dictionary_encode()
    digests = b"".join(
        map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    rows, positions = words.windows(width)
    starts = words.offsets[rows] + positions
    digest_halves = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    keys, bucket_hashes = (
        rolling_hashes(half[encoded.indices.to_numpy()], width)[starts]
        for half in digest_halves
    )
    return Occurrences(keys, bucket_hashes, chunk["doc_id"].to_numpy()[rows], positions)


def _remove_spans(chunk: pa.RecordBatch) -> list:
    data, offsets = concat_bytes(chunk["text"])
    byte_values = np.frombuffer(data, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    after_boundary = np.concatenate([[True], is_whitespace])
    after_boundary[offsets] = True
    word_starts = np.append(
        np.flatnonzero(after_boundary[:-1] & ~is_whitespace), len(data)
    )
    doc_word_offsets = np.searchsorted(word_starts, offsets)

    rows, starts, stops = flatten_spans(chunk["spans"])
    byte_starts = word_starts[doc_word_offsets[rows] + starts]
    byte_stops = np.minimum(
        word_starts[doc_word_offsets[rows] + stops], offsets[rows + 1]
    )
    cleaned_text = remove_byte_ranges(data, offsets, byte_starts, byte_stops).view(
        pa.string()
    )
    n_removed = np.bincount(rows, stops - starts, chunk.num_rows).astype(np.int64)
    return [
        chunk["doc_id"],
        cleaned_text,
        chunk["spans"].fill_null([]),
        np.diff(doc_word_offsets),
        n_removed,
    ]


def remove_repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    "Earlier" means a smaller ``doc_id`` or a smaller start offset in the same text. Windows are matched against the
    original input, so the first occurrence of a passage is kept. Returns one row per document with ``doc_id``, the
    remaining ``text`` with its formatting preserved (a word is removed along with its trailing whitespace), the
    maximal removed ``spans`` as word positions, ``n_words`` and ``n_removed``.

    NULL texts become empty, and texts shorter than the window are unchanged. Texts are never truncated.
    Missing and duplicate ids are handled as in ``deduplicate_by_id``.
    Other columns are dropped, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    corpus = Corpus.by_id(docs.select(docs["doc_id"].cast("bigint"), "text"))
    n_buckets = corpus.tasks(_TEXT_BYTES_PER_BUCKET)
    window_counts = count_occurrences(
        corpus.rows, partial(_hash_windows, width=window), n_buckets
    )
    spans = materialize_to_storage(repeated_spans(window_counts, n_buckets, window))
    with_spans = corpus.rows.join(spans.hint("shuffle_hash"), "doc_id", "left")
    schema = f"doc_id bigint, text string, spans {SPANS_TYPE}, n_words bigint, n_removed bigint"
    return map_texts(with_spans, _remove_spans, schema)
