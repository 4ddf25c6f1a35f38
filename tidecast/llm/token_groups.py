"""Token alignment outputs for distillation: per-text group spans and token mappings between two vocabularies."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.corpus import Corpus, map_batches
from tidecast.llm.galloping import find_token_overlaps
from tidecast.llm.texts import iter_chunks, offsets_of
from tidecast.llm.tokenizer_pair import tokenizer_pair
from tidecast.sources.workspace import Location

# Use small chunks because the output is several times larger than the input text.
_CHUNK_BYTES = 1 << 20
_END_FIELDS = ("byte_end", "a_end", "b_end")
_GROUP_TYPE = "struct<byte_end: int, a_end: int, b_end: int>"
_SPANS_SCHEMA = (
    f"doc_id bigint, a_ids array<int>, b_ids array<int>, groups array<{_GROUP_TYPE}>"
)


def _build_groups(
    sides: Sequence[pa.ListArray], token_lengths: Sequence[np.ndarray]
) -> pa.ListArray:
    counts = np.array([side.value_lengths() for side in sides], np.int64)
    a_offsets, b_offsets = (
        offsets_of(lengths[side.flatten().to_numpy()])
        for lengths, side in zip(token_lengths, sides)
    )
    a_starts, b_starts = map(offsets_of, counts)
    is_group_end = find_token_overlaps(
        np.concatenate([a_offsets[1:], b_offsets[1:]]), counts
    ).closes
    a_ends, b_ends = (
        np.flatnonzero(mask) + 1 for mask in np.split(is_group_end, [a_starts[-1]])
    )

    group_offsets = np.searchsorted(a_ends, a_starts, side="right")
    text_indices = np.repeat(np.arange(counts.shape[1]), np.diff(group_offsets))
    byte_ends = a_offsets[a_ends] - a_offsets[a_starts[text_indices]] - len(" ")
    ends = byte_ends, a_ends - a_starts[text_indices], b_ends - b_starts[text_indices]
    return pa.ListArray.from_arrays(
        group_offsets,
        pa.StructArray.from_arrays(
            [field.astype(np.int32) for field in ends], _END_FIELDS
        ),
    )


def _compute_spans(
    batches: Iterator[pa.RecordBatch], definitions: Broadcast
) -> Iterator[list]:
    tokenizers = tokenizer_pair(definitions.value)
    for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
        sides = tokenizers.encode(chunk["text"])
        yield [chunk["doc_id"], *sides, _build_groups(sides, tokenizers.token_lengths)]


def aligned_spans(
    docs: DataFrame, tokenizer_a: Location, tokenizer_b: Location
) -> DataFrame:
    """Return each row's ``doc_id``, ``a_ids``, ``b_ids`` and ``groups`` as defined by ``token_alignment.align_tokens``.

    Each group starts where the previous one ends. Its exclusive end offsets are ``a_end`` in ``a_ids``, ``b_end`` in
    ``b_ids`` and ``byte_end`` in the UTF-8 text, not counting the prefix space. Both models' log-probabilities can
    be summed over a group and compared. No corpus-wide aggregation is needed, so this runs in a single pass.

    A text without tokens gets three empty lists. Other edge cases, extra columns and empty input are handled as in
    ``align_tokens``.
    """
    definitions = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_a.read_bytes(), tokenizer_b.read_bytes())
    )
    texts = Corpus.of(
        docs.select(
            docs["doc_id"].cast("bigint"), F.make_valid_utf8("text").alias("text")
        )
    ).rows
    return map_batches(
        texts, partial(_compute_spans, definitions=definitions), _SPANS_SCHEMA
    )


def rank_token_mappings(pairs: DataFrame) -> DataFrame:
    """For each ``b_id`` in ``pairs``, return every linked ``a_id`` with its ``count``, ``share`` and 1-based ``rank``.

    Shares sum to 1 per ``b_id``, so they can serve as weights to map A's embeddings or probabilities to B's. Ties are
    broken by ascending ``a_id``. Each window partition is bounded by the size of A's vocabulary.
    """
    window = Window.partitionBy("b_id")
    rank = F.row_number().over(window.orderBy(F.desc("count"), "a_id")).alias("rank")
    return pairs.select(
        "b_id",
        rank,
        "a_id",
        "count",
        (F.col("count") / F.sum("count").over(window)).alias("share"),
    )
