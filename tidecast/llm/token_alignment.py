"""Token alignment between two tokenizers, for distilling a model into one with a different vocabulary.

Tokens of A and B are *linked* when their byte ranges overlap, and shared token boundaries split a text into *groups*.
Texts are tokenized once and never shuffled. Their token ids are staged in the shared folder as compressed blocks while
Spark aggregates the per-block counts of each linked id pair. The totals are broadcast if their measured size is within
the broadcast limit, and otherwise joined to the blocks on the pair key.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.limits import MAX_BROADCAST_BYTES
from tidecast.llm.corpus import Corpus, map_batches, materialize_to_storage
from tidecast.llm.galloping import TokenOverlaps, find_token_overlaps
from tidecast.llm.texts import iter_chunks, offsets_of, slice_by_weight
from tidecast.llm.tokenizer_pair import tokenizer_pair
from tidecast.operators.skew import estimate_task_count
from tidecast.sources.workspace import Location

_BLOCK_TOKENS = 1 << 19
_BLOCKS_PER_TASK = 64
_ID_BITS = 32
_BLOCK_SCHEMA = "doc_ids array<bigint>, counts array<bigint>, width int, ids binary, pairs array<bigint>, links array<bigint>"
_DOCUMENT_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
    "groups string"
)
# Broadcast size of one row of totals: the pair key, count and ``is_best`` flag.
_BYTES_PER_TOTAL = 17
# Delimiters after an id in ``groups``: next id on the same side, other side, next group, end of text.
_SEPARATORS = (",", "|", ";", "")


class Alignment(NamedTuple):
    """Token alignment results for a corpus.

    ``pairs``: one row per linked ``a_id`` and ``b_id``, with their corpus-wide link ``count`` and ``is_best``, which
    is true if no pair with that ``b_id`` has a higher count.

    ``documents``: ``doc_id``; its token, group and link counts; ``n_best``, the number of links whose pair is best;
    ``count_sum``, the sum of pair counts over its links; and ``groups``, its ids formatted as ``a1,a2|b1;a3|b2,b3``.
    """

    documents: DataFrame
    pairs: DataFrame


def _align_block(
    ids: np.ndarray, counts: np.ndarray, token_lengths: list[np.ndarray]
) -> tuple[TokenOverlaps, np.ndarray]:
    """Return a block's token overlaps and each link's id pair packed into one key. ``ids`` lists A's tokens first."""
    sides = np.split(ids, [counts[0].sum()])
    overlaps = find_token_overlaps(
        np.concatenate(
            [np.cumsum(lengths[side]) for lengths, side in zip(token_lengths, sides)]
        ),
        counts,
    )
    return overlaps, ids[overlaps.a].astype(np.int64) << _ID_BITS | ids[overlaps.b]


def _tokenize(
    batches: Iterator[pa.RecordBatch], definitions: Broadcast
) -> Iterator[list]:
    tokenizers = tokenizer_pair(definitions.value)
    id_dtype = np.min_scalar_type(max(map(len, tokenizers.token_lengths))).newbyteorder(
        "<"
    )
    for chunk in iter_chunks(batches):
        sides = tokenizers.encode(chunk["text"])
        counts = np.array([side.value_lengths() for side in sides], np.int64)
        for row_slice in slice_by_weight(counts.sum(axis=0), _BLOCK_TOKENS):
            ids = np.concatenate([side[row_slice].flatten() for side in sides]).astype(
                id_dtype
            )
            pairs, link_counts = pc.value_counts(
                _align_block(ids, counts[:, row_slice], tokenizers.token_lengths)[1]
            ).flatten()
            arrays = (
                chunk["doc_id"][row_slice],
                pa.array(counts[:, row_slice].ravel()),
                pairs,
                link_counts,
            )
            doc_ids, sizes, pairs, link_counts = (
                pa.ListArray.from_arrays([0, len(values)], values) for values in arrays
            )
            yield [
                doc_ids,
                sizes,
                [id_dtype.itemsize],
                [zstandard.compress(ids.tobytes(), 1)],
                pairs,
                link_counts,
            ]


def _format_groups(
    ids: np.ndarray,
    last_tokens: np.ndarray,
    group_offsets: np.ndarray,
    labels: pa.Array,
) -> pa.Array:
    """Format each text's groups as a string.

    ``last_tokens`` is indexed by (side, group). ``labels`` holds every id suffixed with each of ``_SEPARATORS``.
    """
    sizes = np.diff(last_tokens.ravel(), prepend=-1).reshape(last_tokens.shape).T
    label_indices = ids.astype(np.int32) * len(_SEPARATORS)
    label_indices[last_tokens] += np.int32([[1], [2]])
    label_indices[
        last_tokens[1, group_offsets[1:][np.diff(group_offsets) > 0] - 1]
    ] += 1
    is_b = np.repeat(np.tile([False, True], len(sizes)), sizes.ravel())
    interleaved = np.empty_like(label_indices)
    interleaved[~is_b], interleaved[is_b] = np.split(label_indices, [sizes[:, 0].sum()])
    _, offsets, data = labels.take(interleaved).buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        offsets_of(sizes[:, 0] + sizes[:, 1])[group_offsets]
    ]
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), data)


def _summarize_documents(
    batches: Iterator[pa.RecordBatch], definitions: Broadcast, shared: Broadcast | None
) -> Iterator[list]:
    token_lengths = tokenizer_pair(definitions.value).token_lengths
    labels = pa.array(
        [
            f"{token_id}{sep}"
            for token_id in range(max(map(len, token_lengths)))
            for sep in _SEPARATORS
        ]
    )
    for block in (row for batch in batches for row in batch.to_struct_array()):
        ids = np.frombuffer(
            zstandard.decompress(block["ids"].as_py()), f"<u{block['width']}"
        )
        counts = block["counts"].values.to_numpy().reshape(2, -1)
        overlaps, pairs = _align_block(ids, counts, token_lengths)

        sorted_pairs, *totals = map(
            np.asarray, shared.value if shared else block["totals"].values.flatten()
        )
        encoded_pairs = pa.array(pairs).dictionary_encode()
        pair_indices = np.searchsorted(sorted_pairs, encoded_pairs.dictionary)
        link_totals = (
            column[pair_indices][encoded_pairs.indices.to_numpy()] for column in totals
        )
        count_sum, n_best = (
            np.diff(offsets_of(values)[overlaps.link_offsets]) for values in link_totals
        )

        last_tokens = np.array(np.split(np.flatnonzero(overlaps.closes), 2))
        group_offsets = np.searchsorted(last_tokens[0], offsets_of(counts[0]))
        group_and_link_counts = np.diff(group_offsets), np.diff(overlaps.link_offsets)
        groups = _format_groups(ids, last_tokens, group_offsets, labels)
        yield [
            block["doc_ids"].values,
            *counts,
            *group_and_link_counts,
            n_best,
            count_sum,
            groups,
        ]


def _join_pair_totals(blocks: DataFrame, totals: DataFrame) -> DataFrame:
    """Join each block to the ``totals`` of its pairs. Each pair is joined once per block, regardless of link count."""
    block_pairs = blocks.select("block_id", F.explode("pairs").alias("pair")).join(
        totals, "pair"
    )
    n_partitions = estimate_task_count(blocks, blocks.count(), _BLOCKS_PER_TASK)
    sorted_totals = F.sort_array(F.collect_list(F.struct(*totals.columns))).alias(
        "totals"
    )
    block_totals = (
        block_pairs.repartition(n_partitions, "block_id")
        .groupBy("block_id")
        .agg(sorted_totals)
    )
    joined = blocks.repartition(n_partitions, "block_id").join(
        block_totals.hint("shuffle_hash"), "block_id", "left"
    )
    return joined.withColumn("totals", F.coalesce("totals", F.array()))


def align_tokens(
    docs: DataFrame, tokenizer_a: Location, tokenizer_b: Location
) -> Alignment:
    """Align two tokenizations of each ``text``, prefixed with a space. No special tokens are added or recognised.

    Each tokenizer file is a byte-level ``tokenizers`` definition or a SentencePiece model that adds the prefix space.

    A text that is NULL, empty or does not round-trip through both tokenizers has no tokens, so it gets zero counts and
    empty ``groups``. Texts are never split or truncated. Every row is counted and reported separately, even if its
    ``doc_id`` is NULL or duplicated. Other columns are dropped, and empty input produces empty output.
    """
    spark = docs.sparkSession
    definitions = spark.sparkContext.broadcast(
        (tokenizer_a.read_bytes(), tokenizer_b.read_bytes())
    )
    texts = Corpus.of(
        docs.select(
            docs["doc_id"].cast("bigint"), F.make_valid_utf8("text").alias("text")
        )
    ).rows
    blocks = map_batches(
        texts, partial(_tokenize, definitions=definitions), _BLOCK_SCHEMA
    )
    blocks = materialize_to_storage(
        blocks.withColumn("block_id", F.monotonically_increasing_id())
    )

    a_id = F.shiftright("pair", _ID_BITS)
    b_id = F.col("pair").bitwiseAND((1 << _ID_BITS) - 1)
    links_by_pair = blocks.select(F.inline(F.arrays_zip("pairs", "links"))).groupBy(
        F.col("pairs").alias("pair")
    )
    # Each window partition is bounded by the size of A's vocabulary.
    is_best = F.col("count") == F.max("count").over(Window.partitionBy(b_id))
    totals = materialize_to_storage(
        links_by_pair.agg(F.sum("links").alias("count")).withColumn("is_best", is_best)
    )

    broadcast_totals = None
    if totals.count() * _BYTES_PER_TOTAL <= MAX_BROADCAST_BYTES.of(spark):
        broadcast_totals = spark.sparkContext.broadcast(
            list(map(np.asarray, totals.toArrow().sort_by("pair").columns))
        )
    else:
        blocks = _join_pair_totals(blocks, totals)
    summarize = partial(
        _summarize_documents, definitions=definitions, shared=broadcast_totals
    )
    pairs = totals.select(a_id.alias("a_id"), b_id.alias("b_id"), "count", "is_best")
    return Alignment(
        map_batches(blocks.drop("pairs", "links"), summarize, _DOCUMENT_SCHEMA), pairs
    )
