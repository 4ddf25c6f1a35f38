"""Mix sources to target weights, interleaved so that every contiguous range of the output has those weights.

Each source's documents are shuffled, concatenated, repeated if needed, and split into blocks of a fixed word count.
The mix is a sequence of slots, one per block. Slot ``t`` maps to the golden-ratio point ``t / phi mod 1`` and takes the
next block from the source whose cumulative weight interval contains that point. This low-discrepancy sequence keeps any
range of slots within a few blocks of each source's expected count; random sampling would be off by its square root.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.values import finite, integer_divide
from tidecast.llm.corpus import Corpus, deduplicate_by_id
from tidecast.operators.ordered import (
    SUM,
    SeriesOrder,
    forward_fill,
    with_running_aggregates,
    with_position,
)
from tidecast.operators.prepare import concat_tables
from tidecast.operators.skew import lookup_join
from tidecast.session import checkpoint_to_shared_folder, shuffle_partitions

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_CELLS = 1 << 16
_SOURCE_ORDER = SeriesOrder([], ["source_key"])


class Mix(NamedTuple):
    """The result of mixing: a per-document report and the segments that make up the training stream.

    ``documents``: ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``, the number of words
    ``taken``, and the ``slots`` they are assigned to.
    ``pieces``: segments of ``n_words`` starting at ``first_word`` of a ``doc_id``, with their ``slot`` and ``epoch``.
    Sorting them by ``slot`` and ``offset`` gives the training order.
    """

    documents: DataFrame
    pieces: DataFrame


def _source_key() -> Column:
    """Build a non-null join key that sorts sources by code point, with NULL last."""
    return F.coalesce(F.concat(F.lit("+"), "source"), F.lit("-")).alias("source_key")


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("bigint")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to each ``source``, ordered by code point with NULL last."""
    sources = with_position(
        docs.select("source").distinct().select("source", _source_key()), _SOURCE_ORDER
    )
    return sources.select(
        "source",
        F.lit(list(map(float, cycle)))[F.col("position") % len(cycle)].alias("weight"),
    )


def _allocate_targets(sources: DataFrame, share: float, max_epochs: float) -> Column:
    """Allocate the word budget by weight, redistributing any excess over a source's cap to the other sources."""
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        n_capped, total_words, capped_words, uncapped_weight = sources.select(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return F.least(cap, F.col("weight") * words_per_weight)
        prev_n_capped = n_capped
        words_per_weight = (share * total_words - (capped_words or 0)) / uncapped_weight


def golden_stride(n_slots: int) -> int:
    """Return a stride near ``n_slots / phi`` that is coprime with ``n_slots``, so it visits each point once.

    This gives every source exactly as many slots as it has blocks. The most uniform candidate is the one whose ratio
    to ``n_slots`` has the smallest sum of continued fraction terms, since the golden ratio's terms are all 1.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total += dividend // stride
            dividend, stride = stride, dividend % stride
        return total

    ideal = round(n_slots * _INVERSE_GOLDEN_RATIO)
    candidates = sorted(
        range(max(1, ideal - 200), ideal + 201), key=lambda stride: abs(stride - ideal)
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, n_slots) == 1),
        key=sum_partial_quotients,
    )


def schedule(sources: DataFrame) -> DataFrame:
    """Assign a source and ``block`` to each ``slot``, given each source's ``source_key`` and ``n_blocks``."""
    spark = sources.sparkSession
    n_slots = sources.select(F.sum("n_blocks")).first()[0] or 0
    cell_width = max(64, n_slots // _CELLS)
    point = (
        F.col("id").cast("decimal(38, 0)") * golden_stride(n_slots) % n_slots
    ).cast("bigint")
    slots = spark.range(n_slots, numPartitions=shuffle_partitions(spark)).select(
        F.col("id").alias("slot"),
        point.alias("point"),
        integer_divide(point, cell_width).alias("cell"),
    )
    # Each source covers the points in [start, stop). Binning points into cells turns the range join into an equi-join.
    non_empty_sources = sources.filter(F.col("n_blocks") > 0).select(
        "source_key", "n_blocks"
    )
    ranges = with_running_aggregates(
        non_empty_sources, _SOURCE_ORDER, {"stop": (SUM, F.col("n_blocks"))}
    )
    start = F.col("stop") - F.col("n_blocks")
    stop = F.col("stop")
    cells = F.explode(
        F.sequence(
            integer_divide(start, cell_width), integer_divide(stop - 1, cell_width)
        )
    )
    assigned = slots.join(ranges.withColumn("cell", cells), "cell").filter(
        F.col("point").between(start, stop - 1)
    )
    return with_position(
        assigned.select("source_key", "slot"), _per_source_order("slot"), "block"
    )


def _per_source_order(*order_by: str) -> SeriesOrder:
    """Order rows within each source. Sources are few and may be huge, so all are range-partitioned as hot keys."""
    return SeriesOrder(["source_key"], order_by, hot=F.lit(True))


def _split_into_blocks(docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Reshuffle each source for every epoch and split its first ``quota`` words into numbered blocks."""
    last_epoch = integer_divide(F.col("quota") - 1, F.col("source_size"))
    copies = docs.filter((F.col("size") > 0) & (F.col("quota") > 0)).select(
        "source_key",
        "doc_id",
        "size",
        "quota",
        F.explode(F.sequence(F.lit(0), last_epoch)).alias("epoch"),
    )
    shuffled = copies.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
    with_offsets = with_running_aggregates(
        shuffled,
        _per_source_order("epoch", "draw", "doc_id"),
        {"end": (SUM, F.col("size"))},
    )

    start = F.col("end") - F.col("size")
    stop = F.least("end", "quota")
    blocks = F.explode(
        F.sequence(
            integer_divide(start, block_words), integer_divide(stop - 1, block_words)
        )
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest(start, block_start)
    return (
        with_offsets.filter(start < stop)
        .withColumn("block", blocks)
        .select(
            "source_key",
            "block",
            "doc_id",
            "epoch",
            (piece_start - block_start).alias("offset"),
            (piece_start - start).alias("first_word"),
            (F.least(stop, block_start + block_words) - piece_start).alias("n_words"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Sample ``share`` times the corpus word count, split across sources by ``weights`` (``source``, ``weight``).

    No source or document is used more than ``max_epochs`` times (rounded up for documents). Each source contributes
    exactly its target, rounded to a whole word, so its last block may be partial and its last document truncated. The
    result is deterministic for a given ``seed``, regardless of partitioning.

    NULL is treated as a regular source. Sources without a positive weight contribute nothing, and multiple weights for
    one source are summed. NULL and blank texts have size 0 and are never sampled; long texts span multiple blocks.
    Missing and duplicate ids are handled as in ``deduplicate_by_id``. Other columns are dropped, and empty input
    produces an empty mix.
    """
    if share < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "share must not be negative, and max_epochs and block_words must be positive."
        )
    corpus = Corpus.by_id(docs.select("doc_id", "text", "source"))
    doc_sizes = checkpoint_to_shared_folder(
        corpus.rows.select("doc_id", "source", _source_key(), _size().alias("size"))
    )

    source_weights = weights.groupBy(_source_key()).agg(
        F.sum(finite("weight")).alias("weight")
    )
    sources = (
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source_key", "left")
    )
    sources = checkpoint_to_shared_folder(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    target = _allocate_targets(sources, share, max_epochs)
    quota = F.round(target).cast("bigint")
    sources = sources.withColumns(
        {"target": target, "quota": quota, "n_blocks": F.ceil(quota / block_words)}
    )

    with_quotas = lookup_join(doc_sizes, sources, ["source_key"], ["doc_id"])
    pieces = _split_into_blocks(with_quotas, block_words, seed).join(
        schedule(sources), ["source_key", "block"]
    )
    pieces = pieces.select("slot", "offset", "doc_id", "epoch", "first_word", "n_words")
    slots = F.sort_array(F.collect_set("slot")).alias("slots")
    doc_usage = pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"), slots)
    report = (
        with_quotas.join(doc_usage, "doc_id", "left")
        .fillna({"taken": 0})
        .withColumn("slots", F.nvl("slots", F.array()))
    )
    return Mix(
        report.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "slots"
        ),
        pieces,
    )


def resample_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each row of ``docs``, with all its columns, once for every time the mix samples it.

    Texts are never truncated. If a source's target ends mid-document, that copy is either kept whole or dropped,
    whichever is closer to the target. On a tie it is kept.
    """
    unique_docs = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    copies = mix.pieces.groupBy("doc_id", "epoch").agg(
        F.sum("n_words").alias("n_words")
    )
    copies = copies.join(mix.documents.select("doc_id", "size", "target"), "doc_id")
    # The pieces end at the rounded target, but distance is measured to the unrounded one.
    unrounded_words = F.col("n_words") + (F.col("target") - F.round("target"))
    return unique_docs.join(
        copies.filter(2 * unrounded_words >= F.col("size")), "doc_id"
    ).select("row.*")


def in_training_order(
    mixed: DataFrame, block_words: int = 2048, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a ``position`` that sorts whole documents by the golden-ratio schedule.

    The input is already mixed, e.g. by ``resample_documents``, so each source keeps its share of the input and copies
    of a document are treated as its epochs. A document is positioned by its first word, and an empty document counts
    as one word. Rows without an id are dropped.
    """
    valid_docs = mixed.filter(F.isnotnull("doc_id")).select(
        "doc_id", _source_key(), "text"
    )
    hashed_docs = valid_docs.withColumn("digest", F.xxhash64("text"))
    doc_sizes = checkpoint_to_shared_folder(
        hashed_docs.withColumn("size", F.greatest(_size(), F.lit(1))).drop("text")
    )
    copy_order = SeriesOrder.measured(doc_sizes, ["doc_id"], ["source_key", "digest"])
    shuffled = with_position(doc_sizes, copy_order, "epoch").withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "doc_id")
    )
    with_offsets = with_running_aggregates(
        shuffled,
        _per_source_order("epoch", "draw", "doc_id"),
        {"end": (SUM, F.col("size"))},
    )

    start = F.col("end") - F.col("size")
    sources = checkpoint_to_shared_folder(
        doc_sizes.groupBy("source_key").agg(
            F.ceil(F.sum("size") / block_words).alias("n_blocks")
        )
    )
    scheduled = with_offsets.withColumn(
        "block", integer_divide(start, block_words)
    ).join(schedule(sources), ["source_key", "block"])
    position = (F.col("slot") * block_words + start % block_words).alias("position")
    positions = checkpoint_to_shared_folder(
        scheduled.select("doc_id", "epoch", position)
    )

    # Number the copies and fill in their positions in two scans over one partitioning; a join would reshuffle the text.
    combined = concat_tables([positions, hashed_docs], ordinal="is_text")
    with_counts = with_running_aggregates(
        combined, copy_order, {"n_copies": (SUM, F.col("is_text"))}
    )
    with_epochs = with_counts.withColumn(
        "epoch", F.coalesce("epoch", F.col("n_copies") - 1)
    )
    filled = forward_fill(
        with_epochs,
        SeriesOrder(["doc_id"], ["epoch", "is_text"], copy_order.hot),
        ["position"],
    )
    return filled.filter(F.col("is_text") == 1).select("doc_id", "text", "position")
