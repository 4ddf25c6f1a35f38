"""Cluster near-duplicate documents by SimHash fingerprint (Charikar, 2002).

Similar fingerprints are found with multi-index hashing (Norouzi, Punjani and Fleet, 2012). If two fingerprints differ
in at most ``r`` bits, one of their ``m`` segments differs in at most ``r // m``. Each segment is therefore indexed in
its own hash table, and a fingerprint probes a small Hamming ball around each of its segments. No pair is missed.
"""

import itertools
import json
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidecast.llm.components import connected_components
from tidecast.llm.corpus import Corpus, map_texts, deduplicate_by_id, exclude_doc_ids
from tidecast.llm.texts import Words, byte_lengths, enumerate_group_members, offsets_of
from tidecast.operators.skew import detect_hot_keys, salted_join
from tidecast.session import checkpoint_to_shared_folder

_BITS = 64
_HASH_SEED = 42


def _compute_fingerprints(chunk: pa.RecordBatch, shingle_words: int) -> list:
    words = Words.of(pc.ascii_lower(chunk["text"]))
    data = (
        Words(words.values, words.offsets[[0, -1]])
        .joined()
        .cast(pa.binary())[0]
        .as_py()
    )
    word_starts = offsets_of(byte_lengths(words.values) + 1)

    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    rows, positions = enumerate_group_members(n_shingles)
    shingle_starts = words.offsets[rows] + positions
    shingle_stops = np.minimum(shingle_starts + shingle_words, words.offsets[rows + 1])
    ranges = zip(
        word_starts[shingle_starts].data, (word_starts[shingle_stops] - 1).data
    )
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:stop], _HASH_SEED) for start, stop in ranges),
        "<u8",
        len(rows),
    )

    fingerprints = np.zeros(chunk.num_rows, np.uint64)
    has_shingles = n_shingles > 0
    shingle_offsets = offsets_of(n_shingles[has_shingles])[:-1]
    byte_planes = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    for bit in range(_BITS):
        bit_counts = np.add.reduceat(
            byte_planes[bit // 8] & (1 << bit % 8) > 0, shingle_offsets, dtype=np.int32
        )
        fingerprints[has_shingles] |= (
            bit_counts > n_shingles[has_shingles] // 2
        ).astype(np.uint64) << np.uint64(bit)
    return [chunk["doc_id"], fingerprints.view(np.int64)]


def _to_signed(bits: int) -> int:
    return bits - (bits >> (_BITS - 1) << _BITS)


def _enumerate_bit_flips(bits: range, radius: int) -> Iterator[dict[str, int]]:
    """Yield every XOR pattern (``flip``) that changes up to ``radius`` of ``bits``, with the segment's ``mask``."""
    mask = _to_signed(sum(1 << bit for bit in bits))
    for distance in range(radius + 1):
        for flipped in itertools.combinations(bits, distance):
            yield {"mask": mask, "flip": _to_signed(sum(1 << bit for bit in flipped))}


def _generate_probes(points: DataFrame, radii: dict[range, int]) -> DataFrame:
    """Explode each point into every ``value`` within each segment's Hamming radius. ``mask`` identifies the segment."""
    flips = json.dumps(
        [
            flip
            for bits, radius in radii.items()
            for flip in _enumerate_bit_flips(bits, radius)
        ]
    )
    exploded = points.select(
        "*",
        F.inline(
            F.from_json(F.lit(flips), "array<struct<mask: bigint, flip: bigint>>")
        ),
    )
    return exploded.withColumn(
        "value",
        F.col("fingerprint").bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flip")),
    )


def find_hamming_pairs(
    points: DataFrame, max_distance: int, segments: int = 2
) -> DataFrame:
    """Return the ``node`` pairs ``(a, b)`` whose ``fingerprint`` values differ in at most ``max_distance`` bits.

    Fingerprints must be distinct. A pair may appear more than once and in either order. Near-duplicates of one text
    can make a bucket arbitrarily large. Members of such a skewed bucket instead probe their full Hamming ball against
    the complete fingerprints once that is cheaper, which bounds the work per fingerprint without changing the result.
    """
    if max_distance < 0 or not 1 <= segments <= _BITS:
        raise ValueError(
            f"max_distance must not be negative, and segments must lie between 1 and {_BITS}."
        )
    bit_ranges = [
        range(_BITS * i // segments, _BITS * (i + 1) // segments)
        for i in range(segments)
    ]
    # By the pigeonhole principle, radii summing to max_distance - segments + 1 guarantee a match in some segment.
    radii = {bits: (max_distance - i) // segments for i, bits in enumerate(bit_ranges)}
    entries = _generate_probes(points, dict.fromkeys(bit_ranges, 0))

    # Each probe is shuffled, which costs about as much as eight comparisons.
    max_bucket_size = max(
        1, sum(math.comb(_BITS, distance) for distance in range(max_distance + 1)) // 8
    )
    hot_buckets = (
        entries.groupBy("mask", "value")
        .count()
        .filter(F.col("count") > max_bucket_size)
    )
    skewed = checkpoint_to_shared_folder(
        entries.join(hot_buckets, ["mask", "value"], "left_semi")
        .select("node", "fingerprint")
        .distinct()
    )
    non_skewed = (
        points if skewed.isEmpty() else points.join(skewed, "fingerprint", "left_anti")
    )

    entries = _generate_probes(non_skewed, dict.fromkeys(bit_ranges, 0))
    # Matching is symmetric, so only the fingerprint with the larger segment value needs to probe.
    probes = _generate_probes(non_skewed, radii).filter(
        F.col("value") <= F.col("value").bitwiseXOR(F.col("flip"))
    )
    if non_skewed is not points:
        entries = entries.unionByName(_generate_probes(points, {range(_BITS): 0}))
        probes = probes.unionByName(
            _generate_probes(skewed, {range(_BITS): max_distance})
        )
    candidates = probes.alias("probe").join(
        entries.hint("shuffle_hash").alias("entry"), ["mask", "value"]
    )
    within_distance = (
        F.bit_count(F.col("probe.fingerprint").bitwiseXOR(F.col("entry.fingerprint")))
        <= max_distance
    )
    return candidates.filter(within_distance).select(
        F.col("probe.node").alias("a"), F.col("entry.node").alias("b")
    )


def _cluster_unique_docs(
    docs: DataFrame, shingle_words: int, max_distance: int, segments: int = 2
) -> DataFrame:
    """Cluster near-duplicate documents. The input must already be deduplicated by id."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    corpus = Corpus.of(docs.select(docs["doc_id"].cast("bigint"), "text"))
    hash_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    hashes = checkpoint_to_shared_folder(
        map_texts(corpus.rows, hash_fn, "doc_id bigint, fingerprint bigint")
    )
    points = checkpoint_to_shared_folder(
        hashes.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        find_hamming_pairs(points, max_distance, segments)
    )
    clusters = points.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    clustered = salted_join(
        hashes,
        clusters,
        ["fingerprint"],
        detect_hot_keys(hashes, ["fingerprint"]),
        ["doc_id"],
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 2
) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    Clusters are the connected components of fingerprints within ``max_distance`` bits of each other.
    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased, with repeats counted. A fingerprint bit is set
    if it is set in more than half of the shingles' XXH64 hashes. A text with fewer words is a single shingle. NULL and
    blank texts get fingerprint 0, which is matched like any other. Texts are never truncated, and identical
    fingerprints are searched only once. Missing and duplicate ids are handled as in ``deduplicate_by_id``.
    Other columns are dropped, and empty input produces empty output.
    """
    return _cluster_unique_docs(
        deduplicate_by_id(docs.select("doc_id", "text")),
        shingle_words,
        max_distance,
        segments,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each ``near_duplicate_groups`` cluster, preserving all columns."""
    unique_docs = deduplicate_by_id(docs)
    clusters = _cluster_unique_docs(unique_docs, shingle_words, max_distance)
    return exclude_doc_ids(
        unique_docs, clusters.filter(F.col("doc_id") != F.col("component_id"))
    )
