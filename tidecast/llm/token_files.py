"""Write a corpus as entropy-coded token ids and read it back in parallel.

A published folder contains:

- ``frequencies.bin``: the frequency table shared by all blocks, with one 32-bit frequency per token id.
- ``tokens-*.rans``: blocks of whole documents, in the requested order when the files are sorted by name.
- ``manifest``: one checkpoint per block, recording its file, byte offset and position in the token stream so that it
  can be decoded independently.

A block consists of a header, document ids (64-bit) and lengths (32-bit), rANS states (64-bit) and words (32-bit), and
a CRC-32 of the preceding bytes. The header holds a separate CRC-32 of the token ids. All numbers are little-endian.
Blocks do not store their stream position, so each file can be written without waiting for the sizes of the others.
"""

import itertools
import os
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidecast.llm.corpus import Corpus, map_batches, materialize_to_storage
from tidecast.llm.rans import FrequencyTable
from tidecast.llm.shard_files import (
    AtomicShardWriter,
    open_shard,
    read_manifest,
    write_manifest,
)
from tidecast.llm.texts import (
    Words,
    CachedWordMapper,
    iter_chunks,
    offsets_of,
    slice_by_weight,
)
from tidecast.llm.word_encoder import WordEncoder
from tidecast.operators.ordered import SUM, SeriesOrder, with_running_aggregates
from tidecast.operators.skew import estimate_task_count
from tidecast.session import checkpoint_to_shared_folder
from tidecast.sources.workspace import Location

# Magic bytes, document count, lane count, rANS word count, CRC-32 of the token ids.
_HEADER = struct.Struct("<8sIIII")
_MAGIC = b"TOKRANS2"
_FREQUENCIES_FILE = "frequencies.bin"
_TEXT_BYTES_PER_FILE = 64 << 20
_BLOCKS_PER_READER = 16
_WORD_CACHE_SIZE = 690_000

Encoder = Callable[[pa.Array], Words]
# Returns each document's ``doc_id`` and ``text`` with a ``position`` sort key.
OrderingFn = Callable[[DataFrame], DataFrame]


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Words:
    encodings = (
        tokenizer.encode_batch_fast([text or ""], add_special_tokens=False)[0]
        for text in texts.to_pylist()
    )
    ids = pa.array(
        [np.array(encoding.ids, np.uint32) for encoding in encodings],
        pa.list_(pa.uint32()),
    )
    return Words(ids.values, ids.offsets.to_numpy())


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str, by_word: bool) -> Encoder:
    """Return an encoder whose tokenizer and word cache are shared by all tasks in a Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not by_word:
        return partial(_encode_texts, tokenizer)
    encode_words = CachedWordMapper(
        WordEncoder(tokenizer, definition), _WORD_CACHE_SIZE
    )

    def encode(texts: pa.Array) -> Words:
        return encode_words(Words.of(texts).with_final_marks_apart())

    sample = pa.array([" One  word, it's\ttwo\r\nwords 12 34 etc. "])
    if encode(sample).values != _encode_texts(tokenizer, sample).values:
        raise ValueError(
            "This tokenizer encodes white space or merges across words; it cannot go word by word."
        )
    return encode


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    by_word: bool,
    end_id: int,
    block_tokens: int,
) -> Iterator[list]:
    """Tokenize sorted documents into blocks of token ids, with per-block token frequencies."""
    for chunk in iter_chunks(batches):
        encoded = _get_cached_encoder(definition.value, by_word)(chunk["text"])
        ids = np.insert(encoded.values.to_numpy(), encoded.offsets[1:], end_id)
        lengths = np.diff(encoded.offsets) + 1
        offsets = offsets_of(lengths)
        for row_slice in slice_by_weight(lengths, block_tokens):
            block = ids[offsets[row_slice.start] : offsets[row_slice.stop]]
            counts = np.bincount(block)
            width = np.min_scalar_type(len(counts)).itemsize
            compressed = zstandard.compress(block.astype(f"<u{width}").tobytes(), 1)
            doc_ids = chunk["doc_id"].to_numpy()[row_slice]
            seen_ids = np.flatnonzero(counts)
            row = (
                chunk["file_no"][0],
                len(block),
                doc_ids,
                lengths[row_slice],
                width,
                compressed,
                seen_ids,
                counts[seen_ids],
            )
            yield [[value] for value in row]


def _build_frequency_table(blocks: DataFrame, end_id: int) -> FrequencyTable:
    """Build the corpus-wide token frequency table. Data collected to the driver is bounded by the vocabulary size."""
    token_counts = blocks.select(F.inline(F.arrays_zip("seen", "counts")))
    ids, totals = (
        column.to_numpy()
        for column in token_counts.groupBy("seen").sum("counts").toArrow().columns
    )
    return FrequencyTable.from_counts(
        np.bincount(np.append(ids, end_id), np.append(totals, 1))
    )


def _encode_block(block: dict, table: FrequencyTable) -> bytes:
    ids = np.frombuffer(
        zstandard.decompress(block["ids"]), f"<u{block['width']}"
    ).astype("<u4")
    states, words = table.encode(ids)
    header = _HEADER.pack(
        _MAGIC, len(block["doc_ids"]), len(states), len(words), zlib.crc32(ids)
    )
    sections = zip(
        (block["doc_ids"], block["lengths"], states, words),
        ("<i8", "<u4", "<u8", "<u4"),
    )
    content = header + b"".join(
        np.asarray(values, dtype).tobytes() for values, dtype in sections
    )
    return content + zlib.crc32(content).to_bytes(4, "little")


def _decode_block(content: bytes, start: int, table: FrequencyTable) -> list:
    if (
        not content.startswith(_MAGIC)
        or zlib.crc32(content[:-4]).to_bytes(4, "little") != content[-4:]
    ):
        raise ValueError("A block of tokens is damaged.")
    _, n_docs, n_lanes, n_words, checksum = _HEADER.unpack_from(content)
    layout = np.dtype(
        [
            ("", "<i8", (n_docs,)),
            ("", "<u4", (n_docs,)),
            ("", "<u8", (n_lanes,)),
            ("", "<u4", (n_words,)),
        ]
    )
    doc_ids, lengths, states, words = map(
        np.array, np.frombuffer(content, layout, 1, _HEADER.size)[0]
    )
    offsets = offsets_of(lengths)
    ids = table.decode(states, words, offsets[-1])
    if zlib.crc32(ids) != checksum:
        raise ValueError("A block of tokens does not decode to what was written.")
    doc_tokens = [
        ids[begin:end].tobytes() for begin, end in itertools.pairwise(offsets)
    ]
    return [doc_ids, start + offsets[:-1], lengths, doc_tokens]


def _write_files(
    batches: Iterator[pa.RecordBatch], folder_uri: str, table: Broadcast
) -> Iterator[list]:
    blocks = (
        block for chunk in iter_chunks(batches, "ids") for block in chunk.to_pylist()
    )
    for file_no, file_blocks in itertools.groupby(
        blocks, lambda block: block["file_no"]
    ):
        checkpoints = []
        with AtomicShardWriter(folder_uri, f"tokens-{file_no:08d}.rans") as writer:
            for block in file_blocks:
                content = _encode_block(block, table.value)
                checkpoints.append(
                    (writer.name, writer.n_bytes, len(content), block["n_tokens"])
                )
                writer.write(content)
        yield list(zip(*checkpoints))


def _with_start_offsets(checkpoints: DataFrame) -> DataFrame:
    """Add each block's start offset in the token stream, using a distributed running total."""
    totals = with_running_aggregates(
        checkpoints,
        SeriesOrder([], ["file", "offset"]),
        {"end": (SUM, F.col("n_tokens"))},
    )
    return totals.select(
        "file",
        "offset",
        "n_bytes",
        (F.col("end") - F.col("n_tokens")).alias("start"),
        "n_tokens",
    )


def by_id(docs: DataFrame) -> DataFrame:
    """Assign a ``position`` sort key that orders documents by ascending ``doc_id``."""
    return docs.select(
        "doc_id", "text", docs["doc_id"].cast("bigint").alias("position")
    )


def write_token_files(
    docs: DataFrame,
    output: Location,
    tokenizer_file: Location,
    end_id: int,
    by_word: bool = False,
    block_tokens: int = 1 << 20,
    arrange: OrderingFn = by_id,
) -> DataFrame:
    """Publish each text's token ids, followed by ``end_id``, in the order set by ``arrange``. Return the manifest.

    ``tokenizer_file`` is a definition for the ``tokenizers`` library; no special tokens are added. ``by_word`` encodes
    each distinct word once, producing the same ids several times faster, provided the tokenizer drops whitespace and
    never merges across it or between a letter and following punctuation. Texts are shuffled once and tokenized once;
    their ids are staged in the shared folder until the corpus-wide frequencies are known.

    A NULL or empty text produces only ``end_id``. Texts are never split, so a long text produces an oversized block.
    Rows with duplicate ids, such as those from an upsampled data mix, are all written, with ties broken by text. Rows
    with a NULL ``doc_id`` are dropped. Other columns are ignored, and empty input produces no token files.
    """
    sc = docs.sparkSession.sparkContext
    rows = (
        arrange(docs)
        .withColumn("doc_id", F.col("doc_id").cast("bigint"))
        .filter(F.isnotnull("doc_id"))
    )
    partitioned = rows.repartitionByRange(
        Corpus(rows, docs, "text").tasks(_TEXT_BYTES_PER_FILE), "position"
    )
    sorted_docs = partitioned.sortWithinPartitions("position", "text").select(
        "doc_id",
        F.make_valid_utf8("text").alias("text"),
        F.spark_partition_id().alias("file_no"),
    )
    definition = sc.broadcast(tokenizer_file.read_bytes().decode())
    tokenize = partial(
        _tokenize,
        definition=definition,
        by_word=by_word,
        end_id=end_id,
        block_tokens=block_tokens,
    )
    block_schema = (
        "file_no int, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, width int, ids binary, "
        "seen array<bigint>, counts array<bigint>"
    )
    blocks = materialize_to_storage(map_batches(sorted_docs, tokenize, block_schema))

    table = _build_frequency_table(blocks, end_id)
    with output.new_version() as folder:
        (folder / _FREQUENCIES_FILE).write_bytes(
            table.frequencies.astype("<u4").tobytes()
        )
        write = partial(
            _write_files, folder_uri=folder.uri(), table=sc.broadcast(table)
        )
        checkpoint_schema = (
            "file string, offset bigint, n_bytes bigint, n_tokens bigint"
        )
        checkpoints = checkpoint_to_shared_folder(
            map_batches(blocks.drop("seen", "counts"), write, checkpoint_schema)
        )
        write_manifest(folder, _with_start_offsets(checkpoints))
    return read_manifest(folder)


def _read_blocks(
    batches: Iterator[pa.RecordBatch], folder_uri: str, table: Broadcast
) -> Iterator[list]:
    for checkpoint in (
        checkpoint for batch in batches for checkpoint in batch.to_pylist()
    ):
        with open_shard(folder_uri, checkpoint["file"]) as file:
            content = file.read_at(checkpoint["n_bytes"], checkpoint["offset"])
        yield _decode_block(content, checkpoint["start"], table.value)


def read_token_files(location: Location, from_token: int = 0) -> DataFrame:
    """Read the latest version published to ``location`` by ``write_token_files``. A corrupt block raises an error.

    Returns ``doc_id``, its ``start`` in the token stream, ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit
    integers. To resume reading, set ``from_token``: documents and whole blocks that end before it are skipped.
    """
    folder = location.current()
    table = FrequencyTable(
        np.frombuffer((folder / _FREQUENCIES_FILE).read_bytes(), "<u4")
    )
    in_range = F.col("start") + F.col("n_tokens") > from_token
    blocks = read_manifest(folder).filter(in_range)
    read = partial(
        _read_blocks,
        folder_uri=folder.uri(),
        table=location.spark.sparkContext.broadcast(table),
    )
    partitioned = blocks.repartition(
        estimate_task_count(blocks, blocks.count(), _BLOCKS_PER_READER)
    )
    return map_batches(
        partitioned, read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    ).filter(in_range)
