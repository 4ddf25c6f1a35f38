"""Jobs that run each corpus operator on a directory of tables and report results per document, page or query."""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.conversation_repair import repair_conversations
from tidecast.llm.corpus import Corpus, read_table
from tidecast.llm.decontamination import find_benchmark_items
from tidecast.llm.mixing import Mix, assign_cyclic_weights, mix_sources
from tidecast.llm.neighbours import audit_neighbours, nearest_neighbours
from tidecast.llm.pseudonyms import pseudonymize
from tidecast.llm.quality import score_quality
from tidecast.llm.simhash import near_duplicate_groups
from tidecast.llm.substring_dedup import remove_repeated_windows
from tidecast.llm.suffix_dedup import remove_repeated_bytes
from tidecast.llm.token_alignment import align_tokens
from tidecast.llm.token_files import (
    OrderingFn,
    by_id,
    read_token_files,
    write_token_files,
)
from tidecast.llm.token_groups import aligned_spans, rank_token_mappings
from tidecast.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, score_toxicity
from tidecast.llm.warc import read_warc, write_warc
from tidecast.sources.workspace import Location, open_workspace

logger = logging.getLogger(__name__)

SECRET_CONFIG_KEY = "spark.tidecast.pseudonymSecret"
DEMO_SECRET = "public secret for trial runs"
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first. Report each document's removed count and output hash."""
    deduped = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first. Report each document's removed counts and output hash."""
    deduped = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=100
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply base quality rules to each document, then detect outliers within each language and source."""
    scored = score_quality(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    distance = F.round("distance", 6).alias("distance")
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", distance, "yardstick"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC under ``archives``, deduplicating payloads, and read back the record metadata."""
    archive_dir = open_workspace(spark, output, "warc") / "archives"
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return read_warc(
        archive_dir,
        ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
    )


def pii_pseudonyms(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Replace personal numbers, dates and email addresses with consistent pseudonyms.

    ``secret`` falls back to the session's ``spark.tidecast.pseudonymSecret``, then to a public demo secret.
    """
    secret = secret or spark.conf.get(SECRET_CONFIG_KEY, DEMO_SECRET)
    if secret == DEMO_SECRET:
        logger.warning(
            "%s is not set, so anyone can reverse these pseudonyms.", SECRET_CONFIG_KEY
        )
    return pseudonymize(
        Corpus.of(read_table(spark, data_dir, "documents")).rows, secret
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing edits to up to 20% of the item's words."""
    return find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking SimHash fingerprints of 3-word shingles within Hamming distance 2."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model, holding out the labels of a fixed third of the documents for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's deobfuscated text for toxicity and flag the documents in the holdout set."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity(spark, data_dir)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix of 150% of the corpus word count, with cyclic source weights 5, 2, 1 and at most two epochs each."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), share=1.5, max_epochs=2
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``build_standard_mix`` to all documents and report the number of words sampled from each."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).documents


def _resolve_tokenizer_dir(spark: SparkSession, folder: str | None) -> Location:
    """Return the tokenizer directory, defaulting to the local path in the ``TOKENIZER_DIR`` environment variable."""
    return Location(
        spark, folder or f"file:{Path(os.environ['TOKENIZER_DIR']).absolute()}"
    )


def export_tokens(
    docs: DataFrame,
    output: str | None = None,
    tokenizer_dir: str | None = None,
    arrange: OrderingFn = by_id,
) -> DataFrame:
    """Write token IDs under ``tokens``, then read them back to report each document's offset and checksum."""
    spark = docs.sparkSession
    tokenizers = _resolve_tokenizer_dir(spark, tokenizer_dir)
    output_dir = open_workspace(spark, output, "tokens") / "tokens"
    write_token_files(
        docs,
        output_dir,
        tokenizers / TOKENIZER_FILE,
        EOS_TOKEN_ID,
        by_word=True,
        arrange=arrange,
    )
    return read_token_files(output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_id_output(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Apply ``export_tokens`` to all documents."""
    return export_tokens(
        read_table(spark, data_dir, "documents"), output, tokenizer_dir
    )


def cross_tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document, and report how common its links are and a hash of its groups."""
    tokenizer_paths = (
        _resolve_tokenizer_dir(spark, tokenizer_dir) / name
        for name in ALIGNED_TOKENIZERS
    )
    aligned = align_tokens(
        read_table(spark, data_dir, "documents"), *tokenizer_paths
    ).documents
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def aligned_token_spans(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token IDs from two tokenizers, and the token and byte spans that cover the same text."""
    tokenizer_paths = (
        _resolve_tokenizer_dir(spark, tokenizer_dir) / name
        for name in ALIGNED_TOKENIZERS
    )
    return aligned_spans(read_table(spark, data_dir, "documents"), *tokenizer_paths)


def token_translations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Map token IDs from one tokenizer to another, weighted by how often they overlap in the documents."""
    tokenizer_paths = (
        _resolve_tokenizer_dir(spark, tokenizer_dir) / name
        for name in ALIGNED_TOKENIZERS
    )
    return rank_token_mappings(
        align_tokens(read_table(spark, data_dir, "documents"), *tokenizer_paths).pairs
    )


def _read_vectors_and_queries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    vectors = read_table(spark, data_dir, "embeddings")
    return vectors, vectors.filter(F.col("vec_id") % 50 == 0)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours, excluding itself, of each embedding whose ID is divisible by 50."""
    return nearest_neighbours(*_read_vectors_and_queries(spark, data_dir), k=5)


def embedding_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall of ``embedding_neighbours`` per rank and overall (the row with a NULL rank)."""
    audit = audit_neighbours(
        embedding_neighbours(spark, data_dir),
        *_read_vectors_and_queries(spark, data_dir),
        k=5,
    )
    return audit.rollup("rank").agg(
        F.count("*").alias("n_true"),
        F.avg(F.col("is_found").cast("int")).alias("recall"),
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply minimum-cost edits so that user and assistant turns alternate, and flag the turns to train on."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).turns()
