"""Turn raw documents into token files for training: filter, deduplicate, decontaminate, mix and encode.

Each stage reads the full output of the previous stage. Results are persisted as Parquet, so they can be inspected and
an executor failure only recomputes the current stage. See the operators' docstrings for how NULLs and duplicate rows
are handled; columns outside the ``documents`` schema pass through to the last stage unchanged. Every stage returns an
empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.corpus import read_table
from tidecast.llm.decontamination import drop_contaminated
from tidecast.llm.jobs import export_tokens, build_standard_mix, train_toxicity
from tidecast.llm.mixing import in_training_order, resample_documents
from tidecast.llm.simhash import drop_near_duplicates
from tidecast.llm.toxicity import drop_toxic
from tidecast.sources.workspace import open_workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to bring each source closest to its target size. Copies keep their ``doc_id``."""
    return resample_documents(docs, build_standard_mix(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files in the mix's training order and return each document's position and checksum."""
    return export_tokens(docs, output, arrange=in_training_order)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_to_weights),
    ("token_id_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``sf_dir``, saving each result under its stage name and token files under ``tokens``."""
    workspace = open_workspace(spark, output, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"output": workspace.path} if stage is write_tokens else {}
        docs = (workspace / name).store(stage(spark, docs, sf_dir, **options))
    return docs
