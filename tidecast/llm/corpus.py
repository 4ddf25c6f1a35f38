"""Input table schemas for a text corpus, and helpers for sizing, partitioning and processing the tables."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidecast.llm.texts import CHUNK_BYTES, iter_chunks
from tidecast.operators.skew import broadcast_if_small
from tidecast.session import (
    checkpoint_to_shared_folder,
    session_setting,
    shuffle_partitions,
)
from tidecast.shipping import ship_package

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class Corpus:
    """An input DataFrame (``given``), its ``text`` column name, and the same ``rows`` partitioned across the cores."""

    rows: DataFrame
    given: DataFrame
    text: str

    @classmethod
    def of(cls, df: DataFrame, key: str = "doc_id", text_col: str = "text") -> "Corpus":
        """Build a corpus, repartitioning only if a scan of the partition ids finds too few non-empty partitions."""
        n_partitions = df.select(F.spark_partition_id()).distinct().count()
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        return cls(
            df.repartition(n_cores, key) if 2 * n_partitions <= n_cores else df,
            df,
            text_col,
        )

    @classmethod
    def by_id(
        cls, df: DataFrame, key: str = "doc_id", text_col: str = "text"
    ) -> "Corpus":
        """Build a corpus after deduplicating the rows with ``deduplicate_by_id``."""
        return cls.of(deduplicate_by_id(df, key, text_col), key, text_col)

    def tasks(self, bytes_per_task: int) -> int:
        """Return the number of tasks needed for each to process at most about ``bytes_per_task`` of text."""
        n_bytes = self.given.select(F.sum(F.octet_length(self.text))).first()[0] or 0
        return max(
            shuffle_partitions(self.given.sparkSession), -(-n_bytes // bytes_per_task)
        )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop rows with a NULL id and keep the first row per id, ordered by text with NULLs last.

    The id column is checked for duplicates first, so the text is not shuffled when ids are already unique.
    """
    non_null_df = df.filter(F.isnotnull(key))
    if (non_null_df.groupBy(key).count().select(F.max("count")).first()[0] or 0) <= 1:
        return non_null_df
    row = F.col("row")
    window = Window.partitionBy(row[key]).orderBy(
        row[text_col].asc_nulls_last(), F.xxhash64(F.to_json(row))
    )
    ranked = non_null_df.select(F.struct("*").alias("row")).withColumn(
        "rank", F.row_number().over(window)
    )
    return ranked.filter(F.col("rank") == 1).select("row.*")


def exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Remove documents whose ``doc_id`` is in ``excluded_df`` using a null-safe anti join. Keeps all columns."""
    excluded_ids = broadcast_if_small(
        checkpoint_to_shared_folder(excluded_df.select("doc_id"))
    )
    return docs.alias("docs").join(
        excluded_ids.alias("ids"),
        F.col("docs.doc_id").eqNullSafe(F.col("ids.doc_id")),
        "left_anti",
    )


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder and delete upstream shuffle files immediately instead of waiting for GC."""
    with session_setting(
        df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    ):
        return checkpoint_to_shared_folder(df.select("*"))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield the columns of ``schema`` for each output batch.

    Unless the session already sets a limit, this caps Arrow batches at ``CHUNK_BYTES`` for the rest of the session.
    Each task holds several off-heap copies of a batch, and Spark's default of 10,000 rows is tens of megabytes of text.
    """
    spark = df.sparkSession
    spark.conf.set(
        _ARROW_BATCH_BYTES_KEY, spark.conf.get(_ARROW_BATCH_BYTES_KEY, str(CHUNK_BYTES))
    )
    ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to chunks of a few megabytes of complete texts. It must return the columns of ``schema``."""
    return map_batches(df, lambda batches: map(func, iter_chunks(batches)), schema)
