"""Read text files into a DataFrame of numbered lines.

Spark's CSV reader cannot report source line numbers or match columns by name against each file's header, and
the rows it drops as malformed depend on the columns selected. The parsers therefore use these lines as input.

There is one row per non-empty ``line``, with its ``line_no`` (1-based, counting all lines), its ``row_no``
(0-based, counting non-empty lines), the file's ``first_line`` and its first non-empty line, ``first_row``.
Both LF and CRLF line endings are supported.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.limits import WHOLE_FILE_BYTES
from tidecast.operators.ordered import MIN, SUM, SeriesOrder, with_running_aggregates
from tidecast.operators.prepare import with_column_computed_once
from tidecast.session import session_setting

# File extensions that Spark recognizes as compressed text.
COMPRESSED_SUFFIX_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_BYTE_ORDER_MARK = "\ufeff"


def text_to_lines(content: Column) -> Column:
    """Split text into an array of lines."""
    return F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n")


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode whole-file ``content`` into numbered, non-empty lines, preserving the other columns."""
    numbered = F.transform(
        text_to_lines(F.col("content")),
        lambda line, i: F.struct((i + 1).alias("line_no"), line.alias("line")),
    )
    passthrough_cols = [column for column in files.columns if column != "content"]
    with_lines = with_column_computed_once(
        files, "_rows", F.filter(numbered, lambda row: row["line"] != "")
    )
    first_row = F.get("_rows", 0)
    exploded = with_lines.select(
        *passthrough_cols,
        first_row.alias("_first"),
        F.posexplode("_rows").alias("row_no", "_row"),
    )
    return exploded.select(
        *passthrough_cols,
        F.col("_row.line_no").cast("bigint").alias("line_no"),
        F.col("row_no").cast("bigint"),
        "_row.line",
        F.when(F.col("_first.line_no") == 1, F.col("_first.line"))
        .otherwise("")
        .alias("first_line"),
        F.col("_first.line").alias("first_row"),
    )


def scan_files(
    spark: SparkSession,
    folder: str | list[str],
    file_format: str = "binaryFile",
    **options: str,
) -> DataFrame:
    """Read a folder or path list recursively; by default one row per file with ``path``, ``length``, ``content``."""
    # Cap listing parallelism; Spark would otherwise launch one task per subfolder.
    with session_setting(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    ):
        return (
            spark.read.format(file_format)
            .options(recursiveFileLookup="true", **options)
            .load(folder)
        )


def _file_text() -> Column:
    content = F.col("content")
    bom = _BYTE_ORDER_MARK.encode()
    start = F.when(F.startswith(content, F.lit(bom)), len(bom)).otherwise(0)
    end = F.length(content) - F.endswith(content, F.lit(b"\r")).cast("int")
    return F.substring(content, start + 1, end - start).cast("string")


def read_lines(
    spark: SparkSession,
    folder: str,
    add_metadata: Callable[[DataFrame], DataFrame] = lambda files: files,
    required: bool = False,
) -> DataFrame:
    """Read all lines under a folder, with their ``file_path`` and the columns ``add_metadata`` derives from it.

    Small files are read whole, one per row, and need no shuffle. Large and compressed files are read line by line
    and numbered with a running count, so there is no file size limit. Both methods produce the same lines, stripping
    a file's leading byte order mark and trailing CR. Raises ``FileNotFoundError`` if ``required`` is set and the
    folder has no non-empty files.
    """
    path = F.col("_metadata.file_path")
    is_large = (F.col("_metadata.file_size") > WHOLE_FILE_BYTES.of(spark)) | path.rlike(
        COMPRESSED_SUFFIX_PATTERN
    )
    files = scan_files(spark, folder)
    if required and files.select("length").isEmpty():
        raise FileNotFoundError(f"There are no files with any content in {folder}")
    small_file_lines = explode_lines(
        add_metadata(
            files.filter(~is_large).select(path, _file_text().alias("content"))
        )
    )
    if files.filter(is_large).select("length").isEmpty():
        return small_file_lines
    large_file_scan = scan_files(spark, folder, "text", lineSep="\n").filter(is_large)
    return small_file_lines.unionByName(
        add_metadata(assign_line_numbers(large_file_scan))
    )


def assign_line_numbers(scan: DataFrame) -> DataFrame:
    """Number the lines of a text scan per ``file_path``, across input splits, and drop empty lines."""
    text = scan.select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        "value",
    )
    # Each split is read sequentially, so its offset and a monotonically increasing ID give the order within the file.
    line = F.regexp_replace("value", r"\r\z", "").alias("line")
    raw_lines = text.select(
        "file_path", "block", F.monotonically_increasing_id().alias("place"), line
    )
    is_non_empty = F.col("line") != ""
    sortable_line = F.struct("block", "place", "line")
    aggregates = {
        "line_no": (SUM, F.lit(1)),
        "rows_so_far": (SUM, is_non_empty.cast("int")),
        "first_line": (MIN, sortable_line),
        "first_row": (MIN, F.when(is_non_empty, sortable_line)),
    }
    numbered = with_running_aggregates(
        raw_lines,
        SeriesOrder.measured(text, ["file_path"], ["block", "place"]),
        aggregates,
    )
    return numbered.filter(is_non_empty).select(
        "file_path",
        "line_no",
        (F.col("rows_so_far") - 1).alias("row_no"),
        "line",
        F.col("first_line.line").alias("first_line"),
        F.col("first_row.line").alias("first_row"),
    )
