"""Run NumPy code on rows that hold large arrays, such as a series, a matrix block or an image.

Rows are transferred in Arrow batches, and their arrays become NumPy views without being copied element by element.
"""

import gc
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidecast.functions.values import integer_divide
from tidecast.shipping import ship_package

Row = dict[str, Any]
Columns = Mapping[str, Any]

MERGE_FAN_IN = 64
_OUTPUT_BATCH_BYTES = 8 << 20


def batch_to_rows(batch: pa.RecordBatch | pa.Table) -> list[Row]:
    """Convert Arrow rows to dictionaries. Numeric lists become read-only NumPy arrays, with NaN for NULL."""
    columns = [
        _values(c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c)
        for c in batch.columns
    ]
    return [dict(zip(batch.schema.names, values)) for values in zip(*columns)]


def _values(column: pa.Array) -> list:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    elements = column.flatten()
    flat = (
        _values(elements)
        if pa.types.is_list(elements.type)
        else elements.to_numpy(zero_copy_only=False)
    )
    values, offset = [], 0
    for length in column.value_lengths().to_pylist():
        values.append(None if length is None else flat[offset : offset + length])
        offset += length or 0
    return values


def _build_arrow_column(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """Concatenate per-row results into an Arrow array. For a list column, each is 2-D with one row per output row."""
    flat = np.concatenate([part.ravel() for part in parts])
    if not pa.types.is_list(kind):
        return pa.array(flat).cast(kind)
    lengths = np.repeat(
        [part.shape[1] for part in parts], [len(part) for part in parts]
    )
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.array(flat).cast(kind.value_type), type=kind
    )


def _build_output_batch(
    passthrough: pa.RecordBatch,
    results: list[list[np.ndarray]],
    result_schema: pa.Schema,
) -> pa.RecordBatch:
    """Build an output batch, repeating each input row's passthrough columns for every row it produced."""
    input_indices = np.repeat(
        np.arange(len(results)), [len(result[0]) for result in results]
    )
    columns = [
        _build_arrow_column([result[i] for result in results], field.type)
        for i, field in enumerate(result_schema)
    ]
    repeated = [column.take(input_indices) for column in passthrough.columns]
    return pa.RecordBatch.from_arrays(
        [*repeated, *columns], names=[*passthrough.schema.names, *result_schema.names]
    )


def _build_output_schemas(
    df: DataFrame, passthrough_cols: Sequence[str], result_ddl: str
) -> tuple[StructType, pa.Schema]:
    result_schema = StructType.fromDDL(result_ddl)
    return StructType(
        [*(df.schema[name] for name in passthrough_cols), *result_schema]
    ), to_arrow_schema(result_schema)


def map_chunks(
    df: DataFrame,
    map_fn: Callable[[list[Row]], Iterable[Columns]],
    passthrough_cols: Sequence[str],
    result_ddl: str,
    chunk_rows: int,
) -> DataFrame:
    """Call ``map_fn`` on up to ``chunk_rows`` rows at a time, so that it can vectorise across them.

    For each input row, in order, ``map_fn`` returns the columns of the ``result_ddl`` schema as arrays with
    one entry per output row. The ``passthrough_cols`` are copied to each output row.
    """
    ship_package(df.sparkSession)
    output_schema, result_schema = _build_output_schemas(
        df, passthrough_cols, result_ddl
    )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.select(list(passthrough_cols))
            results = []
            buffered_bytes = 0
            for start in range(0, batch.num_rows, chunk_rows):
                for columns in map_fn(batch_to_rows(batch.slice(start, chunk_rows))):
                    results.append(
                        [np.asarray(columns[name]) for name in result_schema.names]
                    )
                    buffered_bytes += sum(part.nbytes for part in results[-1])
                    if buffered_bytes > _OUTPUT_BATCH_BYTES:
                        yield _build_output_batch(passthrough, results, result_schema)
                        passthrough = passthrough.slice(len(results))
                        results = []
                        buffered_bytes = 0
            if results:
                yield _build_output_batch(passthrough, results, result_schema)

    return df.mapInArrow(map_partition, output_schema)


def map_rows(
    df: DataFrame,
    map_fn: Callable[[Row], Columns],
    passthrough_cols: Sequence[str],
    result_ddl: str,
) -> DataFrame:
    """Apply ``map_fn`` to each row via ``map_chunks``, for rows large enough to process individually."""
    return map_chunks(
        df, lambda rows: map(map_fn, rows), passthrough_cols, result_ddl, chunk_rows=256
    )


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[list[Row]], Row],
    result_ddl: str,
) -> DataFrame:
    """Reduce each group to one row with the ``result_ddl`` columns. The caller must bound the group size."""
    ship_package(df.sparkSession)
    output_schema, result_schema = _build_output_schemas(df, keys, result_ddl)

    def reduce_group(group: pa.Table) -> pa.Table:
        result = reduce_fn(batch_to_rows(group))
        key_batch = group.select(list(keys)).slice(0, 1).to_batches()[0]
        columns = [np.asarray(result[name])[None] for name in result_schema.names]
        return pa.Table.from_batches(
            [_build_output_batch(key_batch, [columns], result_schema)]
        )

    return df.groupBy(*keys).applyInArrow(reduce_group, output_schema)


@cache
def _freeze_gc_after_imports() -> None:
    """Freeze existing objects so the worker's garbage collection after each task skips imported libraries."""
    gc.collect()
    gc.freeze()


def reduce_consecutive_rows(
    df: DataFrame,
    key: str,
    reduce_fn: Callable[[Any, Iterator[Row]], Row],
    result_ddl: str,
) -> DataFrame:
    """Reduce consecutive rows with the same ``key`` to one row within each partition, without a shuffle.

    ``reduce_fn`` takes the key value and a row iterator, and returns the ``result_ddl`` columns.
    Rows are streamed, so a run can be of any length.
    """
    ship_package(df.sparkSession)
    output_schema, result_schema = _build_output_schemas(df, [key], result_ddl)
    key_schema = to_arrow_schema(StructType([df.schema[key]]))

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_gc_after_imports()
        for key_value, rows in groupby(
            (row for batch in batches for row in batch_to_rows(batch)), itemgetter(key)
        ):
            result = reduce_fn(key_value, rows)
            columns = [np.asarray(result[name])[None] for name in result_schema.names]
            yield _build_output_batch(
                pa.record_batch([[key_value]], schema=key_schema),
                [columns],
                result_schema,
            )

    return df.mapInArrow(reduce_partition, output_schema)


def tree_merge_partials(
    partials: DataFrame,
    keys: Sequence[str],
    slots: int,
    merge_fn: Callable[[list[Row]], Row],
    result_ddl: str,
    down_to: int = 1,
) -> DataFrame:
    """Tree-reduce each key's partial results, indexed by ``slot`` in ``[0, slots)``, to at most ``down_to`` rows.

    Adjacent slots are merged in order, level by level. Each merge takes at most ``MERGE_FAN_IN``
    partials, and the result does not depend on how the rows were partitioned.
    """

    def merge_in_order(rows: list[Row]) -> Row:
        return merge_fn(sorted(rows, key=lambda row: row["child"]))

    while slots > down_to:
        parents = partials.withColumns(
            {"child": F.col("slot"), "slot": integer_divide("slot", MERGE_FAN_IN)}
        )
        partials = reduce_groups(parents, [*keys, "slot"], merge_in_order, result_ddl)
        slots = -(-slots // MERGE_FAN_IN)
    return partials


def merge_all(
    partials: DataFrame,
    slots: int,
    merge_fn: Callable[[list[Row]], Row],
    result_ddl: str,
    in_tasks: bool = False,
) -> Row | None:
    """Merge partial results into one row on the driver, or return None if there are none.

    At most ``MERGE_FAN_IN`` rows are collected. With ``in_tasks``, the final merge runs on an executor
    and only the merged row is collected, at the cost of one more shuffle.
    """
    if in_tasks and slots > 1:
        return next(
            iter(
                batch_to_rows(
                    tree_merge_partials(partials, [], slots, merge_fn, result_ddl)
                    .drop("slot")
                    .toArrow()
                )
            ),
            None,
        )
    rows = batch_to_rows(
        tree_merge_partials(
            partials, [], slots, merge_fn, result_ddl, down_to=MERGE_FAN_IN
        ).toArrow()
    )
    return merge_fn(sorted(rows, key=lambda row: row["slot"])) if rows else None
