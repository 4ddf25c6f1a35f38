"""Helpers for building small test tables and comparing results."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidecast.sources.tables import SCHEMAS

NAN = float("nan")
INF = float("inf")


def get_sample_data_dir(scale: str = "sf0.01") -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema. Requires an active SparkSession."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_input_file(
    data_dir: Path | str, table_name: str, rows: Iterable[Sequence] | pa.Table
) -> str:
    """Append rows to an input table as a new Parquet part file and return ``data_dir``."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(rows, SCHEMAS[table_name])
    )
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )
    return str(data_dir)


def read_input(data_dir: str, table_name: str) -> pa.Table:
    """Read an input table with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def copy_tables(data_dir: Path | str, *table_names: str, scale: str = "sf0.001") -> str:
    """Copy sample tables into ``data_dir`` and return that directory."""
    for table_name in table_names:
        append_input_file(
            data_dir, table_name, read_input(get_sample_data_dir(scale), table_name)
        )
    return str(data_dir)


def read_model_tensors(data_dir: str, model_name: str) -> dict[str, np.ndarray]:
    """Read a stored model's tensors, keyed by name without the model prefix."""
    rows = read_input(data_dir, "model_weights").to_pylist()
    model_rows = (row for row in rows if row["tensor"].startswith(f"{model_name}."))
    return {
        row["tensor"].split(".")[1]: np.reshape(row["weights"], row["shape"])
        for row in model_rows
    }


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir`` and any additional ``tables``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all non-nested columns, using floating-point columns as the last sort keys."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    actual: pa.Array, expected: pa.Array, name: str, tolerance: float
) -> None:
    np.testing.assert_array_equal(
        np.asarray(actual.is_null()), np.asarray(expected.is_null()), f"NULLs of {name}"
    )
    actual = actual.drop_null()
    expected = expected.drop_null()
    if pa.types.is_list(actual.type):
        _assert_same_values(
            actual.value_lengths(),
            expected.value_lengths(),
            f"lengths of {name}",
            tolerance,
        )
        _assert_same_values(actual.flatten(), expected.flatten(), name, tolerance)
    elif pa.types.is_floating(actual.type):
        effective_tolerance = (
            max(tolerance, 1e-6) if actual.type == pa.float32() else tolerance
        )
        np.testing.assert_allclose(
            np.asarray(actual),
            np.asarray(expected),
            effective_tolerance,
            effective_tolerance,
            err_msg=name,
        )
    else:
        np.testing.assert_array_equal(np.asarray(actual), np.asarray(expected), name)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that two tables contain the same rows, ignoring order. Tuples must follow ``actual``'s column order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    if isinstance(expected, list):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(records, actual.schema)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(
        expected.select(actual.column_names)
    )
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            name,
            tolerance,
        )


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a result matches a DuckDB query over the same input tables."""
    assert_same_rows(actual, run_sql(sql, data_dir))


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of Spark jobs run so far in the ``with`` block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def collect_shuffle_stats(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute a query and return the column names and row count of each shuffle in its final physical plan."""
    df.toArrow()
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "Exchange":
            shuffles.append(
                (
                    list(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
        elif node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += map(node.children().apply, range(node.children().size()))
    return shuffles
