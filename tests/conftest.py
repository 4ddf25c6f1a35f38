"""Fixtures shared by all tests."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.support import get_sample_data_dir
from tidecast import limits
from tidecast.session import build_session, session_setting
from tidecast.sources.workspace import Location


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A session whose time zone has a DST transition within the sample data, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    return build_session(
        "local[*]",
        settings
        | {"spark.ui.showConsoleProgress": "false", "spark.log.level": "ERROR"},
    )


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A folder of small handwritten edge-case tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest, awkward: str) -> str:
    """The input folder, parametrized over the sample tables and the edge-case tables."""
    return awkward if request.param == "awkward" else get_sample_data_dir("sf0.001")


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Location:
    """An empty output folder."""
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture
def set_limit(spark: SparkSession) -> Iterator[Callable[[limits.Limit, int], None]]:
    """Yield a function that overrides a size limit for the duration of one test."""
    with ExitStack() as stack:
        yield lambda limit, value: stack.enter_context(
            session_setting(spark, limit.setting, value)
        )


@pytest.fixture
def as_if_large(set_limit: Callable[[limits.Limit, int], None]) -> None:
    """Lower the size limits so that small inputs exercise the code paths for large and skewed data."""
    set_limit(limits.HOT_KEY_ROWS, 1)
    set_limit(limits.MAX_GROUP_VALUES, 40)
    set_limit(limits.MAX_FORECAST_PATHS, 3)
    set_limit(limits.MAX_BROADCAST_BYTES, 0)
    set_limit(limits.WHOLE_FILE_BYTES, 60)
