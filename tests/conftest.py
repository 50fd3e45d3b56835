import os
from collections.abc import Callable, Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from roadledger import Store, build_session
from tests.awkward import write_edge_case_inputs
from tests.builders import write_inputs

settings.register_profile(
    "spark",
    max_examples=25,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a SparkSession in a non-UTC time zone, since results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config values. The originals are restored on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(original_conf)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return a store with no tables."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def store_with(spark, tmp_path_factory) -> Callable[..., Store]:
    """Return a factory that creates a store seeded with the given rows, keyed by table name."""

    def make_store(**rows_by_table: list[dict]) -> Store:
        input_dir = write_inputs(tmp_path_factory.mktemp("inputs"), **rows_by_table)
        return Store(spark, str(tmp_path_factory.mktemp("store")), input_dir)

    return make_store
