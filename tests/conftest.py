"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest
from pyspark.sql import SparkSession

from hailstone.runtime import local_session
from hailstone.settings import RUN_DATE_ENV_VAR
from hailstone.sources.store import TableStore
from tests.builders import RUN_SETTINGS
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session", autouse=True)
def run_date():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(RUN_DATE_ENV_VAR, RUN_SETTINGS.run_date.isoformat())
        yield


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session()
    # Use a time zone with DST to expose wall-clock timestamps that get converted through the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd(small, tmp_path_factory) -> str:
    """Return the path to a copy of the small dataset with added rows covering the jobs' edge cases."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(small, output_dir)
    return str(output_dir)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "warehouse"))
