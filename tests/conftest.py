"""Shared fixtures: the Spark session, sample datasets and a per-test tracker factory."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.messy import generate_messy_tables
from tests.rows import write_tables
from ticketloom import Tracker, build_session
from ticketloom.sources.files import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> str:
    """Return the path to a sample dataset large enough to measure estimation and model error."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Write a small dataset consisting mostly of edge cases and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def tracker_of(spark, tmp_path_factory) -> Callable[..., Tracker]:
    """Return a factory that builds a Tracker from row lists keyed by table name; omitted tables are empty."""
    return lambda **tables: Tracker(
        spark, write_tables(tmp_path_factory.mktemp("tracker"), **tables)
    )


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def stop_before_publishing(monkeypatch) -> Callable[[str], None]:
    """Return a function that makes the next write to the named table folder fail after its data files are written."""
    original_create_text = Folder.create_text

    def inject_failure(table: str) -> None:
        def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
            if folder.url.endswith(f"/{table}"):
                monkeypatch.setattr(Folder, "create_text", original_create_text)
                raise InterruptedError("stopped by the test")
            original_create_text(folder, name, text)

        monkeypatch.setattr(Folder, "create_text", create_text_or_fail)

    return inject_failure
