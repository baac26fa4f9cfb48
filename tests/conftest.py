from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from reelrank.operators import joins
from tests.odd_tables import write_edge_case_tables
from tests.support import data_dir, settings, start_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_session()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def no_broadcast(spark, monkeypatch) -> Iterator[None]:
    """Disable automatic broadcast joins and sample every row so that hot keys are detected in small tables."""
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
