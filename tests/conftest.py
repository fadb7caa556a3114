from __future__ import annotations

import os
from pathlib import Path

import pytest

from riskframe.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Spread small inputs over several partitions and Arrow batches to simulate a large dataset."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )


@pytest.fixture
def count_rows(spark, monkeypatch):
    """Return a helper that patches a function to count its output rows in an accumulator, including recomputations."""

    def instrument(module, name: str):
        original = getattr(module, name)
        row_count = spark.sparkContext.accumulator(0)

        def count_batch_rows(batches):
            for batch in batches:
                row_count.add(batch.num_rows)
                yield batch

        def wrapper(*args, **kwargs):
            df = original(*args, **kwargs)
            return df.mapInArrow(count_batch_rows, df.schema)

        monkeypatch.setattr(module, name, wrapper)
        return row_count

    return instrument


def _data_dir_for_scale(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir_for_scale("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir_for_scale("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _data_dir_for_scale("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory whose tables are empty except for two stored models."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)
