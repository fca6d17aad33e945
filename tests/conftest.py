"""Shared fixtures for the Spark session and input datasets."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from knotwork.session import STARTUP_SETTINGS, configure
from tests import samples
from tests.compare import collect_rows
from tests.model import ReferenceDataset

# Datasets generated by the tests; any other name refers to a directory under TEST_DATA_DIR.
SYNTHETIC_DATASETS = {
    "built": samples.make_edge_case_tables,
    "scrambled": samples.make_fuzzed_tables,
    "empty": dict,
}
DATASETS = os.environ.get("TEST_WORLDS", "built,empty,sf0.001").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=STARTUP_SETTINGS)
        # Use a fractional-hour UTC offset to catch code that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield configure(session)
    session.stop()


@pytest.fixture(scope="session")
def open_world(tmp_path_factory):
    @cache
    def load_dataset(name):
        if name in SYNTHETIC_DATASETS:
            return samples.write_dataset(
                tmp_path_factory.mktemp(name), **SYNTHETIC_DATASETS[name]()
            )
        return ReferenceDataset(Path(os.environ["TEST_DATA_DIR"]) / name)

    return load_dataset


@pytest.fixture(params=DATASETS)
def world(request, open_world):
    return open_world(request.param)


@pytest.fixture
def built(open_world):
    return open_world("built")


@pytest.fixture
def sent(monkeypatch):
    """Mock the Kafka sink, capturing the options and (topic, key, value) rows of each write in order."""
    writes, original_save = [], DataFrameWriter.save

    def mock_save(writer, *args, **options):
        if options.get("format") == "kafka":
            writes.append((options, collect_rows(writer._df)))
        else:
            original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    return writes
