"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark import cloudpickle

import tunestack
from tunestack.session import local_session

# Python workers then load the package's functions from the pickles.
cloudpickle.register_pickle_by_value(tunestack)

DATA = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = local_session(cores=8, shuffle_partitions=8, app="tunestack-tests")
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(DATA / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(DATA / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(DATA / "odd")
