"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
sets and the ``odd`` set (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from payweek.session import build_session

TABLES = ["punches", "timesheets", "rate_card", "site_map", "clock_taps"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    state = str(tmp_path_factory.mktemp("state"))
    session = build_session("local[*]", "payweek-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": state})
    session.sparkContext.setCheckpointDir(state)
    yield session
    session.stop()
