"""Shared fixtures: one local Spark session and the test data folder."""

from __future__ import annotations

import os

import pytest

from bourse import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return root
