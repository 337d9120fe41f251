"""Fixtures for the library tests."""

import pytest

import starweave_testing
from starweave_testing import spark

__all__ = ["spark"]


@pytest.fixture(scope="session", autouse=True)
def close_duckdb():
    yield
    for con in starweave_testing._DUCK.values():
        con.close()
    starweave_testing._DUCK.clear()
