"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture
def no_python_workers(spark, monkeypatch):
    """Fail any query plan that requires Python workers on the executors."""
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
