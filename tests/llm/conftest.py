"""Shared document fixtures for the corpus tests."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from zenithal.workspace import stage


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """`EDGE_CASE_ROWS`, plus columns whose names collide with the operators' internal columns."""
    return stage(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    """An empty documents DataFrame."""
    return stage(documents(spark, []))


@pytest.fixture(scope="session")
def larger_sample_dir(sample_dir) -> str:
    """Directory of sample tables with enough labelled documents for training."""
    return sample_dir.removesuffix("sf0.001") + "sf0.1"
