"""Fixtures for the corpus operator tests."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.support import get_executed_plan


@pytest.fixture
def no_python(monkeypatch):
    """Fail if the physical plan of any Parquet write runs Python on the executors."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert not re.search("Python|Pandas|InArrow", get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
