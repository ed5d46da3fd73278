"""Fixtures for streaming sources that tests populate batch by batch and a sink that collects output for assertions."""

import pytest

from streamguard.sources import schemas
from tests.support import CollectingSink, FileStreamSource


@pytest.fixture
def lines(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "lines", schemas.LINE_SCHEMA)


@pytest.fixture
def topic(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "topic", schemas.MESSAGE_SCHEMA)


@pytest.fixture
def sink():
    return CollectingSink()
