"""Fixtures for the corpus operators."""

import pytest

from streamguard.cluster import session_settings


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so tests exercise the shuffle joins used for large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
