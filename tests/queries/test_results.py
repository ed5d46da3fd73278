"""Verify the result of every catalog query on sample, edge-case and empty archives."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial

import pytest

from streamguard.plans.catalog import QUERIES, takes_work_dir
from streamguard.plans.run import GROWING_ARCHIVE_KEY
from streamguard.settings import ExpiryPolicy
from streamguard.sources.feeds import BATCH_BYTES_KEY
from tests.queries import unruly
from tests.queries.expectations import assert_expected
from tests.support import append_rows

# Force code paths that normally need large inputs, and use a time zone with a fractional-hour UTC offset.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BATCH_BYTES_KEY: "1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

# This query's inserts depend on denylist entries from earlier runs, so a resumed run differs from a fresh one.
STATEFUL_QUERY_NAME = "denylist_offender_upsert"


def get_query(name):
    """Return the query with default settings, shortening the wall-clock timeout to avoid a long wait."""
    uses_wall_clock = name == "attention_wall_clock_stream"
    return (
        partial(QUERIES[name], expiry=ExpiryPolicy(timedelta(seconds=1), renew=True))
        if uses_wall_clock
        else QUERIES[name]
    )


def on_sample(session, name, folder, data_root):
    archive = str(data_root / "sf0.001")
    return get_query(name)(session, archive), archive


def on_empty_tables(session, name, folder, data_root):
    archive = append_rows(folder)
    return get_query(name)(session, archive), archive


def on_unruly_rows(session, name, folder, data_root):
    """Run the query on edge-case data. Resumable queries stop mid-tick in the second delivery and then resume."""
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    first, second, *remaining = unruly.deliveries(seed=1)
    early_rows, late_rows = unruly.cut(second)
    archive = append_rows(
        folder / "archive", **first, **unruly.generate_denylists(seed=1)
    )
    query_kwargs = {}
    append_rows(folder / "archive", **early_rows)
    if takes_work_dir(name) and name != STATEFUL_QUERY_NAME:
        query_kwargs = {"work_dir": str(folder / "work")}
        session.conf.set(GROWING_ARCHIVE_KEY, "true")
        get_query(name)(session, archive, **query_kwargs)
        session.conf.unset(GROWING_ARCHIVE_KEY)
    for delivery in (late_rows, *remaining):
        append_rows(folder / "archive", **delivery)
    return get_query(name)(session, archive, **query_kwargs), archive


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, tmp_path_factory):
    """Run the selected cases concurrently, because one small query leaves most cores idle."""

    def run_case(case, name, folder):
        result_df, archive = case(spark.newSession(), name, folder, data_root)
        return result_df.toArrow(), archive

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (params["case"], params["name"]): pool.submit(
            run_case, folder=tmp_path_factory.mktemp("case"), **params
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("case", [on_sample, on_unruly_rows, on_empty_tables])
def test_query_returns_expected_result(outcomes, case, name):
    assert_expected(name, *outcomes[case, name].result())
