"""Validate each query's result against its reference SQL or, if it has none, brute-force checks."""

import math
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from streamguard.functions.text import PADDING_CHARS
from tests.support import (
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_rows_equal,
    rows_of,
    select,
)


def assert_expected(query_name: str, result: pa.Table, archive: str) -> None:
    if query_name in SQL_STATEMENTS:
        assert_matches_sql(query_name, result, archive)
    else:
        _NON_SQL_ASSERTIONS[query_name](result, archive)


def edit_distance_within_one(left: str, right: str) -> int | None:
    """Return the edit distance between two strings, or None if it exceeds 1."""
    shorter, longer = sorted((left, right), key=len)
    for index, char in enumerate(longer):
        if shorter[index : index + 1] != char:
            return (
                1
                if longer[index + 1 :] in (shorter[index:], shorter[index + 1 :])
                else None
            )
    return 0


def _assert_feedback(result: pa.Table, archive: str) -> None:
    denylist = {name for (name,) in select(archive, "FROM listed")}
    accesses = select(
        archive, "SELECT delivery, user_id, name, window_start, ts FROM accesses"
    )
    counts, event_times, expected = Counter(), [], []

    def is_window_closed(window_start):
        return (
            bool(event_times)
            and window_start + timedelta(seconds=60) <= event_times[-1]
        )

    for delivery, rows in groupby(accesses, lambda row: row[0]):
        allowed_rows = [row for row in rows if row[2] not in denylist]
        counts.update(row[1:4] for row in allowed_rows if not is_window_closed(row[3]))
        event_times = sorted(event_times + [row[4] for row in allowed_rows])
        for key in [key for key in counts if is_window_closed(key[2])]:
            if (count := counts.pop(key)) >= 10:
                expected.append((*key, count, delivery))
                denylist.add(key[1])
    assert_rows_equal(result, expected)


def _assert_lookalike_names(result: pa.Table, archive: str) -> None:
    def select_normalized(sql):
        rows = (
            (unicodedata.normalize("NFKC", row[0]).lower().strip(PADDING_CHARS), *row)
            for row in select(archive, sql)
        )
        return [row for row in rows if row[0]]

    listed = select_normalized("FROM listed")
    unlisted = select_normalized(
        "SELECT name, count(*) FROM accesses ANTI JOIN listed USING (name) GROUP BY name"
    )
    expected = [
        (name, denied_name, distance, access_count)
        for normalized_name, name, access_count in unlisted
        for normalized_denied_name, denied_name in listed
        if (
            distance := edit_distance_within_one(
                normalized_name, normalized_denied_name
            )
        )
        is not None
    ]
    assert_rows_equal(result, expected)


def _assert_bloom_screening(result: pa.Table, archive: str) -> None:
    exact_sql = "SELECT name, count(*), name IN (FROM listed UNION FROM denylist_lines) FROM accesses GROUP BY name"
    assert_rows_equal(result.drop_columns("suspected"), select(archive, exact_sql))
    confusion_matrix = Counter(rows_of(result.select(["listed", "suspected"])))
    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 0.01 * confusion_matrix[False, False] + 3


def _assert_heavy_hitters(result: pa.Table, archive: str) -> None:
    counts = dict(select(archive, "SELECT name, count(*) FROM accesses GROUP BY name"))
    total = sum(counts.values())
    assert {name for name, count in counts.items() if count >= 0.005 * total} <= set(
        result["name"].to_pylist()
    )
    for name, estimate, reported_total in rows_of(result):
        assert reported_total == total and counts[name] >= 0.003 * total
        assert abs(estimate - counts[name]) <= 0.001 * total


def _assert_distinct_visitors(result: pa.Table, archive: str) -> None:
    exact_rows = select(
        archive,
        """SELECT grain, time_bucket(to_seconds(seconds), ts), name IN (FROM listed), count(*),
            count(DISTINCT (user_id, name))
        FROM (SELECT *, unnest(['30s', 'hour', 'day']) AS grain, unnest([30, 3600, 86400]) AS seconds FROM accesses)
        GROUP BY 1, 2, 3""",
    )
    assert rows_of(result) == [
        (*row[:-1], pytest.approx(row[-1], rel=0.05, abs=2)) for row in exact_rows
    ]


def _assert_score_quantiles(result: pa.Table, archive: str) -> None:
    scores = dict(
        select(
            archive,
            "SELECT product_id, list(score ORDER BY score) FROM records GROUP BY 1",
        )
    )
    assert_rows_equal(
        result.select(["product_id", "records"]),
        [(product, len(values)) for product, values in scores.items()],
    )
    for product, count, *estimates in rows_of(result):
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.ceil((quantile - 0.005) * count - 1)
            max_rank = math.floor((quantile + 0.005) * count + 1)
            assert (
                pytest.approx(estimate, rel=1e-9)
                in scores[product][max(min_rank - 1, 0) : max_rank]
            )


def _assert_word_estimates(result: pa.Table, archive: str) -> None:
    counts = dict(select(archive, "SELECT word, count(*) FROM words GROUP BY word"))
    total = sum(counts.values())
    assert_rows_equal(
        result.drop_columns("occurrences"), [(word, total) for word in counts]
    )
    errors = [estimate - counts[word] for word, estimate, _ in rows_of(result)]
    assert min(errors, default=0) >= 0
    assert sum(error > 0.0001 * total + 1 for error in errors) <= 0.01 * len(errors)


def _assert_wall_clock_totals(result: pa.Table, archive: str) -> None:
    totals, running_totals = Counter(), {}
    for product, _, now_data, avg_data, first_time, expired in rows_of(result):
        if expired:
            del running_totals[product]
            assert (now_data, avg_data, first_time) == (0, 0, None)
        else:
            totals[product] += now_data
            running_totals[product] = running_totals.get(product, 0) + now_data
            assert avg_data == pytest.approx(running_totals[product])
    assert not running_totals
    assert totals == pytest.approx(
        dict(select(archive, "SELECT product_id, sum(score) FROM records GROUP BY 1"))
    )


def _assert_risk_scores(result: pa.Table, archive: str) -> None:
    visitors_sql = "SELECT DISTINCT user_id, name, name IN (FROM listed), user_id % 3 = 0 FROM accesses"
    assert_rows_equal(result.drop_columns("risk"), select(archive, visitors_sql))
    assert all(0 <= risk <= 1 for risk in result["risk"].to_pylist())


def _assert_anomaly_scores(result: pa.Table, archive: str) -> None:
    unlisted_sql = """SELECT DISTINCT user_id, name, (user_id, name) IN (SELECT (user_id, name) FROM breaches)
        FROM accesses ANTI JOIN listed USING (name)"""
    assert_rows_equal(
        result.select(["user_id", "name", "over_limit"]), select(archive, unlisted_sql)
    )
    for anomaly, reason in rows_of(result.select(["anomaly", "reason"])):
        assert 0 <= anomaly < math.inf and (reason is None) == (anomaly == 0)


def _weights(result: pa.Table, archive: str) -> None:
    records = np.array(
        select(archive, "SELECT 1, views, stay, collected, bought > 0 FROM records"),
        float,
    )
    if len({row[-1] for row in records}) < 2:
        assert not result.num_rows
        return
    features, labels = records[:, :-1], records[:, -1]
    weights = np.zeros(4)
    l2_penalty = np.diag([0, 0.001, 0.001, 0.001]) * len(labels)
    for _ in range(50):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features + l2_penalty
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + l2_penalty @ weights
        )
    expected_weights = dict(zip(("intercept", "views", "stay", "collected"), weights))
    assert dict(rows_of(result)) == pytest.approx(expected_weights, rel=1e-5, abs=1e-7)


def _assert_segments(result: pa.Table, archive: str) -> None:
    means_sql = "SELECT product_id, avg(views), avg(stay), avg(collected), avg(bought) FROM records GROUP BY 1"
    assert_rows_equal(result.drop_columns("segment"), select(archive, means_sql))
    assert set(result["segment"].to_pylist()) <= {0, 1, 2, 3}


def _assert_forecast(result: pa.Table, archive: str) -> None:
    actuals_sql = """WITH dated AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, arrived_at) AS start FROM records),
        tested AS (SELECT max(start) - to_minutes(unnest([0, 5, 10, 15])) AS start FROM dated),
        known AS (SELECT DISTINCT product_id FROM dated WHERE start < (SELECT min(start) FROM tested))
        SELECT product_id, start, coalesce(sum(score), 0)
        FROM (SELECT product_id, unnest((SELECT list(start) FROM tested)) AS start FROM known)
        LEFT JOIN dated USING (product_id, start)
        GROUP BY ALL"""
    assert_rows_equal(result.drop_columns("forecast"), select(archive, actuals_sql))
    assert all(0 <= forecast < math.inf for forecast in result["forecast"].to_pylist())


def get_train_test_interactions(archive: str) -> tuple[dict[str, set], dict[str, set]]:
    """Return train and test product sets per non-denylisted sender, holding out the last delivery for testing."""
    interactions_sql = """SELECT sender, product_id, time_bucket(INTERVAL 10 MINUTE, max(arrived_at) OVER ()) <= arrived_at
        FROM records ANTI JOIN listed ON sender = name WHERE sender IS NOT NULL"""
    train, test = defaultdict(set), defaultdict(set)
    for sender, product, is_last_delivery in select(archive, interactions_sql):
        (test if is_last_delivery else train)[sender].add(product)
    return train, test


def _assert_recommendations(result: pa.Table, archive: str) -> None:
    train, _ = get_train_test_interactions(archive)
    products = set().union(*train.values())
    expected_ranks = [
        (sender, rank + 1)
        for sender in train
        for rank in range(min(10, len(products) - len(train[sender])))
    ]
    assert_rows_equal(result.select(["sender", "place"]), expected_ranks)
    recommendations = rows_of(result.select(["sender", "product_id"]))
    assert len(set(recommendations)) == len(recommendations)
    assert all(
        product in products and product not in train[sender]
        for sender, product in recommendations
    )


_NON_SQL_ASSERTIONS = {
    "denylist_feedback_stream": _assert_feedback,
    "denylist_lookalike_names": _assert_lookalike_names,
    "denylist_compact_screen": _assert_bloom_screening,
    "approx_heavy_visitors_stream": _assert_heavy_hitters,
    "approx_distinct_visitors": _assert_distinct_visitors,
    "approx_attention_quantiles": _assert_score_quantiles,
    "approx_word_counts": _assert_word_estimates,
    "attention_wall_clock_stream": _assert_wall_clock_totals,
    "abuse_risk_model": _assert_risk_scores,
    "visitor_anomaly_scores": _assert_anomaly_scores,
    "attention_weights_fit": _weights,
    "product_segments": _assert_segments,
    "attention_forecast": _assert_forecast,
    "product_recommendations": _assert_recommendations,
}
