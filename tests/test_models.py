"""Tests that the models outperform simple baselines on held-out data."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from streamguard.models import abuse, anomalies, forecast, segments
from streamguard.models.logistic import Logistic
from streamguard.models.purchases import fit_purchase_model
from streamguard.operators.screening import flag_denylisted
from streamguard.plans.learning import queries
from streamguard.sinks.tables import SnapshotTable
from streamguard.sources.archive import Archive
from tests.queries.expectations import get_train_test_interactions
from tests.support import (
    make_access_row,
    append_rows,
    assert_rows_equal,
    make_topic_rows,
    make_record,
    rows_of,
    select,
)


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


def area_under_roc(visitors_df, score_col):
    """Return the ROC AUC: the probability that a denylisted visitor scores higher than an unlisted one."""
    visitors_pdf = visitors_df.toArrow().to_pandas()
    positive_scores, negative_scores = (
        visitors_pdf[score_col][visitors_pdf.listed == label].to_numpy()
        for label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_risk_model_ranks_held_out_abusers_higher_and_saved_model_reproduces_scores(
    spark, sample, tmp_path
):
    risks_df = queries.abuse_risk_model(spark, sample, str(tmp_path))
    assert area_under_roc(risks_df.where("held_out"), "risk") >= 0.8

    saved_model = Logistic.from_table(
        SnapshotTable(spark, str(tmp_path / "model")).read()
    )
    assert_rows_equal(
        abuse.predict_risk(Archive(spark, sample).accesses(), saved_model),
        rows_of(risks_df.drop("listed", "held_out")),
    )


def test_anomaly_scores_detect_abusers_under_rate_limit_without_denylist(spark, sample):
    archive = Archive(spark, sample)
    scores_df = anomalies.compute_anomaly_scores(
        archive.accesses(), archive.records(), archive.entries().limit(0)
    )
    assert (
        area_under_roc(
            flag_denylisted(scores_df.where("NOT over_limit"), archive.entries()),
            "anomaly",
        )
        >= 0.8
    )


def test_without_labels_risk_is_uniform_and_bot_has_highest_anomaly_score(
    spark, tmp_path
):
    human_accesses = [
        make_access_row(f"{n} person{n}", second**1.5 * (n % 7 + 2))
        for n in range(40)
        for second in range(n % 4 + 3)
    ]
    archive_dir = append_rows(
        tmp_path,
        access_lines=human_accesses
        + [make_access_row("99 robot", second * 4) for second in range(900)],
    )
    assert set(
        rows_of(queries.abuse_risk_model(spark, archive_dir).select("risk"))
    ) == {(0.5,)}
    assert (
        max(
            rows_of(
                queries.visitor_anomaly_scores(spark, archive_dir).select(
                    "anomaly", "name"
                )
            )
        )[1]
        == "robot"
    )


def test_purchase_model_is_robust_to_dwell_time_outlier(spark, sample):
    records_df = (
        Archive(spark, sample).records().select("views", "stay", "collected", "bought")
    )
    outlier_df = records_df.limit(1).withColumns(
        {"stay": lit(1e300), "bought": lit(1.0)}
    )
    assert fit_purchase_model(records_df.union(outlier_df)).weights == pytest.approx(
        fit_purchase_model(records_df).weights, rel=1e-4
    )


def test_purchase_model_converges_with_extreme_contradictory_outlier(spark, data_root):
    records_df = (
        Archive(spark, str(data_root / "sf0.001"))
        .records()
        .select("views", "stay", "collected", "bought")
    )
    outlier_df = spark.range(1).selectExpr("1e15", "1e13", "0d", "0d")
    weights = np.array(
        list(fit_purchase_model(records_df.union(outlier_df)).weights.values())
    )

    # The outlier acts as a linear constraint. At the minimum, the inliers' gradient is normal to its boundary.
    inliers = np.array(records_df.collect())
    features = np.column_stack([np.ones(len(inliers)), inliers[:, :3]])
    constraint_normal = np.array([0, 1, 0.01, 0])
    gradient = (
        features.T
        @ (1 / (1 + np.exp(-features @ weights)) - (inliers[:, 3] > 0))
        / len(inliers)
    )
    gradient[1:] += 0.001 * weights[1:]
    assert gradient[1] < 0 and gradient == pytest.approx(
        gradient[1] * constraint_normal, abs=1e-5
    )
    assert -1e-9 < weights @ constraint_normal < 0


def test_segments_explain_at_least_half_of_variance(spark, sample):
    products_pdf = queries.product_segments(spark, sample).toArrow().to_pandas()
    features = products_pdf.filter(like="avg_")
    standardized = (features - features.mean()) / features.std(ddof=0)
    residuals = standardized - standardized.groupby(products_pdf.segment).transform(
        "mean"
    )
    assert (residuals**2).to_numpy().sum() <= 0.5 * (standardized**2).to_numpy().sum()


def test_identical_products_share_segment_in_small_dataset(spark, tmp_path):
    messages = make_topic_rows(
        make_record(product, score, 0)
        for product, score in (("a", 1), ("b", 1), ("c", 5))
    )
    records_df = Archive(
        spark, append_rows(tmp_path, behavior_messages=messages)
    ).records()
    segment_a, segment_b, segment_c = (
        row[-1] for row in rows_of(segments.segment_products(records_df))
    )
    assert segment_a == segment_b != segment_c


def test_forecast_outperforms_previous_window_baseline(spark, sample):
    lagged_scores_sql = "SELECT product_id, time_bucket(INTERVAL 5 MINUTE, arrived_at) + INTERVAL 5 MINUTE, sum(score) FROM records"
    lagged_scores = {
        (product, window): score
        for product, window, score in select(
            sample, f"{lagged_scores_sql} GROUP BY ALL"
        )
    }
    rows = rows_of(queries.attention_forecast(spark, sample))
    naive_error = sum(
        abs(lagged_scores.get((product, window), 0) - actual)
        for product, window, actual, _ in rows
    )
    assert (
        sum(abs(predicted - actual) for _, _, actual, predicted in rows)
        <= 0.8 * naive_error
    )


def test_forecast_has_no_target_leakage(spark, tmp_path):
    def run_backtest(last_score):
        messages = make_topic_rows(
            make_record("p", score, n * 300)
            for n, score in enumerate([*range(11), last_score])
        )
        archive = Archive(
            spark, append_rows(tmp_path / str(last_score), behavior_messages=messages)
        )
        return rows_of(forecast.backtest(archive.records()).drop("actual"))

    assert run_backtest(last_score=1) == run_backtest(last_score=1000) != []


def test_forecast_training_includes_oldest_windows(spark, tmp_path):
    rising_records = [make_record("old", 1000 * n, n * 300) for n in range(40)]
    steady_records = [
        make_record("new", 9 if n == 118 else 1, n * 300) for n in range(80, 120)
    ]
    records_df = Archive(
        spark,
        append_rows(
            tmp_path, behavior_messages=make_topic_rows(rising_records + steady_records)
        ),
    ).records()
    assert (
        rows_of(forecast.backtest(records_df).where("product_id = 'new'"))[-1][-1] == 9
    )


def test_recommendations_outperform_popularity_baseline(spark, sample):
    train_items, test_items = get_train_test_interactions(sample)
    popularity = Counter(
        product for products in train_items.values() for product in products
    )
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline = {
        sender: [
            product for product in ranked_products if product not in train_items[sender]
        ][:10]
        for sender in train_items
    }
    recommendations = rows_of(queries.product_recommendations(spark, sample))
    hits = sum(product in test_items[sender] for sender, _, product in recommendations)
    assert hits > 1.5 * sum(
        len(test_items[sender].intersection(baseline[sender])) for sender in train_items
    )
