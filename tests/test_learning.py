"""Tests for model accuracy on held-out months, data leakage and edge-case datasets."""

import numpy as np
import pytest

from subtally.definitions import sql_definitions
from subtally.learning import queries as learning
from subtally.plans import scoring
from subtally.sources.books import Books
from tests.support import (
    TABLES,
    assert_same_rows,
    at,
    collect_records,
    run_sql,
    shown,
    write_source_tables,
)

BACKTEST_CUTOFF = at("2025-07-01")


def evaluate_scores(scores_df, score_col, label_col):
    """Return the scores, labels and ROC AUC for the labelled rows."""
    labelled_pdf = scores_df.dropna(subset=label_col).toPandas()
    scores = labelled_pdf[score_col].to_numpy()
    labels = labelled_pdf[label_col].to_numpy(bool)
    margins = np.subtract.outer(scores[labels], scores[~labels])
    return scores, labels, (np.sign(margins).mean() + 1) / 2


@pytest.fixture(scope="module")
def books_without_the_future(medium_books, tmp_path_factory):
    """Return the sample dataset truncated at the backtest cutoff, with subscription status masked."""
    tables = {
        name: collect_records(run_sql(medium_books, f"FROM {name}")) for name in TABLES
    }
    for name, timestamp_col in [
        ("subscriptions", "started_at"),
        ("payments", "processed_at"),
        ("customer_events", "occurred_at"),
    ]:
        tables[name] = [
            row for row in tables[name] if row[timestamp_col] <= BACKTEST_CUTOFF
        ]
    for row in tables["subscriptions"]:
        row["status"] = "paused"
        if row["cancelled_at"] and row["cancelled_at"] > BACKTEST_CUTOFF:
            row["cancelled_at"] = None
    return write_source_tables(tmp_path_factory.mktemp("past"), **tables)


def test_churn_risk_meets_auc_and_calibration_thresholds_in_backtest(
    spark, large_books, tmp_path
):
    scores_df = scoring.churn_risk_scores(spark, large_books, str(tmp_path))
    risk, churned, auc = evaluate_scores(scores_df, "risk", "churned")
    assert auc >= 0.65
    assert abs(risk.mean() - churned.mean()) <= 0.03
    reported_metrics = (
        Books.open(spark, tmp_path).read(scoring.CHURN_RISK_BACKTEST).first()
    )
    assert list(reported_metrics) == pytest.approx(
        [len(risk), auc, risk.mean(), churned.mean()], abs=1e-3
    )


def test_retry_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, large_books
):
    scores_df = scoring.predict_retry_success(spark, large_books)
    probabilities, recovered, auc = evaluate_scores(
        scores_df, "probability", "recovered"
    )
    assert auc >= 0.64
    assert abs(probabilities.mean() - recovered.mean()) <= 0.05


def test_predicted_revenue_beats_naive_baseline(spark, large_books, tmp_path):
    pdf = (
        scoring.predict_customer_revenue(spark, large_books, str(tmp_path))
        .dropna()
        .toPandas()
    )
    actual = pdf.actual_revenue.astype(float)
    forecasts = pdf.predicted_revenue, pdf.past_revenue
    mean_abs_errors = [
        (forecast.astype(float) - actual).abs().mean() for forecast in forecasts
    ]
    assert mean_abs_errors[0] <= 0.5 * mean_abs_errors[1]
    reported_metrics = (
        Books.open(spark, tmp_path).read(scoring.PREDICTED_REVENUE_BACKTEST).first()
    )
    assert list(reported_metrics) == pytest.approx([len(pdf), *mean_abs_errors])


@pytest.mark.parametrize(
    ("job", "key", "score"),
    [
        (scoring.churn_risk_scores, "subscription_id", "risk"),
        (scoring.predict_customer_revenue, "customer_id", "predicted_revenue"),
    ],
)
def test_backtest_scores_do_not_leak_future_data(
    spark, medium_books, books_without_the_future, job, key, score
):
    def get_backtest_scores(source):
        rows = collect_records(job(spark, source))
        return {
            row[key]: row[score]
            for row in rows
            if row["scored_on"] == BACKTEST_CUTOFF.date()
        }

    assert get_backtest_scores(medium_books) == pytest.approx(
        get_backtest_scores(books_without_the_future), rel=1e-6
    )


def test_retry_scores_do_not_leak_future_payments(spark, medium_books, tmp_path):
    payments = collect_records(
        run_sql(medium_books, "FROM payments WHERE processed_at < '2025-09-01'")
    )
    truncated_source = write_source_tables(tmp_path, payments=payments)
    full_scores, truncated_scores = (
        dict(
            scoring.predict_retry_success(spark, source)[
                "invoice_id", "probability"
            ].collect()
        )
        for source in (medium_books, truncated_source)
    )
    assert len(truncated_scores) > 50
    assert truncated_scores == pytest.approx(
        {key: full_scores[key] for key in truncated_scores}, rel=1e-6
    )


@pytest.mark.parametrize("books", ["awkward_books", "empty_books"])
@pytest.mark.parametrize(
    ("job", "score", "highest", "cases"),
    [
        (scoring.churn_risk_scores, "risk", 1, "churn_risk_cases"),
        (
            scoring.predict_customer_revenue,
            "predicted_revenue",
            1e15,
            "revenue_prediction_cases",
        ),
        (scoring.predict_retry_success, "probability", 1, "retry_cases"),
    ],
)
def test_scored_rows_match_reference_sql_and_scores_are_in_range(
    spark, request, books, job, score, highest, cases
):
    books = request.getfixturevalue(books)
    scores_df = job(spark, books)
    assert_same_rows(scores_df.drop(score), run_sql(books, sql_definitions()[cases]))
    assert all(0 <= row[score] <= highest for row in collect_records(scores_df))


@pytest.mark.parametrize("books", ["medium_books", "awkward_books"])
def test_odds_ratios_match_full_batch_newtons_method(spark, request, books):
    books = request.getfixturevalue(books)
    examples = (
        run_sql(books, sql_definitions()["early_churn_examples"])
        .to_pandas()
        .astype(float)
    )
    labels = examples.pop("label").to_numpy()
    features = examples.to_numpy()
    l2_penalty = np.diag([1.0, 1, 1, 1, 0])
    weights = np.zeros(5)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features + l2_penalty
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + l2_penalty @ weights
        )

    rows = collect_records(learning.churn_drivers(spark, books))
    expected = dict(zip(examples.columns, np.exp(weights)))
    assert {row["feature"]: row["odds_ratio"] for row in rows} == pytest.approx(
        expected, rel=1e-6
    )
    assert {(row["examples"], row["churned"]) for row in rows} == {
        (len(labels), labels.sum())
    }


@pytest.mark.parametrize("books", ["medium_books", "large_books"])
def test_segments_are_compact_and_ordered_by_revenue(spark, request, books):
    pdf = learning.customer_segments(spark, request.getfixturevalue(books)).toPandas()
    log_features = np.log1p(
        pdf[["recency_days", "total_payments", "lifetime_revenue"]].to_numpy(float)
    )
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = pdf.segment.to_numpy()
    centroids = np.array(
        [points[labels == segment_id].mean(0) for segment_id in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.33 * (points**2).sum()
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2], reverse=True)


def test_segment_features_match_reference_sql(spark, awkward_books):
    segments_df = learning.customer_segments(spark, awkward_books)
    expected = run_sql(awkward_books, sql_definitions()["payer_measures"])
    assert_same_rows(segments_df.drop("segment"), expected)
    assert set(shown(segments_df, "segment")) <= set("01234")


def test_customers_with_identical_features_share_one_segment(spark, tmp_path):
    payments = [(n, n, n, "0.10", None, "succeeded", "2025-03-01") for n in range(7)]
    segments_df = learning.customer_segments(
        spark, write_source_tables(tmp_path, payments=payments)
    )
    assert shown(segments_df, "segment") == ["0"] * 7
