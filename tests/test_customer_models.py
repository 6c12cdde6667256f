"""Tests for customer models, evaluated on held-out customers."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from spendtrace.estimation import bootstrap, first_order_models
from spendtrace.estimation.segments import (
    RFM_COLUMNS,
    SegmentModel,
    ConvergenceError,
    fit_segments,
)
from spendtrace.operators.customer_value import early_outcomes
from spendtrace.plans import customers
from spendtrace.plans.inputs import Inputs
from spendtrace.session import create_literal_df
from tests.support import (
    query_definition_result,
    assert_rows_equal,
    run_sql_definition,
    collect_rows,
)

MEASURES_SCHEMA = "recency_days int, frequency bigint, monetary double"


def get_early_customer_activity(data_dir, horizon_days):
    """Return each customer's first dated order and their activity within `horizon_days` of it."""
    query = f"""
        SELECT customer_id, first_order_date, acquisition_channel,
               coalesce(min(revenue) FILTER (is_first_order), 0), coalesce(sum(revenue), 0),
               count(*) FILTER (order_date > first_order_date AND revenue > 0) > 0
        FROM customer_orders
        WHERE customer_id IS NOT NULL AND order_date <= first_order_date + {horizon_days}
        GROUP BY ALL
    """
    columns = ["customer_id", "day", "channel", "first_revenue", "value", "came_back"]
    return pd.DataFrame(
        query_definition_result(data_dir, query, about="customer_orders"),
        columns=columns,
    )


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (~labels).sum())


def log_loss(probabilities, labels):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def test_propensity_model_is_within_tolerance_of_baselines_and_can_be_reloaded(
    spark, medium_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    result_df = customers.repeat_purchase_propensity(
        spark, medium_dir, model_path=model_path
    )
    scored_pdf = result_df.toPandas().merge(
        get_early_customer_activity(medium_dir, 90), how="outer"
    )
    train, test = (scored_pdf[scored_pdf.split == split] for split in ("train", "test"))

    assert scored_pdf.probability.between(0, 1, inclusive="neither").all()
    assert train.day.max() < date(2025, 4, 1) <= test.day.min()
    assert (test.repeated == test.came_back).all()
    assert (scored_pdf.repeated.isna() == (scored_pdf.day >= date(2025, 10, 1))).all()
    baseline_auc = area_under_curve(test.first_revenue, test.came_back)
    assert area_under_curve(test.probability, test.came_back) >= baseline_auc - 0.02
    baseline_loss = log_loss(train.came_back.mean(), test.came_back)
    assert log_loss(test.probability, test.came_back) <= 1.01 * baseline_loss

    features_df = early_outcomes(Inputs(spark, medium_dir).orders(), days=0)
    rescored_df = first_order_models.score_propensity(features_df, model_path)
    columns = ["customer_id", "probability"]
    assert_rows_equal(rescored_df.select(columns), result_df.select(columns))


def test_value_model_is_within_tolerance_of_linear_baseline_and_can_be_reloaded(
    spark, medium_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    result_df = customers.customer_value_prediction(
        spark, medium_dir, model_path=model_path
    )
    scored_pdf = result_df.toPandas().merge(
        get_early_customer_activity(medium_dir, 180), how="outer"
    )
    train = scored_pdf[
        (scored_pdf.split == "train") & (scored_pdf.customer_id != "guest")
    ]
    test = scored_pdf[scored_pdf.split == "test"]

    assert np.isfinite(scored_pdf.predicted_value).all()
    assert np.allclose(test.actual_value, test.value)
    assert (
        scored_pdf.actual_value.isna() == (scored_pdf.day >= date(2025, 7, 1))
    ).all()
    linear_baseline = np.polyval(
        np.polyfit(train.first_revenue, train.value, 1), test.first_revenue
    )
    error = np.linalg.norm(test.predicted_value - test.value)
    assert error <= 1.05 * np.linalg.norm(linear_baseline - test.value)

    features_df = early_outcomes(Inputs(spark, medium_dir).orders(), days=0)
    rescored_df = first_order_models.score_value(features_df, model_path)
    columns = ["customer_id", "predicted_value"]
    assert_rows_equal(rescored_df.select(columns), result_df.select(columns))


@pytest.mark.parametrize(
    ("fit", "prediction"),
    [
        (first_order_models.repeat_propensity, "probability"),
        (first_order_models.value_prediction, "predicted_value"),
    ],
)
def test_customers_after_cutoff_do_not_leak_into_training(
    spark, awkward_dir, tmp_path, fit, prediction
):
    orders_df = Inputs(spark, awkward_dir).orders()
    post_cutoff_df = orders_df.where("order_date >= '2025-06-01'").withColumns(
        {"customer_id": expr("'late' || customer_id"), "revenue": col("revenue") * 100}
    )
    split = first_order_models.TimeSplit(date(2025, 6, 1), date(2025, 12, 1))
    baseline_df = fit(orders_df, split, str(tmp_path / "alone"))
    augmented_df = fit(orders_df.union(post_cutoff_df), split, str(tmp_path / "joined"))
    columns = ["customer_id", prediction]
    assert_rows_equal(
        augmented_df.where("customer_id NOT LIKE 'late%'").select(columns),
        baseline_df.select(columns),
    )


def test_bootstrap_intervals_match_analytic_standard_error_and_are_deterministic(
    spark, medium_dir
):
    activity_pdf = get_early_customer_activity(medium_dir, 180)
    ((last_day,),) = query_definition_result(
        medium_dir, "SELECT max(order_date) FROM stage_orders", "stage_orders"
    )
    observed_pdf = activity_pdf[
        [(last_day - day).days >= 180 for day in activity_pdf.day]
    ]
    intervals = customers.ltv_bootstrap_interval(spark, medium_dir).collect()

    assert len(intervals) == 5
    for row in intervals:
        channel_values = observed_pdf[
            observed_pdf.channel == row.acquisition_channel
        ].value
        standard_error = channel_values.std(ddof=0) / len(channel_values) ** 0.5
        assert (row.customers, row.mean_value) == pytest.approx(
            (len(channel_values), channel_values.mean())
        )
        assert row.standard_error == pytest.approx(standard_error, rel=0.3)
        assert row.low < row.mean_value < row.high
        assert 2 * standard_error <= row.high - row.low <= 6 * standard_error
    repartitioned_df = Inputs(spark, medium_dir).orders().repartition(5)
    assert sorted(
        bootstrap.bootstrap_ltv_intervals(repartitioned_df).collect()
    ) == sorted(intervals)


def test_segments_are_compact_and_ordered_and_model_can_be_reloaded(
    spark, medium_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    result_df = customers.customer_segments(spark, medium_dir, model_path)
    rfm_scores = {
        row[0]: row[-1]
        for row in collect_rows(run_sql_definition(medium_dir, "customer_rfm"))
    }
    segments_pdf = result_df.toPandas()
    log_features = np.log1p(segments_pdf[list(RFM_COLUMNS)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(segments_pdf.segment).mean()

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert sorted(segments_pdf.customer_id) == sorted(rfm_scores)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.monetary.is_monotonic_increasing
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.mean(distances.argmin(axis=1) + 1 == segments_pdf.segment) >= 0.95
    assert compute_inertia(segments_pdf.segment) <= compute_inertia(
        segments_pdf.customer_id.map(rfm_scores)
    )
    assert_rows_equal(
        SegmentModel.load(spark, model_path).assign(result_df.drop("segment")),
        result_df,
    )


def test_all_segments_are_used_when_monetary_value_is_constant(spark):
    rows = [
        (recency, frequency, -5.0) for recency in range(20) for frequency in range(1, 7)
    ]
    rfm_df = create_literal_df(spark, rows, MEASURES_SCHEMA)
    assert fit_segments(rfm_df).assign(rfm_df).select("segment").distinct().count() == 5


def test_fit_segments_raises_when_not_converged(spark):
    rows = [
        (recency, frequency, recency * frequency % 7.0)
        for recency in range(20)
        for frequency in range(1, 7)
    ]
    with pytest.raises(ConvergenceError):
        fit_segments(
            create_literal_df(spark, rows, MEASURES_SCHEMA), tolerance=0, max_passes=1
        )


def test_identical_customers_share_one_segment(spark):
    rfm_df = create_literal_df(spark, [(3, 1, 9.99)] * 7, MEASURES_SCHEMA)
    assert_rows_equal(fit_segments(rfm_df).assign(rfm_df).select("segment"), [(1,)] * 7)


@pytest.mark.parametrize(
    "query",
    [
        customers.ltv_bootstrap_interval,
        customers.repeat_purchase_propensity,
        customers.customer_value_prediction,
        customers.customer_segments,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
