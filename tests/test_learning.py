"""Evaluate the models against simple baselines on held-out data."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import rows, fetch_sql_rows
from tillstar.learning import recommendations
from tillstar.learning.returns import predict_return_probability
from tillstar.learning.traffic import forecast_traffic
from tillstar.plans import models
from tillstar.sources.extracts import Extracts
from tillstar.star import dimensions, facts


@pytest.mark.parametrize(
    "model",
    [
        models.store_traffic_forecast,
        models.customer_segments,
        models.customer_return_model,
        models.product_category_suggestion,
        models.product_recommendations,
    ],
)
def test_models_are_deterministic_and_handle_empty_and_dirty_data(
    spark, awkward_dir, empty_dir, settings, model
):
    assert rows(model(spark, empty_dir)) == []
    first_run = rows(model(spark, awkward_dir))
    settings({"spark.sql.shuffle.partitions": "3"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert first_run and rows(model(spark, awkward_dir)) == first_run


def test_forecast_outperforms_weekday_mean_baseline(spark, sample_dir):
    actual_rows = rows(models.store_traffic_forecast(spark, sample_dir))
    expected_rows = fetch_sql_rows(
        sample_dir,
        """SELECT s.storeid, fulldate, count(*) FILTER (tdate = fulldate),
            count(*) FILTER (fulldate - tdate IN (SELECT 7 * unnest(range(60)))
                AND DATE '2024-12-04' - tdate BETWEEN 1 AND 364) / 52
        FROM retail_stores s
        JOIN calendar ON fulldate BETWEEN DATE '2024-12-04' AND DATE '2024-12-31'
        LEFT JOIN headers h ON h.storeid = s.storeid
        GROUP BY ALL""",
    )
    assert [row[:4] for row in actual_rows] == sorted(expected_rows)
    observed, baseline, forecast = np.array([row[2:] for row in actual_rows]).T
    assert forecast.min() >= 0
    assert ((forecast - observed) ** 2).sum() < ((baseline - observed) ** 2).sum()


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    source = Extracts(spark, sample_dir)
    start = date(2024, 12, 4)
    all_headers_df = facts.headers(source)
    with_future_df, without_future_df = (
        forecast_traffic(headers_df, source["retail_stores"], start, 28).drop("actual")
        for headers_df in (
            all_headers_df,
            all_headers_df.filter(F.col("tdate") < start),
        )
    )
    assert rows(with_future_df) == rows(without_future_df)


def test_segments_have_lower_inertia_than_revenue_quintiles(spark, sample_dir):
    actual_rows = rows(models.customer_segments(spark, sample_dir))
    expected_rows = fetch_sql_rows(
        sample_dir,
        """SELECT customerid, greatest(DATE '2024-12-31' - max(tdate), 0), count(DISTINCT tid),
            sum(revenue)
        FROM facts GROUP BY customerid""",
    )
    assert [row[:4] for row in actual_rows] == sorted(expected_rows)

    rfm = np.array([row[1:4] for row in actual_rows], dtype=float)
    features = np.log1p(rfm.clip(min=0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in actual_rows])
    quintiles = rfm[:, 2].argsort().argsort() * 5 // len(features)

    def compute_centroids(labels):
        return np.array([features[labels == label].mean(axis=0) for label in range(5)])

    def compute_inertia(labels):
        return ((features - compute_centroids(labels)[labels]) ** 2).sum()

    nearest = (
        ((features[:, None] - compute_centroids(segments)) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert set(segments) == set(range(5))
    assert (nearest == segments).mean() >= 0.95
    assert compute_inertia(segments) < compute_inertia(quintiles)


def _area_under_curve(scores, labels):
    differences = scores[labels][:, None] - scores[~labels]
    return (np.sign(differences).mean() + 1) / 2


def test_return_model_has_higher_auc_than_recency_baseline(spark, sample_dir):
    actual_rows = rows(models.customer_return_model(spark, sample_dir))
    expected_rows = fetch_sql_rows(
        sample_dir,
        """SELECT customerid, count(*) FILTER (tdate <= '2024-09-30') AS past,
            DATE '2024-09-30' - max(tdate) FILTER (tdate <= '2024-09-30'),
            bool_or(tdate BETWEEN '2024-10-01' AND '2024-12-31')
        FROM headers SEMI JOIN customers USING (customerid) GROUP BY customerid HAVING past > 0""",
    )
    assert [row[:4] for row in actual_rows] == sorted(expected_rows)
    recency, returned, probability = (
        np.array(column) for column in list(zip(*actual_rows))[2:]
    )
    assert 0 <= probability.min() and probability.max() <= 1
    assert _area_under_curve(probability, returned) > _area_under_curve(
        -recency, returned
    )


def test_return_model_does_not_leak_future_data(spark, sample_dir):
    source = Extracts(spark, sample_dir)
    cutoff = date(2024, 9, 30)
    all_headers_df = facts.headers(source)
    with_future_df, without_future_df = (
        predict_return_probability(
            headers_df, source["customer_accounts"], cutoff, 92
        ).drop("returned")
        for headers_df in (
            all_headers_df,
            all_headers_df.filter(F.col("tdate") <= cutoff),
        )
    )
    assert rows(with_future_df) == rows(without_future_df)


def test_category_accuracy_is_comparable_to_word_purity_baseline(spark, sample_dir):
    products = fetch_sql_rows(
        sample_dir,
        """SELECT productid, coalesce(productname, ''), known.categoryid, established
        FROM catalogue
        LEFT JOIN product_categories known ON known.categoryid = catalogue.categoryid
        JOIN (
            SELECT productid, min(extracted_at) < '2024-07-01' AS established
            FROM sale_products GROUP BY ALL
        ) USING (productid)
        WHERE producttype = 'Sales'""",
    )
    counts_by_word = defaultdict(Counter)
    held_out = {}
    for product, name, category, is_established in products:
        words = set(name.split(" ")) - {""}
        if is_established and category:
            for word in words:
                counts_by_word[word][category] += 1
        else:
            held_out[product] = (words, category)

    def predict_by_word_purity(words):
        frequent = [
            counts_by_word[word] for word in words if counts_by_word[word].total() >= 5
        ]
        scores = [
            (-n / counts.total(), name)
            for counts in frequent
            for name, n in counts.items()
        ]
        return min(scores)[1] if scores else "none"

    actual_rows = rows(models.product_category_suggestion(spark, sample_dir))
    assert [row[:2] for row in actual_rows] == sorted(
        (p, label) for p, (_, label) in held_out.items()
    )
    assert all(predicted for _, _, predicted in actual_rows)
    model_accuracy = np.mean(
        [label == predicted for _, label, predicted in actual_rows if label]
    )
    baseline_accuracy = np.mean(
        [
            predict_by_word_purity(words) == label
            for words, label in held_out.values()
            if label
        ]
    )
    assert model_accuracy >= baseline_accuracy - 0.05


@pytest.mark.parametrize(
    "start, end", [("2024-01-01", "2024-07-01"), ("2024-07-01", "9999-12-31")]
)
def test_recommendations_outperform_popularity_baseline(
    spark, large_sample_dir, start, end
):
    """Model selection used hit counts from the second period, so the first is the unbiased test."""
    source = Extracts(spark, large_sample_dir)
    acquisitions_df = recommendations.get_first_acquisitions(source)
    train_df = acquisitions_df.filter(f"tdate < '{start}'")
    test_df = acquisitions_df.filter(f"tdate >= '{start}' AND tdate < '{end}'")
    test_pairs = set(rows(test_df, "customerid", "productid"))
    catalogue_df = recommendations.get_catalogue_products(source)
    recommendations_df = recommendations.recommend(
        train_df, dimensions.customers(source), catalogue_df
    )
    recommended_pairs = set(rows(recommendations_df, "customerid", "productid"))

    train_pairs = set(rows(train_df, "customerid", "productid"))
    counts_by_customer = Counter(customer for customer, _ in recommended_pairs)
    assert (
        set(counts_by_customer.values()) == {10} and not recommended_pairs & train_pairs
    )
    assert len(counts_by_customer) == dimensions.customers(source).count()

    top_products = [
        product
        for product, _ in Counter(p for _, p in sorted(train_pairs)).most_common(100)
    ]
    baseline_pairs = {
        pair
        for customer in counts_by_customer
        for pair in [
            (customer, p) for p in top_products if (customer, p) not in train_pairs
        ][:10]
    }
    assert len(recommended_pairs & test_pairs) > 1.05 * len(baseline_pairs & test_pairs)


def test_top_k_recommendations_match_full_ranking(spark, awkward_dir):
    source = Extracts(spark, awkward_dir)
    inputs = (
        recommendations.get_first_acquisitions(source),
        dimensions.customers(source),
        recommendations.get_catalogue_products(source),
    )
    full_ranking_df = recommendations.recommend(*inputs, count=1000)
    acquired_count = (
        inputs[0].join(inputs[1], "customerid").join(inputs[2], "productid").count()
    )
    assert (
        full_ranking_df.count()
        == inputs[1].count() * inputs[2].count() - acquired_count
    )
    top_two_df = recommendations.recommend(*inputs, count=2)
    assert rows(top_two_df) == rows(full_ranking_df.filter("place <= 2"))
