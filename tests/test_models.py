"""Tests for model accuracy on holdout data and for leakage of future data into training."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, mode, xxhash64

from tests.builders import naive_ts, cart, make_df, purchase, view
from tests.compare import assert_rows_equal, assert_results_equal, collect_rows, run_sql
from tillflow.analytics.browsing import count_product_transitions
from tillflow.models import repeat_purchase
from tillflow.models.anomalies import score_shopper_anomalies
from tillflow.models.cart_conversion import CartConversionModel
from tillflow.models.embeddings import compute_product_embeddings
from tillflow.models.figures import load_metrics
from tillflow.models.forecast import forecast_week
from tillflow.plans import models, sql
from tillflow.plans.models import HELD_OUT_FROM
from tillflow.plans.stream_carts import stream_score_carts
from tillflow.sources.tables import read_history

BEFORE_CUTOFF_FILTER = "event_ts < '2025-03-24'"


@pytest.fixture
def past(spark, sample_dir):
    return read_history(spark, sample_dir).where(col("event_ts") < HELD_OUT_FROM)


def area_under_roc(scores, labels) -> float:
    ranks = pd.Series(np.asarray(scores)).rank()
    labels = np.asarray(labels)
    positives = labels.sum()
    return (ranks[labels].mean() - (positives + 1) / 2) / (len(labels) - positives)


def test_cart_model_meets_auc_and_calibration_thresholds(spark, sample_dir, root, past):
    scored = models.cart_conversion_model(spark, sample_dir, root).toArrow()
    labels_sql = f"""WITH {sql.HISTORY}
    SELECT user_id, product_id, event_ts AS cart_ts,
           {sql.followed_by("history", "purchase", "cart")} AS converted
    FROM history cart
    WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL AND NOT {BEFORE_CUTOFF_FILTER}"""
    assert_results_equal(
        scored.drop_columns("probability"), run_sql(sample_dir, labels_sql)
    )
    auc = area_under_roc(scored["probability"], scored["converted"])
    assert auc >= 0.57
    assert abs(np.mean(scored["probability"]) - np.mean(scored["converted"])) <= 0.05
    saved_metrics = load_metrics(spark, f"{root}/cart_model")
    assert saved_metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)

    outlier = cart("10:00", price=1e12, store_type="blimp", category="")
    unseen_carts = make_df(spark, [cart("10:00"), outlier])
    loaded_model = CartConversionModel.load(spark, f"{root}/cart_model")
    pre_cutoff_model = CartConversionModel.learn(past, HELD_OUT_FROM)
    probabilities = collect_rows(
        pre_cutoff_model.score(unseen_carts).select("probability")
    )
    assert all(0 <= probability <= 1 for (probability,) in probabilities)
    assert_rows_equal(
        loaded_model.score(unseen_carts).select("probability"),
        probabilities,
        tolerance=1e-6,
    )


def test_streamed_carts_are_scored_once_and_meet_auc_threshold(spark, sample_dir, root):
    stream_score_carts(spark, sample_dir, root)
    sort_keys = [(name, "ascending") for name in ("topic", "partition_no", "offset_no")]
    scored = stream_score_carts(spark, sample_dir, root).toArrow().sort_by(sort_keys)
    labels_sql = f"""WITH {sql.MESSAGES}
    SELECT topic, partition_no, offset_no, user_id, product_id, event_ts AS cart_ts,
           {sql.followed_by("sent", "purchase", "cart")} AS converted
    FROM sent cart WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL ORDER BY ALL"""
    expected = run_sql(sample_dir, labels_sql)
    assert_results_equal(
        scored.drop_columns("probability"), expected.drop_columns("converted")
    )
    assert area_under_roc(scored["probability"], expected["converted"]) >= 0.57


def test_repeat_purchase_model_meets_auc_threshold_without_leakage(
    spark, sample_dir, root, past
):
    scored = models.repeat_purchase_model(spark, sample_dir, root).toArrow()
    buyers_sql = f"""WITH {sql.HISTORY}
    SELECT user_id, count(*) FILTER ({BEFORE_CUTOFF_FILTER}) AS prior_orders,
           bool_or(event_ts::DATE BETWEEN '2025-03-24' AND '2025-03-30') AS bought_again
    FROM history WHERE event_type = 'purchase' GROUP BY ALL HAVING prior_orders > 0"""
    assert_results_equal(
        scored.drop_columns("probability"), run_sql(sample_dir, buyers_sql)
    )
    assert area_under_roc(scored["probability"], scored["bought_again"]) >= 0.65
    assert load_metrics(spark, f"{root}/repeat_model")["rows"] == scored.num_rows

    pre_cutoff_scores = repeat_purchase.train_and_test(
        past, HELD_OUT_FROM, f"{root}/repeat_model"
    )
    assert load_metrics(spark, f"{root}/repeat_model")["observed_share"] == 0
    probabilities = collect_rows(scored.select(["user_id", "probability"]))
    assert_rows_equal(
        pre_cutoff_scores.select("user_id", "probability"),
        probabilities,
        tolerance=1e-6,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    request, spark, root, tables
):
    data_dir = request.getfixturevalue(tables)
    interactions_sql = f"""WITH {sql.HISTORY} SELECT user_id, product_id, {BEFORE_CUTOFF_FILTER} FROM history
    WHERE {sql.IS_SHOP_EVENT_TYPE} AND product_id IS NOT NULL"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for user, product, is_train in collect_rows(run_sql(data_dir, interactions_sql)):
        (train if is_train else holdout)[user].add(product)
    for user, *entry in sorted(
        collect_rows(models.recommend_products(spark, data_dir, root))
    ):
        recommendations[user].append(entry)
    user_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(user_counts, key=lambda product: (-user_counts[product], product))

    hits = Counter(model_hits=0, baseline_hits=0)
    assert recommendations.keys() <= train.keys()
    for user, seen in train.items():
        unseen = [product for product in popular if product not in seen]
        ranks, products, scores = (
            zip(*recommendations[user]) if unseen else ((), (), ())
        )
        assert list(ranks) == list(range(1, len(unseen[:5]) + 1))
        assert len(set(products) & set(unseen)) == len(ranks)
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )
        hits["model_hits"] += bool(holdout[user] & set(products))
        hits["baseline_hits"] += bool(holdout[user] & set(unseen[:5]))
    assert load_metrics(spark, f"{root}/recommender") == hits
    assert tables == "awkward_dir" or hits["model_hits"] > hits["baseline_hits"]


def test_forecast_beats_constant_baseline_without_leakage(
    spark, sample_dir, root, past
):
    forecast = models.forecast_hourly_orders(spark, sample_dir, root).toArrow()
    totals_sql = f"""WITH {sql.HISTORY}
    SELECT store_type, count(*) FILTER (event_ts >= '2025-03-03' AND {BEFORE_CUTOFF_FILTER}) / 504 AS constant,
           count(*) FILTER (NOT {BEFORE_CUTOFF_FILTER}) AS orders
    FROM history WHERE event_type = 'purchase' AND store_type IS NOT NULL GROUP BY ALL"""
    store_types = run_sql(sample_dir, totals_sql).to_pandas()
    hourly = forecast.to_pandas().merge(store_types)
    assert (len(hourly), hourly.actual_orders.sum()) == (
        168 * len(store_types),
        store_types.orders.sum(),
    )
    errors = {
        "forecast_error": (hourly.forecast_orders - hourly.actual_orders).abs().mean(),
        "baseline_error": (hourly.constant - hourly.actual_orders).abs().mean(),
    }
    assert errors["forecast_error"] <= 0.95 * errors["baseline_error"]
    assert load_metrics(spark, f"{root}/order_forecast") == pytest.approx(errors)

    pre_cutoff_forecast = forecast_week(past, HELD_OUT_FROM, f"{root}/blind")
    assert_results_equal(
        pre_cutoff_forecast.drop("actual_orders"),
        forecast.drop_columns("actual_orders"),
    )


def test_forecast_uses_fourth_prior_week_and_ignores_clock_reset_timestamps(
    spark, root
):
    def forecast_total_orders(*events):
        forecast = forecast_week(make_df(spark, events), HELD_OUT_FROM, root)
        return forecast.agg(F.sum("forecast_orders")).first()[0]

    def make_order(day):
        return purchase(naive_ts("10:00", day), store_type="web")

    recent_orders = [make_order(f"2025-03-{day:02}") for day in (3, 10, 17)]
    assert forecast_total_orders(
        *recent_orders, make_order("2000-01-01")
    ) == pytest.approx(1)
    older_orders = [make_order("2025-02-24")] * 3
    assert forecast_total_orders(*recent_orders, *older_orders) == pytest.approx(
        (2.71 + 3 * 0.729) / 3.439
    )


def test_segments_have_low_variance_and_centroids_are_saved(spark, sample_dir, root):
    users = models.customer_segments(spark, sample_dir, root).toArrow()
    counts_sql = f"""WITH {sql.HISTORY}
    SELECT user_id, {sql.TYPE_COUNTS} FROM history WHERE {sql.IS_SHOP_EVENT_TYPE} GROUP BY ALL"""
    assert_results_equal(users.drop_columns("segment"), run_sql(sample_dir, counts_sql))

    points = np.log1p(
        collect_rows(users.select(["views_count", "carts", "total_orders"]))
    )
    segments = np.asarray(users["segment"])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest == segments) >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= 0.3 * points.var(
        axis=0
    ).sum() * len(points)
    assert np.allclose(
        load_metrics(spark, f"{root}/segments")["centres"], centroids, atol=0.01
    )


def test_embeddings_predict_holdout_transitions_from_browsing_order(
    spark, sample_dir, past
):
    def compute_auc(vectors, groups) -> float:
        """Return the ROC AUC of embedding similarity for real versus target-shuffled transitions."""
        shuffle = np.random.default_rng(1).permutation
        positives = [pair for pairs in groups for pair in pairs]
        targets = [b for pairs in groups for b in shuffle([b for _, b in pairs])]
        negatives = [(a, b) for (a, _), b in zip(positives, targets)]
        similarities = [
            np.dot(vectors[a], vectors[b]) for a, b in positives + negatives
        ]
        return area_under_roc(
            similarities, [True] * len(positives) + [False] * len(positives)
        )

    def fit_embeddings(events):
        return {
            product: vector
            for product, _, vector in collect_rows(compute_product_embeddings(events))
        }

    vectors = fit_embeddings(past)
    assert np.allclose(
        [np.linalg.norm(vector) for vector in vectors.values()], 1, atol=1e-5
    )
    holdout = read_history(spark, sample_dir).where(col("event_ts") >= HELD_OUT_FROM)
    transitions = sorted(
        (a, b)
        for a, b, _ in collect_rows(count_product_transitions(holdout))
        if {a, b} <= vectors.keys()
    )
    assert compute_auc(vectors, [transitions]) >= 0.7

    single_event_users = past.withColumn("user_id", xxhash64("*"))
    null_category = "category", lit(None).cast("string")
    assert (
        compute_auc(fit_embeddings(past.withColumn(*null_category)), [transitions])
        >= 0.67
    )
    assert (
        compute_auc(
            fit_embeddings(single_event_users.withColumn(*null_category)), [transitions]
        )
        <= 0.53
    )

    category = dict(
        collect_rows(past.groupBy("product_id").agg(mode("category", True)))
    )
    within_category = defaultdict(list)
    for a, b in transitions:
        within_category[category[a]] += [(a, b)] * (category[a] == category[b])
    assert compute_auc(vectors, list(within_category.values())) >= 0.57
    assert (
        compute_auc(fit_embeddings(single_event_users), list(within_category.values()))
        <= 0.51
    )


def test_injected_anomalies_are_flagged_with_expected_reason(spark, sample_dir):
    def make_timestamps(minutes: float, count: int):
        return [
            naive_ts("00:00") + timedelta(minutes=minutes * i) for i in range(count)
        ]

    # These four accounts are synthetic.
    anomalies = {
        (-1, "only_looking"): [view(ts) for ts in make_timestamps(9, 2000)],
        (-2, "places"): [view(ts, store_id=str(ts)) for ts in make_timestamps(1, 9)],
        (-3, "buying_unseen"): [
            purchase(ts, price=50.0) for ts in make_timestamps(600, 60)
        ],
        (-4, "spending"): [
            view("09:00"),
            cart("09:05"),
            purchase("09:10", price=90_000.0),
        ],
    }
    events = [
        row | {"user_id": user} for (user, _), rows in anomalies.items() for row in rows
    ]
    scores = score_shopper_anomalies(
        read_history(spark, sample_dir).unionByName(make_df(spark, events))
    )
    flagged = collect_rows(scores.where("is_unusual").select("user_id", "main_reason"))
    assert anomalies.keys() <= set(flagged)
    assert len(flagged) <= 0.03 * scores.count()
