"""Test the reports against hand-computed results for a small synthetic dataset."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from tests.builders import naive_ts, cart, message, purchase, view, write_tables
from tests.compare import assert_rows_equal
from tillflow.plans import catalog

QUERIES = catalog.discover_queries()
MONDAY = date(2025, 3, 10)
NEXT_MONDAY = date(2025, 3, 17)
A_WEEK_LATER = naive_ts("10:00", "2025-03-17")
SHOP_DEFAULTS = {
    "category": "Toys",
    "price": 10.0,
    "store_id": "S1",
    "store_type": "web",
    "city": "A",
    "province": "N",
    "geo": {"lat": -0.1, "lon": 10.3},
}

# User 1 purchases exactly 20 minutes after adding to the cart and again a week after the view.
# User 2 returns to purchase after 31 minutes, and user 3 only views.
SAMPLE_EVENTS = [
    SHOP_DEFAULTS | event
    for event in (
        view("10:00", store_type="app"),
        cart("10:05"),
        purchase("10:25"),
        view("10:00", user_id=2),
        cart("10:01", user_id=2, category=" toys"),
        purchase("10:32", user_id=2, price=12.0),
        view("11:00", user_id=3, product_id=20, price=5.0),
        *(purchase(A_WEEK_LATER, price=price) for price in (12.0, 12.0, 100.0)),
    )
]

# The first purchase is resent. The last view arrives before its event time, on the wrong topic.
MESSAGES = [
    message(
        SAMPLE_EVENTS[event_index], offset_no=offset, broker_ts=naive_ts(arrival_time)
    )
    for event_index, offset, arrival_time in (
        (2, 1, "10:25:30"),
        (5, 2, "10:32"),
        (2, 6, "10:34"),
        (6, 8, "10:59:58"),
    )
]
PAYLOAD_BYTES = sum(len(msg["payload"]) for msg in MESSAGES)
TICKETS = [
    {"batch_id": int(batch), "user_id": user}
    for batch, user in ("1a", "1a", "2a", "2b")
]

EXPECTED = {
    "customer_rfm_scores": [(1, 0, 4, 13400, 3, 3, 3), (2, 7, 1, 1200, 1, 1, 1)],
    "weekly_cohort_retention": [
        (MONDAY, 0, 2, 2, 1.0, 22.0),
        (MONDAY, 1, 2, 1, 0.5, 124.0),
    ],
    "purchase_view_attribution": [
        (True, "app", "web", 4, 134.0),
        (True, "web", "web", 1, 12.0),
    ],
    "view_cart_purchase_funnel": [(10, 2, 2, 1, 1.0, 0.5), (20, 1, 0, 0, 0.0, None)],
    "product_conversion_rates": [(10, 2, 1, 1, 0.5, 10.0)],
    "cart_to_purchase_delay": [("Toys", 5, 5, 1, 604_500.0, 604_500.0)],
    "session_summary_by_day": [
        (MONDAY, 4, 2, 2, 0.5, 1.75, 390.0),
        (NEXT_MONDAY, 1, 0, 1, 1.0, 3.0, 0.0),
    ],
    "session_paths": [
        (1, "P", 2, 0.4),
        (2, "V", 1, 0.2),
        (3, "VC", 1, 0.2),
        (4, "VCP", 1, 0.2),
    ],
    "daily_shop_summary": [
        (MONDAY, 3, 2, 2, 22.0, 11.0, 3, 2, 2),
        (NEXT_MONDAY, 0, 0, 3, 124.0, 124 / 3, 1, 1, 0),
    ],
    "traffic_by_weekday_hour": [
        ("app", 1, 10, 1, 0, 0, 1.0),
        ("web", 1, 10, 1, 2, 5, 8 / 9),
        ("web", 1, 11, 1, 0, 0, 1 / 9),
    ],
    "sales_by_geography": [
        ("store", "N", "A", "S1", 5, 2, 146.0, 29.2),
        ("city", "N", "A", None, 5, 2, 146.0, 29.2),
        ("province", "N", None, None, 5, 2, 146.0, 29.2),
        ("total", None, None, None, 5, 2, 146.0, 29.2),
    ],
    "sales_map_grid": [(-1, 41, 5, 2, 1, 146.0)],
    "weekly_category_growth": [
        ("toys", MONDAY, 3, 2, 22.0, None, None),
        ("toys", NEXT_MONDAY, 0, 3, 124.0, 22.0, 124 / 22),
    ],
    "product_view_ranking": [(10, 2, 2, 1, 2 / 3), (20, 1, 1, 2, 1 / 3)],
    "top_products_per_category_day": [
        (MONDAY, "Toys", 1, 10, 2, 2),
        (MONDAY, "Toys", 2, 20, 1, 0),
    ],
    "product_demand_peaks": [(10, A_WEEK_LATER, 3, 0, 124.0)],
    "product_price_history": [
        (10, MONDAY, NEXT_MONDAY, 10.0, None, 1),
        (10, NEXT_MONDAY, None, 12.0, 10.0, 1),
        (20, MONDAY, None, 5.0, None, 1),
    ],
    "purchase_price_outliers": [(1, 10, A_WEEK_LATER, 100.0, 10.0, "too_high")],
    "event_quality_by_store": [("S1", 10, 0, 0, 0, 0, 0, 0, 0, 1)],
    "store_directory": [
        ("S1", "store_type", "web", 10, 0, 1),
        ("S1", "city", "A", 10, 0, 0),
        ("S1", "province", "N", 10, 0, 0),
    ],
    "product_categories": [
        (10, "category", "Toys", 9, 1, 0),
        (20, "category", "Toys", 1, 0, 0),
    ],
    "lateness_allowance_loss": [
        *((minutes, 1, 10.0, 1, 1 / 3) for minutes in (0, 2)),
        *((minutes, 0, 0.0, 0, 0.0) for minutes in (10, 30, 120, 1440)),
    ],
    "topic_offset_audit": [("orders", 0, 4, 1, 8, 2, 4, 3, PAYLOAD_BYTES, 1.0)],
    "topic_routing_audit": [
        (
            "orders",
            "purchase",
            "orders",
            3,
            False,
            True,
            naive_ts("10:25:30"),
            naive_ts("10:34"),
        ),
        (
            "orders",
            "page_view",
            "page_views",
            1,
            True,
            True,
            naive_ts("10:59:58"),
            naive_ts("10:59:58"),
        ),
    ],
    "arrival_delay_profile": [("S1", 4, 1, 1, 0, 0.0, 540.0, 540.0)],
    "resend_delay_profile": [(10, 1, 1, 10.0)],
    "reconcile_history_with_topics": [
        (MONDAY, 7, 4, 3, 4, 0, 1),
        (NEXT_MONDAY, 3, 0, 0, 2, 0, 0),
    ],
    "changelog_health": [
        ("avg_ticket_log", 4, 2, 2, 1, 0.5),
        ("minute_sales_log", 0, 0, 0, 0, None),
        ("category_views_log", 0, 0, 0, 0, None),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    rows = {
        "shop_events": SAMPLE_EVENTS,
        "topic_messages": MESSAGES,
        "avg_ticket_log": TICKETS,
    }
    data_dir = write_tables(tmp_path_factory.mktemp("story"), **rows)

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, events: QUERIES[name](
        spark, write_tables(tmp_path, shop_events=events)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXPECTED[name])


def test_moving_average_spans_midnight_and_daily_total_resets(report):
    events = [
        purchase("23:50", price=30),
        purchase(naive_ts("00:04", "2025-03-11"), price=15),
    ]
    series = report("moving_sales_series", events)
    actual = series.where(
        "window_start BETWEEN '2025-03-11T00:03:00Z' AND '2025-03-11T00:05:00Z'"
    )
    expected = [(0, 0.0, 2.0, 0.0), (1, 15.0, 3.0, 15.0), (0, 0.0, 1.0, 15.0)]
    assert_rows_equal(actual.drop("window_start"), expected)


def test_burst_requires_thirty_views_in_under_a_minute(report):
    def make_views(user_id, last_ts):
        return [view("10:00", user_id=user_id)] * 29 + [view(last_ts, user_id=user_id)]

    events = [
        *make_views(1, "10:00:59.999999"),
        *make_views(2, "10:01"),
        purchase("12:00"),
    ]
    assert_rows_equal(
        report("burst_viewers", events), [(1, 30, naive_ts("10:00"), 30, 1)]
    )


def test_price_response_slope_when_doubled_price_has_no_conversions(report):
    events = (
        [view("10:00", price=10)] * 60
        + [view("12:00", price=20)] * 40
        + [cart("10:20")]
    )
    assert_rows_equal(
        report("price_response", events), [(None, 100, 0.6, -1 / math.log(2), 1.0)]
    )


def test_revenue_classification_handles_total_exceeding_bigint(report):
    prices = {1: 8e16, 2: 1.6e16, 3: 2e15, 4: 2e15}
    events = [
        purchase("10:00", product_id=key, price=price) for key, price in prices.items()
    ]
    expected = [
        (1, 1, 0.8, "A"),
        (2, 2, 0.96, "B"),
        (3, 3, 0.98, "C"),
        (4, 4, 1.0, "C"),
    ]
    assert_rows_equal(
        report("product_revenue_classes", events).drop("revenue_cents"), expected
    )


def test_two_shared_baskets_produce_pair_itemset_and_family(report):
    baskets = [(1, 2), (1, 2, 3), (1,), (3,)]
    events = [
        purchase(naive_ts("10:00") + timedelta(days=day), product_id=product)
        for day, products in enumerate(baskets)
        for product in products
    ]
    assert_rows_equal(
        report("products_bought_together", events), [(1, 2, 2, 2 / 3, 1.0, 4 / 3)]
    )
    assert_rows_equal(report("frequent_product_sets", events), [("1,2", 2, 2, 0.5)])
    assert_rows_equal(
        report("product_families", events), [(1, 1, 2, 1), (2, 1, 2, 1), (3, 3, 1, 0)]
    )
