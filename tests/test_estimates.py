"""Test the sketch-based reports against exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tests.builders import naive_ts, make_df, view
from tests.compare import assert_rows_equal, collect_rows, run_sql
from tillflow.analytics.sketches import (
    VisitorSketchStore,
    estimate_audience_overlap,
    find_heavy_hitter_products,
)
from tillflow.plans import estimates, sql
from tillflow.plans.stream_metrics import stream_active_users


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(result, num_key_columns: int = 2) -> dict[tuple, tuple]:
    return {
        row[:num_key_columns]: row[num_key_columns:] for row in collect_rows(result)
    }


def event_counts(rows: dict[tuple, tuple]) -> dict[tuple, int]:
    return {key: row[0] for key, row in rows.items()}


def assert_errors_within_tolerance(errors_and_sizes: list[tuple[int, int]]) -> None:
    """Assert errors are within max(5%, 2) for at least 95% of rows and max(15%, 4) for all."""
    assert all(abs(error) <= max(0.15 * size, 4) for error, size in errors_and_sizes)
    num_within_tolerance = sum(
        abs(error) <= max(0.05 * size, 2) for error, size in errors_and_sizes
    )
    assert num_within_tolerance >= 0.95 * len(errors_and_sizes) > 0


def test_rolling_visitors(spark, data_dir):
    counts_sql = f"""WITH {sql.HISTORY},
    visits AS (
        SELECT store_id, event_ts::DATE AS d, user_id, count(*) AS n FROM history GROUP BY ALL)
    SELECT store_id, d + later::INT AS event_date, sum(n) FILTER (later = 0)::BIGINT AS events,
           count(DISTINCT user_id) FILTER (later = 0), count(DISTINCT user_id)
    FROM (SELECT *, unnest(range(7)) AS later FROM visits) GROUP BY ALL HAVING events > 0"""
    exact = index_by_key(run_sql(data_dir, counts_sql))
    approx = index_by_key(estimates.approx_rolling_visitors(spark, data_dir))
    assert event_counts(approx) == event_counts(exact)
    for column in (1, 2):
        assert_errors_within_tolerance(
            [
                (approx[key][column] - row[column], row[column])
                for key, row in exact.items()
            ]
        )


def test_sketch_store_upserts_by_date_and_supports_range_queries(spark, root):
    def make_views(day, user_ids):
        return [
            view(naive_ts("10:00", f"2025-03-{day}"), user_id=user_id, store_id="A")
            for user_id in user_ids
        ]

    sketch_store = VisitorSketchStore(spark, root)
    sketch_store.update(
        make_df(
            spark,
            make_views(10, [1, 2]) + make_views(11, [7, 8, 9]) + make_views(12, [5]),
        )
    )
    sketch_store.update(make_df(spark, make_views(11, [2, 3, 3])))
    assert_rows_equal(
        sketch_store.visitors_between(date(2025, 3, 9), date(2025, 3, 11)), [("A", 3)]
    )


def test_active_users(spark, data_dir):
    counts_sql = f"""WITH {sql.MESSAGES}
    SELECT date_trunc('hour', event_ts), event_type, count(*), count(DISTINCT user_id)
    FROM sent WHERE {sql.IS_SHOP_EVENT_TYPE} GROUP BY ALL"""
    exact = index_by_key(run_sql(data_dir, counts_sql))
    approx = index_by_key(stream_active_users(spark, data_dir))
    assert event_counts(approx) == event_counts(exact)
    assert_errors_within_tolerance(
        [
            (approx[key][1] - user_count, user_count)
            for key, (_, user_count) in exact.items()
        ]
    )


def test_audience_overlap(spark, data_dir):
    audiences_sql = f"""WITH {sql.HISTORY} SELECT category, list(DISTINCT user_id) FROM history
    WHERE event_type = 'page_view' AND category IS NOT NULL GROUP BY ALL"""
    users = {
        category: set(ids)
        for category, ids in collect_rows(run_sql(data_dir, audiences_sql))
    }
    approx = index_by_key(estimates.approx_audience_overlap(spark, data_dir))
    assert set(approx) == {(a, b) for a in users for b in users if a < b}
    assert all(
        0 <= intersection_size <= union_size
        for union_size, intersection_size in approx.values()
    )
    exact = {
        (a, b): (len(users[a] | users[b]), len(users[a] & users[b])) for a, b in approx
    }
    for column in (0, 1):
        assert_errors_within_tolerance(
            [
                (approx[pair][column] - row[column], row[0])
                for pair, row in exact.items()
            ]
        )


def test_estimates_are_independent_of_duplicates_and_row_order(spark):
    views_df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "id % 20000 AS user_id",
        "string(id % 7) AS category",
        "'page_view' AS event_type",
    )
    reordered_df = views_df.union(views_df).repartition(13)
    assert_rows_equal(
        estimate_audience_overlap(reordered_df),
        collect_rows(estimate_audience_overlap(views_df)),
    )


def test_order_value_quantiles(spark, data_dir):
    prices_sql = f"""WITH {sql.HISTORY} SELECT category, list(price ORDER BY price) FROM history
    WHERE event_type = 'purchase' AND price IS NOT NULL GROUP BY ALL"""
    exact = index_by_key(run_sql(data_dir, prices_sql), 1)
    approx = index_by_key(estimates.approx_ticket_quantiles(spark, data_dir), 1)
    assert approx.keys() == exact.keys()
    for key, (prices,) in exact.items():
        count, min_price, *quantiles, max_price = approx[key]
        assert (count, min_price, max_price) == (len(prices), prices[0], prices[-1])
        rank_tolerance = 0.002 * count + 1
        for probability, price in zip((0.5, 0.9, 0.99), quantiles):
            assert price in prices
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            assert (
                min_rank - rank_tolerance
                <= probability * count
                <= max_rank + rank_tolerance
            )


def assert_heavy_hitters(result, view_counts: dict[int, int]) -> None:
    total = sum(view_counts.values())
    approx = index_by_key(result, 1)
    assert {product for product, n in view_counts.items() if n >= 0.005 * total} <= {
        p for (p,) in approx
    }
    for (product,), (estimate, total_views) in approx.items():
        assert total_views == total and view_counts[product] >= 0.004 * total
        assert abs(estimate - view_counts[product]) <= 0.001 * total


def test_heavy_hitter_products(spark, data_dir):
    counts_sql = f"WITH {sql.HISTORY} {sql.view_counts('history', 'product_id')}"
    view_counts = dict(
        collect_rows(run_sql(data_dir, f"{counts_sql} HAVING product_id IS NOT NULL"))
    )
    assert_heavy_hitters(estimates.approx_heavy_products(spark, data_dir), view_counts)


def test_heavy_hitters_with_more_products_than_counters(spark):
    views_df = spark.range(0, 200_000, numPartitions=3).selectExpr(
        "CASE WHEN id < 1000 THEN -1 WHEN id < 1799 THEN -2 ELSE id END AS product_id",
        "'page_view' AS event_type",
    )
    assert_heavy_hitters(
        find_heavy_hitter_products(views_df),
        dict(collect_rows(views_df.groupBy("product_id").count())),
    )
