"""Product and price reports over the event history."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.analytics import prices, products
from tillflow.plans import sql
from tillflow.sources.tables import read_history


def product_view_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all viewed products by page views, with their distinct viewers and share of views.

    Tied products share a rank, leaving a gap in the ranks that follow.
    """
    return products.rank_products_by_views(read_history(spark, data_dir))


PRODUCT_VIEW_RANKING_SQL = f"""WITH {sql.HISTORY}
SELECT product_id, count(*) AS views_count, count(DISTINCT user_id) AS viewers,
       rank() OVER (ORDER BY count(*) DESC) AS view_rank,
       count(*) / sum(count(*)) OVER () AS view_share
FROM history WHERE event_type = 'page_view' GROUP BY product_id"""


def top_products_per_category_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most viewed products per category and day, with their order counts.

    Each group has up to five products; ties are broken by product id.
    """
    return products.get_daily_top_products_by_category(read_history(spark, data_dir))


TOP_PRODUCTS_PER_CATEGORY_DAY_SQL = f"""WITH {sql.HISTORY},
counts AS (
    SELECT event_ts::DATE AS event_date, category, product_id, {sql.TYPE_COUNTS}
    FROM history WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT event_date, category,
       row_number() OVER (PARTITION BY event_date, category
                          ORDER BY views_count DESC, product_id)::INT AS place,
       product_id, views_count, total_orders AS orders_count
FROM counts WHERE views_count > 0 QUALIFY place <= 5"""


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to products: A covers the first 80% of revenue, B the next 15%.

    Revenue is summed in integer cents so that class boundaries do not depend on summation order.
    """
    return products.compute_abc_classes(read_history(spark, data_dir))


PRODUCT_REVENUE_CLASSES_SQL = f"""WITH {sql.HISTORY},
revenues AS (
    SELECT product_id, sum(round(price * 100)::BIGINT)::BIGINT AS revenue_cents
    FROM history WHERE event_type = 'purchase' AND product_id IS NOT NULL
    GROUP BY ALL HAVING revenue_cents > 0
),
summed AS (
    SELECT *, row_number() OVER best AS place, sum(revenue_cents) OVER best AS so_far,
           sum(revenue_cents) OVER () AS total
    FROM revenues WINDOW best AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT product_id, revenue_cents, place, so_far / total AS cumulative_share,
       CASE WHEN (so_far - revenue_cents) * 100 < total * 80 THEN 'A'
            WHEN (so_far - revenue_cents) * 100 < total * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM summed"""


def product_demand_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a product has at least three orders and five times its baseline rate.

    The baseline is the product's average orders per minute over the preceding 60 minutes.
    """
    return products.detect_demand_spikes(read_history(spark, data_dir))


PRODUCT_DEMAND_PEAKS_SQL = f"""WITH {sql.HISTORY}
SELECT product_id, window_start, orders_count,
       coalesce(sum(orders_count) OVER (PARTITION BY product_id ORDER BY window_start
           RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING), 0)::BIGINT
           AS prior_orders,
       product_revenue
FROM ({sql.product_minute_sales("history")}) WHERE product_id IS NOT NULL
QUALIFY orders_count >= 3 AND 12 * orders_count >= prior_orders"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct an SCD Type 2 price history from events, since no table records price changes.

    The daily price is that day's most frequent price. ``valid_to`` is exclusive, and null for the
    current price.
    """
    return prices.build_price_periods(read_history(spark, data_dir))


PRODUCT_PRICE_HISTORY_SQL = f"""WITH {sql.HISTORY},
days AS (
    SELECT product_id, event_ts::DATE AS event_date, price
    FROM history WHERE product_id IS NOT NULL AND price > 0 GROUP BY 1, 2, 3
    QUALIFY 1 = row_number()
        OVER (PARTITION BY product_id, event_date ORDER BY count(*) DESC, price)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY event_date)
              - row_number() OVER (PARTITION BY product_id, price ORDER BY event_date) AS run
    FROM days
)
SELECT product_id, min(event_date) AS valid_from, lead(min(event_date)) OVER runs AS valid_to,
       price, lag(price) OVER runs AS previous_price, count(*)::INT AS days_seen
FROM numbered GROUP BY product_id, price, run
WINDOW runs AS (PARTITION BY product_id ORDER BY min(event_date))"""


def purchase_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag purchases for review if the price is non-positive or over 5x off the product's median.

    A misplaced decimal point is enough to distort revenue and average order value.
    """
    return prices.find_price_outliers(read_history(spark, data_dir))


PURCHASE_PRICE_OUTLIERS_SQL = f"""WITH {sql.HISTORY},
usual AS (
    SELECT product_id, quantile_disc(price, 0.5) AS usual_price
    FROM history WHERE price > 0 GROUP BY ALL
)
SELECT user_id, product_id, event_ts, price, usual_price,
       CASE WHEN price <= 0 THEN 'not_positive' WHEN price > 5 * usual_price THEN 'too_high'
            WHEN 5 * price < usual_price THEN 'too_low' END AS reason
FROM history LEFT JOIN usual USING (product_id)
WHERE event_type = 'purchase' AND reason IS NOT NULL"""


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price sensitivity per category by regressing add-to-cart rate on log relative price.

    A negative slope means discounts raise the rate. Categories with under 100 views are excluded.
    """
    return prices.fit_price_response(read_history(spark, data_dir))


PRICE_RESPONSE_SQL = f"""WITH {sql.HISTORY},
observed AS (
    SELECT category, ln(price / quantile_disc(price, 0.5) OVER (PARTITION BY product_id)) AS x,
           ({sql.followed_by("history", "add_to_cart", "shown")})::DOUBLE AS y
    FROM history shown WHERE event_type = 'page_view' AND product_id IS NOT NULL AND price > 0
)
SELECT category, count(*) AS observations, avg(y) AS cart_rate,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM observed GROUP BY category HAVING observations >= 100"""
