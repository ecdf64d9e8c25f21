"""Conversion, session and customer analytics over the event history."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.analytics import conversion, customers, visits
from tillflow.plans import sql
from tillflow.sources.tables import read_history

_CARTS = f"""{sql.HISTORY},
carts AS (
    SELECT *, {sql.followed_by("history", "purchase", "cart")} AS bought
    FROM history cart WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL
)"""


def view_cart_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users at each stage of the view, cart and purchase funnel, per product.

    A cart add counts if it occurs at or after the user's first view, and a purchase counts if it
    follows such an add within 20 minutes.
    """
    return conversion.build_product_funnel(read_history(spark, data_dir))


VIEW_CART_PURCHASE_FUNNEL_SQL = f"""WITH {_CARTS},
seen AS (
    SELECT user_id, product_id, min(event_ts) AS first_view
    FROM history WHERE event_type = 'page_view' AND product_id IS NOT NULL GROUP BY ALL
)
SELECT seen.product_id, count(DISTINCT seen.user_id) AS viewers,
       count(DISTINCT carts.user_id) AS carters,
       count(DISTINCT carts.user_id) FILTER (bought) AS buyers,
       carters / viewers AS cart_rate, buyers / nullif(carters, 0) AS buy_rate
FROM seen LEFT JOIN carts ON carts.user_id = seen.user_id AND carts.product_id = seen.product_id
                         AND carts.event_ts >= first_view
GROUP BY seen.product_id"""


def product_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cart conversion rate and abandoned cart value per product.

    A cart add converts once, however many purchases follow it within 20 minutes.
    """
    return conversion.compute_conversion_rates(read_history(spark, data_dir))


PRODUCT_CONVERSION_RATES_SQL = f"""WITH {_CARTS}
SELECT product_id, count(*) AS carts, count(*) FILTER (bought) AS converted,
       count(*) FILTER (NOT bought) AS abandoned, avg(bought::INT) AS conversion_rate,
       coalesce(sum(price) FILTER (NOT bought), 0) AS abandoned_value
FROM carts GROUP BY product_id"""


def cart_to_purchase_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cart-to-purchase delay per category to validate the 20-minute conversion window.

    The delay is measured from the user's latest prior cart add of the product, regardless of age.
    """
    return conversion.compute_purchase_delays(read_history(spark, data_dir))


CART_TO_PURCHASE_DELAY_SQL = f"""WITH {sql.HISTORY},
delays AS (
    SELECT category, (epoch_us(event_ts) - (
        SELECT epoch_us(max(event_ts)) FROM history
        WHERE event_type = 'add_to_cart' AND user_id = p.user_id AND product_id = p.product_id
          AND event_ts <= p.event_ts)) / 1e6 AS delay
    FROM history p WHERE event_type = 'purchase'
)
SELECT category, count(*) AS total_orders, count(delay) AS with_cart,
       count(*) FILTER (delay <= 1200) AS within_20_min,
       quantile_disc(delay, 0.5) AS median_delay, quantile_disc(delay, 0.9) AS p90_delay
FROM delays GROUP BY category"""


def purchase_view_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-touch attribution by the store types of the view and the purchase.

    The first touch is the buyer's earliest view of the product within a seven-day lookback window.
    """
    return conversion.compute_first_touch_attribution(read_history(spark, data_dir))


PURCHASE_VIEW_ATTRIBUTION_SQL = f"""WITH {sql.HISTORY},
touched AS (
    SELECT store_type, price, (
        SELECT [store_type] FROM history
        WHERE event_type = 'page_view' AND user_id = p.user_id AND product_id = p.product_id
          AND event_ts BETWEEN p.event_ts - INTERVAL 7 DAY AND p.event_ts
        ORDER BY event_ts, store_type NULLS LAST LIMIT 1) AS touch
    FROM history p WHERE event_type = 'purchase'
)
SELECT touch IS NOT NULL AS attributed, touch[1] AS view_store_type,
       store_type AS purchase_store_type, count(*) AS total_orders, sum(price) AS total_sales
FROM touched GROUP BY ALL"""


def session_summary_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily session counts, events per session, average duration and conversion rate.

    A session ends after more than 30 minutes of inactivity and is assigned to its start date. A
    bounce is a single-event session.
    """
    return visits.aggregate_daily_sessions(read_history(spark, data_dir))


SESSION_SUMMARY_BY_DAY_SQL = f"""WITH {sql.HISTORY},
visits AS (
    SELECT min(event_ts) AS started, count(*) AS size, bool_or(event_type = 'purchase') AS buys,
           (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 AS duration
    FROM ({sql.sessions("history")}) GROUP BY user_id, session_no
)
SELECT started::DATE AS session_date, count(*) AS sessions, count(*) FILTER (size = 1) AS bounces,
       count(*) FILTER (buys) AS buying_sessions, avg(buys::INT) AS conversion_rate,
       avg(size) AS avg_events, avg(duration) AS avg_seconds
FROM visits GROUP BY ALL"""


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most common session paths, such as VCP for view, cart add, purchase.

    Consecutive repeats of a step are collapsed. Ties are broken alphabetically.
    """
    return visits.get_top_journeys(read_history(spark, data_dir))


SESSION_PATHS_SQL = f"""WITH {sql.HISTORY},
steps AS (
    SELECT *, list_position(['page_view', 'add_to_cart', 'purchase'], event_type) AS step
    FROM history WHERE {sql.IS_SHOP_EVENT_TYPE}
),
turns AS (
    FROM ({sql.sessions("steps")})
    QUALIFY step IS DISTINCT FROM lag(step)
        OVER (PARTITION BY user_id, session_no ORDER BY event_ts, step)
),
journeys AS (
    SELECT string_agg('VCP'[step], '' ORDER BY event_ts, step) AS journey
    FROM turns GROUP BY user_id, session_no
)
SELECT row_number() OVER (ORDER BY count(*) DESC, journey)::INT AS place, journey,
       count(*) AS sessions, count(*) / sum(count(*)) OVER () AS session_share
FROM journeys GROUP BY journey QUALIFY place <= 50"""


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of buyers grouped by the week of their first purchase.

    Weeks start on Monday, and weeks in which a cohort made no purchases have no row.
    """
    return customers.compute_cohort_retention(read_history(spark, data_dir))


WEEKLY_COHORT_RETENTION_SQL = f"""WITH {sql.HISTORY},
purchases AS (
    SELECT user_id, price, date_trunc('week', event_ts)::DATE AS monday,
           min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM history WHERE event_type = 'purchase'
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM purchases GROUP BY ALL)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_offset, cohort_size,
       count(DISTINCT user_id) AS buyers, buyers / cohort_size AS retention,
       sum(price) AS total_sales
FROM purchases JOIN cohorts USING (cohort_week) GROUP BY 1, 2, 3"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for campaigns; 5 is the top quintile.

    Recency is relative to the latest purchase across all users. Tied values get the same score.
    """
    return customers.compute_rfm_scores(read_history(spark, data_dir))


CUSTOMER_RFM_SCORES_SQL = f"""WITH {sql.HISTORY},
buyers AS (
    SELECT user_id, (max(max(event_ts)::DATE) OVER () - max(event_ts)::DATE)::INT AS recency_days,
           count(*) AS total_orders,
           coalesce(sum(round(price * 100)::BIGINT), 0)::BIGINT AS spend_cents
    FROM history WHERE event_type = 'purchase' GROUP BY user_id
)
SELECT *,
  (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
  (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS f_score,
  (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers"""


def burst_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely crawlers: users with 30 or more page views in any 60-second window.

    Lifetime views and orders are included to distinguish crawlers from busy shared accounts.
    """
    return customers.detect_view_bursts(read_history(spark, data_dir))


BURST_VIEWERS_SQL = f"""WITH {sql.HISTORY},
spans AS (
    SELECT user_id, event_ts, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_ts)
        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS ahead
    FROM history WHERE event_type = 'page_view'
),
totals AS (SELECT user_id, {sql.TYPE_COUNTS} FROM history GROUP BY ALL)
SELECT user_id, ahead AS peak_views, event_ts AS peak_start, views_count, total_orders
FROM spans JOIN totals USING (user_id) WHERE ahead >= 30
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ahead DESC, event_ts) = 1"""
