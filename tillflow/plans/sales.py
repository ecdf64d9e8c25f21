"""Sales and traffic reports over the event history."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.analytics import sales
from tillflow.plans import sql
from tillflow.sources.tables import read_history


def daily_shop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic, sales and buyer metrics.

    A buyer is new on the date of their first purchase in the history.
    """
    return sales.build_daily_summary(read_history(spark, data_dir))


DAILY_SHOP_SUMMARY_SQL = f"""WITH {sql.HISTORY},
marked AS (
    SELECT *, event_type = 'purchase' AS bought,
           min(event_ts) FILTER (event_type = 'purchase') OVER (PARTITION BY user_id) AS first_buy
    FROM history WHERE {sql.IS_SHOP_EVENT_TYPE}
)
SELECT event_ts::DATE AS event_date, {sql.TYPE_COUNTS},
       sum(price) FILTER (bought) AS total_sales, avg(price) FILTER (bought) AS avg_ticket,
       count(DISTINCT user_id) AS visitors, count(DISTINCT user_id) FILTER (bought) AS buyers,
       count(DISTINCT user_id) FILTER (event_ts = first_buy) AS new_buyers
FROM marked GROUP BY ALL"""


def traffic_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by store type, weekday and hour, for staffing and capacity planning.

    Weekdays start at 1 for Monday, hours are UTC, and shares sum to 1 per store type.
    """
    return sales.build_weekly_traffic_profile(read_history(spark, data_dir))


TRAFFIC_BY_WEEKDAY_HOUR_SQL = f"""WITH {sql.HISTORY}
SELECT store_type, isodow(event_ts)::INT AS weekday_no, hour(event_ts)::INT AS hour_of_day,
       {sql.TYPE_COUNTS},
       count(*) / sum(count(*)) OVER (PARTITION BY store_type) AS traffic_share
FROM history WHERE {sql.IS_SHOP_EVENT_TYPE} GROUP BY 1, 2, 3"""


def moving_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled per-minute sales with a moving average and a daily running total.

    Only days with a purchase are included. The 15-minute moving average can span midnight.
    """
    return sales.build_minute_series(read_history(spark, data_dir))


MOVING_SALES_SERIES_SQL = f"""WITH {sql.HISTORY}, sales AS ({sql.minute_sales("history")}),
grid AS (
    SELECT unnest(range(midnight, midnight + INTERVAL 1 DAY, INTERVAL 1 MINUTE)) AS window_start
    FROM (SELECT DISTINCT window_start::DATE::TIMESTAMP AS midnight FROM sales)
),
filled AS (
    SELECT window_start, coalesce(total_orders, 0) AS total_orders,
           coalesce(total_sales, 0) AS total_sales
    FROM grid LEFT JOIN sales USING (window_start)
)
SELECT *, sum(total_sales) OVER (ORDER BY window_start RANGE INTERVAL 14 MINUTE PRECEDING) / 15
              AS moving_sales,
       sum(total_sales) OVER (PARTITION BY window_start::DATE ORDER BY window_start) AS day_sales
FROM filled"""


def sales_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by province, city and store, including a grand total.

    Locations are used as recorded on each event. Buyers are exact distinct counts at every level,
    so they are not additive.
    """
    return sales.roll_up_sales_by_geography(read_history(spark, data_dir))


SALES_BY_GEOGRAPHY_SQL = f"""WITH {sql.HISTORY}
SELECT CASE grouping(province, city, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'city'
            WHEN 3 THEN 'province' ELSE 'total' END AS grain,
       province, city, store_id, count(*) AS total_orders, count(DISTINCT user_id) AS buyers,
       sum(price) AS total_sales, avg(price) AS avg_ticket
FROM history WHERE event_type = 'purchase'
GROUP BY ROLLUP (province, city, store_id) HAVING count(*) > 0"""


def sales_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales into quarter-degree heat map cells, indexed from latitude and longitude 0.

    Purchases with missing or out-of-range coordinates are grouped into the null cell.
    """
    return sales.aggregate_sales_by_grid_cell(read_history(spark, data_dir))


SALES_MAP_GRID_SQL = f"""WITH {sql.HISTORY}
SELECT floor(place.lat * 4)::INT AS cell_lat, floor(place.lon * 4)::INT AS cell_lon,
       count(*) AS total_orders, count(DISTINCT user_id) AS buyers,
       count(DISTINCT store_id) AS stores, sum(price) AS total_sales
FROM (SELECT *, CASE WHEN abs(geo.lat) <= 90 AND abs(geo.lon) <= 180 THEN geo END AS place
      FROM history)
WHERE event_type = 'purchase' GROUP BY ALL"""


def weekly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week growth per category, after trimming, lowercasing and NFC-normalizing.

    Weeks start on Monday. The ratio is null if the previous week had no sales.
    """
    return sales.compute_category_growth(read_history(spark, data_dir))


WEEKLY_CATEGORY_GROWTH_SQL = f"""WITH {sql.HISTORY},
weeks AS (
    SELECT nullif(nfc_normalize(lower(trim(category, ' '))), '') AS category,
           date_trunc('week', event_ts)::DATE AS week_start,
           count(*) FILTER (event_type = 'page_view') AS views_count,
           count(*) FILTER (event_type = 'purchase') AS total_orders,
           sum(price) FILTER (event_type = 'purchase') AS total_sales
    FROM history WHERE event_type IN ('page_view', 'purchase') GROUP BY 1, 2
)
SELECT weeks.*, prior.total_sales AS previous_sales,
       CASE WHEN prior.total_sales >= 0.005 THEN weeks.total_sales / prior.total_sales END
           AS sales_ratio
FROM weeks LEFT JOIN weeks prior
  ON prior.category IS NOT DISTINCT FROM weeks.category
 AND prior.week_start = weeks.week_start - 7"""
