"""Forecast one week of hourly orders per store type."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    avg,
    ceil,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    percentile,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tillflow.events import PURCHASE, is_type
from tillflow.functions.time import (
    HOUR,
    WEEK,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
    utc_hour,
    utc_weekday,
)
from tillflow.models.figures import save_metrics
from tillflow.storage.scratch import materialize

_HOURS_PER_WEEK = WEEK // HOUR
_BASELINE_WEEKS = 3


def forecast_week(
    events: DataFrame, start: datetime, path: str, decay: float = 0.9
) -> DataFrame:
    """Forecast the week from the hour-aligned ``start``, using all earlier weeks with orders.

    Each week has ``decay`` times the weight of the following week. The forecast is the store
    type's mean rate multiplied by hour-of-day and day-of-week seasonal factors. The factors are
    pooled across store types, which stabilizes them for low-volume types. Flash sales are one-off
    outliers, so hourly counts are capped a few standard deviations above the median for that hour
    of day. The mean absolute errors of the forecast and of a constant-rate baseline from the last
    three weeks are saved to ``path``.
    """
    grid = _build_hourly_grid(events, start, decay)
    orders = col("orders")
    weight = col("weight")
    weeks_back = col("weeks_back")
    by_type = Window.partitionBy("store_type")
    hour = utc_hour("hour_start")
    weekday = utc_weekday("hour_start")

    def weighted_sum(column: str, window: WindowSpec) -> Column:
        return F.sum(weight * col(column)).over(window)

    median = percentile(orders, 0.5, F.round(weight * 1e6).cast("bigint"))
    hourly_median = median.over(Window.partitionBy("store_type", hour))
    recent_orders = F.sum(
        when(weeks_back.between(1, _BASELINE_WEEKS), orders).otherwise(0)
    ).over(by_type)
    rates = grid.withColumn(
        "usual", least(orders, 1.5 * hourly_median + 3 * sqrt(hourly_median + 1))
    )
    rates = rates.withColumns(
        {
            "rate": weighted_sum("usual", by_type) / F.sum(weight).over(by_type),
            "constant": recent_orders / (_BASELINE_WEEKS * _HOURS_PER_WEEK),
        }
    )
    forecast = col("rate")
    for by_season in (Window.partitionBy(hour), Window.partitionBy(weekday)):
        forecast *= try_divide(
            weighted_sum("usual", by_season), weighted_sum("rate", by_season)
        )
    predictions = materialize(
        rates.withColumn("forecast_orders", zeroifnull(forecast)).where(weeks_back == 0)
    )

    errors = predictions.agg(
        avg(F.abs(col("orders") - col("forecast_orders"))).alias("forecast_error"),
        avg(F.abs(col("orders") - col("constant"))).alias("baseline_error"),
    )
    save_metrics(events.sparkSession, path, errors.first().asDict())
    actual = col("orders").alias("actual_orders")
    return predictions.select("store_type", "hour_start", actual, "forecast_orders")


def _build_hourly_grid(events: DataFrame, start: datetime, decay: float) -> DataFrame:
    """Return zero-filled hourly ``orders`` per store type.

    Covers each type's earlier weeks with orders, plus the forecast week, for which ``weeks_back``
    and ``weight`` are both 0.
    """
    counts = materialize(
        events.where(is_type(PURCHASE) & col("store_type").isNotNull())
        .groupBy("store_type", floor_time("event_ts", HOUR).alias("hour_start"))
        .agg(count("*").alias("orders"))
    )
    week_lag = ceil(micros_between("hour_start", lit(start)) / to_micros(WEEK))
    weeks_back = col("weeks_back")
    weight = when(
        weeks_back > 0, F.pow(decay, weeks_back - array_min("traded"))
    ).otherwise(0)
    hours = (
        counts.where(week_lag > 0)
        .groupBy("store_type")
        .agg(collect_set(week_lag).alias("traded"))
        .withColumn(
            "weeks_back", explode(array_append("traded", lit(0).cast("bigint")))
        )
        .withColumn("hour", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1))))
        .withColumn("hour", col("hour") - weeks_back * _HOURS_PER_WEEK)
        .withColumns(
            {"hour_start": shift_time(lit(start), HOUR, col("hour")), "weight": weight}
        )
        .drop("traded", "hour")
    )
    return hours.join(counts, ["store_type", "hour_start"], "left").fillna(
        0, ["orders"]
    )
