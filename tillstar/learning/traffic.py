"""Forecast each store's daily transactions.

Daily counts for a single store are noisy, so the model uses store-level estimates only where there
is enough data and chain-level estimates otherwise:

    forecast = the store's daily mean over the last 52 weeks
             x weekday factor: the store's weekday pattern, shrunk towards the chain's
             x trend: the chain's last quarter relative to those 52 weeks
             x seasonality: the forecast period relative to its preceding quarter, a year ago
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WEEKS = 52
_YEAR = 7 * _WEEKS
_QUARTER = 91

# Smoothing weight: the number of pseudo-transactions that shrink a ratio towards its prior.
_PRIOR_TRANSACTIONS = 300


def forecast_traffic(
    headers: DataFrame, stores: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Return each store's daily ``forecast`` for ``horizon_days`` from ``start``, using prior data.

    ``actual`` and ``baseline`` (the 52-week mean for that weekday) are included for evaluation.
    """
    end = start + timedelta(days=horizon_days - 1)
    daily_counts = (
        headers.filter(
            F.col("tdate").between(start - timedelta(days=_YEAR + _QUARTER), end)
        )
        .groupBy("storeid", "tdate")
        .agg(F.count("*").alias("actual"))
    )
    forecast_dates = F.explode(F.sequence(F.lit(start), F.lit(end)))
    return (
        _fit(daily_counts, stores, start, horizon_days)
        .withColumn("tdate", forecast_dates)
        .filter("weekday(tdate) = weekday")
        .join(daily_counts, ["storeid", "tdate"], "left")
        .selectExpr(
            "storeid", "tdate", "coalesce(actual, 0) AS actual", "baseline", "forecast"
        )
    )


def _fit(
    daily_counts: DataFrame, stores: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Compute ``baseline`` and ``forecast`` for every store and weekday."""

    def sum_lookback(min_days_ago: int, max_days_ago: int) -> Column:
        days_ago = F.datediff(F.lit(start), "tdate")
        return F.sum(
            F.when(
                days_ago.between(max(min_days_ago, 1), max_days_ago), F.col("actual")
            )
        )

    totals = daily_counts.groupBy("storeid", F.weekday("tdate").alias("weekday")).agg(
        sum_lookback(1, _YEAR).alias("year"),
        sum_lookback(1, _QUARTER).alias("quarter"),
        sum_lookback(_YEAR - horizon_days + 1, _YEAR).alias("horizon_then"),
        sum_lookback(_YEAR + 1, _YEAR + _QUARTER).alias("quarter_then"),
    )
    store_weekdays = stores.selectExpr("storeid", "explode(sequence(0, 6)) AS weekday")
    totals = store_weekdays.join(totals, ["storeid", "weekday"], "left").fillna(0)

    # From here on there are seven rows per store, so the windows are small.
    def sum_over(column: str, *partition_cols: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*partition_cols))

    def smooth_ratio(
        observed: Column, expected: Column, prior: Column | int = 1
    ) -> Column:
        return (observed + prior * _PRIOR_TRANSACTIONS) / (
            expected + _PRIOR_TRANSACTIONS
        )

    chain_weekday_factor = smooth_ratio(
        7 * sum_over("year", "weekday"), sum_over("year")
    )
    weekday_factor = smooth_ratio(
        7 * F.col("year"), sum_over("year", "storeid"), chain_weekday_factor
    )
    trend = smooth_ratio(sum_over("quarter"), sum_over("year") * _QUARTER / _YEAR)
    seasonality = smooth_ratio(
        sum_over("horizon_then"), sum_over("quarter_then") * horizon_days / _QUARTER
    )
    # A chain that was only just opening a year ago has too little history to estimate seasonality.
    has_seasonal_history = sum_over("quarter_then") * 2 >= sum_over("quarter")
    adjustment = trend * F.when(has_seasonal_history, seasonality).otherwise(1.0)
    return totals.select(
        "storeid",
        "weekday",
        (F.col("year") / _WEEKS).alias("baseline"),
        (sum_over("year", "storeid") / _YEAR * weekday_factor * adjustment).alias(
            "forecast"
        ),
    )
