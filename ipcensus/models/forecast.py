"""Forecast each environment's daily active addresses from a trend and a weekend effect."""

from statistics import fmean, pvariance

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipcensus.functions import dates
from ipcensus.workspace import materialize_with_metrics

MIN_HISTORY_DAYS = 14

# Epoch day 0 (1970-01-01) was a Thursday, so these values modulo 7 are Saturday and Sunday.
_WEEKEND_REMAINDERS = (2, 3)


def forecast_active_addresses(sightings: DataFrame, days_ahead: int = 7) -> DataFrame:
    """Return the least-squares ``forecast`` per environment and future date, clamped at zero.

    With an intercept and a weekend indicator, the fit is two parallel lines through the weekday and
    weekend means. All environments share the same date range, so each needs only three sums, and
    missing days count as zero without being filled in.
    """
    day, active = F.col("day"), F.col("active")
    daily_counts, day_bounds = materialize_with_metrics(
        sightings.withColumn("day", F.unix_date(dates.utc_date("written_at")))
        .groupBy("environment", day)
        .agg(F.count_distinct("source_ip").alias("active")),
        first=F.coalesce(F.min(day), F.lit(0)),
        last=F.coalesce(F.max(day), F.lit(0)),
    )
    history = range(day_bounds["first"], day_bounds["last"] + 1)
    future_days = F.explode(
        F.sequence(F.lit(history.stop), F.lit(history.stop + days_ahead - 1))
    )

    if len(history) < MIN_HISTORY_DAYS:
        fits = daily_counts.select("environment").distinct()
        forecast = F.lit(None).cast("double")
    else:
        weekend = [d for d in history if d % 7 in _WEEKEND_REMAINDERS]
        weekdays = [d for d in history if d % 7 not in _WEEKEND_REMAINDERS]
        is_weekend = F.pmod(day, 7).isin(*_WEEKEND_REMAINDERS)
        centered_day = day - F.when(is_weekend, fmean(weekend)).otherwise(
            fmean(weekdays)
        )
        sum_of_squares = sum(
            len(days) * pvariance(days) for days in (weekend, weekdays)
        )
        fits = daily_counts.groupBy("environment").agg(
            (F.sum(centered_day * active) / sum_of_squares).alias("slope"),
            (F.sum(F.when(is_weekend, active).otherwise(0)) / len(weekend)).alias(
                "weekend_mean"
            ),
            (F.sum(F.when(is_weekend, 0).otherwise(active)) / len(weekdays)).alias(
                "weekday_mean"
            ),
        )
        mean = F.when(is_weekend, F.col("weekend_mean")).otherwise(
            F.col("weekday_mean")
        )
        forecast = F.greatest(mean + F.col("slope") * centered_day, F.lit(0.0))
    return fits.withColumn("day", future_days).select(
        "environment",
        F.date_from_unix_date(day).alias("forecast_date"),
        forecast.alias("forecast"),
    )
