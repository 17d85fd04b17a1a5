"""Time-series metrics for the inventory: growth, retention, logging gaps and delivery delays.

Rows are aggregated to days or weeks before any window function, so a window partition is bounded by
the date range, regardless of how many records an address or an environment has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipcensus.functions import dates
from ipcensus.functions.numbers import ceil_div, floor_div
from ipcensus.operators.inventory import PAIR_KEYS
from ipcensus.operators.joins import join_lookup
from ipcensus.operators.ordering import with_running_total
from ipcensus.sources.feed import filter_log_rows
from ipcensus.workspace import materialize


def compute_inventory_growth(sightings: DataFrame) -> DataFrame:
    """Count active, new, 7-day active and known addresses per environment and date.

    This avoids a distinct count over a sliding window. A sighting marks its address as recently
    active until the next sighting or for at most seven days. Each such interval emits a +1 and a -1
    delta, and a running sum of the deltas gives the count.
    """
    pair_window = Window.partitionBy(PAIR_KEYS).orderBy("log_date")
    log_date = F.col("log_date")

    def build_delta(
        effective_date: Column, active: int, new: Column, recent: int
    ) -> Column:
        fields = {
            "log_date": effective_date,
            "active": F.lit(active),
            "new": new,
            "recent": F.lit(recent),
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    start_delta = build_delta(log_date, 1, F.col("previous").isNull().cast("int"), 1)
    end_delta = build_delta(F.least("next", F.date_add(log_date, 7)), 0, F.lit(0), -1)
    daily_deltas = (
        sightings.select(*PAIR_KEYS, dates.utc_date("written_at").alias("log_date"))
        .distinct()
        .withColumns(
            {
                "previous": F.lag(log_date).over(pair_window),
                "next": F.lead(log_date).over(pair_window),
            }
        )
        .select("environment", F.inline(F.array(start_delta, end_delta)))
        .groupBy("environment", log_date)
        .agg(*[F.sum(name).alias(name) for name in ("active", "new", "recent")])
    )

    environment_window = Window.partitionBy("environment")
    running_window = environment_window.orderBy(log_date)
    last_active_date = F.max(F.when(F.col("active") > 0, log_date)).over(
        environment_window
    )
    intervals = daily_deltas.select(
        "environment",
        "active",
        "new",
        log_date.alias("since"),
        F.least(
            F.date_sub(F.lead(log_date).over(running_window), 1), last_active_date
        ).alias("until"),
        F.sum("recent").over(running_window).alias("active_7_days"),
        F.sum("new").over(running_window).alias("known_addresses"),
    )

    def zero_after_first_day(metric: str) -> Column:
        return F.when(log_date == F.col("since"), F.col(metric)).otherwise(0)

    return (
        intervals.where(F.col("since") <= F.col("until"))
        .withColumn("log_date", F.explode(F.sequence("since", "until")))
        .select(
            "environment",
            log_date,
            zero_after_first_day("active").alias("active_addresses"),
            zero_after_first_day("new").alias("new_addresses"),
            "active_7_days",
            "known_addresses",
        )
    )


def compute_address_retention(sightings: DataFrame) -> DataFrame:
    """Compute weekly address retention per environment, with cohorts by first-seen week."""
    cohort_keys = ["environment", "cohort_week"]
    weeks_later = floor_div(F.datediff("week", "cohort_week"), 7).cast("int")
    cohort_size = F.max("addresses").over(Window.partitionBy(cohort_keys))
    return (
        sightings.select(*PAIR_KEYS, dates.utc_week("written_at").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(PAIR_KEYS)))
        .groupBy(*cohort_keys, weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("addresses"))
        .withColumn("retention", F.col("addresses") / cohort_size)
    )


def find_logging_gaps(records: DataFrame) -> DataFrame:
    """Find date ranges with no logs between each environment's first date and the feed's last."""
    file_dates = materialize(
        records.select(
            "file_path", dates.utc_date("written_at").alias("log_date")
        ).distinct()
    )
    active_dates = (
        filter_log_rows(file_dates).select("environment", "log_date").distinct()
    )
    next_log_date = F.lead("log_date").over(
        Window.partitionBy("environment").orderBy("log_date")
    )
    feed_end_date = active_dates.agg(F.max("log_date")).scalar()
    return (
        active_dates.withColumn("resumes", next_log_date)
        .withColumn("last_date", F.coalesce(F.date_sub("resumes", 1), feed_end_date))
        .select(
            "environment",
            F.date_add("log_date", 1).alias("first_date"),
            "last_date",
            F.datediff("last_date", "log_date").alias("silent_days"),
            F.col("resumes").isNull().alias("ongoing"),
        )
        .where(F.col("silent_days") > 0)
    )


def delivery_delays(
    records: DataFrame, late_after_seconds: int = dates.SECONDS_PER_DAY
) -> DataFrame:
    """Count late and redelivered file versions and compute exact delay quantiles per environment.

    Quantiles come from a histogram of whole seconds, so no task holds all of an environment's delays.
    """
    versions = materialize(
        records.groupBy("file_path", "written_at")
        .agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
        .select(
            "file_path",
            dates.seconds_between("written_at", "first").alias("delay"),
            (F.col("first") != F.col("last")).alias("redelivered"),
        )
    )
    versions = filter_log_rows(versions)
    version_counts = versions.groupBy("environment").agg(
        F.count("*").alias("versions"),
        F.count_if(F.col("delay") > late_after_seconds).alias("late_versions"),
        F.count_if("redelivered").alias("redelivered_versions"),
    )
    delay_counts = versions.groupBy("environment", "delay").count()
    histogram = with_running_total(
        delay_counts, ["environment"], "delay", "count", "reached"
    )

    def delay_percentile(percentile: int) -> Column:
        rank = ceil_div(F.col("versions") * percentile, 100)
        return F.min(F.when(F.col("reached") >= rank, F.col("delay")))

    return (
        join_lookup(histogram, version_counts, ["environment"])
        .groupBy(version_counts.columns)
        .agg(
            delay_percentile(50).alias("median_delay"),
            delay_percentile(95).alias("p95_delay"),
            delay_percentile(100).alias("max_delay"),
        )
    )
