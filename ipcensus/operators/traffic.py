"""Traffic metrics: event totals by region and stage, top talkers and spike detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ipcensus.functions import dates, names
from ipcensus.functions.numbers import to_decimal
from ipcensus.operators.inventory import PAIR_KEYS, TRAFFIC_MEASURES, build_inventory
from ipcensus.operators.slices import bounded_shuffles, repartition_bounded
from ipcensus.sources.feed import deduplicate_records_with_count
from ipcensus.workspace import materialize, materialize_with_count


def compute_region_stage_totals(sightings: DataFrame) -> DataFrame:
    """Aggregate traffic per environment, region, stage and overall.

    Reports records, distinct addresses, events and peak rate. The cube runs on the inventory, so it
    expands one row per environment-address pair instead of one per record.
    """
    level_names = F.lit(["environment", "region", "stage", "all"])
    return (
        build_inventory(sightings, TRAFFIC_MEASURES)
        .withColumns(
            {"region": names.region("environment"), "stage": names.stage("environment")}
        )
        .cube("region", "stage")
        .agg(
            F.get(level_names, F.grouping_id().cast("int")).alias("level"),
            F.count_distinct("source_ip").alias("addresses"),
            *[measure.from_partials() for measure in TRAFFIC_MEASURES],
        )
        .withColumn("total_count", F.col("total_count").cast("long"))
        .select(
            "level",
            "region",
            "stage",
            "records",
            "addresses",
            "total_count",
            "max_rate",
        )
    )


def _deduplicate_events_with_count(sightings: DataFrame) -> tuple[DataFrame, int]:
    return deduplicate_records_with_count(sightings.where(F.col("event_count") > 0))


def top_talkers(sightings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each environment's ``top_n`` addresses by event count, with their share of its events.

    Spark turns the row number filter into a per-task top-k before the shuffle, so a large
    environment is not sorted in a single task. Each task still sorts all of its totals, so they are
    first repartitioned to bound the rows per task.
    """
    events, row_count = _deduplicate_events_with_count(sightings)
    with bounded_shuffles(sightings.sparkSession, row_count):
        pair_totals, pair_count = materialize_with_count(
            events.groupBy(PAIR_KEYS).agg(F.sum("event_count").alias("total_count"))
        )
    rank_window = Window.partitionBy("environment").orderBy(
        F.desc("total_count"), "source_ip"
    )
    repartitioned = repartition_bounded(pair_totals, pair_count, PAIR_KEYS)
    ranked = repartitioned.withColumn("place", F.row_number().over(rank_window))
    top_talkers = ranked.where(F.col("place") <= top_n)
    environment_totals = pair_totals.groupBy("environment").agg(
        F.sum(to_decimal("total_count")).alias("events")
    )
    share = F.col("total_count") / F.col("events").cast("double")
    return top_talkers.join(environment_totals, "environment").select(
        "environment", "place", "source_ip", "total_count", share.alias("share")
    )


def traffic_spikes(
    sightings: DataFrame,
    factor: int = 10,
    history_days: int = 7,
    min_history_days: int = 3,
) -> DataFrame:
    """Find days when a pair's events exceed ``factor`` times the median of its prior active days."""
    events, row_count = _deduplicate_events_with_count(sightings)
    log_date = dates.utc_date("written_at").alias("log_date")
    daily_totals = events.groupBy(*PAIR_KEYS, log_date).agg(
        F.sum("event_count").alias("day_count")
    )
    history_window = (
        Window.partitionBy(PAIR_KEYS).orderBy("log_date").rowsBetween(-history_days, -1)
    )
    history_size = F.size("history")
    median_low, median_high = (
        F.get("history", F.shiftright(n, 1)) for n in (history_size - 1, history_size)
    )
    spikes = (
        daily_totals.withColumn(
            "history", F.collect_list("day_count").over(history_window)
        )
        .where(history_size >= min_history_days)
        .withColumn("history", F.sort_array("history"))
        .withColumn("twice_median", to_decimal(median_low) + median_high)
        .where(to_decimal("day_count") * 2 > F.col("twice_median") * factor)
        .withColumn("baseline", F.col("twice_median").cast("double") / 2)
        .select(*PAIR_KEYS, "log_date", "day_count", "baseline")
    )
    with bounded_shuffles(sightings.sparkSession, row_count):
        return materialize(spikes)
