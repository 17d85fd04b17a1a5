"""Jobs that incrementally update stored inventory tables."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipcensus import storage
from ipcensus.functions import dates, names
from ipcensus.functions.numbers import SUM_TYPE, exact_sum
from ipcensus.operators import inventory, publications
from ipcensus.operators.inventory import PAIR_KEYS, PAIR_SCHEMA
from ipcensus.operators.ordering import with_row_number
from ipcensus.operators.slices import bounded_shuffles, repartition_into_slices
from ipcensus.plans.publish import publish_pairs
from ipcensus.sinks.table import (
    COMPACTION_FOLDER_THRESHOLD,
    Table,
    materialize_with_partitions,
    overwrite_table,
)
from ipcensus.sources import feed
from ipcensus.workspace import materialize, get_shared_folder, short_lived_results

DAILY_SCHEMA = f"{PAIR_SCHEMA}, log_date date"
LAST_SEEN_SCHEMA = f"{PAIR_SCHEMA}, last_seen timestamp"
# The last three columns hold the pair's latest landing week and its contribution to the totals.
TOTALS_SCHEMA = (
    f"{PAIR_SCHEMA}, first_seen timestamp, last_seen timestamp, records bigint, "
    f"total_count {SUM_TYPE}, batches bigint, "
    f"week date, week_records bigint, week_count {SUM_TYPE}"
)


def merge_sites(
    published: DataFrame, output_dir: str, rejected_table: str
) -> DataFrame:
    """Publish the union of all sites' latest inventories.

    Returns each pair with its ``record_no`` in the file and the number of ``sites`` that list it.
    """
    accepted, rejected = inventory.split_unpublishable(
        publications.get_latest_publications(published)
    )
    overwrite_table(rejected, rejected_table)
    merged = accepted.groupBy(PAIR_KEYS).agg(F.count_distinct("site_id").alias("sites"))
    numbered = with_row_number(merged, inventory.address_sort_keys(), "record_no")
    publish_pairs(numbered, output_dir)
    return numbered.select("record_no", *PAIR_KEYS, "sites")


def insert_new_pairs(table: Table, sightings: DataFrame) -> DataFrame:
    """Append pairs from ``sightings`` that are not in the table, without rewriting existing rows.

    Returns every pair in the table with an ``action``: ``inserted``, ``matched`` or ``untouched``.
    """
    action = (
        F.when(~F.bool_or("is_stored"), "inserted")
        .when(F.bool_and("is_stored"), "untouched")
        .otherwise("matched")
    )
    merged = materialize(
        table.read()
        .select(*PAIR_KEYS, F.lit(True).alias("is_stored"))
        .union(sightings.select(*PAIR_KEYS, F.lit(False)))
        .groupBy(PAIR_KEYS)
        .agg(action.alias("action"))
    )
    table.append(merged.where(F.col("action") == "inserted").select(PAIR_KEYS))
    return merged


def compute_weekly_totals(sightings: DataFrame) -> tuple[DataFrame, int]:
    """Return totals per pair and ``landing_week``, and the input row count before deduplication.

    A redelivered record is counted once, in the week it first landed.
    """
    records = sightings.select(*feed.RECORD_KEYS, "landed_at")
    colocated, delivery_count = feed.colocate_duplicates(records)
    totals = (
        colocated.groupBy(*feed.RECORD_KEYS, "slice")
        .agg(dates.utc_week(F.min("landed_at")).alias("landing_week"))
        .groupBy(
            "landing_week",
            "source_ip",
            names.environment("file_path").alias("environment"),
        )
        .agg(
            F.min("written_at").alias("first_seen"),
            F.max("written_at").alias("last_seen"),
            F.count("*").alias("records"),
            exact_sum("event_count").alias("total_count"),
        )
    )
    return totals, delivery_count


def _compute_running_totals(table: Table, weekly_totals: DataFrame) -> DataFrame:
    """Return the cumulative totals to upsert for each ``week``, for changed pairs only.

    The last committed week can be reprocessed when more of its data lands; the new values replace
    that week's previous contribution. Earlier weeks are ignored.
    """
    week = F.col("landing_week")
    if (last_batch := table.last_batch()) is not None:
        # Materialize because these pairs are used twice: to prefilter the table, then in the join.
        weekly_totals = materialize(
            weekly_totals.where(week.isNull() | (week >= date.fromordinal(last_batch)))
        )
    pair_window = Window.partitionBy(PAIR_KEYS).orderBy(week.asc_nulls_last())
    running_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def add_stored_total(name: str, week_total_sql: str) -> Column:
        baseline = F.col(f"old.{name}") - F.coalesce(
            F.when(is_reprocessed, F.expr(week_total_sql)), F.lit(0)
        )
        return F.coalesce(baseline + F.col(name), baseline, name).alias(name)

    is_reprocessed = F.col("old.week") == F.col("first_week")
    is_unchanged = (F.col("old.week") == week) & (
        F.col("records") <= F.col("old.week_records")
    )
    stored = table.read(matching=weekly_totals.select(PAIR_KEYS))
    return (
        weekly_totals.join(
            stored.select(*PAIR_KEYS, F.struct("*").alias("old")).hint("merge"),
            PAIR_KEYS,
            "left",
        )
        .where(F.col("old").isNull() | ~is_unchanged)
        .select(
            *PAIR_KEYS,
            "old",
            week.alias("week"),
            F.col("records").alias("week_records"),
            F.col("total_count").alias("week_count"),
            F.min(week).over(running_window).alias("first_week"),
            F.min("first_seen").over(running_window).alias("first_seen"),
            F.max("last_seen").over(running_window).alias("last_seen"),
            F.sum("records").over(running_window).alias("records"),
            F.sum("total_count").over(running_window).alias("total_count"),
            F.count("*").over(running_window).alias("batches"),
        )
        .select(
            *PAIR_KEYS,
            F.least("first_seen", "old.first_seen").alias("first_seen"),
            F.greatest("last_seen", "old.last_seen").alias("last_seen"),
            add_stored_total("records", "old.week_records"),
            add_stored_total("total_count", "old.week_count"),
            add_stored_total("batches", "1"),
            "week",
            "week_records",
            "week_count",
        )
    )


def _upsert_week(table: Table, updates: DataFrame, week_start: date) -> None:
    """Commit the changed rows for one landing week. The last committed week may be reprocessed."""
    batch_id = week_start.toordinal()
    table.append(updates, None if batch_id == table.last_batch() else batch_id)


def upsert_weeks(table: Table, sightings: DataFrame) -> DataFrame:
    """Upsert pair totals in one batch per landing week and return the updated totals.

    ``sightings`` must include the feed's full history so that redeliveries can be deduplicated. It
    may end partway through a week; the next run completes that week.
    """
    table = table.keyed_by(PAIR_KEYS)
    with storage.staging(
        get_shared_folder(table.spark)
    ) as staging, short_lived_results():
        totals, delivery_count = compute_weekly_totals(
            _filter_sightings_for_batch(table.last_batch(), sightings)
        )
        # Merge with the stored rows once and partition by week, so each batch reads one partition.
        with bounded_shuffles(table.spark, delivery_count):
            updates = _compute_running_totals(table, totals)
            updates.write.partitionBy("week").parquet(staging.path("weeks"))
        reader = table.spark.read.schema(updates.drop("week").schema)
        for entry in storage.children(staging.path("weeks")):
            column, _, value = entry.base_name.partition("=")
            if column == "week":
                week_start = date.fromisoformat(value)
                week_updates = reader.parquet(staging.path("weeks", entry.base_name))
                week_updates = week_updates.withColumn(
                    "week", F.lit(week_start)
                ).select(updates.columns)
                _upsert_week(table, week_updates, week_start)
    table.compact(COMPACTION_FOLDER_THRESHOLD)
    totals = table.read().drop("week", "week_records", "week_count")
    return totals.withColumn("total_count", F.col("total_count").cast("long"))


def _filter_sightings_for_batch(
    batch_id: int | None, sightings: DataFrame
) -> DataFrame:
    """Drop sightings written before the oldest record that landed in the batch's week or later."""
    if batch_id is None:
        return sightings
    pending = sightings.where(
        F.col("landed_at") >= datetime.fromordinal(batch_id).replace(tzinfo=UTC)
    )
    min_written_micros = pending.agg(F.min(F.unix_micros("written_at"))).first()[0]
    return sightings.where(
        F.col("written_at")
        >= F.timestamp_micros(F.lit(min_written_micros).cast("long"))
    )


def apply_rewrites(
    records: DataFrame, inventory_table: str, withdrawn_table: str
) -> DataFrame:
    """Write pairs in current file versions to ``inventory_table``, the rest to ``withdrawn_table``.

    A file's current version is the one with the latest ``written_at``, regardless of landing time.
    Returns every pair with its ``status`` and counts of the files that ever and still contain it.
    """
    file_records = records.select("file_path", "source_ip", "written_at")
    latest_in_slice = F.max("held_until").over(Window.partitionBy("file_path", "slice"))
    file_addresses = (
        repartition_into_slices(
            file_records, "file_path", ["source_ip"], newest=F.max("written_at")
        )
        .groupBy("file_path", "slice", "source_ip", "newest")
        .agg(F.max("written_at").alias("held_until"))
        .withColumn("current_version", F.coalesce("newest", latest_in_slice))
    )
    is_active = F.col("current_files") > 0
    pairs = materialize(
        feed.filter_sightings(file_addresses)
        .groupBy(PAIR_KEYS)
        .agg(
            F.count("*").alias("files_ever"),
            F.count_if(F.col("held_until") == F.col("current_version")).alias(
                "current_files"
            ),
        )
        .withColumn("status", F.when(is_active, "active").otherwise("withdrawn"))
    )
    overwrite_table(pairs.where(~is_active).select(PAIR_KEYS), withdrawn_table)
    overwrite_table(pairs.where(is_active).select(PAIR_KEYS), inventory_table)
    return pairs


def refresh_daily_partitions(table: Table, sightings: DataFrame) -> list[date]:
    """Add newly landed sightings to a table of pairs partitioned by ``log_date``.

    Only the affected partitions are read and overwritten. Returns their dates.
    """
    daily_pairs = sightings.select(
        *PAIR_KEYS, dates.utc_date("written_at").alias("log_date")
    ).distinct()
    daily_pairs, affected_partitions = materialize_with_partitions(
        daily_pairs, "log_date"
    )
    if table.folders():
        daily_pairs = (
            table.read(affected_partitions).unionByName(daily_pairs).distinct()
        )
    table.replace(
        daily_pairs.hint("rebalance", "log_date"), partitions=affected_partitions
    )
    return sorted(map(date.fromisoformat, affected_partitions))


def compute_last_seen(sightings: DataFrame, published: DataFrame) -> DataFrame:
    """Return each pair's ``last_seen`` timestamp across logs and publications."""
    logged_pairs = sightings.select(*PAIR_KEYS, F.col("written_at").alias("seen_at"))
    published_pairs = publications.filter_complete_pairs(published).select(
        *PAIR_KEYS, "published_at"
    )
    return (
        logged_pairs.union(published_pairs)
        .groupBy(PAIR_KEYS)
        .agg(F.max("seen_at").alias("last_seen"))
    )


def expire_pairs(
    table: Table, archive: Table, retention: timedelta = timedelta(days=30)
) -> None:
    """Move pairs last seen more than ``retention`` before the latest sighting to the archive.

    The archive is written first and already archived rows are skipped, so a failure between the
    two commits loses no data and a retry creates no duplicates.
    """
    pairs = table.read()
    last_seen_micros = F.unix_micros("last_seen")
    latest_micros = pairs.agg(F.coalesce(F.max(last_seen_micros), F.lit(0))).first()[0]
    is_stale = last_seen_micros < latest_micros - dates.to_micros(retention)
    stale_pairs = pairs.where(is_stale)
    archive.append(
        stale_pairs.join(archive.read(), [*PAIR_KEYS, "last_seen"], "left_anti")
    )
    if not stale_pairs.isEmpty():
        table.replace(pairs.where(~is_stale))
