"""Streaming jobs over the record feed.

Each job stores its tables and checkpoint under one ``state_dir``, consumes a stream of records and
exposes its current output through ``result``. Jobs whose streaming aggregation is exact without a
watermark use Spark's state store. The others keep state in tables partitioned by event week, so a
micro-batch reads only the affected partitions and shuffles and writes only the affected rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import (
    Column,
    DataFrame,
    GroupedData,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ipcensus import storage
from ipcensus.functions import addresses, dates, names
from ipcensus.functions.numbers import SUM_TYPE
from ipcensus.operators.inventory import PAIR_KEYS, PAIR_SCHEMA, TRAFFIC_MEASURES
from ipcensus.operators.joins import Lookup
from ipcensus.sinks.table import (
    COMPACTION_FOLDER_THRESHOLD,
    PartitionSet,
    Table,
    materialize_with_partitions,
)
from ipcensus.sources import feed
from ipcensus.sources.tables import SCHEMAS
from ipcensus.streaming import runner
from ipcensus.tasks import force_evaluation
from ipcensus.workspace import materialize, materialize_with_metrics


class FeedJob(ABC):
    """Base class for feed jobs that manages the state directory and starts the query."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.spark = spark
        self.state_dir = storage.qualify(state_dir)

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query. Without an ``interval``, stop once caught up."""
        stream_df = self._aggregate(feed.filter_sightings(records))
        return runner.start(
            stream_df, self.apply_batch, self._path("progress"), interval
        )

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch. Must be idempotent after both complete and interrupted runs."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed micro-batch."""

    def _aggregate(self, sightings: DataFrame) -> DataFrame:
        return sightings

    def _path(self, name: str) -> str:
        return storage.join(self.state_dir, name)

    def _weekly_table(self, name: str, schema: str, key: Sequence[str] = ()) -> Table:
        return Table(self.spark, self._path(name), f"{schema}, week date", "week", key)


class DistinctPairs(FeedJob):
    """Emits each pair once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send every row of a hot key, such as a gateway, to one task. An
    aggregation combines rows before the shuffle, and a pair is new if its first and last batch
    timestamps match. If two batches share a timestamp, pairs already stored under it are excluded.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        schema = f"{PAIR_SCHEMA}, batch_time bigint, ip_number bigint"
        self.pairs = Table(spark, self._path("pairs"), schema)

    def _aggregate(self, sightings: DataFrame) -> DataFrame:
        return (
            sightings.withColumn("now", F.unix_micros(F.current_timestamp()))
            .groupBy(PAIR_KEYS)
            .agg(
                F.min("now").alias("batch_time"),
                (F.min("now") == F.max("now")).alias("is_new"),
            )
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_pairs = batch_df.where("is_new").drop("is_new")
        new_pairs, metrics = materialize_with_metrics(
            new_pairs, now=F.max("batch_time")
        )
        # File statistics normally let this filter skip every stored file.
        emitted_pairs = self.pairs.read().where(
            F.col("batch_time") == F.lit(metrics["now"])
        )
        new_pairs = new_pairs.join(emitted_pairs, PAIR_KEYS, "left_anti")
        self.pairs.append(
            new_pairs.withColumn("ip_number", addresses.ip_to_long("source_ip")),
            batch_id,
        )
        self.pairs.compact(COMPACTION_FOLDER_THRESHOLD)

    def result(self) -> DataFrame:
        return self.pairs.read().drop("batch_time")


class UnknownAddresses(FeedJob):
    """Maintains a running alert for each address that is not in ``known``.

    Known addresses are deduplicated and materialized once, so micro-batches do not rescan all
    publications.
    """

    def __init__(self, spark: SparkSession, state_dir: str, known: DataFrame) -> None:
        super().__init__(spark, state_dir)
        self.known = materialize(known.select("source_ip").distinct())
        self.alerts = Table(
            spark,
            self._path("alerts"),
            "source_ip string, first_landed timestamp, first_environment string, records bigint",
            key=["source_ip"],
        )

    def _aggregate(self, sightings: DataFrame) -> DataFrame:
        return sightings.groupBy("source_ip").agg(
            F.min(F.struct("landed_at", "environment")).alias("first"),
            F.count("*").alias("records"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Join after aggregating to avoid skew: even a gateway has only one row at this point.
        alerts = batch_df.join(self.known, "source_ip", "left_anti").select(
            "source_ip",
            F.col("first.landed_at").alias("first_landed"),
            F.col("first.environment").alias("first_environment"),
            "records",
        )
        _append_changes(self.alerts, alerts, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class DailyTotals(FeedJob):
    """Computes totals per environment and day, deduplicating redelivered records.

    Rows that arrive more than ``late_after`` after their event time go to the ``late`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        late_after: timedelta = timedelta(hours=72),
    ) -> None:
        super().__init__(spark, state_dir)
        self.late_after = late_after
        self.counted = self._weekly_table(
            "counted",
            "file_path string, written_at timestamp, record_no bigint, source_ip string, "
            "event_count bigint, events_per_second bigint, batch bigint",
        )
        self.late = Table(
            spark, self._path("late"), f"{SCHEMAS['log_records']}, batch bigint"
        )
        self.totals = Table(
            spark,
            self._path("totals"),
            f"environment string, log_date date, records bigint, total_count {SUM_TYPE}, "
            "max_rate bigint, late_rows bigint",
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = dates.micros_between("written_at", "landed_at") > dates.to_micros(
            self.late_after
        )
        self.late.append(
            _with_batch_id(batch_df.where(is_late).drop("environment"), batch_id),
            batch_id,
        )
        on_time_records = batch_df.where(~is_late).select(*feed.RECORD_KEYS)
        new_records, _ = _deduplicate_batch(self.counted, on_time_records, batch_id)

        batch_totals = self._per_day(new_records).agg(
            *[measure.from_records() for measure in TRAFFIC_MEASURES]
        )
        late_counts = self._per_day(
            self.late.read().where(F.col("batch") == batch_id)
        ).count()
        totals = (
            self.totals.read()
            .unionByName(batch_totals, allowMissingColumns=True)
            .unionByName(
                late_counts.withColumnRenamed("count", "late_rows"),
                allowMissingColumns=True,
            )
            .groupBy("environment", "log_date")
            .agg(
                *[measure.from_partials() for measure in TRAFFIC_MEASURES],
                F.sum("late_rows").alias("late_rows"),
            )
            .fillna(0, ["records", "late_rows"])
        )
        self.totals.replace(totals, batch_id)
        self.late.compact(COMPACTION_FOLDER_THRESHOLD)

    @staticmethod
    def _per_day(records: DataFrame) -> GroupedData:
        return records.groupBy(
            names.environment("file_path").alias("environment"),
            dates.utc_date("written_at").alias("log_date"),
        )

    def result(self) -> DataFrame:
        return self.totals.read().withColumn(
            "total_count", F.col("total_count").cast("long")
        )


class PresenceSessions(FeedJob):
    """Sessionizes each pair's sightings, starting a new session after more than ``gap`` of inactivity.

    Sessions are partitioned by the week in which they end. A sighting can only extend or merge
    sessions of the same pair that end no earlier than ``gap`` before it. A micro-batch merges only
    those, appends the resulting sessions and marks the superseded ones as deleted.
    """

    _SESSION = (*PAIR_KEYS, "session_start", "session_end", "sightings")

    def __init__(
        self, spark: SparkSession, state_dir: str, gap: timedelta = timedelta(hours=48)
    ) -> None:
        super().__init__(spark, state_dir)
        self.gap = gap
        self.seen = self._weekly_table(
            "seen", f"{PAIR_SCHEMA}, written_at timestamp, batch bigint"
        )
        self.sessions = self._weekly_table(
            "sessions",
            f"{PAIR_SCHEMA}, session_start timestamp, session_end timestamp, sightings bigint",
            key=self._SESSION,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_sightings, weeks = _deduplicate_batch(
            self.seen, batch_df.select(*PAIR_KEYS, "written_at"), batch_id
        )
        if not weeks:
            return
        lookback_start = datetime.fromisoformat(min(weeks)) - self.gap
        first_week = (lookback_start - timedelta(days=lookback_start.weekday())).date()

        def is_candidate_week(week: str) -> bool:
            return week >= first_week.isoformat()

        # Sightings in one gap-sized bucket share a session, so pre-aggregate to reduce gateway skew.
        event_micros = F.unix_micros("written_at")
        bucket_start = event_micros - F.pmod(event_micros, dates.to_micros(self.gap))
        new_intervals = new_sightings.groupBy(
            *PAIR_KEYS, bucket_start.alias("slot")
        ).agg(
            F.min("written_at").alias("session_start"),
            F.max("written_at").alias("session_end"),
            F.count("*").alias("sightings"),
        )
        affected_keys = self._within_reach(
            _read_batch_entries(self.seen, weeks, batch_id)
        )
        stored_sessions = self.sessions.read(is_candidate_week, affected_keys)
        new_intervals = new_intervals.drop("slot").withColumn("is_new", F.lit(True))
        stored_intervals = stored_sessions.drop("week").withColumn(
            "is_new", F.lit(False)
        )
        changes = self._merged(new_intervals.unionByName(stored_intervals))
        self.sessions.append_flagged(changes, "is_superseded", batch_id)
        self.sessions.compact(COMPACTION_FOLDER_THRESHOLD)

    def _within_reach(self, sightings: DataFrame) -> DataFrame:
        """Return the pairs and week partitions that may hold sessions affected by the sightings."""
        stored_weeks = F.lit(self.sessions.partitions()).cast("array<date>")
        lookback_start = F.timestamp_micros(
            F.unix_micros("written_at") - dates.to_micros(self.gap)
        )
        # Sightings are partitioned by week, so this filter prunes the out-of-range partitions.
        is_in_range = (
            F.datediff("week", F.array_max(stored_weeks))
            <= (timedelta(weeks=1) + self.gap).days
        )
        return (
            sightings.where(is_in_range)
            .select(*PAIR_KEYS, dates.utc_week(lookback_start).alias("first_week"))
            .where(F.col("first_week") <= F.array_max(stored_weeks))
            .withColumn("week", F.explode(stored_weeks))
            .where(F.col("week") >= F.col("first_week"))
            .drop("first_week")
        )

    def _merged(self, intervals: DataFrame) -> DataFrame:
        """Return the new merged sessions, plus the stored ones they replace flagged ``is_superseded``."""
        pair_window = Window.partitionBy(PAIR_KEYS).orderBy("session_start")
        preceding_window = pair_window.rowsBetween(Window.unboundedPreceding, -1)
        running_window = pair_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        start, end, sightings = map(
            F.col, ("session_start", "session_end", "sightings")
        )
        is_new, is_first, is_last = map(F.col, ("is_new", "is_first", "is_last"))

        def exceeds_gap(earlier: Column, later: Column) -> Column:
            elapsed_micros = dates.micros_between(earlier, later)
            return F.coalesce(elapsed_micros > dates.to_micros(self.gap), F.lit(True))

        def first_in_session(value: Column) -> Column:
            return F.last(F.when(is_first, value), ignorenulls=True).over(
                running_window
            )

        # The running aggregates at a session's last interval cover the whole session.
        merged_row = (is_last, "began", "reached", "total", F.lit(False))
        superseded_row = (~is_new, start, end, sightings, F.lit(True))
        columns = (
            "is_change",
            "session_start",
            "session_end",
            "sightings",
            "is_superseded",
        )
        return (
            intervals.select(
                "*",
                exceeds_gap(F.max(end).over(preceding_window), start).alias("is_first"),
                F.lead(start).over(pair_window).alias("next_start"),
                F.max(end).over(running_window).alias("reached"),
                F.sum(sightings).over(running_window).alias("counted"),
            )
            .select(
                "*",
                exceeds_gap(F.col("reached"), F.col("next_start")).alias("is_last"),
                first_in_session(start).alias("began"),
                (
                    F.col("counted") - first_in_session(F.col("counted") - sightings)
                ).alias("total"),
            )
            # Stored sessions that merge with nothing need no update.
            .where(is_new | ~(is_first & is_last))
            .select(
                *PAIR_KEYS,
                F.stack(F.lit(2), *merged_row, *superseded_row).alias(*columns),
            )
            .where("is_change")
            .drop("is_change")
            .withColumn("week", dates.utc_week("session_end"))
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("week")


class SpreadAlerts(FeedJob):
    """Raises alerts for addresses seen in at least ``spread`` environments on one day.

    ``alert_at`` is the event time at which the threshold was reached, so late data may move it
    earlier. A micro-batch writes only its own arrivals and the alerts for their addresses and days.
    """

    _DAY = ("source_ip", "log_date")

    def __init__(self, spark: SparkSession, state_dir: str, spread: int = 3) -> None:
        super().__init__(spark, state_dir)
        self.spread = spread
        self.arrivals = self._weekly_table(
            "arrivals", f"{PAIR_SCHEMA}, log_date date, written_at timestamp"
        )
        self.alerts = self._weekly_table(
            "alerts",
            "source_ip string, log_date date, environments bigint, alert_at timestamp",
            key=self._DAY,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_sightings = batch_df.withColumn("log_date", dates.utc_date("written_at"))
        batch_arrivals = self._earliest(dated_sightings).select("*", _event_week())
        batch_arrivals, weeks = materialize_with_partitions(batch_arrivals, "week")
        self.arrivals.append(batch_arrivals, batch_id)

        affected_keys = batch_arrivals.select(*self._DAY).distinct()
        arrivals = self._earliest(
            self.arrivals.read(weeks).join(affected_keys, [*self._DAY], "semi")
        )
        daily_window = Window.partitionBy(*self._DAY).orderBy("written_at")
        alerts = (
            arrivals.withColumn(
                "reached", F.row_number().over(daily_window).cast("long")
            )
            .where(F.col("reached") >= self.spread)
            .groupBy(*self._DAY)
            .agg(
                F.max("reached").alias("environments"),
                F.min("written_at").alias("alert_at"),
            )
            .withColumn("week", dates.utc_week("alert_at"))
        )
        self.alerts.append(alerts, batch_id)
        for table in (self.arrivals, self.alerts):
            table.compact(COMPACTION_FOLDER_THRESHOLD)

    @staticmethod
    def _earliest(sightings: DataFrame) -> DataFrame:
        return sightings.groupBy(*PAIR_KEYS, "log_date").agg(
            F.min("written_at").alias("written_at")
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("week")


def _event_week() -> Column:
    return dates.utc_week("written_at").alias("week")


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", F.lit(batch_id).cast("long"))


def _append_changes(
    table: Table, changes: DataFrame, aggregated_df: DataFrame, batch_id: int
) -> None:
    """Append a streaming aggregation's changes. On replay, only update the aggregation state."""
    if table.has_applied(batch_id):
        force_evaluation(aggregated_df)
    else:
        table.append(changes, batch_id)
        table.compact(COMPACTION_FOLDER_THRESHOLD)


def _deduplicate_batch(
    ledger: Table, df: DataFrame, batch_id: int
) -> tuple[DataFrame, PartitionSet]:
    """Return the distinct rows not seen in earlier micro-batches, and the event weeks of all rows.

    All distinct rows, including redelivered ones, are appended to the ledger under the batch ID.
    They are compared only with entries from lower batch IDs, so a replay returns the same rows.
    """
    existing_weeks = ledger.partitions()
    observation = Observation()
    df = _with_batch_id(df.distinct().select("*", _event_week()), batch_id)
    df = df.observe(
        observation, F.collect_set(F.col("week").cast("string")).alias("weeks")
    )
    _append_changes(ledger, df, df, batch_id)
    weeks = PartitionSet(observation.get["weeks"])
    entries = _read_batch_entries(ledger, weeks, batch_id)
    if weeks.isdisjoint(existing_weeks):
        return entries, weeks
    return _anti_join_ledger(ledger, existing_weeks, entries, batch_id), weeks


def _read_batch_entries(ledger: Table, weeks: PartitionSet, batch_id: int) -> DataFrame:
    return ledger.read(weeks).where(F.col("batch") == batch_id).drop("batch")


def _anti_join_ledger(
    ledger: Table, existing_weeks: list[str], df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the rows that were not in the ledger before this batch.

    Only rows in ``existing_weeks``, the ledger's partitions before the batch, are compared. Of
    those, only rows whose event time occurs on both sides are shuffled.
    """

    def read_prior_entries(matching: Lookup | DataFrame) -> DataFrame:
        return ledger.read(weeks, matching).where(F.col("batch") < batch_id)

    overlapping_df = df.where(F.col("week").cast("string").isin(existing_weeks))
    event_times = overlapping_df.select("written_at", "week").distinct()
    event_times, weeks = materialize_with_partitions(event_times, "week")
    shared_times = Lookup.of(
        read_prior_entries(event_times.drop("week")).select("written_at").distinct()
    )
    # Force a sort-merge join: the ledger compresses so well that Spark would otherwise broadcast it.
    known = read_prior_entries(shared_times).hint("merge")
    join_condition = [
        F.col(f"new.{name}").eqNullSafe(F.col(f"known.{name}")) for name in df.columns
    ]
    candidates_df = shared_times.join(overlapping_df, ["written_at"], "left_semi")
    unmatched_df = candidates_df.alias("new").join(
        known.alias("known"), join_condition, "left_anti"
    )
    return (
        shared_times.join(df, ["written_at"], "left_anti")
        .unionByName(unmatched_df)
        .select(df.columns)
    )
