"""Build the inventory: one row per (address, environment) pair, with caller-defined measures.

Addresses are compared as exact strings, so ``10.0.0.1`` and ``10.0.0.01`` are distinct.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcensus.functions import addresses
from ipcensus.functions.numbers import exact_sum_sql
from ipcensus.operators.slices import repartition_into_slices
from ipcensus.sources import logs
from ipcensus.sources.chunks import read_chunks
from ipcensus.sources.tree import Listing
from ipcensus.workspace import materialize_with_metrics

PAIR_KEYS = ["source_ip", "environment"]
PAIR_SCHEMA = "source_ip string, environment string"

# Column headers of a published inventory.
PAIR_HEADERS = {"source_ip": "Source IP", "environment": "Environment"}


@dataclass(frozen=True)
class Measure:
    """A per-pair aggregate. This is the single extension point for custom aggregations.

    ``aggregate`` computes the value from the pair's records, which have the schema of
    :func:`ipcensus.sources.logs.parse_records`. ``merge`` names the SQL aggregate that combines
    partial values from disjoint sets of files. Reducing, collecting and publishing are all derived
    from these two.

    Set ``never_fails`` if the aggregate cannot raise on any field values. It may then also run on
    headers and rejected records, whose groups are dropped afterwards. This avoids validating the
    address of every record.
    """

    name: str
    title: str
    aggregate: Column | str
    merge: str = "sum"
    never_fails: bool = False

    def from_records(self) -> Column:
        """Return the expression that aggregates records."""
        is_sql = isinstance(self.aggregate, str)
        return (F.expr(self.aggregate) if is_sql else self.aggregate).alias(self.name)

    def from_partials(self) -> Column:
        """Return the expression that merges partial inventories."""
        return F.call_function(self.merge, F.col(self.name)).alias(self.name)


TRAFFIC_MEASURES = (
    Measure("records", "Records", "count(*)", never_fails=True),
    Measure("total_count", "Count", exact_sum_sql("event_count"), never_fails=True),
    Measure(
        "max_rate",
        "Events per Second",
        "max(events_per_second)",
        "max",
        never_fails=True,
    ),
)
FILE_COUNT_MEASURES = (
    Measure("file_count", "Files", "count(DISTINCT file_path)", never_fails=True),
)


@dataclass(frozen=True)
class ReductionResult:
    """The result of a single pass over log files.

    ``pairs`` is their inventory, ``ignored`` lists the unusable files with a ``reason``, and
    ``usable`` holds the distinct grouping column values that have at least one usable file.
    """

    pairs: DataFrame
    ignored: DataFrame
    usable: DataFrame
    any_ignored: bool
    any_usable: bool


def address_sort_keys() -> list[Column | str]:
    """Return the output sort keys: numeric address, then environment, then address string."""
    return [addresses.ip_to_long("source_ip"), "environment", "source_ip"]


def sort_by_address(pairs: DataFrame) -> DataFrame:
    """Sort pairs in output order, computing the numeric address per row rather than per comparison."""
    ip_number, *tiebreakers = address_sort_keys()
    return (
        pairs.withColumn("_number", ip_number)
        .orderBy("_number", *tiebreakers)
        .drop("_number")
    )


def _aggregate_or_distinct(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    return (
        df.groupBy(*keys).agg(*aggregates)
        if aggregates
        else df.select(*keys).distinct()
    )


def build_inventory(
    sightings: DataFrame, measures: Sequence[Measure] = ()
) -> DataFrame:
    """Aggregate validated records from any source to one row per pair."""
    return _aggregate_or_distinct(
        sightings, PAIR_KEYS, [measure.from_records() for measure in measures]
    )


def merge_inventories(
    *inventories: DataFrame, measures: Sequence[Measure] = ()
) -> DataFrame:
    """Merge partial inventories. The merge is commutative and associative."""
    columns = [*PAIR_KEYS, *[measure.name for measure in measures]]
    combined = reduce(
        DataFrame.unionByName, [inventory.select(columns) for inventory in inventories]
    )
    return _aggregate_or_distinct(
        combined, PAIR_KEYS, [measure.from_partials() for measure in measures]
    )


def is_publishable() -> Column:
    """Return whether a pair has a valid address and an environment. The result is never null."""
    return (
        addresses.is_valid("source_ip").eqNullSafe(True)
        & F.col("environment").isNotNull()
    )


def split_unpublishable(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split externally written pairs into publishable rows and rejected rows with a ``reason``."""
    no_environment = F.when(F.col("environment").isNull(), "no_environment")
    reason = F.coalesce(addresses.rejection_reason("source_ip"), no_environment)
    publishable = pairs.where(is_publishable())
    return publishable, pairs.withColumn("reason", reason).where(
        F.col("reason").isNotNull()
    )


def audit_partials(results: DataFrame, num_workers: int) -> DataFrame:
    """Return one audit row per expected worker, plus one for any other worker that stored pairs.

    A collecting run skips ``missing`` and ``leftover`` results, so they are reported here.
    ``sole_pairs`` counts the valid pairs that only this worker contributes to the inventory.
    """
    worker = F.col("worker_no")
    is_valid = addresses.is_valid("source_ip")
    in_run = worker.between(0, num_workers - 1)
    pair_ownership = (
        results.where(in_run & is_valid)
        .groupBy(PAIR_KEYS)
        .agg(
            F.min(worker).alias("worker_no"),
            (F.min(worker) == F.max(worker)).alias("is_sole"),
        )
    )
    expected_workers = results.sparkSession.range(num_workers).selectExpr(
        "int(id) AS worker_no"
    )
    status = F.when(~in_run, "leftover").when(F.count("is_valid") > 0, "stored")
    return (
        results.distinct()
        .select(worker, is_valid.alias("is_valid"))
        .unionByName(pair_ownership.select(worker, "is_sole"), allowMissingColumns=True)
        .unionByName(expected_workers, allowMissingColumns=True)
        .groupBy(worker)
        .agg(
            status.otherwise("missing").alias("status"),
            F.count("is_valid").alias("pairs"),
            F.count_if(~F.col("is_valid")).alias("rejected_pairs"),
            F.count_if("is_sole").alias("sole_pairs"),
        )
    )


def reduce_files(
    files: DataFrame, measures: Sequence[Measure] = (), group_by: Sequence[str] = ()
) -> ReductionResult:
    """Build the inventory and the list of unusable files in a single scan of the log files.

    An unusable file passes through the aggregation as one entry with a null environment, keyed by
    its status and path. Records can therefore be grouped by pair alone, and addresses are validated
    after the aggregation, once per pair.
    """
    is_usable = F.col("status") == logs.USABLE
    entry = F.col("entry")
    inspected = logs.inspect_logs(files).withColumns(
        {
            "environment": F.when(is_usable, F.col("environment")),
            "entry": F.when(is_usable, "").otherwise(
                F.concat_ws(" ", "status", "file_path")
            ),
        }
    )
    lines = logs.parse_lines(inspected)
    if not all(measure.never_fails for measure in measures):
        lines = _mask_invalid_lines(lines)
    lines = logs.with_numbers(lines) if measures else lines
    keys = [*group_by, "entry", "environment"]
    is_pair = F.col("environment").isNotNull()
    aggregates = [measure.from_records() for measure in measures]
    entries, counts = materialize_with_metrics(
        _aggregate_or_distinct(
            lines.withColumn("entry", F.coalesce("source_ip", entry)), keys, aggregates
        ),
        usable=F.count_if(is_pair),
        ignored=F.count_if(~is_pair),
    )
    status_and_path = F.split(entry, " ", 2)
    ignored = entries.where(~is_pair).select(status_and_path[1], status_and_path[0])
    pairs = entries.where(is_pair & addresses.is_valid(entry))
    return ReductionResult(
        pairs=pairs.withColumnRenamed("entry", "source_ip"),
        ignored=ignored.toDF("file_path", "reason"),
        usable=entries.where(is_pair).select(*group_by).distinct(),
        any_ignored=counts["ignored"] > 0,
        any_usable=counts["usable"] > 0,
    )


def _mask_invalid_lines(lines: DataFrame) -> DataFrame:
    """Null out headers and rejected records, whose fields could make a measure fail."""
    masked_columns = {
        name: F.when(F.col("is_valid"), F.col(name)) for name in ("record", "source_ip")
    }
    return lines.withColumn("is_valid", addresses.is_valid("source_ip")).withColumns(
        masked_columns
    )


def reduce_listing(
    listing: Listing,
    measures: Sequence[Measure] = (),
    group_by: Sequence[str] = (),
    read: Callable[[Listing], DataFrame] = read_chunks,
) -> ReductionResult:
    """Run :func:`reduce_files` on a directory listing, reporting unreadable directories as ignored."""
    reduction = reduce_files(read(listing), measures, group_by)
    if listing.unreadable is None:
        return reduction
    return replace(
        reduction, ignored=reduction.ignored.union(listing.unreadable), any_ignored=True
    )


def extract_file_sightings(files: DataFrame) -> DataFrame:
    """Return the records with a valid address from usable log files."""
    return logs.parse_lines(logs.inspect_logs(files)).where(
        addresses.is_valid("source_ip")
    )


def count_files_by_source(**sources: DataFrame) -> DataFrame:
    """Combine several sources of sightings into one inventory with a file count per source."""
    tagged_dfs = [
        sightings.select(*PAIR_KEYS, "file_path", F.lit(index).alias("source"))
        for index, sightings in enumerate(sources.values())
    ]
    source = F.col("source")
    counts = [
        F.count_if(source == index).alias(name) for index, name in enumerate(sources)
    ]
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .distinct()
        .groupBy(PAIR_KEYS)
        .agg(*counts)
    )


def trace_pair_lineage(sightings: DataFrame) -> DataFrame:
    """Return each pair's first-seen record, last-seen file and file count."""
    records = sightings.select(*PAIR_KEYS, "file_path", "written_at", "record_no")
    sliced = repartition_into_slices(records, "file_path", PAIR_KEYS)
    per_file = sliced.groupBy(*PAIR_KEYS, "file_path", "slice").agg(
        F.min(F.struct("written_at", "record_no")).alias("first"),
        F.max("written_at").alias("last"),
    )
    per_pair = per_file.groupBy(PAIR_KEYS).agg(
        F.min(F.struct("first.written_at", "file_path", "first.record_no")).alias(
            "first"
        ),
        F.max(F.struct(F.col("last").alias("written_at"), "file_path")).alias("last"),
        F.count("*").alias("files"),
    )
    return per_pair.select(
        *PAIR_KEYS,
        F.col("first.written_at").alias("first_seen"),
        F.col("first.file_path").alias("first_path"),
        F.col("first.record_no").alias("first_record_no"),
        F.col("last.written_at").alias("last_seen"),
        F.col("last.file_path").alias("last_path"),
        "files",
    )


def sample_addresses(sightings: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return the pairs and record counts for a deterministic sample of addresses.

    Sampling depends only on a seeded hash of the address string, so every run and site selects the
    same addresses, and a sampled address keeps all its environments.
    """
    address_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source_ip"), 11)
    sampled = sightings.where(address_hash < int(fraction * 2**53))
    return sampled.groupBy(PAIR_KEYS).agg(F.count("*").alias("records"))
