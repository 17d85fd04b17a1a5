"""IP address space analysis of the inventory: subnets, ranges, CIDR lists and the address plan.

Containment checks avoid range joins. An address belongs to a block if and only if masking it to the
block's prefix length gives the block's network address, so an equi-join on prefix length and
network address finds all containing blocks.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcensus.functions import addresses
from ipcensus.functions.addresses import ADDRESS_BITS, ADDRESS_SPACE
from ipcensus.functions.numbers import ceil_div, exact_sum, to_decimal
from ipcensus.operators.inventory import PAIR_KEYS
from ipcensus.operators.joins import Lookup, join_lookup
from ipcensus.operators.ordering import with_dense_rank
from ipcensus.workspace import materialize, materialize_with_metrics

NETWORK_KEYS = ["prefix_length", "network_number"]

_OCTET_PREFIX_LENGTHS = (32, 24, 16, 8)


def _ip_number() -> Column:
    return addresses.ip_to_long("source_ip").alias("ip_number")


def _explode_networks(
    df: DataFrame, ip_col: str, prefix_lengths: Sequence[int]
) -> DataFrame:
    """Explode each row into one row per prefix length, adding the matching network address."""
    lengths = F.lit(list(prefix_lengths)).cast("array<int>")
    return df.withColumn("prefix_length", F.explode(lengths)).withColumn(
        "network_number",
        addresses.network_address(F.col(ip_col), F.col("prefix_length")),
    )


def roll_up_subnets(
    sightings: DataFrame, prefix_lengths: Sequence[int] = (8, 16, 24)
) -> DataFrame:
    """Count distinct numeric IPs, records and events per environment and observed subnet."""
    hosts = sightings.groupBy("environment", _ip_number()).agg(
        F.count("*").alias("records"), exact_sum("event_count").alias("total_count")
    )
    return (
        _explode_networks(hosts, "ip_number", prefix_lengths)
        .groupBy("environment", *NETWORK_KEYS)
        .agg(
            F.count("*").alias("addresses"),
            F.sum("records").alias("records"),
            F.sum("total_count").cast("long").alias("total_count"),
        )
    )


def _runs(ip_numbers: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Find maximal runs of consecutive IPs (gaps and islands): IP minus rank is constant per run."""
    return (
        with_dense_rank(ip_numbers, keys, "ip_number", "rank")
        .groupBy(*keys, (F.col("ip_number") - F.col("rank")).alias("unseen_before"))
        .agg(
            F.min("ip_number").alias("first_number"),
            F.max("ip_number").alias("last_number"),
            *aggregates,
        )
    )


def address_ranges(sightings: DataFrame) -> DataFrame:
    """Return contiguous IP ranges across all environments and the size of the gap after each."""
    ip_numbers = sightings.select(_ip_number(), "environment").distinct()
    runs = materialize(
        _runs(ip_numbers, [], F.count_distinct("environment").alias("environments"))
    )
    first = F.col("first_number")
    last = F.col("last_number")
    rank_offset = F.col("unseen_before")
    next_runs = runs.select(
        (first - rank_offset - 1).alias("last_rank"), first.alias("next_number")
    )
    return (
        runs.withColumn("last_rank", last - rank_offset)
        .join(next_runs, "last_rank", "left")
        .select(
            first,
            last,
            (last - first + 1).alias("addresses"),
            "environments",
            (F.col("next_number") - last - 1).alias("free_after"),
        )
    )


def compute_cidr_cover(sightings: DataFrame) -> DataFrame:
    """Return the minimal set of CIDR blocks that exactly covers each environment's IPs below 2^32.

    Among same-sized blocks that fit in a run, only the first and last can lack a sibling in that
    run. Only those two are candidates, and each is kept if its parent block does not fit.
    """
    ip_numbers = sightings.select("environment", _ip_number()).distinct()
    runs = _runs(ip_numbers, ["environment"]).select(
        "environment",
        "first_number",
        F.least(F.col("last_number") + 1, F.lit(ADDRESS_SPACE)).alias("end"),
    )
    first = F.col("first_number")
    end = F.col("end")
    length = F.col("prefix_length")
    size = addresses.block_size(length)
    min_length = ADDRESS_BITS + 1 - F.length(F.bin(end - first))
    candidates = F.array(
        *[
            addresses.network_address(ip, length)
            for ip in (first + size - 1, end - size)
        ]
    )

    def fits_in_run(prefix_length: Column) -> Column:
        start = addresses.network_address(F.col("network_number"), prefix_length)
        return (start >= first) & (start + addresses.block_size(prefix_length) <= end)

    return (
        runs.where(first < end)
        .withColumn(
            "prefix_length", F.explode(F.sequence(min_length, F.lit(ADDRESS_BITS)))
        )
        .withColumn("network_number", F.explode(F.array_distinct(candidates)))
        .where(fits_in_run(length) & ~fits_in_run(length - 1))
        .withColumn("cidr", addresses.format_cidr("network_number", "prefix_length"))
        .select("environment", "network_number", "prefix_length", "cidr")
    )


def find_heavy_prefixes(
    sightings: DataFrame,
    threshold_divisor: int = 1000,
    prefix_lengths: Sequence[int] = _OCTET_PREFIX_LENGTHS,
) -> DataFrame:
    """Find hierarchical heavy hitters: networks with at least ``1 / threshold_divisor`` of all events.

    Events in a reported network are excluded from the ``residual_count`` of its parent networks.
    Each level is aggregated from the next more specific one, so the input is scanned only once.
    """
    level_counts, metrics = materialize_with_metrics(
        sightings.where(F.col("event_count") > 0)
        .groupBy(addresses.ip_to_long("source_ip").alias("network_number"))
        .agg(F.sum("event_count").alias("total_count"))
        .withColumn("unreported", F.col("total_count")),
        events=F.coalesce(F.sum(to_decimal("total_count")), F.lit(0)),
    )
    threshold = -(-int(metrics["events"]) // threshold_divisor)
    is_heavy = F.col("residual_count") >= threshold
    heavy_hitters = []
    for length in sorted(prefix_lengths, reverse=True):
        level_counts = (
            level_counts.withColumn(
                "network_number",
                addresses.network_address(F.col("network_number"), length),
            )
            .groupBy("network_number")
            .agg(
                F.sum("total_count").alias("total_count"),
                F.sum("unreported").alias("residual_count"),
            )
            .withColumn(
                "unreported", F.when(is_heavy, 0).otherwise(F.col("residual_count"))
            )
        )
        heavy_hitters.append(
            level_counts.where(is_heavy).withColumn("prefix_length", F.lit(length))
        )
    return reduce(DataFrame.unionByName, heavy_hitters).select(
        *NETWORK_KEYS, "total_count", "residual_count"
    )


def parse_plan_blocks(blocks: DataFrame) -> DataFrame:
    """Parse the address plan's valid CIDRs into prefix length and network, ignoring host bits."""
    address = addresses.ip_to_long(F.substring_index("cidr", "/", 1))
    return (
        blocks.where(F.col("cidr").rlike(addresses.VALID_CIDR))
        .withColumn("prefix_length", F.substring_index("cidr", "/", -1).try_cast("int"))
        .withColumn(
            "network_number", addresses.network_address(address, F.col("prefix_length"))
        )
    )


def with_longest_prefix_match(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Match each pair to its most specific containing block, breaking ties by lowest block ID.

    ``misplaced`` flags matches to a block planned for a different environment. As in a routing
    table, prefixes are expanded to octet boundaries, so each pair needs four lookups and no shuffle.
    """
    length = F.col("prefix_length")
    first = F.col("network_number")
    aligned_length = F.greatest(ceil_div(length, 8) * 8, F.lit(8)).cast("int")
    last = first + addresses.block_size(length) - 1
    networks = F.sequence(first, last, addresses.block_size(aligned_length))
    block = F.struct(
        (-length).alias("width"), "block_id", length, "team", "planned_environment"
    )
    block_lookup = Lookup.of(
        parse_plan_blocks(blocks)
        .withColumn("network", F.explode(networks))
        .groupBy(aligned_length.alias("bits"), "network")
        .agg(F.min(block).alias("block"))
    )

    matches = pairs.select(*PAIR_KEYS, _ip_number())
    for bits in _OCTET_PREFIX_LENGTHS:
        join_keys = {
            "bits": F.lit(bits),
            "network": addresses.network_address(F.col("ip_number"), bits),
        }
        lookup = block_lookup.named(*join_keys, f"block_{bits}")
        matches = lookup.join(matches.withColumns(join_keys), list(join_keys), "left")
    longest_match = F.coalesce(*[f"block_{bits}" for bits in _OCTET_PREFIX_LENGTHS])
    return matches.withColumn("block", longest_match).select(
        *PAIR_KEYS,
        "block.block_id",
        "block.prefix_length",
        "block.team",
        (F.col("block.planned_environment") != F.col("environment")).alias("misplaced"),
    )


def find_unplanned_networks(
    pairs: DataFrame, blocks: DataFrame, prefix_length: int = 24
) -> DataFrame:
    """Count, per network, the addresses that match no planned block and their environments."""
    return (
        with_longest_prefix_match(pairs, blocks)
        .where(F.col("block_id").isNull())
        .select(_ip_number(), "environment")
        .groupBy(
            addresses.network_address(F.col("ip_number"), prefix_length).alias(
                "network_number"
            )
        )
        .agg(
            F.count_distinct("ip_number").alias("addresses"),
            F.count_distinct("environment").alias("environments"),
        )
    )


def block_utilization(sightings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each block's address utilization and last-seen time, including unused blocks."""
    plan, metrics = materialize_with_metrics(
        parse_plan_blocks(blocks), lengths=F.collect_set("prefix_length")
    )
    hosts = sightings.groupBy(_ip_number()).agg(F.max("written_at").alias("last_seen"))
    host_networks = _explode_networks(hosts, "ip_number", metrics["lengths"])
    usage = (
        join_lookup(
            host_networks,
            plan.select(NETWORK_KEYS).distinct(),
            NETWORK_KEYS,
            "left_semi",
        )
        .groupBy(NETWORK_KEYS)
        .agg(F.count("*").alias("used"), F.max("last_seen").alias("last_seen"))
    )
    capacity = addresses.block_size(F.col("prefix_length"))
    used = F.coalesce("used", F.lit(0))
    return plan.join(usage, NETWORK_KEYS, "left").select(
        "block_id",
        capacity.alias("capacity"),
        used.alias("used"),
        (used / capacity).alias("utilization"),
        "last_seen",
    )
