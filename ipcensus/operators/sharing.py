"""Analyze addresses seen in multiple environments, either concurrently or over time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipcensus.functions import dates, names
from ipcensus.operators.inventory import PAIR_KEYS
from ipcensus.operators.joins import Lookup
from ipcensus.workspace import materialize


def find_shared_addresses(sightings: DataFrame) -> DataFrame:
    """Return addresses seen in two or more environments and when each first appeared in a second.

    Records are pre-aggregated by address and environment, so even a hot key such as a gateway
    address has only one row per environment.
    """

    def count_distinct_components(
        extract_component: Callable[[Column], Column],
    ) -> Column:
        return F.size(
            F.array_distinct(F.transform("environments", extract_component))
        ).cast("long")

    return (
        sightings.groupBy(PAIR_KEYS)
        .agg(F.min("written_at").alias("first_seen"))
        .groupBy("source_ip")
        .agg(F.collect_list(F.struct("first_seen", "environment")).alias("arrivals"))
        .where(F.size("arrivals") > 1)
        .withColumn("environments", F.sort_array("arrivals.environment"))
        .select(
            "source_ip",
            "environments",
            count_distinct_components(names.region).alias("regions"),
            count_distinct_components(names.stage).alias("stages"),
            F.get(F.sort_array("arrivals.first_seen"), 1).alias("shared_since"),
        )
    )


def environment_overlap(sightings: DataFrame) -> DataFrame:
    """Compute the exact overlap for each pair of environments that share an address.

    To avoid a self-join on address, addresses are counted by the set of environments they occur in,
    and each distinct set adds its count to every environment pair it contains. A set's pairs are
    partitioned by their first environment to spread the work across tasks.
    """
    environment_sets = materialize(
        sightings.select(PAIR_KEYS)
        .distinct()
        .groupBy("source_ip")
        .agg(F.sort_array(F.collect_list("environment")).alias("environments"))
        .groupBy("environments")
        .agg(F.count("*").alias("addresses"))
    )
    members = environment_sets.select(
        "*", F.posexplode("environments").alias("place", "environment")
    )
    size_lookup = Lookup.of(
        members.groupBy("environment").agg(F.sum("addresses").alias("size"))
    )
    remaining_environments = F.slice(
        "environments", F.col("place") + 2, F.size("environments")
    )
    overlaps = (
        members.withColumns(
            {"environment_a": F.col("environment"), "later": remaining_environments}
        )
        .where(F.size("later") > 0)
        .groupBy("environment_a", "later")
        .agg(F.sum("addresses").alias("addresses"))
        .withColumn("environment_b", F.explode("later"))
        .groupBy("environment_a", "environment_b")
        .agg(F.sum("addresses").alias("shared"))
    )
    for side in "ab":
        join_key = f"environment_{side}"
        overlaps = size_lookup.named(join_key, f"size_{side}").join(
            overlaps, [join_key]
        )
    shared = F.col("shared")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    return overlaps.select(
        "environment_a",
        "environment_b",
        shared,
        (size_a - shared).alias("only_a"),
        (size_b - shared).alias("only_b"),
        (shared / (size_a + size_b - shared)).alias("jaccard"),
    )


def detect_address_moves(sightings: DataFrame) -> DataFrame:
    """Return the weeks in which an address's majority environment changed.

    The majority environment has more than half of that week's files containing the address. Weeks
    without a majority are skipped, so each week is compared with the last one that had a majority.
    """
    majority_environments = (
        sightings.select(
            "source_ip", dates.utc_week("written_at").alias("week_start"), "file_path"
        )
        .distinct()
        .groupBy(
            "source_ip",
            "week_start",
            names.environment("file_path").alias("environment"),
        )
        .count()
        .groupBy("source_ip", "week_start")
        .agg(
            F.max_by("environment", "count").alias("to_environment"),
            (F.max("count") * 2 > F.sum("count")).alias("has_majority"),
        )
        .where("has_majority")
    )
    address_window = Window.partitionBy("source_ip").orderBy("week_start")
    return majority_environments.select(
        "source_ip",
        "week_start",
        F.lag("week_start").over(address_window).alias("previous_week"),
        F.lag("to_environment").over(address_window).alias("from_environment"),
        "to_environment",
    ).where(F.col("from_environment") != F.col("to_environment"))
