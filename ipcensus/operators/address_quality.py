"""Validation and normalization of the IP address strings in the record feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipcensus.functions import addresses, names
from ipcensus.operators.ordering import with_dense_rank

OCTET_COLUMNS = ("octet_a", "octet_b", "octet_c", "octet_d")


def find_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that fail validation, each with the first applicable ``reason``."""
    reason = F.when(names.is_log("file_path"), addresses.rejection_reason("source_ip"))
    with_reason = records.withColumn("reason", reason.otherwise("bad_name"))
    return with_reason.where(F.col("reason").isNotNull())


def build_address_dimension(records: DataFrame) -> DataFrame:
    """Return each valid address string with its octets, numeric value and dense rank by value."""
    parsed = (
        records.select("source_ip")
        .where(addresses.is_valid("source_ip"))
        .distinct()
        .withColumns(dict(zip(OCTET_COLUMNS, addresses.parse_octets("source_ip"))))
        .withColumn("ip_number", addresses.ip_to_long("source_ip"))
    )
    return with_dense_rank(parsed, [], "ip_number", "address_rank")


def normalize_addresses(records: DataFrame) -> DataFrame:
    """Count records per address string and add its canonical form if lenient parsing succeeds."""
    return (
        records.where(F.col("source_ip").isNotNull())
        .groupBy("source_ip")
        .agg(F.count("*").alias("records"))
        .withColumn("value", addresses.ip_to_long_lenient("source_ip"))
        .select(
            "source_ip",
            "records",
            F.col("value").isNotNull().alias("accepted"),
            addresses.long_to_ip("value").alias("canonical_ip"),
        )
    )


def find_spelling_collisions(sightings: DataFrame) -> DataFrame:
    """Find numeric addresses with multiple spellings in an environment, and the most frequent one."""
    most_frequent_first = F.struct((-F.col("count")).alias("rarity"), "source_ip")
    return (
        sightings.groupBy("environment", "source_ip")
        .count()
        .groupBy("environment", addresses.ip_to_long("source_ip").alias("ip_number"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum("count").alias("records"),
            F.min(most_frequent_first)["source_ip"].alias("usual_spelling"),
        )
        .where(F.col("spellings") > 1)
    )
