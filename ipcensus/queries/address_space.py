"""Address space queries: subnets, ranges, firewall allowlists and the address plan."""

from pyspark.sql import DataFrame, SparkSession

from ipcensus.operators import networks
from ipcensus.operators.inventory import build_inventory
from ipcensus.queries.sql_views import FEED_CTES, IP_NUMBER_SQL
from ipcensus.sources.feed import read_sightings
from ipcensus.sources.tables import read_table

_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_PLAN = rf"""
blocks AS (
    SELECT * EXCLUDE (source_ip), 1::BIGINT << (32 - prefix_length) AS capacity,
           {IP_NUMBER_SQL} // capacity * capacity AS first_number
    FROM (SELECT *, split_part(cidr, '/', 1) AS source_ip,
                 split_part(cidr, '/', 2)::INT AS prefix_length
          FROM address_blocks
          WHERE regexp_full_match(cidr, '{_BYTE}(?:\.{_BYTE}){{3}}/(?:3[0-2]|[12]?[0-9])')))"""
_IN_BLOCK = "ip_number >= first_number AND ip_number < first_number + capacity"


def subnet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each environment's inventory to /8, /16 and /24 networks."""
    return networks.roll_up_subnets(read_sightings(spark, data_dir))


SUBNET_ROLLUP_SQL = f"""
WITH {FEED_CTES}
SELECT environment, prefix_length,
       (ip_number >> (32 - prefix_length)) << (32 - prefix_length) AS network_number,
       count(DISTINCT ip_number) AS addresses, count(*) AS records,
       sum(event_count)::BIGINT AS total_count
FROM (SELECT *, unnest([8, 16, 24]) AS prefix_length FROM sightings) GROUP BY ALL"""


def address_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the inventory into contiguous address ranges, with the gap size after each."""
    return networks.address_ranges(read_sightings(spark, data_dir))


ADDRESS_RANGES_SQL = f"""
WITH {FEED_CTES}
SELECT min(ip_number) AS first_number, max(ip_number) AS last_number,
       count(DISTINCT ip_number) AS addresses, count(DISTINCT environment) AS environments,
       lead(first_number) OVER (ORDER BY first_number) - last_number - 1 AS free_after
FROM (SELECT *, ip_number - dense_rank() OVER (ORDER BY ip_number) AS run FROM sightings)
GROUP BY run"""


def cidr_allow_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimal set of CIDR blocks that exactly covers each environment's addresses."""
    return networks.compute_cidr_cover(read_sightings(spark, data_dir))


CIDR_ALLOW_LISTS_SQL = f"""
WITH {FEED_CTES},
filled AS (
    SELECT environment, bits, ip_number >> bits AS block
    FROM (SELECT *, unnest(range(33)) AS bits
          FROM (SELECT DISTINCT environment, ip_number FROM sightings WHERE ip_number < 4294967296))
    GROUP BY ALL HAVING count(*) = 1::BIGINT << bits)
SELECT environment, block << bits AS network_number, (32 - bits)::INT AS prefix_length,
       printf('%d.%d.%d.%d/%d', network_number >> 24, (network_number >> 16) & 255,
              (network_number >> 8) & 255, network_number & 255, prefix_length) AS cidr
FROM filled ANTI JOIN filled wider ON wider.environment = filled.environment
    AND wider.bits = filled.bits + 1 AND wider.block = filled.block >> 1"""


def block_owner_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up owners by longest prefix match and flag pairs outside their planned environment."""
    pairs = build_inventory(read_sightings(spark, data_dir))
    return networks.with_longest_prefix_match(
        pairs, read_table(spark, data_dir, "address_blocks")
    )


BLOCK_OWNER_LOOKUP_SQL = f"""
WITH {FEED_CTES}, {_PLAN}
SELECT source_ip, environment, block_id, prefix_length, team,
       planned_environment <> environment AS misplaced
FROM (SELECT DISTINCT source_ip, environment, ip_number FROM sightings)
LEFT JOIN blocks ON {_IN_BLOCK}
QUALIFY 1 = row_number() OVER (
    PARTITION BY source_ip, environment ORDER BY prefix_length DESC, block_id)"""


def unplanned_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find /24 networks with traffic from addresses not covered by the address plan."""
    pairs = build_inventory(read_sightings(spark, data_dir))
    return networks.find_unplanned_networks(
        pairs, read_table(spark, data_dir, "address_blocks")
    )


UNPLANNED_NETWORKS_SQL = f"""
WITH {FEED_CTES}, {_PLAN}
SELECT ip_number // 256 * 256 AS network_number, count(DISTINCT ip_number) AS addresses,
       count(DISTINCT environment) AS environments
FROM (SELECT DISTINCT ip_number, environment FROM sightings)
ANTI JOIN blocks ON {_IN_BLOCK} GROUP BY ALL"""


def block_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the utilization of each block in the address plan, including unused blocks."""
    blocks = read_table(spark, data_dir, "address_blocks")
    return networks.block_utilization(read_sightings(spark, data_dir), blocks)


BLOCK_UTILIZATION_SQL = f"""
WITH {FEED_CTES}, {_PLAN}
SELECT block_id, capacity, count(DISTINCT ip_number) AS used, used / capacity AS utilization,
       max(written_at) AS last_seen
FROM blocks LEFT JOIN sightings ON {_IN_BLOCK} GROUP BY block_id, capacity"""


def heavy_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hierarchical heavy hitters: prefixes with at least 0.1% of events, each counted once."""
    return networks.find_heavy_prefixes(read_sightings(spark, data_dir))


HEAVY_PREFIXES_SQL = f"""
WITH RECURSIVE {FEED_CTES},
hosts AS (
    SELECT ip_number, sum(event_count) AS events FROM sightings WHERE event_count > 0 GROUP BY ALL),
levels (bits, ip_number, events, residual, reported) AS (
    SELECT -8, ip_number, events, events, false FROM hosts
    UNION ALL
    SELECT bits + 8, ip_number, events, if(reported, 0, residual),
           1000 * sum(if(reported, 0, residual)) OVER (PARTITION BY ip_number >> (bits + 8))
               >= sum(events) OVER ()
    FROM levels WHERE bits < 24)
SELECT 32 - bits AS prefix_length, (ip_number >> bits) << bits AS network_number,
       sum(events)::BIGINT AS total_count, sum(residual)::BIGINT AS residual_count
FROM levels WHERE reported GROUP BY ALL"""
