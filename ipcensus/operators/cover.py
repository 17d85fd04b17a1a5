"""Set cover: select the log files to retain so that the inventory can still be rebuilt."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipcensus.operators.inventory import PAIR_KEYS
from ipcensus.operators.joins import join_lookup
from ipcensus.workspace import AppendOnlyTable, materialize, materialized, release


@materialized
def irredundant_cover(sightings: DataFrame) -> DataFrame:
    """Return each file's ``pairs`` and ``sole_pairs`` counts and its ``retained`` flag.

    The retained files cover every pair, and each contains a pair found in no other retained file.

    A file is retained once it is the only remaining file containing some uncovered pair. Files are
    only ever eliminated, so that pair stays unique to it. In each iteration, every uncovered pair
    selects its top-ranked file as a candidate, and all other files are eliminated. A candidate that
    ranks below all candidates it shares a pair with then becomes essential. Ranks are re-randomized
    in each iteration, so long chains of overlapping files converge quickly.
    """
    holdings = materialize(sightings.select("file_path", *PAIR_KEYS).distinct())
    essential_files = materialize(_find_essential_files(holdings))
    retained = AppendOnlyTable(essential_files.select("file_path"))
    uncovered = materialized(_filter_uncovered)(
        holdings, essential_files.select("file_path")
    )
    for seed in count():
        if uncovered.isEmpty():
            break
        previous = uncovered
        uncovered = _run_cover_pass(uncovered, seed, retained)
        release(previous)

    return (
        holdings.select("file_path", F.lit(1).alias("pairs"))
        .unionByName(essential_files, allowMissingColumns=True)
        .unionByName(
            retained.read().withColumn("retained", F.lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("file_path")
        .agg(
            F.count("pairs").alias("pairs"),
            F.coalesce(F.sum("sole_pairs"), F.lit(0)).alias("sole_pairs"),
            (F.count("retained") > 0).alias("retained"),
        )
    )


@materialized
def _run_cover_pass(
    contested: DataFrame, seed: int, retained: AppendOnlyTable
) -> DataFrame:
    """Retain the candidate files that have become essential and return the rows still uncovered."""
    candidates = join_lookup(
        contested, _select_candidate_files(contested, seed), ["file_path"], "left_semi"
    )
    newly_retained = materialize(_find_essential_files(candidates).select("file_path"))
    retained.append(newly_retained)
    return _filter_uncovered(candidates, newly_retained)


def _find_essential_files(holdings: DataFrame) -> DataFrame:
    return (
        holdings.groupBy(PAIR_KEYS)
        .agg(F.count("*").alias("holders"), F.min("file_path").alias("file_path"))
        .where(F.col("holders") == 1)
        .groupBy("file_path")
        .agg(F.count("*").alias("sole_pairs"))
    )


def _filter_uncovered(holdings: DataFrame, retained: DataFrame) -> DataFrame:
    """Return the (file, pair) rows whose pair is not covered by any retained file."""
    covering = retained.withColumn("covers", F.lit(True))
    flagged = join_lookup(holdings, covering, ["file_path"], "left")
    uncovered_pairs = (
        flagged.groupBy(PAIR_KEYS)
        .agg(F.count("covers").alias("covers"))
        .where("covers = 0")
    )
    return join_lookup(
        holdings, uncovered_pairs.select(PAIR_KEYS), PAIR_KEYS, "left_semi"
    )


def _select_candidate_files(holdings: DataFrame, seed: int) -> DataFrame:
    """Return the files that rank first for some pair, by largest size class, then by seeded hash."""
    size_classes = holdings.groupBy("file_path").agg(
        F.length(F.bin(F.count("*"))).alias("size_class")
    )
    tiebreaker = F.xxhash64(F.lit(seed), "file_path")
    return (
        join_lookup(holdings, size_classes, ["file_path"])
        .groupBy(PAIR_KEYS)
        .agg(F.max(F.struct("size_class", tiebreaker, "file_path")).alias("best"))
        .select("best.file_path")
        .distinct()
    )
