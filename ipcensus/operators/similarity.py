"""Exact Jaccard similarity join over the address sets of files, without an all-pairs comparison.

1. Identical address sets are deduplicated, so any number of exact copies is processed only once.
2. Each set's addresses are sorted by ascending frequency. Two similar sets must share an address in
   the first fifth (prefix filtering: Xiao et al., "Efficient Similarity Joins for Near Duplicate
   Detection", WWW 2008). Only prefix addresses are join keys, which keeps gateways out of the join.
3. Candidates that pass the size and positional filters are pruned by an upper bound on their
   overlap, computed from short bitmap signatures. Only the rest are verified on the full sets.

Large sets are hash-partitioned into slices by address. If two sets are similar, so is at least one
pair of their corresponding slices, so steps 2 and 3 never hold more than one slice in a row.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipcensus import settings
from ipcensus.functions.numbers import ceil_div
from ipcensus.operators.graph import distances_from_origin
from ipcensus.operators.joins import Lookup, join_lookup, join_tiled, bloom_prefilter
from ipcensus.operators.ordering import with_row_number
from ipcensus.operators.slices import (
    repartition_into_slices,
    surrogate_key_id,
    compute_task_count,
)
from ipcensus.workspace import (
    AppendOnlyTable,
    materialize,
    materialize_with_metrics,
    materialized,
    release,
)

_CONTENT_KEYS = ["size", "digest_1", "digest_2"]
_BUCKET_KEYS = ["slicing", "address_id"]
_ENTRY_COLUMNS = ["set_id", "size", "members", "remaining"]
_FILE_SLICE_KEYS = ["file_id", "slicing", "slice"]
_PIVOTS_PER_BUCKET = 4
_BITMAP_WORDS = 8


@dataclass(frozen=True)
class SimilarityThreshold:
    """Minimum Jaccard index (``jaccard``) and set size (``least_members``) for similar sets.

    The Jaccard threshold is a fraction, so that all comparisons against it are exact.
    """

    jaccard: Fraction = Fraction(4, 5)
    least_members: int = 20

    def is_reached(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Return whether sets with the given sizes and overlap meet the Jaccard threshold."""
        union_size = size_a + size_b - overlap
        return overlap * self.jaccard.denominator >= union_size * self.jaccard.numerator

    def least_shared(self, size: Column) -> Column:
        """Return the minimum overlap between a set of this size and any similar set."""
        return ceil_div(size * self.jaccard.numerator, self.jaccard.denominator)


@materialized
def similar_files(
    records: DataFrame, similarity: SimilarityThreshold = SimilarityThreshold()
) -> DataFrame:
    """Return all pairs of files with similar sets of address strings, and their exact overlap."""
    index = _SetIndex(records, similarity)
    duplicate_pairs = index.sets.where(F.col("copies") > 1).select(
        F.col("set_id").alias("a"),
        F.col("set_id").alias("b"),
        F.col("size").alias("shared"),
        F.lit(1.0).alias("jaccard"),
    )
    pairs = index.verified(index.candidates(index.entries, index.entries)).unionByName(
        duplicate_pairs
    )
    # Expanding sets to files fans out: each pair yields the product of both sides' copy counts.
    for side in "ab":
        files = index.files.select("set_id", "file_path").toDF(side, f"file_{side}")
        pairs = join_tiled(materialize(pairs), files, [side])
    return pairs.where(
        (F.col("a") != F.col("b")) | (F.col("file_a") < F.col("file_b"))
    ).select(
        F.least("file_a", "file_b").alias("path_a"),
        F.greatest("file_a", "file_b").alias("path_b"),
        "shared",
        "jaccard",
    )


@materialized
def copy_families(
    records: DataFrame,
    similarity: SimilarityThreshold = SimilarityThreshold(),
    crowd: int = 256,
) -> DataFrame:
    """Group similar files into connected components, with ``hops`` to the earliest file of each.

    If more than ``crowd`` sets share a join key, only pairs that can affect the result are compared.
    """
    index = _SetIndex(records, similarity)
    members = materialize(
        _with_origin_and_hops(index.files, _compute_component_positions(index, crowd))
    )
    components = (
        members.groupBy("origin")
        .agg(
            F.min(F.struct("first_written", "file_path"))["file_path"].alias(
                "origin_path"
            ),
            F.count("*").alias("family_files"),
        )
        .where(F.col("family_files") > 1)
    )
    # Exact copies of the origin file share its set but count as one hop away.
    min_hops = (F.col("file_path") != F.col("origin_path")).cast("int")
    return join_lookup(members, components, ["origin"]).select(
        "file_path",
        "origin_path",
        "family_files",
        F.greatest("hops", min_hops).alias("hops"),
    )


class _SetIndex:
    """Prefix index over the distinct address sets of a feed's files, numbered by earliest file.

    ``files`` maps files to ``sets``. ``entries`` has one row per prefix address of each slice, with
    the slice size (``members``) and an upper bound on the overlap from there on (``remaining``).
    """

    def __init__(self, records: DataFrame, similarity: SimilarityThreshold) -> None:
        self.similarity = similarity
        self.slice_members = max(2, settings.GROUP_ROWS.of(records.sparkSession) // 256)
        file_addresses = records.select("file_path", "source_ip", "written_at")
        file_slices = materialize(
            repartition_into_slices(file_addresses, "file_path", ["source_ip"])
            .groupBy("file_path", "slice", "cut_id")
            .agg(
                F.min("written_at").alias("first_written"),
                F.collect_set("source_ip").alias("texts"),
            )
            .select(
                "file_path",
                surrogate_key_id().alias("file_id"),
                "first_written",
                "texts",
            )
        )
        files = materialize(self._digested(file_slices))
        self.sets = with_row_number(
            files.groupBy(_CONTENT_KEYS).agg(
                F.min(F.struct("first_written", "file_path", "file_id")).alias("first"),
                F.count("*").alias("copies"),
            ),
            ["first.first_written", "first.file_path"],
            "set_id",
        )
        set_ids = self.sets.select(
            *_CONTENT_KEYS, "set_id", F.col("first.file_id").alias("first_id")
        )
        self.files, metrics = materialize_with_metrics(
            join_lookup(files, set_ids, _CONTENT_KEYS)
            .withColumn("is_copy", F.col("file_id") != F.col("first_id"))
            .drop("digest_1", "digest_2", "first_id"),
            members=F.sum(F.when(~F.col("is_copy"), F.col("size"))),
        )
        self.slices = materialize(
            self._sliced(self._originals(file_slices), metrics["members"] or 0)
        )

        common = F.col("common")
        slack = F.size(common) - similarity.least_shared(F.col("members"))
        prefix = F.slice(common, 1, F.greatest(slack + 1, F.lit(0)).cast("int"))
        self.entries = (
            self.slices.select("*", F.posexplode(prefix).alias("place", "address_id"))
            .withColumn("remaining", F.size(common) - F.col("place"))
            .select(*_BUCKET_KEYS, *_ENTRY_COLUMNS)
        )

    def _digested(self, file_slices: DataFrame) -> DataFrame:
        """Compute the set size and an order-independent 128-bit digest of each large enough file."""

        def digest(seed: int) -> Column:
            def xor_hash(acc: Column, address: Column) -> Column:
                return acc.bitwiseXOR(F.xxhash64(F.lit(seed), address))

            return F.bit_xor(F.aggregate("texts", F.lit(0).cast("long"), xor_hash))

        return (
            file_slices.groupBy("file_path", "file_id")
            .agg(
                F.sum(F.size("texts")).alias("size"),
                F.min("first_written").alias("first_written"),
                digest(1).alias("digest_1"),
                digest(2).alias("digest_2"),
            )
            .where(F.col("size") >= self.similarity.least_members)
        )

    def _originals(self, file_slices: DataFrame) -> DataFrame:
        """Return the addresses (``texts``) of each set's earliest file, with the set's ``size``.

        Only duplicates and split files need a lookup; any other file's single row is complete.
        """
        is_split = F.col("file_id") < 0
        slice_size = F.size("texts")
        split_or_duplicate = self.files.where(is_split | F.col("is_copy"))
        file_lookup = Lookup.of(split_or_duplicate.select("file_id", "size", "is_copy"))
        originals = (
            file_lookup.join(
                file_slices.select("file_id", "texts"), ["file_id"], "left"
            )
            .where(~F.col("is_copy").eqNullSafe(True))
            .select("file_id", F.coalesce("size", slice_size).alias("size"), "texts")
            .where(F.col("size") >= self.similarity.least_members)
        )
        # The result is read several times, and without a broadcast each read would repeat a shuffle.
        return originals if file_lookup.is_broadcast else materialize(originals)

    def _slicing(self, size: Column) -> Column:
        """Return the number of slices for a set of this size, rounded up to a power of two."""
        return F.pow(2, F.ceil(F.log2(ceil_div(size, self.slice_members)))).cast("long")

    def _with_frequency(self, members: DataFrame, row_count: int) -> DataFrame:
        """Add each address's ``address_id`` and the ``count`` of sets that contain it.

        Only frequent addresses use a lookup. The long tail is repartitioned and counted in a window.
        """
        # Integers intersect much faster than strings. The lookup is materialized, so IDs are stable.
        frequent = Lookup.of(
            members.groupBy("source_ip")
            .count()
            .where(F.col("count") > self.slice_members // 16)
            .withColumn("address_id", -1 - F.monotonically_increasing_id())
        )
        address_window = Window.partitionBy("source_ip")
        # IDs are deterministic: a retried task gets the same addresses and sorts them the same way.
        rare = (
            frequent.join(members, ["source_ip"], "left_anti")
            .repartition(
                compute_task_count(members.sparkSession, row_count), "source_ip"
            )
            .sortWithinPartitions("source_ip")
            .withColumn("address_id", F.monotonically_increasing_id())
            .select(
                *members.columns,
                F.count("*").over(address_window).alias("count"),
                F.min("address_id").over(address_window).alias("address_id"),
            )
        )
        return rare.unionByName(frequent.join(members, ["source_ip"]))

    def _sliced(self, originals: DataFrame, row_count: int) -> DataFrame:
        """Split sets into slices; ``common`` lists the addresses other sets also have, rarest first.

        Two sets are compared using the slice count of the smaller one, so each set is split once for
        every slice count that a similar, smaller set can have.
        """
        members = originals.select(
            "file_id", "size", F.explode("texts").alias("source_ip")
        )
        size = F.col("size")
        num_partitions = compute_task_count(originals.sparkSession, row_count)
        min_slices = self._slicing(self.similarity.least_shared(size))
        max_slices = self._slicing(size)
        shifts = range(math.ceil(math.log2(1 / self.similarity.jaccard)) + 1)
        slice_counts = F.array(
            *[
                F.greatest(F.shiftright(max_slices, shift), min_slices)
                for shift in shifts
            ]
        )
        sort_key = F.when(F.col("count") > 1, F.struct("count", "address_id"))
        # Co-partition the set IDs with the slices, so the join does not shuffle the slices again.
        set_ids = (
            self.sets.select("first.file_id", "set_id", "size")
            .withColumn("slicing", F.explode(F.array_distinct(slice_counts)))
            .withColumn(
                "slice",
                F.explode(F.sequence(F.lit(0).cast("long"), F.col("slicing") - 1)),
            )
            .repartition(num_partitions, *_FILE_SLICE_KEYS)
        )
        return (
            self._with_frequency(members, row_count)
            .withColumn("slicing", F.explode(F.array_distinct(slice_counts)))
            .withColumn("slice", F.pmod(F.xxhash64("source_ip"), "slicing"))
            .drop("source_ip", "size")
            .repartition(num_partitions, *_FILE_SLICE_KEYS)
            .groupBy(_FILE_SLICE_KEYS)
            .agg(
                F.count("*").alias("members"),
                F.sort_array(F.collect_list(sort_key))["address_id"].alias("common"),
            )
            .join(set_ids.hint("shuffle_hash"), _FILE_SLICE_KEYS)
            .select("set_id", "slicing", "slice", "size", "members", "common")
        )

    def candidates(
        self,
        smaller: DataFrame,
        larger: DataFrame,
        join_keys: Sequence[str] = tuple(_BUCKET_KEYS),
    ) -> DataFrame:
        """Join the entries and return the set pairs that pass the size and positional filters."""

        def add_suffix(entries: DataFrame, suffix: str) -> DataFrame:
            suffixed_columns = [
                F.col(name).alias(f"{name}_{suffix}") for name in _ENTRY_COLUMNS
            ]
            return entries.select(*join_keys, *suffixed_columns)

        meets_threshold = self.similarity.is_reached
        slice_size = F.col("members")
        eligible = smaller.where(
            meets_threshold(F.col("remaining"), slice_size, slice_size)
        )
        min_size = F.least("size_a", "size_b")
        max_overlap = F.least("remaining_a", "remaining_b")
        return (
            join_tiled(add_suffix(eligible, "a"), add_suffix(larger, "b"), join_keys)
            .where(F.array("members_a", "set_id_a") < F.array("members_b", "set_id_b"))
            .where(meets_threshold(min_size, F.col("size_a"), F.col("size_b")))
            .where(meets_threshold(max_overlap, F.col("members_a"), F.col("members_b")))
            .where(F.col("slicing") == self._slicing(min_size))
            .select(
                F.least("set_id_a", "set_id_b").alias("a"),
                F.greatest("set_id_a", "set_id_b").alias("b"),
                "slicing",
            )
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that meet the threshold, with exact ``shared`` and ``jaccard``."""
        common, overlap = F.col("common"), F.col("shared")
        prefiltered = self._reaching(
            candidates.distinct(), _bitmap_signature(common), _overlap_upper_bound
        )
        similar = self._reaching(
            prefiltered.select("a", "b", "slicing"), common, _exact_overlap
        )
        jaccard = overlap / (F.col("size_a") + F.col("size_b") - overlap)
        return similar.select("a", "b", overlap, jaccard.alias("jaccard"))

    def _reaching(
        self,
        pairs: DataFrame,
        content: Column,
        overlap_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Keep pairs whose ``overlap_fn`` of ``content``, summed over slices, meets the threshold."""
        pair_slices = materialize(pairs)
        # Prefilter to avoid shuffling the slices of sets that appear in no pair.
        paired_set_ids = pair_slices.select(
            F.explode(F.array("a", "b")).alias("set_id")
        ).distinct()
        slice_lookup = Lookup.of(
            bloom_prefilter(self.slices, paired_set_ids).select(
                "set_id", "slicing", "slice", "size", content.alias("content")
            )
        )
        for side, join_keys in (
            ("a", ["a", "slicing"]),
            ("b", ["b", "slicing", "slice"]),
        ):
            side_columns = [f"{name}_{side}" for name in ("size", "content")]
            pair_slices = slice_lookup.named(
                side, "slicing", "slice", *side_columns
            ).join(pair_slices, join_keys)
        return (
            pair_slices.groupBy("a", "b", "slicing", "size_a", "size_b")
            .agg(
                F.sum(overlap_fn(F.col("content_a"), F.col("content_b"))).alias(
                    "shared"
                )
            )
            .where(
                self.similarity.is_reached(
                    F.col("shared"), F.col("size_a"), F.col("size_b")
                )
            )
        )


def _bitmap_signature(members: Column) -> Column:
    """Return the count of ``members`` and a bitmap (``words``) in which each toggles one bit."""

    def build_word(word_index: Column) -> Column:
        def toggle_bit(acc: Column, member: Column) -> Column:
            bit = F.pmod(F.hash(member), F.lit(64 * _BITMAP_WORDS))
            mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
            return F.when(
                F.shiftright(bit, 6) == word_index, acc.bitwiseXOR(mask)
            ).otherwise(acc)

        return F.aggregate(members, F.lit(0).cast("long"), toggle_bit)

    words = F.transform(F.sequence(F.lit(0), F.lit(_BITMAP_WORDS - 1)), build_word)
    return F.struct(F.size(members).alias("members"), words.alias("words"))


def _overlap_upper_bound(one: Column, other: Column) -> Column:
    """Bound the overlap of two sets: each differing bitmap bit implies a member of only one set."""
    word_distances = F.zip_with(
        one["words"], other["words"], lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    hamming_distance = F.aggregate(
        word_distances, F.lit(0), lambda acc, bits: acc + bits
    )
    return F.shiftright(one["members"] + other["members"] - hamming_distance, 1)


def _exact_overlap(one: Column, other: Column) -> Column:
    return F.size(F.array_intersect(one, other))


def _with_origin_and_hops(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Add the ``origin`` and ``hops`` of each row's set. A set with no edges is its own origin."""
    return (
        join_lookup(df, positions.toDF("set_id", "origin", "hops"), ["set_id"], "left")
        .withColumn("origin", F.coalesce("origin", "set_id"))
        .fillna({"hops": 0})
    )


def _compute_component_positions(index: _SetIndex, crowd: int) -> DataFrame:
    """Compute each connected set's origin and hops without listing all edges in skewed buckets.

    In a bucket with more than ``crowd`` sets, each is first compared with only a few pivots. An
    undiscovered edge can change the result only if its endpoints have different origins or are two
    or more hops apart. Only those pairs are compared next, until none of them is an edge; the
    positions are then exact.
    """
    entries = index.entries
    skewed_buckets = Lookup.of(
        entries.groupBy(_BUCKET_KEYS).count().where(F.col("count") > crowd)
    )
    if skewed_buckets.is_empty:
        return distances_from_origin(index.verified(index.candidates(entries, entries)))

    unskewed = skewed_buckets.join(entries, _BUCKET_KEYS, "left_anti")
    skewed = materialize(skewed_buckets.join(entries, _BUCKET_KEYS, "left_semi"))
    hash_rank = F.row_number().over(
        Window.partitionBy(_BUCKET_KEYS).orderBy(F.xxhash64("set_id"))
    )
    pivots = materialize(
        skewed.withColumn("lot", hash_rank).where(F.col("lot") <= _PIVOTS_PER_BUCKET)
    )
    pivot_pairs = index.candidates(pivots, skewed).union(
        index.candidates(skewed, pivots)
    )
    edges = AppendOnlyTable(
        index.verified(index.candidates(unskewed, unskewed).union(pivot_pairs))
    )
    positions = distances_from_origin(edges.read())
    while not (shortcuts := _find_shortcut_edges(index, skewed, positions)).isEmpty():
        edges.append(shortcuts)
        previous_positions = positions
        positions = _recompute_positions(positions, edges.read(), shortcuts)
        release(previous_positions, shortcuts)
    return positions


@materialized
def _find_shortcut_edges(
    index: _SetIndex, busy: DataFrame, positions: DataFrame
) -> DataFrame:
    return index.verified(
        _find_shortcut_candidates(
            index, materialize(_with_origin_and_hops(busy, positions))
        )
    )


@materialized
def _recompute_positions(
    positions: DataFrame, links: DataFrame, shortcuts: DataFrame
) -> DataFrame:
    """Recompute positions only for the components that contain an endpoint of a shortcut edge."""
    endpoints = shortcuts.select(F.explode(F.array("a", "b")).alias("set_id"))
    affected_origins = Lookup.of(
        _with_origin_and_hops(endpoints, positions).select("origin").distinct()
    )
    edges_with_origin = _with_origin_and_hops(
        links.withColumn("set_id", F.col("a")), positions
    )
    recomputed = distances_from_origin(
        affected_origins.join(edges_with_origin, ["origin"], "left_semi")
    )
    return recomputed.unionByName(
        affected_origins.join(positions, ["origin"], "left_anti")
    )


def _find_shortcut_candidates(index: _SetIndex, entries: DataFrame) -> DataFrame:
    """Find candidate pairs within a bucket that differ in origin or by two or more hops."""
    cell_keys = [*_BUCKET_KEYS, "origin", "hops"]
    source_entries = entries.withColumnsRenamed(
        {"origin": "own_origin", "hops": "own_hops"}
    )
    hops_apart = F.abs(F.col("hops") - F.col("own_hops"))
    is_distant = (F.col("origin") != F.col("own_origin")) | (hops_apart > 1)
    probes = join_tiled(
        source_entries, entries.select(cell_keys).distinct(), _BUCKET_KEYS
    ).where(is_distant)
    return index.candidates(materialize(probes), entries, cell_keys)
