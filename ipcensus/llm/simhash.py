"""Near-duplicate document detection using SimHash fingerprints (Charikar, STOC 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcensus.llm import hamming
from ipcensus.llm.rows import ROW_KEY, null_to_empty, row_key, join_findings
from ipcensus.operators.components import connected_components
from ipcensus.workspace import materialize, materialize_with_metrics, materialized

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed 64-bit integer.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of all shingles, counting duplicates. A text shorter than one
    shingle is treated as a single shingle; a null text or one without words has fingerprint zero.
    """

    def compute_simhash(content: bytes) -> int:
        words = content.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
        bit_counts = np.zeros(64, np.int64)
        while digests := b"".join(islice(hashes, _SHINGLES_PER_CHUNK)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
        majority_bits = np.packbits(2 * bit_counts > len(words) - width + 1)
        return int.from_bytes(majority_bits.tobytes(), signed=True)

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(content.as_py()) for content in texts], pa.int64()
        )

    return simhash(null_to_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
    cell_rows: int = hamming.CELL_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_bits`` are connected, and each connected component is
    labeled with its smallest id. Null and empty texts share fingerprint zero and are matched like
    any other. Rows with a null id are matched too, but ``component_id`` is null only if every id in
    the component is null. Duplicate rows are preserved. Texts are never truncated, other columns
    are ignored, and empty input returns no rows. ``cell_rows`` does not affect the result.
    """
    rows = _with_canonical_rows(docs, shingle_words, max_bits, cell_rows)
    return rows.select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept; nulls sort last, and ties are broken by row content.
    """
    rows = _with_canonical_rows(docs, shingle_words, max_bits, hamming.CELL_ROWS)
    is_canonical = F.array(*ROW_KEY) == F.array(
        *[F.col("keeper")[key] for key in ROW_KEY]
    )
    canonical_keys, metrics = materialize_with_metrics(
        rows.where(is_canonical).groupBy(ROW_KEY).count(),
        repeated=F.count_if(F.col("count") > 1),
    )
    deduplicated = join_findings(docs, canonical_keys.where("count = 1"), "left_semi")
    if metrics["repeated"]:
        tiebreaker = F.to_json(
            F.col("doc").withField("text", F.col("doc.text").isNull())
        )
        # Group by an expression other than the join keys so that AQE can still split a skewed join.
        tied_rows = join_findings(docs, canonical_keys.where("count > 1"), "left_semi")
        first_per_key = tied_rows.groupBy(F.array(*ROW_KEY)).agg(
            F.min_by("doc", tiebreaker).alias("doc")
        )
        deduplicated = deduplicated.select("doc").union(first_per_key.select("doc"))
    return deduplicated.select("doc.*")


@materialized
def _with_canonical_rows(
    docs: DataFrame, shingle_words: int, max_bits: int, cell_rows: int
) -> DataFrame:
    """Return each row's key, id and fingerprint, with its component's canonical row as ``keeper``.

    All join inputs are materialized, so AQE can split partitions skewed by many duplicates.
    """
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    rows = materialize(docs.select(*row_key(), "doc_id", fingerprint_col))
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", *ROW_KEY)
    distinct_fingerprints = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("keeper"))
    )
    edges = hamming.find_neighbor_edges(
        distinct_fingerprints, max_bits, cell_rows=cell_rows
    )
    components = connected_components(edges).toDF("fingerprint", "component")

    def with_component(df: DataFrame) -> DataFrame:
        joined = df.join(components, "fingerprint", "left")
        return joined.withColumn("component", F.coalesce("component", "fingerprint"))

    canonical_rows = (
        with_component(distinct_fingerprints)
        .groupBy("component")
        .agg(F.min("keeper").alias("keeper"))
    )
    return with_component(rows).join(materialize(canonical_rows), "component")
