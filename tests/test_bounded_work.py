"""Tests that jobs bound their writes, shuffles and memory, and that splitting work preserves results."""

import gc
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from ipcensus import settings
from ipcensus.models import profiles, unusual_files
from ipcensus.operators import joins, similarity
from ipcensus.queries.catalog import QUERIES, get_sql_statement
from ipcensus.sources import chunks, feed, tree
from ipcensus.streaming.feed_jobs import DailyTotals, PresenceSessions
from ipcensus.streaming.file_inventory import FileInventory
from ipcensus.tasks import for_each_row
from tests.comparison import assert_matches_sql, collect_sorted
from tests.samples import (
    make_timestamp,
    make_df,
    make_log_file,
    make_record,
    write_files,
    write_tables,
)

HOSTS = [f"10.0.0.{host}" for host in range(100)]


@pytest.fixture
def stored_rows(spark, monkeypatch) -> list[int]:
    """Record the row count of each Parquet table written during the test."""
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def write_and_count(writer: DataFrameWriter, path: str) -> None:
        original_parquet(writer, path)
        row_counts.append(spark.read.schema("unused int").parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


@pytest.fixture
def copies_dir(tmp_path) -> str:
    """Create a dataset of 20 logs with identical addresses, spanning two months."""
    records = [
        make_record(f"A b {n}.csv", host, make_timestamp(3 * n))
        for n in range(20)
        for host in HOSTS
    ]
    return write_tables(tmp_path, log_records=records)


def test_attribution_does_not_materialize_file_feature_pairs(
    spark, copies_dir, stored_rows
):
    assert QUERIES["attribute_misnamed_files"](spark, copies_dir).count() == 6
    assert max(stored_rows) < 2 * len(HOSTS)


def test_splitting_files_does_not_change_attribution(spark, configure, data_dir):
    expected = collect_sorted(QUERIES["attribute_misnamed_files"](spark, data_dir))
    configure(settings.TASK_ROWS, 2048)
    assert (
        collect_sorted(QUERIES["attribute_misnamed_files"](spark, data_dir)) == expected
    )


def test_files_arriving_together_are_processed_in_one_batch(
    spark, tmp_path, many_parts
):
    files = {f"A b {n}.csv": make_log_file(host) for n, host in enumerate(HOSTS)}
    job = FileInventory(
        spark, write_files(tmp_path / "logs", files), str(tmp_path / "state")
    )
    job.catch_up()
    assert (job.pairs.last_batch(), job.pairs.read().count()) == (0, len(HOSTS))


@pytest.mark.parametrize("room, most_rows", [(1 << 20, 1500), (0, 20_000)])
def test_bloom_prefilter_has_no_false_negatives(spark, configure, room, most_rows):
    configure(settings.BROADCAST_BYTES, room)
    keys_df = spark.range(0, 20_000, 40).selectExpr("int(id) AS id")
    filtered_rows = collect_sorted(joins.bloom_prefilter(spark.range(20_000), keys_df))
    assert (
        set(collect_sorted(keys_df)) <= set(filtered_rows)
        and len(filtered_rows) <= most_rows
    )


@pytest.fixture
def plans(spark, monkeypatch, configure) -> list[str]:
    """Capture the physical plan of every write, with TASK_ROWS low enough to split files."""
    configure(settings.TASK_ROWS, 128)
    captured_plans = []
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def write_and_capture_plan(df):
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_and_capture_plan))
    return captured_plans


def shuffles_without_partial_aggregation(plans: list[str]) -> bool:
    split_plans = [plan.split("REPARTITION_BY_NUM") for plan in plans]
    return any(
        "Aggregate" in segments[0] and "Aggregate" not in segments[-1]
        for segments in split_plans
    )


def assert_correct_with_bounded_tasks(
    spark, query_name: str, data_dir: str, plans: list[str]
) -> None:
    result_df = QUERIES[query_name](spark, data_dir)
    result_df.write.format("noop").mode("append").save()
    assert_matches_sql(result_df, get_sql_statement(query_name), data_dir)
    assert shuffles_without_partial_aggregation(plans)


def test_large_upsert_avoids_full_table_shuffle(spark, configure, odd_dir, plans):
    configure(settings.BROADCAST_BYTES, 1000)
    assert_correct_with_bounded_tasks(spark, "upsert_pair_totals", odd_dir, plans)
    assert not re.search("SortMergeJoin.*LeftSemi", "".join(plans))


def test_fill_missing_rates_uses_bounded_tasks(spark, odd_dir, plans):
    assert_correct_with_bounded_tasks(spark, "fill_missing_rates", odd_dir, plans)


def test_late_sighting_does_not_recompute_all_sessions(spark, tmp_path, stored_rows):
    job = PresenceSessions(spark, str(tmp_path))
    earlier_records = [
        make_record("A b.csv", host, make_timestamp(day))
        for host in HOSTS
        for day in (3, 17, 31)
    ]
    later_records = [make_record("A b.csv", host, make_timestamp(60)) for host in HOSTS]
    for batch_id, records in enumerate(
        [
            earlier_records,
            [*later_records, make_record("A b.csv", HOSTS[0], make_timestamp(4))],
        ]
    ):
        stored_rows.clear()
        job.apply_batch(
            feed.filter_sightings(make_df(spark, "log_records", records)), batch_id
        )
    assert max(stored_rows) < 2 * len(HOSTS)
    assert job.result().count() == 4 * len(HOSTS)


def test_sessions_are_merged_without_intermediate_copies(spark, tmp_path, stored_rows):
    job = PresenceSessions(spark, str(tmp_path))
    for batch_id in range(2):
        stored_rows.clear()
        records = [
            make_record("A b.csv", host, make_timestamp(batch_id)) for host in HOSTS
        ]
        job.apply_batch(
            feed.filter_sightings(make_df(spark, "log_records", records)), batch_id
        )
    # Expect two large writes: the sightings, then the extended sessions plus tombstones for the old ones.
    assert [row_count for row_count in stored_rows if row_count >= len(HOSTS)] == [
        len(HOSTS),
        2 * len(HOSTS),
    ]
    assert collect_sorted(job.result()) == sorted(
        (host, "A b", make_timestamp(0), make_timestamp(1), 2) for host in HOSTS
    )


def test_daily_totals_materializes_each_batch_once(spark, tmp_path, stored_rows):
    job = DailyTotals(spark, str(tmp_path))
    for batch_id in range(2):
        stored_rows.clear()
        records = [
            make_record("A b.csv", host, make_timestamp(batch_id)) for host in HOSTS
        ]
        job.apply_batch(
            feed.filter_sightings(make_df(spark, "log_records", records)), batch_id
        )
        assert sum(stored_rows) < 2 * len(HOSTS)
    assert collect_sorted(job.result().select("records")) == [(len(HOSTS),)] * 2


def measure_peak_memory(func, *args) -> tuple[object, int]:
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def summary_of(text: bytes) -> dict:
    block = {"offset": 0, "size_bytes": len(text)}
    return chunks._summarize_block(len(text), pa.BufferReader(text), block)


def test_block_summary_peak_memory_is_below_block_size():
    text = b'10.0.0.1,"A b"\n' * 600_000
    summary, peak_bytes = measure_peak_memory(summary_of, text)
    assert summary["outside"]["records"] == 600_000 and peak_bytes < len(text)


def test_block_summary_is_independent_of_scan_size(monkeypatch):
    # Synthetic text with unbalanced quotes and invalid UTF-8 bytes.
    rng = random.Random(3)
    alphabet = [*(bytes([byte]) for byte in b'a ,""\r\n\n'), b"\xff"]
    bom_prefixes = [b"", "\ufeff".encode()] * 300
    texts = [prefix + b"".join(rng.choices(alphabet, k=30)) for prefix in bom_prefixes]
    expected = list(map(summary_of, texts))
    monkeypatch.setattr(chunks, "_SCAN_BYTES", 2)
    assert list(map(summary_of, texts)) == expected


def test_address_features_uses_bounded_tasks(spark, configure, odd_dir, plans):
    sightings_df = feed.read_sightings(spark, odd_dir)
    features_df = profiles.address_features(sightings_df)
    features_df.write.format("noop").mode("append").save()
    assert shuffles_without_partial_aggregation(plans)
    configure(settings.TASK_ROWS, settings.TASK_ROWS.default)
    assert collect_sorted(features_df) == collect_sorted(
        profiles.address_features(sightings_df)
    )


def test_pair_lineage_uses_bounded_tasks(spark, odd_dir, plans):
    assert_correct_with_bounded_tasks(spark, "pair_lineage", odd_dir, plans)


def test_apply_file_rewrites_uses_bounded_tasks(spark, odd_dir, plans):
    assert_correct_with_bounded_tasks(spark, "apply_file_rewrites", odd_dir, plans)


def test_for_each_row_limits_batch_size_for_large_rows(spark):
    def check_batch(row: dict) -> None:
        batches = [
            referrer for referrer in gc.get_referrers(row) if isinstance(referrer, list)
        ]
        if max(map(len, batches)) > 4:
            raise MemoryError("too many rows are held")

    df = spark.range(12, numPartitions=1).selectExpr(
        "repeat(string(id), 1048576) AS content"
    )
    for_each_row(df, check_batch)


def test_top_talkers_uses_bounded_tasks(spark, odd_dir, plans):
    assert_correct_with_bounded_tasks(spark, "top_talkers", odd_dir, plans)


def test_scoring_does_not_materialize_file_address_pairs(
    spark, copies_dir, stored_rows
):
    assert (
        QUERIES["score_unusual_files"](spark, copies_dir).count()
        == max(stored_rows)
        == 20
    )


def test_splitting_files_does_not_change_file_features(spark, configure, odd_dir):
    records_df = feed.read_table(spark, odd_dir, "log_records")
    expected = collect_sorted(unusual_files.compute_file_features(records_df))
    configure(settings.TASK_ROWS, 128)
    assert collect_sorted(unusual_files.compute_file_features(records_df)) == list(
        map(pytest.approx, expected)
    )


def test_chunk_is_not_copied_in_memory():
    text = make_log_file(*HOSTS * 5000)
    row = {"header_start": 0, "header_end": 34, "start": 34, "fault": None}
    row |= {"end": len(text), "size_bytes": len(text)}
    chunk, peak_bytes = measure_peak_memory(
        chunks._read_chunk, False, pa.BufferReader(text), row
    )
    assert chunk["file_bytes"] == text and peak_bytes < 1.5 * len(text)
    batch = chunks._zero_copy_batch(
        chunk, pa.schema({"file_bytes": "binary", "fault": "string"})
    )
    assert batch.to_pylist() == [{"file_bytes": text, "fault": None}]
    assert (
        batch["file_bytes"].buffers()[2].address
        == pa.py_buffer(chunk["file_bytes"]).address
    )


def test_traffic_spikes_uses_bounded_tasks(spark, odd_dir, plans):
    assert_correct_with_bounded_tasks(spark, "traffic_spikes", odd_dir, plans)


def test_file_copy_families_does_not_materialize_file_address_pairs(
    spark, copies_dir, stored_rows
):
    assert (
        QUERIES["file_copy_families"](spark, copies_dir).count()
        == max(stored_rows)
        == 20
    )


def test_similar_files_uses_bounded_tasks(spark, odd_dir, plans):
    assert_correct_with_bounded_tasks(spark, "similar_files", odd_dir, plans)


def get_pair_shuffle_partition_counts(plans: list[str]) -> list[int]:
    shuffle_pattern = (
        r"Exchange hashpartitioning\(source_ip#\d+, environment#.*?, (\d+)\)"
    )
    return [
        int(num_partitions)
        for num_partitions in re.findall(shuffle_pattern, "".join(plans))
    ]


def test_top_talkers_shuffle_partitions_scale_with_input(spark, tmp_path, plans):
    records = [make_record(f"A b{n}.csv", host) for n in range(40) for host in HOSTS]
    input_dir = write_tables(tmp_path, log_records=records)
    original_conf = spark.conf.getAll
    assert_correct_with_bounded_tasks(spark, "top_talkers", input_dir, plans)
    agg_partitions, rank_partitions = get_pair_shuffle_partition_counts(plans)
    assert min(agg_partitions, rank_partitions) * settings.TASK_ROWS.of(spark) >= len(
        records
    )
    assert spark.conf.getAll == original_conf


def test_restore_tree_sends_large_files_to_python_in_chunks(
    spark, tmp_path, monkeypatch
):
    # Synthetic binary content with sizes around the chunk boundaries.
    sizes = [0, 1, (1 << 20) - 1, 1 << 20, (1 << 20) + 1, 5 << 20, 7]
    files = {f"A b {size}.csv": random.Random(size).randbytes(size) for size in sizes}
    rows = [
        (path, make_timestamp(0), content)
        for path, content in {**files, "lost": None}.items()
    ]
    max_lengths, df_class = [], type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, *args):
        binary_columns = [name for name, dtype in df.dtypes if dtype == "binary"]
        max_lengths.extend(
            df.selectExpr(f"max(length({name}))").first()[0] for name in binary_columns
        )
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    tree.restore_tree(make_df(spark, "log_files", rows * 2).coalesce(1), str(tmp_path))
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        **files,
        "lost": b"",
    }
    assert max(max_lengths) <= 1 << 20


def test_reader_releases_file_contents_after_yielding(spark, tmp_path, monkeypatch):
    files = {f"A b {n}.csv": bytes(1 << 20) for n in range(32)}
    df = spark.createDataFrame([], "file_path string")
    root = write_files(tmp_path, files)
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, func, schema: func)
    read_batches = chunks._read_file_columns(
        df, root, lambda file, _: {"content": file.read()}, "content binary"
    )
    batches = read_batches([pa.record_batch({"file_path": list(files)})])
    row_count, peak_bytes = measure_peak_memory(sum, map(len, batches))
    assert row_count == len(files) and peak_bytes < 16 << 20


def test_traffic_spikes_shuffle_partitions_scale_with_input(spark, tmp_path, plans):
    counts = [11 if day % 10 == 9 else 1 for day in range(40)]
    records = [
        make_record("A b.csv", host, make_timestamp(day), count=count)
        for host in HOSTS
        for day, count in enumerate(counts)
    ]
    input_dir = write_tables(tmp_path, log_records=records)
    assert_correct_with_bounded_tasks(spark, "traffic_spikes", input_dir, plans)
    comparison_partitions, agg_partitions = get_pair_shuffle_partition_counts(plans)
    assert min(comparison_partitions, agg_partitions) * settings.TASK_ROWS.of(
        spark
    ) >= len(records)


@pytest.fixture
def few_similar_dir(tmp_path) -> str:
    """Create a dataset of 200 disjoint logs, plus an exact and a near duplicate of the first."""
    hosts_by_path = {
        f"A b {n}.csv": [f"10.0.{n}.{host}" for host in range(25)] for n in range(200)
    }
    hosts_by_path |= {
        "A b same.csv": hosts_by_path["A b 0.csv"],
        "A b near.csv": hosts_by_path["A b 0.csv"][1:],
    }
    records = [
        make_record(path, host)
        for path, hosts in hosts_by_path.items()
        for host in hosts
    ]
    return write_tables(tmp_path, log_records=records)


def test_similarity_joins_do_not_shuffle_disjoint_sets(
    spark, configure, few_similar_dir, plans
):
    configure(settings.TASK_ROWS, 1024)
    configure(settings.BROADCAST_BYTES, 4000)
    assert_correct_with_bounded_tasks(spark, "similar_files", few_similar_dir, plans)
    sort_merge_plans = [plan for plan in plans if "SortMergeJoin" in plan]
    assert not any(
        re.search("texts#|(common|content)_[ab]#", plan) for plan in sort_merge_plans
    )
    assert sum("remaining_a#" in plan for plan in sort_merge_plans) == 1


def test_similar_files_with_broadcast_disabled(
    spark, configure, few_similar_dir, plans
):
    configure(settings.BROADCAST_BYTES, 0)
    assert_correct_with_bounded_tasks(spark, "similar_files", few_similar_dir, plans)


def test_bitmap_bound_never_underestimates_overlap_and_prunes_disjoint_sets(spark):
    rng = random.Random(7)
    sizes = [
        (size, max_value)
        for size in (0, 1, 30, 300, 3000)
        for max_value in (size + 3, 10**9)
    ] * 10
    set_pairs = [
        [rng.sample(range(-2, max_value), size) for _ in "ab"]
        for size, max_value in sizes
    ]
    pairs_df = spark.createDataFrame(set_pairs, "a array<bigint>, b array<bigint>")
    upper_bound_col = similarity._overlap_upper_bound(
        similarity._bitmap_signature(pairs_df.a),
        similarity._bitmap_signature(pairs_df.b),
    )
    for a, b, bound in pairs_df.select("*", upper_bound_col).collect():
        overlap = len(set(a) & set(b))
        assert overlap <= bound <= len(a)
        if len(a) in (30, 300) and not overlap:
            assert bound < 0.8 * len(a)
